"""Basket selection under a weight budget: greedy fill, exact optimum, value totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import selection, stats


def items(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "basket_items")


def usable_items(spark: SparkSession, base: str) -> DataFrame:
    """Items counted once, with a positive weight."""
    return items(spark, base).dropDuplicates(["basket_id", "item_id", "weight", "value"]).filter(
        F.col("weight").isNotNull() & (F.col("weight") > 0)
    )


def greedy_basket_fill(spark: SparkSession, base: str) -> DataFrame:
    return selection.greedy_fill(usable_items(spark, base), "basket_id", "item_id", "weight", "value")


def exact_basket_value(spark: SparkSession, base: str) -> DataFrame:
    df = usable_items(spark, base)
    best = selection.exact_fill(df, "basket_id", "weight", "value")
    greedy = selection.greedy_fill(df, "basket_id", "item_id", "weight", "value").select("basket_id", "greedy_value")
    return best.join(greedy, "basket_id").select(
        "basket_id",
        "capacity",
        "best_value",
        "greedy_value",
        F.when(F.col("best_value") == 0, F.lit(100.0)).otherwise(100.0 * F.col("greedy_value") / F.col("best_value")).alias("greedy_pct"),
    )


def basket_value_totals(spark: SparkSession, base: str) -> DataFrame:
    return stats.reduce_values(items(spark, base), ["basket_id"], "value")


BASKET_VALUE_TOTALS_SQL = """
SELECT basket_id, CAST(sum(value) AS BIGINT) AS value_sum, product(CAST(value AS DOUBLE)) AS value_product,
       max(value) AS value_max
FROM basket_items GROUP BY 1
"""
