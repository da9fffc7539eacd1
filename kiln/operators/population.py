"""Population tables: wide census sheets to long form, cohort and fertility ratios, projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.clean import plain_number


def stack_bands(df: DataFrame, ids: Sequence[str], bands: Sequence[str], idx: str = "age_idx", value: str = "pop") -> DataFrame:
    """One row per band cell: ``age_idx`` is the band's position in ``bands`` and the
    text cell is read as a plain decimal number (else NULL)."""
    cells = F.array(*[F.struct(F.lit(i).alias(idx), plain_number(F.col(b)).alias(value)) for i, b in enumerate(bands)])
    return df.select(*ids, F.inline(cells))


def cohort_survival(long: DataFrame, by: Sequence[str], step: int = 5) -> DataFrame:
    """``pop(a + 1, y + step) / pop(a, y)``: the share of a cohort alive one band later."""
    cur = long.filter(F.col("pop").isNotNull()).select(*by, "year", "age_idx", F.col("pop").alias("_p0"))
    nxt = long.filter(F.col("pop").isNotNull()).select(
        *by, (F.col("year") - step).alias("year"), (F.col("age_idx") - 1).alias("age_idx"), F.col("pop").alias("_p1")
    )
    return cur.join(nxt, [*by, "year", "age_idx"]).select(
        *by, "year", "age_idx", F.try_divide(F.col("_p1"), F.when(F.col("_p0") != 0, F.col("_p0"))).alias("ratio")
    )


def fertility_ratios(long: DataFrame, key: str = "country_code") -> DataFrame:
    """Children 0-4 (both sexes) over women 20-39, per year, and its median over years."""
    is_child = (F.col("sex") == "both") & (F.col("age_idx") == 0)
    is_woman = (F.col("sex") == "female") & F.col("age_idx").between(4, 7)
    per_year = long.groupBy(key, "year").agg(
        F.max(F.when(is_child, F.col("pop"))).alias("children"),
        F.sum(F.when(is_woman, F.col("pop"))).alias("_w"),
        F.count_if(is_woman & F.col("pop").isNotNull()).alias("_wn"),
    )
    per_year = per_year.withColumn("women", F.when(F.col("_wn") == 4, F.col("_w"))).withColumn(
        "pooled", F.when(F.col("women") != 0, F.col("children") / F.col("women"))
    )
    medians = per_year.groupBy(key).agg(F.median("pooled").alias("median_pooled"))
    return per_year.join(medians, key, "left").select(key, "year", "children", "women", "pooled", "median_pooled")


def child_sex_ratio(long: DataFrame, key: str = "country_code") -> DataFrame:
    young = F.col("age_idx") == 0
    return (
        long.groupBy(key, "year")
        .agg(
            F.max(F.when(young & (F.col("sex") == "male"), F.col("pop"))).alias("boys"),
            F.max(F.when(young & (F.col("sex") == "female"), F.col("pop"))).alias("girls"),
        )
        .withColumn("ratio", F.when(F.col("girls") != 0, F.col("boys") / F.col("girls")))
    )


def census_totals(long: DataFrame, key: str = "country_code", sex: str = "both") -> DataFrame:
    """Total over bands per key and census year; NULL when every band is NULL."""
    return long.filter(F.col("sex") == sex).groupBy(key, "year").agg(F.sum("pop").alias("total"))


def projection(base: DataFrame, key: str, start: int, points: int = 21, step: int = 5, factor: float = 0.99) -> DataFrame:
    """``base * factor^i`` at years ``start + step * i`` for i in 0..points-1."""
    return base.filter(F.col("total").isNotNull()).select(
        key, F.col("total"), F.posexplode(F.array_repeat(F.lit(0), points)).alias("i", "_z")
    ).select(
        key,
        (F.lit(start) + F.col("i") * step).cast("int").alias("year"),
        (F.col("total") * F.pow(F.lit(factor), F.col("i"))).alias("projected"),
    )


def calendar_requests(spark: SparkSession, keys: DataFrame, first: int, last: int) -> DataFrame:
    """Every (key, year) for years ``first..last``."""
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return keys.crossJoin(F.broadcast(years))
