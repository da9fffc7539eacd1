"""Budgeted selection: greedy and exact 0/1 fills per basket, and feasible plan grids."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _by_ratio_desc(l: Column, r: Column) -> Column:
    """Comparator: value/weight descending (exact, by cross-multiplication), then
    weight descending, value descending, item ascending."""
    lr = l["value"] * r["weight"]
    rl = r["value"] * l["weight"]
    return (
        F.when(lr > rl, -1)
        .when(lr < rl, 1)
        .when(l["weight"] > r["weight"], -1)
        .when(l["weight"] < r["weight"], 1)
        .when(l["value"] > r["value"], -1)
        .when(l["value"] < r["value"], 1)
        .when(l["item"] < r["item"], -1)
        .when(l["item"] > r["item"], 1)
        .otherwise(0)
    )


def greedy_fill(items: DataFrame, by: str, item: str, weight: str, value: str) -> DataFrame:
    """Per basket, capacity = floor(total weight / 2); items in ratio order are taken
    when they fit in the remaining capacity, otherwise skipped.

    A basket is a group of a few dozen items; its items are folded in order inside
    one task with ``aggregate``, in generated JVM code.
    """
    entries = F.struct(F.col(item).alias("item"), F.col(weight).cast("bigint").alias("weight"), F.col(value).cast("bigint").alias("value"))
    grouped = items.groupBy(by).agg(F.collect_list(entries).alias("_items"), F.sum(weight).cast("bigint").alias("_total"))
    grouped = grouped.withColumn("capacity", F.floor(F.col("_total") / 2).cast("bigint"))
    ordered = F.array_sort("_items", _by_ratio_desc)
    zero = F.struct(
        F.col("capacity").alias("left"), F.lit(0).cast("bigint").alias("v"), F.lit(0).cast("bigint").alias("w"), F.lit(0).cast("bigint").alias("k")
    )

    def step(acc: Column, x: Column) -> Column:
        fits = x["weight"] <= acc["left"]
        return F.when(
            fits,
            F.struct(
                (acc["left"] - x["weight"]).alias("left"),
                (acc["v"] + x["value"]).alias("v"),
                (acc["w"] + x["weight"]).alias("w"),
                (acc["k"] + 1).alias("k"),
            ),
        ).otherwise(acc)

    folded = grouped.withColumn("_f", F.aggregate(ordered, zero, step))
    return folded.select(
        by,
        "capacity",
        F.col("_f.v").alias("greedy_value"),
        F.col("_f.w").alias("greedy_weight"),
        F.col("_f.k").alias("items_taken"),
    )


def _knapsack(pdf: pd.DataFrame, by: str, weight: str, value: str) -> pd.DataFrame:
    w = pdf[weight].to_numpy(dtype=np.int64)
    v = pdf[value].to_numpy(dtype=np.int64)
    cap = int(w.sum() // 2)
    best = np.zeros(cap + 1, dtype=np.int64)
    for wi, vi in zip(w, v):
        if wi <= cap:
            best[wi:] = np.maximum(best[wi:], best[: cap + 1 - wi] + vi)
    return pd.DataFrame({by: [pdf[by].iloc[0]], "capacity": [cap], "best_value": [int(best[cap])]})


def exact_fill(items: DataFrame, by: str, weight: str, value: str) -> DataFrame:
    """Optimal 0/1 value per basket under capacity floor(total weight / 2), by dynamic
    programming over capacities (vectorised per item).  Baskets are independent
    groups of bounded size, processed in parallel."""
    data = items.select(by, F.col(weight).cast("bigint").alias(weight), F.col(value).cast("bigint").alias(value))
    return data.groupBy(by).applyInPandas(
        lambda pdf: _knapsack(pdf, by, weight, value), f"{by} bigint, capacity bigint, best_value bigint"
    )


def feasible_grid(domain: DataFrame, col: str, names: Sequence[str], constraint: Column) -> DataFrame:
    """Every combination of ``names`` drawn from the values of ``domain[col]`` that meets
    ``constraint``.  The candidate table is the product of small domains."""
    vals = domain.select(F.col(col).cast("int").alias("_v")).distinct()
    out = None
    for n in names:
        d = vals.select(F.col("_v").alias(n))
        out = d if out is None else out.crossJoin(d)
    return out.filter(constraint)
