"""Ranking and multi-criteria selection: lexicographic order, skyline, concessions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when the skyline is first computed locally.
SKYLINE_BLOCK = 2000


def _best_first(col: str, direction: str) -> Column:
    c = F.col(col)
    return c.asc_nulls_last() if direction == "min" else c.desc_nulls_last()


def lexicographic_rank(
    df: DataFrame, directions: Mapping[str, str], by: Sequence[str], tie: Sequence[str], rank: str = "rank"
) -> DataFrame:
    """1-based position within each group ordering by criteria in priority order, best first.

    NULL sorts last in every criterion; ``tie`` columns complete the order.
    """
    order = [_best_first(c, d) for c, d in directions.items()] + [F.col(t).asc() for t in tie]
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def _oriented(df: DataFrame, directions: Mapping[str, str]) -> list[Column]:
    """Criteria turned so that larger is always better."""
    return [(F.col(c) if d == "max" else -F.col(c)).cast("double") for c, d in directions.items()]


def _local_skyline(block: pd.DataFrame, k: int) -> pd.DataFrame:
    x = block[[f"_c{i}" for i in range(k)]].to_numpy(dtype=float)
    n = len(x)
    keep = np.ones(n, dtype=bool)
    # Process rows by descending sum: a row can only be dominated by one with a larger sum.
    order = np.argsort(-x.sum(axis=1), kind="stable")
    front: list[int] = []
    for idx in order:
        p = x[idx]
        if front:
            f = x[front]
            dominated = np.any(np.all(f >= p, axis=1) & np.any(f > p, axis=1))
            if dominated:
                keep[idx] = False
                continue
        front.append(idx)
    return block[keep]


def pareto_front(
    df: DataFrame, directions: Mapping[str, str], by: Sequence[str], key: str
) -> DataFrame:
    """Rows that no other row of their group dominates (at least as good on every
    criterion and strictly better on one).  Identical rows do not remove each other.

    Rows with a NULL criterion are left out.  Each group is split into blocks of
    about ``SKYLINE_BLOCK`` rows; a block's local skyline, computed in Arrow batches,
    is a superset of its share of the group skyline.  The survivors are then checked
    against the union of local skylines with an anti join, which stays small
    whatever the group size, because only local-skyline rows take part.
    """
    crits = list(directions)
    clean = df.na.drop(subset=crits)
    k = len(crits)
    oriented = clean.select(
        *by, key, *[c.alias(f"_c{i}") for i, c in enumerate(_oriented(clean, directions))]
    )
    sizes = oriented.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.pmod(F.xxhash64(F.col(key)), F.greatest(F.lit(1), F.ceil(F.col("_n") / SKYLINE_BLOCK)))
    staged = oriented.join(sizes, list(by)).withColumn("_block", blocks).drop("_n")
    schema = staged.schema
    local = staged.groupBy(*by, "_block").applyInPandas(lambda b: _local_skyline(b, k), schema)
    local = local.drop("_block")
    left = local.alias("l")
    right = local.alias("r")
    ge = [F.col(f"r._c{i}") >= F.col(f"l._c{i}") for i in range(k)]
    gt = [F.col(f"r._c{i}") > F.col(f"l._c{i}") for i in range(k)]
    all_ge = ge[0]
    for g in ge[1:]:
        all_ge = all_ge & g
    any_gt = gt[0]
    for g in gt[1:]:
        any_gt = any_gt | g
    cond = [F.col(f"l.{b}") == F.col(f"r.{b}") for b in by] + [all_ge & any_gt]
    survivors = left.join(right, cond, "left_anti").select(*[F.col(f"l.{b}") for b in by], F.col(f"l.{key}"))
    return df.join(survivors, [*by, key], "left_semi")


def select_with_concessions(
    df: DataFrame, objectives: Sequence[str], concession: float, tie: Sequence[str]
) -> DataFrame:
    """For each objective but the last, keep rows at or above ``(1 - concession)`` times
    the best remaining value; then the single row with the largest last objective,
    ties to the smallest ``tie`` columns.  Objectives are maximised and non-negative."""
    current = df
    for obj in objectives[:-1]:
        best = current.agg(F.max(obj).alias("_best"))
        current = current.crossJoin(F.broadcast(best)).filter(
            F.col(obj) >= (1 - concession) * F.col("_best")
        ).drop("_best")
    last = objectives[-1]
    order = [F.desc(last)] + [F.asc(t) for t in tie]
    return current.orderBy(*order).limit(1)


def epsilon_constraint(
    df: DataFrame,
    primary: str,
    others: Sequence[str],
    percentiles: Sequence[float],
    tie: Sequence[str],
) -> DataFrame:
    """Best row on ``primary`` under every combination of percentile floors on ``others``.

    Floors are exact percentiles (linear interpolation) over all rows; combinations
    with no qualifying row have no output row.  Returns floor columns
    ``<other>_floor`` plus the chosen row.
    """
    floors = None
    for o in others:
        f = df.agg(F.percentile(F.col(o).cast("double"), list(percentiles)).alias("_p")).select(
            F.explode("_p").alias(f"{o}_floor")
        )
        floors = f if floors is None else floors.crossJoin(f)
    cond = None
    for o in others:
        c = F.col(o) >= F.col(f"{o}_floor")
        cond = c if cond is None else cond & c
    pairs = df.crossJoin(F.broadcast(floors)).filter(cond)
    keys = [f"{o}_floor" for o in others]
    order = [F.desc(primary)] + [F.asc(t) for t in tie]
    w = Window.partitionBy(*keys).orderBy(*order)
    return pairs.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
