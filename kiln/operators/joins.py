"""Joins and pairwise work: lookups, duels, distances, matrix and vector products."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.clean import ceil_div

# WGS-84 ellipsoid: semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563


def enrich(
    features: DataFrame,
    values: DataFrame,
    left_on: str,
    right_on: str,
    value: str,
    order: Sequence[str],
    default: float = 0.0,
) -> DataFrame:
    """Left lookup by exact name: the latest matching value row by ``order`` wins.

    Unmatched features get ``default`` and ``matched = false``.  Values are reduced
    to one row per name first, so the join never multiplies feature rows.
    """
    latest = values.groupBy(right_on).agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_v"), F.lit(True).alias("matched")
    )
    joined = features.join(latest, features[left_on] == latest[right_on], "left").drop(right_on)
    return joined.withColumn(
        value, F.when(F.col("matched").isNull(), F.lit(default)).otherwise(F.col("_v"))
    ).withColumn("matched", F.coalesce(F.col("matched"), F.lit(False))).drop("_v")


def duel_outcome(lh: Column, la: Column, rh: Column, ra: Column) -> Column:
    """Outcome of a duel, left striking first: ``win``, ``loss`` or ``undecided``.

    A non-positive starting health on either side means right wins; two zero
    attacks never end; otherwise left wins when it needs no more strikes than right
    (zero attack needs infinitely many).
    """
    left_needs = ceil_div(rh, la)
    right_needs = ceil_div(lh, ra)
    left_wins = F.when(la == 0, F.lit(False)).when(ra == 0, F.lit(True)).otherwise(left_needs <= right_needs)
    return (
        F.when((lh <= 0) | (rh <= 0), F.lit("loss"))
        .when((la == 0) & (ra == 0), F.lit("undecided"))
        .when(left_wins, F.lit("win"))
        .otherwise(F.lit("loss"))
    )


def duel_counts(
    df: DataFrame, key: str, by: str, health: str, attack: str
) -> DataFrame:
    """Wins, losses and undecided duels of every row against every other row of its group.

    The outcome depends only on the two (health, attack) profiles, so duels are
    played between distinct profiles of a group weighted by how many rows share
    them; a row is not paired with itself.  Work follows the number of distinct
    profiles, not the square of the group size.
    """
    profiles = df.groupBy(by, health, attack).agg(F.count(F.lit(1)).alias("_k"))
    l, r = profiles.alias("l"), profiles.alias("r")
    pairs = l.join(r, F.col(f"l.{by}") == F.col(f"r.{by}"))
    outcome = duel_outcome(
        F.col(f"l.{health}"), F.col(f"l.{attack}"), F.col(f"r.{health}"), F.col(f"r.{attack}")
    )
    same = (F.col(f"l.{health}") == F.col(f"r.{health}")) & (F.col(f"l.{attack}") == F.col(f"r.{attack}"))
    opponents = F.when(same, F.col("r._k") - 1).otherwise(F.col("r._k"))
    per_profile = pairs.select(
        F.col(f"l.{by}").alias(by),
        F.col(f"l.{health}").alias(health),
        F.col(f"l.{attack}").alias(attack),
        outcome.alias("_o"),
        opponents.alias("_m"),
    ).groupBy(by, health, attack).agg(
        F.sum(F.when(F.col("_o") == "win", F.col("_m")).otherwise(0)).alias("wins"),
        F.sum(F.when(F.col("_o") == "loss", F.col("_m")).otherwise(0)).alias("losses"),
        F.sum(F.when(F.col("_o") == "undecided", F.col("_m")).otherwise(0)).alias("undecided"),
    )
    cond = [by, health, attack]
    return (
        df.select(key, by, health, attack)
        .join(per_profile, [df[c].eqNullSafe(per_profile[c]) for c in cond], "left")
        .select(
            df[key],
            *[F.coalesce(per_profile[c], F.lit(0)).cast("bigint").alias(c) for c in ("wins", "losses", "undecided")],
        )
    )


def _reduced_latitude(lat: Column) -> Column:
    return F.atan((1 - WGS84_F) * F.tan(lat * (math.pi / 180.0)))


def _central_angle(b1: Column, lon1: Column, b2: Column, lon2: Column) -> Column:
    dl = (lon2 - lon1) * (math.pi / 180.0)
    hav = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dl / 2), 2)
    return 2 * F.asin(F.sqrt(F.least(F.lit(1.0), hav)))


def _angle_km(sigma: Column, b1: Column, b2: Column) -> Column:
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    d = WGS84_A_KM * (sigma - WGS84_F / 2 * (x + y))
    return F.when(sigma == 0, F.lit(0.0)).otherwise(d)


def geodesic_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on the WGS-84 ellipsoid by Lambert's formula for long lines.

    Accurate to metres for non-antipodal points; 0 for identical points.
    """
    b1, b2 = _reduced_latitude(lat1), _reduced_latitude(lat2)
    return _angle_km(_central_angle(b1, lon1, b2, lon2), b1, b2)


def distance_matrix(
    places: DataFrame, key: str, lat: str, lon: str, by: str, block: int = 1000
) -> DataFrame:
    """Every ordered pair of places within a group, itself included, with its distance.

    The output is the pair table itself, so its size is the product of group sizes
    by definition; the equi-join on ``by`` keeps it within groups.  A group is cut into blocks of
    about ``block`` places, and pairs of blocks are dealt over tasks, so that a large group is
    no longer task than many small ones.  What the formula uses more than once is a column of its own.
    """
    sizes = places.groupBy(by).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    total = sizes.agg(F.sum(F.col("_blocks").cast("bigint") * F.col("_blocks"))).first()[0] or 0
    tasks = min(max(places.sparkSession.sparkContext.defaultParallelism, total // 8), 20_000)
    dealt = places.join(sizes, by).withColumn("_own", F.pmod(F.xxhash64(key), "_blocks").cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )

    def side(first: str, second: str) -> DataFrame:
        return dealt.select(by, key, _reduced_latitude(F.col(lat)).alias("_lat"), lon, F.col(first).alias("_i"), F.col(second).alias("_j")).repartition(tasks, by, "_i", "_j")

    a, b = side("_own", "_other").alias("a"), side("_other", "_own").hint("merge").alias("b")
    pairs = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (by, "_i", "_j")]).select(
        F.col(f"a.{by}").alias(by),
        F.col(f"a.{key}").alias("from_key"),
        F.col(f"b.{key}").alias("to_key"),
        F.col("a._lat").alias("_b1"),
        F.col("b._lat").alias("_b2"),
        _central_angle(F.col("a._lat"), F.col(f"a.{lon}"), F.col("b._lat"), F.col(f"b.{lon}")).alias("_angle"),
    )
    return pairs.select(by, "from_key", "to_key", _angle_km(F.col("_angle"), F.col("_b1"), F.col("_b2")).alias("distance_km"))


def array_dot_self(arr: Column) -> Column:
    """Sum of squares of an array's elements, NULL elements skipped; 0 when empty."""
    sq = F.transform(arr, lambda x: F.coalesce(x.cast("double") * x.cast("double"), F.lit(0.0)))
    return F.when(arr.isNotNull(), F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def array_polynomial(arr: Column, x: float) -> Column:
    """``sum(coef_i * x^i)`` over an array of coefficients, NULL coefficients as 0."""
    terms = F.transform(arr, lambda c, i: F.coalesce(c.cast("double"), F.lit(0.0)) * F.pow(F.lit(float(x)), i))
    return F.when(arr.isNotNull(), F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t))


def gram_matrix(df: DataFrame, vec: str, width: int) -> DataFrame:
    """``A^T A`` of the matrix whose rows are the arrays in ``vec`` (missing or NULL = 0).

    Each Arrow batch contributes its partial product; partials are summed per
    ``(i, j)``.  Only ``width^2`` rows per batch cross the shuffle, whatever the
    number of vectors.
    """

    def partial(batches):
        for pdf in batches:
            rows = pdf[vec]
            m = np.zeros((len(rows), width))
            for r, a in enumerate(rows):
                if a is None:
                    continue
                vals = np.asarray([np.nan if v is None else v for v in a[:width]], dtype=float)
                m[r, : len(vals)] = np.nan_to_num(vals, nan=0.0)
            g = m.T @ m
            i, j = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
            yield pd.DataFrame({"i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"), "v": g.ravel()})

    return (
        df.select(vec)
        .mapInPandas(partial, "i int, j int, v double")
        .groupBy("i", "j")
        .agg(F.sum("v").alias("v"))
    )


def value_as_of(
    requests: DataFrame, values: DataFrame, key: str, t: str, value: str, source: str = "source_year"
) -> DataFrame:
    """For each requested (key, t): the value at the latest period at or before ``t``
    with a non-null value, and that period.  Done as a union and a running
    ``last(ignorenulls)`` per key, so no range join is needed."""
    req = requests.select(key, t, F.lit(None).cast("double").alias("_v"), F.lit(None).cast("int").alias("_src"), F.lit(1).alias("_req"))
    obs = values.filter(F.col(value).isNotNull()).select(
        key, t, F.col(value).cast("double").alias("_v"), F.col(t).cast("int").alias("_src"), F.lit(0).alias("_req")
    )
    w = Window.partitionBy(key).orderBy(t, "_req").rowsBetween(Window.unboundedPreceding, 0)
    u = req.unionByName(obs).withColumn("_lv", F.last("_v", ignorenulls=True).over(w)).withColumn(
        "_ls", F.last("_src", ignorenulls=True).over(w)
    )
    return u.filter("_req = 1").select(key, t, F.col("_ls").alias(source), F.col("_lv").alias(value))


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of two sparse matrices given as ``(i, j, v)`` rows; absent entries are zero."""
    left = a.select("i", F.col("j").alias("_k"), F.col("v").alias("_a"))
    right = b.select(F.col("i").alias("_k"), "j", F.col("v").alias("_b"))
    return left.join(right, "_k").groupBy("i", "j").agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))
