"""Aggregations: counts and shares, histograms, box statistics, correlations, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def value_counts(df: DataFrame, col: str, count: str = "count", share: str = "share") -> DataFrame:
    """Count and share of every non-null value.  The total is a one-row aggregate
    joined back, so no value list reaches the driver."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count))
    total = counts.agg(F.sum(count).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).withColumn(share, F.col(count) / F.col("_total")).drop("_total")


def ranked(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Add a 1-based rank over a small, already aggregated table."""
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def collapse_rare(
    df: DataFrame, col: str, min_share: float = 0.02, other: str = "Other", count: str = "count", share: str = "share"
) -> DataFrame:
    """Values under ``min_share`` of the non-null total merge into ``other``.

    An existing ``other`` value joins the merged row, which is always emitted, with 0
    when nothing merges.
    """
    vc = value_counts(df, col, count, share)
    label = F.when((F.col(share) < min_share) | (F.col(col) == other), F.lit(other)).otherwise(F.col(col))
    merged = vc.groupBy(label.alias(col)).agg(F.sum(count).alias(count), F.sum(share).alias(share))
    spark = df.sparkSession
    seed = spark.createDataFrame([(other, 0, 0.0)], f"{col} string, {count} bigint, {share} double")
    return (
        merged.unionByName(seed)
        .groupBy(col)
        .agg(F.sum(count).cast("bigint").alias(count), F.sum(share).alias(share))
    )


def fixed_histogram(
    spark: SparkSession, df: DataFrame, col: str, lo: int, hi: int, count: str = "count"
) -> DataFrame:
    """Counts of integer values ``lo..hi``; every bin appears, empty ones with 0."""
    counts = (
        df.filter(F.col(col).between(lo, hi))
        .groupBy(F.col(col).cast("int").alias(col))
        .agg(F.count(F.lit(1)).alias(count))
    )
    bins = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(col))
    return bins.join(F.broadcast(counts), col, "left").select(
        col, F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count)
    )


def box_stats(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Quartiles (linear interpolation at (n-1)p), whiskers within 1.5 IQR, outlier count.

    ``percentile`` keeps a count per distinct value of a group, so memory follows
    the number of distinct values, not rows.
    """
    data = df.filter(F.col(col).isNotNull() & F.expr(" AND ".join(f"`{b}` IS NOT NULL" for b in by) or "true"))
    x = F.col(col).cast("double")
    q = data.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(x, 0.25).alias("q1"),
        F.percentile(x, 0.5).alias("median"),
        F.percentile(x, 0.75).alias("q3"),
    )
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    joined = data.select(*by, x.alias("_x")).join(q.select(*by, "_lo", "_hi"), list(by))
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("upper_whisker"),
    )
    out = joined.join(whiskers, list(by)).groupBy(*by, "lower_whisker", "upper_whisker").agg(
        F.count_if((F.col("_x") < F.col("lower_whisker")) | (F.col("_x") > F.col("upper_whisker"))).alias("outliers")
    )
    return q.drop("_lo", "_hi").join(out, list(by)).select(
        *by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in one scan.

    NULL when fewer than two such rows or either column is constant on them.
    Returns ``col_a, col_b, corr``.
    """
    aggs = []
    names = list(cols)
    for i, a in enumerate(names):
        for b in names[i:]:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            both = xa.isNotNull() & xb.isNotNull()
            pa, pb = F.when(both, xa), F.when(both, xb)
            aggs.append(
                F.try_divide(F.covar_samp(pa, pb), F.stddev_samp(pa) * F.stddev_samp(pb)).alias(f"{i}_{names.index(b)}")
            )
    one = df.agg(*aggs)
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            key = f"{min(i, j)}_{max(i, j)}"
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), _finite(F.col(key)).alias("corr")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def density_grid(
    df: DataFrame, coords: Sequence[str], cells_per_unit: float, by: Sequence[str], count: str = "count"
) -> DataFrame:
    """Point counts per grid cell and category, in place of plotting every row.

    A cell index is ``floor(x * cells_per_unit)`` in double arithmetic (100 gives
    cells of 0.01 units).
    """
    cells = [F.floor(F.col(c).cast("double") * F.lit(float(cells_per_unit))).cast("bigint") for c in coords]
    return df.groupBy(*[c.alias(f"{n}_cell") for c, n in zip(cells, coords)], *by).agg(
        F.count(F.lit(1)).alias(count)
    )


def profile(df: DataFrame) -> DataFrame:
    """Per column: position, non-null count and distinct values, NULL counting as one value.

    One aggregation computes every column's counts; the result is unpivoted to
    ``column_name, position, non_null, distinct_values``.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(col).alias(f"n{i}"),
            (F.count_distinct(col) + F.max(col.isNull().cast("int"))).alias(f"d{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
            F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def reduce_values(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Sum, product (as a double) and maximum per group."""
    x = F.col(col)
    return df.groupBy(*by).agg(
        F.sum(x).cast("bigint").alias(f"{col}_sum"),
        F.product(x.cast("double")).alias(f"{col}_product"),
        F.max(x).alias(f"{col}_max"),
    )


def filled_cells(df: DataFrame) -> DataFrame:
    """Per column: ``rows``, non-null cells, different non-null values, and the sum of numbers
    (NULL for other types), all from one aggregation."""
    numbers = {f.name for f in df.schema if isinstance(f.dataType, NumericType)}
    cells = [F.col(f"`{c}`") for c in df.columns]
    figures = [
        F.struct(
            F.lit(name).alias("column"),
            F.count(F.lit(1)).alias("rows"),
            F.count(cell).alias("filled"),
            F.count_distinct(cell).alias("distinct_values"),
            (F.sum(cell).cast("double") if name in numbers else F.lit(None).cast("double")).alias("total"),
        )
        for name, cell in zip(df.columns, cells)
    ]
    return df.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
