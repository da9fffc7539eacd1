"""Row-level cleaning and derived columns: completeness, coercion, codes, ids and scales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null (empty strings count as present)."""
    return df.na.drop(how="any", subset=list(cols))


def plain_number(text: Column) -> Column:
    """Text read as a plain decimal number (surrounding white space ignored), else NULL."""
    t = F.regexp_replace(text, r"^[\s\u00A0]+|[\s\u00A0]+$", "")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each listed text column by its plain-number value; unparseable cells become NULL."""
    return df.withColumns({c: plain_number(F.col(c)) for c in cols})


def encode_ordinal(col: Column, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Category to code by exact match; NULL and unknown values give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(default))


def ceil_div(num: Column, den: Column, zero: int = -1) -> Column:
    """Ceiling of ``num / den`` in exact integer arithmetic; ``zero`` when ``den`` is 0.

    ``div`` truncates toward zero; the quotient moves up by one when there is a
    remainder of the same sign as the divisor (7/2 gives 4, -1/3 gives 0).
    """
    q = F.call_function("div", num, den)
    r = num - q * den
    up = (r != 0) & ((r > 0) == (den > 0))
    return F.when(den == 0, F.lit(zero).cast("bigint")).otherwise(
        F.when(up, q + 1).otherwise(q).cast("bigint")
    )


def with_row_id(df: DataFrame, col: str = "row_id") -> DataFrame:
    """A unique long per row, without a shuffle (values depend on partitioning)."""
    return df.withColumn(col, F.monotonically_increasing_id())


def dense_position(df: DataFrame, order: Sequence[Column], col: str = "row_pos") -> DataFrame:
    """1-based position of every row in a total ``order``, gap-free, without one global task.

    Rows are range-partitioned by the order, numbered inside each partition and written;
    a count per partition of the written table gives each one's offset.  Counts and numbers
    thus come from the same partitions, even if a task runs again.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition index << 33) + row number in the partition.
    written = cut_lineage(ordered.withColumn("_at", F.monotonically_increasing_id()), "positions")
    numbered = written.withColumn("_pid", F.shiftright("_at", 33)).withColumn("_local", F.col("_at") % (1 << 33) + 1).drop("_at")
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def threshold_class(value: Column, edges: Sequence[float], null_as: float = 0) -> Column:
    """Number of ``edges`` at or below the value, NULL counted as ``null_as``."""
    v = F.coalesce(value.cast("double"), F.lit(float(null_as)))
    total = F.lit(0)
    for e in edges:
        total = total + (v >= F.lit(float(e))).cast("int")
    return total


def normalize_criteria(
    df: DataFrame, directions: Mapping[str, str], by: Sequence[str], suffix: str = "_score"
) -> DataFrame:
    """Min-max scale each criterion to [0, 1] within its group, 1 being best.

    ``directions`` maps a column to ``"min"`` or ``"max"``.  A criterion that is
    constant in a group scores 1.0; a NULL value stays NULL.  Group bounds come
    from one partial-plus-final aggregate joined back on the group keys.
    """
    aggs = []
    for c in directions:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    bounds = df.groupBy(*by).agg(*aggs)
    joined = df.join(bounds, list(by), "left")
    out = {}
    for c, d in directions.items():
        lo, hi, x = F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), F.col(c)
        good = (x - lo) if d == "max" else (hi - x)
        out[c + suffix] = F.when(x.isNull(), F.lit(None).cast("double")).when(
            hi == lo, F.lit(1.0)
        ).otherwise(good / (hi - lo))
    return joined.withColumns(out).drop(*[f"_lo_{c}" for c in directions], *[f"_hi_{c}" for c in directions])


def scale_by_shared_max(df: DataFrame, cols: Sequence[str], by: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Divide several series by their one common maximum per group."""
    shared = df.groupBy(*by).agg(F.max(F.greatest(*[F.col(c).cast("double") for c in cols])).alias("_shared_max"))
    joined = df.join(shared, list(by), "left")
    m = F.col("_shared_max")
    return joined.withColumns(
        {c + suffix: F.when((m.isNotNull()) & (m != 0), F.col(c).cast("double") / m) for c in cols}
    ).drop("_shared_max")
