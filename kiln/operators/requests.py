"""Operations-log analysis: request counts, latency histograms, repeated tool calls."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cumulative latency bucket bounds in seconds.
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, 30, 60)
# Resolution of the log-spaced buckets used to locate an exact quantile.
_LOG_STEPS = 64.0

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("tool", T.StringType()),
        T.StructField("args", T.MapType(T.StringType(), T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("result_preview", T.StringType()),
    ]
)


def distinct_records(log: DataFrame) -> DataFrame:
    """Identical log lines once.  A map column cannot be compared, so ``args`` is
    compared as its entry list in written order."""
    cols = [c for c in log.columns if c != "args"]
    keyed = log.withColumn("_args", F.map_entries("args"))
    return keyed.dropDuplicates([*cols, "_args"]).drop("_args")


def request_counts(log: DataFrame, by: Sequence[str]) -> DataFrame:
    """STARTED, OK and ERROR records per group; ``open`` = started - ok - error."""
    st = F.col("status")
    return (
        log.groupBy(*by)
        .agg(
            F.count_if(st == "STARTED").alias("started"),
            F.count_if(st == "OK").alias("ok"),
            F.count_if(st == "ERROR").alias("error"),
            F.count(F.lit(1)).alias("records"),
        )
        .withColumn("open", F.col("started") - F.col("ok") - F.col("error"))
        .select(*by, "started", "ok", "error", "open", "records")
    )


def request_durations(log: DataFrame) -> DataFrame:
    """Finished requests: seconds from the earliest STARTED to the earliest OK or ERROR."""
    ts = F.col("ts").try_cast("timestamp")
    st = F.col("status")
    per = (
        log.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.min(F.when(st == "STARTED", ts)).alias("_start"),
            F.min(F.when(st.isin("OK", "ERROR"), ts)).alias("_end"),
            F.min_by(F.col("tool"), F.when(st == "STARTED", ts)).alias("tool"),
        )
        .filter(F.col("_start").isNotNull() & F.col("_end").isNotNull())
    )
    return per.select(
        "request_id", "tool", ((F.unix_micros("_end") - F.unix_micros("_start")) / F.lit(1_000_000.0)).alias("duration")
    )


def exact_quantile(df: DataFrame, by: str, value: str, p: float) -> DataFrame:
    """Per group, the smallest value with at least a share ``p`` of values at or below it.

    Two passes and no whole group in one task: counts per log-spaced bucket locate
    the bucket holding the target rank, then only that bucket's rows are ranked.
    """
    v = F.col(value)
    bucket = F.when(v <= 0, F.lit(-(10**9))).otherwise(F.floor(F.log(v) * _LOG_STEPS)).cast("bigint")
    staged = df.select(by, value, bucket.alias("_b"))
    hist = staged.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(by)))
    hist = hist.withColumn("_k", F.ceil(F.col("_n") * F.lit(p) - F.lit(1e-9)).cast("bigint"))
    target = hist.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))).select(
        by, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")
    )
    inside = staged.join(F.broadcast(target), [by, "_b"])
    ranked = inside.withColumn("_i", F.row_number().over(Window.partitionBy(by).orderBy(value)))
    return ranked.filter(F.col("_i") == F.col("_r")).select(by, F.col(value).alias("quantile"))


def latency_report(durations: DataFrame, by: str, buckets: Sequence[float] = LATENCY_BUCKETS, sla: float = 60.0) -> DataFrame:
    """Cumulative bucket counts, count, total and exact p99 per group, against a limit."""
    d = F.col("duration")
    hist = durations.groupBy(by).agg(
        F.array(*[F.count_if(d <= F.lit(float(le))) for le in buckets]).alias("bucket_counts"),
        F.count(F.lit(1)).alias("count"),
        F.sum(d).alias("sum_seconds"),
    )
    p99 = exact_quantile(durations, by, "duration", 0.99).withColumnRenamed("quantile", "p99_seconds")
    return hist.join(p99, by, "left").withColumn("within_sla", F.col("p99_seconds") <= sla).select(
        by, "bucket_counts", "count", "sum_seconds", "p99_seconds", "within_sla"
    )


def fingerprint_text(op: str, args: dict | None) -> str:
    """First 16 hex digits of SHA-256 over ``op:`` and the arguments as key-sorted JSON."""
    body = json.dumps(dict(args or {}), sort_keys=True)
    return hashlib.sha256(f"{op}:{body}".encode("utf-8")).hexdigest()[:16]


@F.pandas_udf(T.StringType())
def fingerprint(op: pd.Series, args: pd.Series) -> pd.Series:
    """Call fingerprint of a tool and its argument map (order of entries ignored)."""
    out = []
    for o, a in zip(op, args):
        entries = dict(a) if a is not None else {}
        out.append(fingerprint_text(o, entries))
    return pd.Series(out)


def accept_within_ttl(df: DataFrame, key: str, ts: Column, tie: Sequence[Column], ttl_seconds: float) -> DataFrame:
    """Mark records accepted when no earlier accepted record of the same key lies less
    than ``ttl_seconds`` before; repeats do not extend the period.

    Records are sorted by key and time (``ts`` in seconds) and read through in Arrow batches;
    only the last accepted time is held, so a key may have any number of records.  Records
    without a time come first and are accepted.
    """
    order = [f"_o{i}" for i in range(len(tie))]
    rows = df.select("*", ts.cast("double").alias("_t"), *[c.alias(o) for c, o in zip(tie, order)])
    rows = rows.repartition(F.col(key)).sortWithinPartitions(key, "_t", *order).drop(*order)
    schema = T.StructType([*df.schema.fields, T.StructField("accepted", T.BooleanType())])

    def fold(batches):
        current, last = object(), None
        for batch in batches:
            accepted = []
            for k, t in zip(batch.column(key).to_pylist(), batch.column("_t").to_pylist()):
                if k != current:
                    current, last = k, None
                ok = last is None or t - last >= ttl_seconds
                last = t if ok else last
                accepted.append(ok)
            columns = [batch.column(name) for name in df_columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(accepted, pa.bool_())], names=[*df_columns, "accepted"])

    df_columns = df.columns
    return rows.mapInArrow(fold, schema)
