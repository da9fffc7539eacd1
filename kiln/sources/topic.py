"""The event topic: raw messages as a broker delivers them, and their decoding.

A message row carries ``key``, ``value`` (UTF-8 JSON bytes, NULL for a tombstone),
``topic``, ``partition``, ``offset``, ``timestamp`` (broker append time) and
``timestampType``.  The same table can be read in batch or as a stream; every
decoding step below is a plain projection, so it runs identically on both.

Producers disagree about the payload shape: event time comes as float epoch
seconds, integer epoch milliseconds or ISO-8601 text; ``user_id`` as ``user_N`` text
or an integer; ``metadata`` as an object or as JSON text.  ``decode_messages``
accepts all of them and states, per message, why it is not an event when it is not.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import json as J

RAW_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

POSITION = ["topic", "partition", "offset"]

#: Bytes of message values that one task decodes.
TASK_BYTES = 32_000_000

EVENT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "broker_time",
    "event_id",
    "event_time",
    "event_type",
    "user_id",
    "value",
    "metadata",
]

# Numbers below this are epoch seconds, larger ones epoch milliseconds.
EPOCH_MILLIS_FROM = Decimal("1e11")
# Microsecond range Spark timestamps can hold (years 0001 to 9999).
_MIN_MICROS = -62135596800000000
_MAX_MICROS = 253402300799999999


def read_topic(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a dump of the topic (Parquet files of raw messages), in batch or as a stream.

    A stream reads the folder's files from the earliest one on; with
    ``max_files_per_trigger`` each micro-batch takes that many files.
    """
    if not streaming:
        return spark.read.schema(RAW_TOPIC_SCHEMA).parquet(path)
    reader = spark.readStream.schema(RAW_TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def spread_messages(raw: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Messages dealt over all cores, and over more tasks if one would get over ``task_bytes``.

    A task's share therefore doesn't grow with the topic, however large the dump's files and
    row groups are.  Sizes are those of the values, which are read once for it; messages that
    already lie in enough parts of that size are left where they are."""
    parts = raw.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("size"))
    total, largest = parts.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if largest > task_bytes or raw.rdd.getNumPartitions() < cores:
        return raw.repartition(max(cores, math.ceil(total / task_bytes)))
    return raw


def payload_text(value: Column) -> Column:
    """The message value as text, invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(value.cast("string"))


#: ISO-8601 date, or date and time with optional zone; the basic form has no separators.
ISO_TIME = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$"
ISO_BASIC = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)?"


def iso_time(text: Column) -> Column:
    """Time of an ISO-8601 text, else NULL; other texts that a cast would take are refused."""
    seconds = F.when(text.rlike(r"^\d{8}T\d{6}"), "$1-$2-$3T$4:$5:$6").otherwise("$1-$2-$3T$4:$5")
    extended = F.regexp_replace(text, F.lit(ISO_BASIC), seconds)
    full = F.translate(extended, ",", ".")
    # The cast wants seconds, and minutes in the zone.
    for part, whole in (
        (r"([T ]\d\d:\d\d)(?=$|Z|[+-])", "$1:00"),
        (r"([T ]\S*[+-]\d\d)$", "$1:00"),
        (r"([T ]\S*[+-]\d\d)(\d\d)$", "$1:$2"),
    ):
        full = F.regexp_replace(full, part, whole)
    return F.when(extended.rlike(ISO_TIME), full.try_cast("timestamp"))


def _event_time(v: Column, ts_type: Column) -> Column:
    as_number = J.get(v, "timestamp", "decimal(38,9)")
    scaled = F.when(
        as_number < F.lit(EPOCH_MILLIS_FROM), F.try_multiply(as_number, F.lit(1000000))
    ).otherwise(F.try_multiply(as_number, F.lit(1000)))
    micros = F.round(scaled, 0).try_cast("bigint")
    micros = F.when(micros.between(_MIN_MICROS, _MAX_MICROS), micros)
    from_number = F.timestamp_micros(micros)
    from_text = iso_time(J.get(v, "timestamp", "string"))
    return F.when(J.is_number(ts_type), from_number).when(J.is_string(ts_type), from_text)


def _user_id(v: Column, ts_type: Column) -> Column:
    t = ts_type
    number = J.get(v, "user_id", "decimal(38,9)")
    integral = F.when(J.is_number(t) & (number == F.floor(number)), number.try_cast("bigint"))
    text = J.get(v, "user_id", "string")
    digits = F.regexp_extract(text, r"^user_([0-9]+)$", 1)
    from_text = F.when(J.is_string(t) & (digits != ""), digits.try_cast("bigint"))
    return F.coalesce(integral, from_text)


def _metadata(v: Column, t: Column) -> Column:
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(J.is_string(t), J.get(v, "metadata", "string"))
        .otherwise(F.to_json(J.field(v, "metadata")))
    )


def decode_messages(raw: DataFrame) -> DataFrame:
    """Decode every message into event columns plus ``reason`` (NULL for a valid event).

    reason is the first failing test of: ``null_payload``, ``not_json_object``,
    ``missing_event_id`` (absent, null, not a string or empty), ``missing_event_type``
    (absent, null or not a string), ``bad_timestamp`` (absent, null, neither a number
    nor ISO-8601 text, or outside the timestamp range).  event_time: a number below
    1e11 is epoch seconds, a larger one epoch milliseconds, rounded to the
    microsecond; text without an offset is UTC.  user_id: an integral number, or
    ``user_`` followed by digits.  value: a JSON number as double.  metadata: a string
    as given, an object or other value as its JSON text.
    """
    text = payload_text(F.col("value"))
    staged = raw.select(
        *POSITION,
        F.col("timestamp").alias("broker_time"),
        F.col("value").isNull().alias("_null"),
        text.alias("_text"),
    ).withColumn("_v", F.when(J.is_object_text(F.col("_text")), J.parse(F.col("_text"))))
    v = F.col("_v")
    types = {name: J.field_type(v, name) for name in ("event_id", "timestamp", "event_type", "user_id", "value", "metadata")}
    staged = staged.select(
        *POSITION,
        "broker_time",
        "_null",
        "_text",
        "_v",
        *[types[n].alias(f"_t_{n}") for n in types],
    )
    v = F.col("_v")
    event_id = J.get(v, "event_id", "string")
    event_type = J.get(v, "event_type", "string")
    event_time = _event_time(v, F.col("_t_timestamp"))
    reason = (
        F.when(F.col("_null"), F.lit("null_payload"))
        .when(v.isNull(), F.lit("not_json_object"))
        .when(~J.is_string(F.col("_t_event_id")) | (event_id == ""), F.lit("missing_event_id"))
        .when(~J.is_string(F.col("_t_event_type")), F.lit("missing_event_type"))
        .when(F.coalesce(event_time.isNull(), F.lit(True)), F.lit("bad_timestamp"))
    )
    value = F.when(J.is_number(F.col("_t_value")), J.get(v, "value", "double"))
    return staged.select(
        *POSITION,
        "broker_time",
        event_id.alias("event_id"),
        event_time.alias("event_time"),
        event_type.alias("event_type"),
        _user_id(v, F.col("_t_user_id")).alias("user_id"),
        value.alias("value"),
        _metadata(v, F.col("_t_metadata")).alias("metadata"),
        reason.alias("reason"),
        F.col("_text").alias("payload"),
    )


def _keep(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Rows meeting ``cond``, as a zero-or-one-element array that is inlined.

    A plain filter on a decoded column would be pushed below the decoding
    projection and evaluate the whole decoding twice; a generator is not, so
    every message is decoded exactly once.
    """
    one = F.array(F.struct(*[F.col(c) for c in cols]))
    return df.select(F.inline(F.filter(one, lambda _: cond)))


def parse_events(raw: DataFrame) -> DataFrame:
    """Valid events with their topic position, one row per message read (copies kept)."""
    return _keep(decode_messages(raw), F.col("reason").isNull(), EVENT_COLUMNS)


def dead_letters(raw: DataFrame) -> DataFrame:
    """Messages that are not valid events, with their decoded payload and reason."""
    return _keep(decode_messages(raw), F.col("reason").isNotNull(), [*POSITION, "payload", "reason"])


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per topic position; rows at the same position are copies of one read."""
    return df.dropDuplicates(POSITION)


def first_copy(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: the copy with the earliest broker time, then partition, offset.

    Runs as a single partial-plus-final aggregation, so repeated reads and
    redeliveries collapse in the same shuffle.
    """
    cols = [c for c in events.columns if c != key]
    order = F.struct("broker_time", "partition", "offset")
    return (
        events.groupBy(key)
        .agg(F.min_by(F.struct(*cols), order).alias("_row"))
        .select(key, "_row.*")
        .select(*events.columns)
    )
