"""Seeded load-test traffic for the ingest jobs, as JSON messages.

Rows come from ``spark.range`` and every random draw is a hash of the seed, the
row number and the draw's name, so the same parameters give the same rows on any
cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Event types of the load generator.
EVENT_TYPES = ("click", "purchase", "view", "add_to_cart", "login", "logout")
START_EPOCH = 1735689600  # 2025-01-01T00:00:00Z


def _draw(seed: int, name: str, i: Column) -> Column:
    """A uniform double in [0, 1) from a hash of seed, draw name and row number."""
    h = F.xxhash64(F.lit(seed), F.lit(name), i)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def load_events(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    users: int = 100,
    rate: float = 10.0,
    start_epoch: int = START_EPOCH,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """``n`` events ``event_id, message``: event time ``start + i / rate`` as float epoch
    seconds, a type and a ``user_N`` id drawn uniformly, a value uniform in [1, 1000]
    rounded to 2 decimals, and generator metadata."""
    i = F.col("id")
    types = F.array(*[F.lit(t) for t in event_types])
    k = len(event_types)
    payload = F.struct(
        F.concat(F.lit(f"load_{seed}_"), i.cast("string")).alias("event_id"),
        (F.lit(start_epoch).cast("decimal(20,3)") + (i / F.lit(rate)).cast("decimal(20,3)")).alias("timestamp"),
        F.element_at(types, (F.floor(_draw(seed, "type", i) * k) + 1).cast("int")).alias("event_type"),
        F.concat(F.lit("user_"), (F.floor(_draw(seed, "user", i) * users) + 1).cast("string")).alias("user_id"),
        F.round(F.lit(1.0) + _draw(seed, "value", i) * 999.0, 2).alias("value"),
        F.struct(F.lit("generator").alias("source"), F.lit("1.0").alias("version")).alias("metadata"),
    )
    return spark.range(n).select(
        F.concat(F.lit(f"load_{seed}_"), i.cast("string")).alias("event_id"), F.to_json(payload).alias("message")
    )


def as_topic_rows(messages: DataFrame, topic_name: str = "events", partitions: int = 10, broker_time: Column | None = None) -> DataFrame:
    """Messages as raw topic rows (``key, value, topic, partition, offset, timestamp,
    timestampType``), spread over partitions by a hash of the id, so they can be
    written to a file dump that the ingest stream reads.  ``broker_time`` defaults to now."""
    part = F.pmod(F.xxhash64("event_id"), F.lit(partitions)).cast("int")
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("message").cast("binary").alias("value"),
        F.lit(topic_name).alias("topic"),
        part.alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        (F.current_timestamp() if broker_time is None else broker_time).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
