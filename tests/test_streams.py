"""Stream jobs over several micro-batches: late events, repeats, replays and failing writes.

All messages are made up for these tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from kiln import session
from kiln.sources import generate, topic

START = 1_735_689_600  # 2025-01-01T00:00:00Z


@pytest.fixture
def dump(spark, tmp_path):
    """Adds one file, read as one micro-batch, with events ``(event_id, minute)``."""
    session.prepare(spark)
    folder = tmp_path / "topic"
    count = iter(range(100))

    def add(*events) -> str:
        number = next(count)
        rows = [
            (json.dumps({"event_id": e, "timestamp": START + 60 * minute, "event_type": "view", "value": 1}), i)
            for i, (e, minute) in enumerate(events)
        ]
        found = spark.createDataFrame(rows, "message string, i long").select(
            F.lit(None).cast("binary").alias("key"),
            F.col("message").cast("binary").alias("value"),
            F.lit("events").alias("topic"),
            F.lit(0).alias("partition"),
            (F.col("i") + number * 1000).alias("offset"),
            F.timestamp_seconds(F.lit(START + number)).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        found.coalesce(1).write.mode("append").parquet(str(folder))
        for name in os.listdir(folder):
            if name.endswith(".parquet") and name not in seen:
                seen.add(name)
                os.utime(folder / name, (START + number, START + number))
        return str(folder)

    seen: set[str] = set()
    return add


def test_generated_load_reads_as_a_topic(spark, tmp_path):
    session.prepare(spark)
    path = str(tmp_path / "load")
    generate.as_topic_rows(generate.load_events(spark, 500)).write.parquet(path)
    events = topic.parse_events(topic.read_topic(spark, path))
    assert events.count() == events.select("event_id").distinct().count() == 500
