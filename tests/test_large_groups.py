"""Steps that must not gather a large group, or a common value, in one task."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kiln import session
from kiln.operators import joins
from kiln.plans import text
from kiln.sources import topic


def test_terms_are_counted_where_their_document_lies(spark, tmp_path):
    rows = [(1, "b a b"), (2, "c"), (2, "c d"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = text.term_frequency(spark, str(tmp_path))
    assert {(r.doc_id, r.term, r["count"], round(r.tf, 3)) for r in found.collect()} == {(1, "b", 2, 1.0), (2, "c", 2, 0.667), (2, "d", 1, 0.333)}
    assert text.term_frequency(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_distances_of_a_group_in_blocks(spark):
    places = spark.createDataFrame([(i, i % 2, float(i), 2.0 * i) for i in range(14)] + [(99, None, 0.0, 0.0)], "key int, nation int, lat double, lon double")
    one, many = ({(r.from_key, r.to_key): r.distance_km for r in joins.distance_matrix(places, "key", "lat", "lon", "nation", block=b).collect()} for b in (100, 2))
    assert one == many and set(one) == {(i, j) for i in range(14) for j in range(14) if i % 2 == j % 2}


def test_broadcasts_are_small_only_inside(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    with session.small_broadcasts(spark):
        assert spark.conf.get(name) == "1m"
    assert spark.conf.get(name) == before


def test_a_task_decodes_a_bounded_share_of_a_topic(spark, tmp_path):
    # Messages made up for the test, in a single file.
    made = spark.range(4000).select(
        F.lit(None).cast("binary").alias("key"), F.when(F.col("id") > 0, F.rpad(F.col("id").cast("string"), 1000, "x").cast("binary")).alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    made.coalesce(1).write.parquet(str(tmp_path / "topic"))
    raw = topic.read_topic(spark, str(tmp_path / "topic"))
    dealt = topic.spread_messages(raw, task_bytes=100_000)
    sizes = [r[1] for r in dealt.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("value"))).collect()]
    assert max(sizes) < 200_000 and sum(sizes) == 3_999_000
    assert dealt.select("offset").distinct().count() == 4000
    assert topic.spread_messages(raw).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert topic.spread_messages(raw.limit(0)).count() == 0
