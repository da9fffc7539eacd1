"""The labelled rows that the quality model learns from."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.llm import quality


def test_sample_holds_the_lowest_hashes(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda rows, labels: [(int(row[0]), int(label)) for row, label in zip(rows, labels)])
    width = len(quality.FEATURES)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.array_repeat(F.col("id").cast("double"), width).alias("features"))
    labels = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("quality"))
    known = labels.filter("quality is not null").orderBy(F.xxhash64("doc_id")).collect()
    for most in (100, 5000):
        assert quality.train(docs, labels, most_rows=most) == [(r.doc_id, r.quality) for r in known[:most]]
    assert quality.train(docs, labels.limit(0)) == []
