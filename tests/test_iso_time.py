"""Which texts count as event times."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kiln.operators import clean
from kiln.sources.topic import iso_time


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("2025-01-02T03:04:05Z", datetime(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02 03:04:05.25", datetime(2025, 1, 2, 3, 4, 5, 250000)),
        ("2025-01-02T03:04:05+0100", datetime(2025, 1, 2, 2, 4, 5)),
        ("2025-01-02T03:04:05+01:30", datetime(2025, 1, 2, 1, 34, 5)),
        ("2025-01-02T03:04+01", datetime(2025, 1, 2, 2, 4)),
        ("2025-01-02", datetime(2025, 1, 2)),
        ("20250101T000000Z", datetime(2025, 1, 1)),
        ("20250101T0001Z", datetime(2025, 1, 1, 0, 1)),
        ("10:30", None),
        ("173568", None),
        ("soon", None),
        ("2025-13-02", None),
        (None, None),
    ],
)
def test_iso_time(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(F.date_format(iso_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()
    assert row.t == (want and want.strftime("%Y-%m-%d %H:%M:%S.%f"))


def test_plain_numbers_ignore_any_white_space_around(spark):
    rows = spark.createDataFrame([("\t1.5 \n",), (".5",), ("5.",), ("7",)], "t string").select(clean.plain_number(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [1.5, None, None, 7.0]


def test_positions_stay_gap_free_with_further_columns(spark):
    rows = 400_000
    df = spark.range(rows).select(F.col("id"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    row = clean.dense_position(df, [F.col("k"), F.col("id")], "pos").agg(F.count_distinct("pos").alias("n"), F.min("pos").alias("a"), F.max("pos").alias("z")).first()
    assert (row.n, row.a, row.z) == (rows, 1, rows)
