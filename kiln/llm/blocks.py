"""Comparing all members of a group with each other without listing their pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facing_blocks(members: DataFrame, group: str, side: int) -> DataFrame:
    """Deal each group over blocks of about ``side`` members and bring every two blocks together.

    Returns one row a meeting, ``(i, j, m)`` with i <= j: ``m`` is an array of the members'
    columns and their block ``own``, which is i or j.  A group of n members meets in about
    (n / side)**2 / 2 rows of bounded size, so even one that holds much of a table is spread
    over many tasks.  ``members`` has a column ``id``."""
    fields = [c for c in members.columns if c != group]
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / side).cast("int").alias("blocks"))
    dealt = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = dealt.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = [F.col(group), F.least("own", "facing").alias("i"), F.greatest("own", "facing").alias("j")]
    return met.groupBy(*cell).agg(F.collect_list(F.struct(*fields, "own")).alias("m")).select("i", "j", "m")
