"""Exact copies by progressive refinement: length, then prefix hash, then full hash.

The first scan reads only each text's length and a hash of its beginning.  Texts that
share both with another text go on; the second scan takes the full hash of those alone
and only they are shuffled.  A text that is alone in its length and prefix is settled
where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.slots import bitmaps, probe, rows_without
from kiln.session import cut_lineage

PREFIX_CHARS = 256


def normal_text(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null reads as empty."""
    # A lone space is already right, so only the other runs are replaced.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", prefix_chars: int = PREFIX_CHARS, digest_all: bool = False
) -> DataFrame:
    """Group equal texts: ``(key, keep_id, group_size, kept, digest)``, one row per input row.

    ``keep_id`` is the smallest key of the group and ``kept`` marks its row.  ``digest``
    is the SHA-256 of the normalised text; rows settled without reading it in full have
    null, unless ``digest_all`` asks for every digest.

    Null texts equal empty ones.  Null keys never count as smallest; a group with null
    keys only keeps its rows.  Rows repeated under one key share its decision.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("id"), normal_text(F.col(text)).alias("body"))
    rough = [F.length("body"), F.xxhash64(F.substring("body", 1, prefix_chars))]
    shared = (
        rows.select(rough[0].alias("chars"), rough[1].alias("head"))
        .groupBy("chars", "head")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    # "Surely alone" is exact; a stranger that passes is told apart by its full hash.
    flagged = probe(rows, bitmaps(shared, F.col("chars"), F.col("head")), *rough, flag="shared")
    full = F.unhex(F.sha2(F.col("body"), 256))
    hashed = cut_lineage(
        flagged.select("id", "shared", (full if digest_all else F.when(F.col("shared"), full)).alias("digest")), "digests"
    )
    groups = hashed.filter("shared").groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    alone = hashed.filter(~F.col("shared")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    found = alone.unionByName(hashed.filter("shared").join(groups, "digest").select("id", "keep_id", "group_size", "digest"))
    return found.select(F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged.  Texts that have no copy are
    not shuffled.  Rows without a key stay."""
    copies = exact_copies(docs, key, text)
    return rows_without(docs, copies.filter(~F.col("kept") & F.col(key).isNotNull()).select(key), key)
