"""Fixed-size membership bitmaps that pick rows of a wide table without shuffling it.

A key is hashed to one of ``slots`` positions.  The bitmap of a key set takes
``slots / 8`` bytes however many keys it holds, so it may be broadcast at any scale.
A probe never misses a member; it may let a stranger pass, so callers follow it with
an exact test.  When a set outgrows its slots more strangers pass, which costs time
and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**23 slots are 1 MB per set.
SLOTS = 1 << 23


def slot(*keys: Column, slots: int = SLOTS) -> Column:
    """Slot of a key, from 1; nulls hash like any value."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)) + 1


def bitmaps(rows: DataFrame, *keys: Column, slots: int = SLOTS) -> DataFrame:
    """Bitmap pieces ``(bucket, bits)`` of the keys found in ``rows``."""
    return (
        rows.select(slot(*keys, slots=slots).alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )


def has_bit(bits: Column, position: Column) -> Column:
    """Whether a bitmap piece holds the position; a missing piece holds none."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (position % 8 + 1).cast("int"))) != 0
    return F.coalesce(held, F.lit(False))


def probe(rows: DataFrame, pieces: DataFrame, *keys: Column, flag: str, slots: int = SLOTS) -> DataFrame:
    """``rows`` with the boolean column ``flag``: false means the key is surely absent."""
    at = slot(*keys, slots=slots)
    pieces = pieces.select(F.col("bucket").alias(f"{flag}_bucket"), F.col("bits").alias(f"{flag}_bits"))
    joined = rows.join(F.broadcast(pieces), F.bitmap_bucket_number(at) == F.col(f"{flag}_bucket"), "left")
    return joined.withColumn(flag, has_bit(F.col(f"{flag}_bits"), F.bitmap_bit_position(at))).drop(
        f"{flag}_bucket", f"{flag}_bits"
    )


def _others(ids: DataFrame, key: str) -> DataFrame:
    return ids.select(F.col(key).alias("_other")).distinct()


def rows_with(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is among ``ids``; only they and a few strangers are shuffled."""
    near = probe(rows, bitmaps(ids, F.col(key)), F.col(key), flag="_near").filter("_near").drop("_near")
    return near.join(_others(ids, key), F.col(key).eqNullSafe(F.col("_other")), "left_semi")


def rows_without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among ``ids``; rows that are surely absent stay in place."""
    near = probe(rows, bitmaps(ids, F.col(key)), F.col(key), flag="_near")
    doubtful = near.filter("_near").drop("_near").join(_others(ids, key), F.col(key).eqNullSafe(F.col("_other")), "left_anti")
    return near.filter(~F.col("_near")).drop("_near").unionByName(doubtful)
