"""Token sequences written in training order.

Documents are encoded, joined and cut into sequences of equal length.  A keyed Feistel
network permutes their numbers: it is a bijection on a power of four, and numbers that leave
the range are sent through again until they return.  So every sequence knows its slot without
a sort key or a shuffle buffer.  Shards hold consecutive slots at a fixed stride, and a reader
finds any slot by arithmetic.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.batches import map_texts
from kiln.llm.tokens import encoder

#: ``monotonically_increasing_id`` keeps the partition above this bit.
_ROW_BITS = 33
#: Spark's setting that removes shuffle files once a query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ShardFormat:
    """Little-endian unsigned 16-bit ids; after each sequence comes one 0, so a shard is one
    plain array of ids and slot s starts at ``(s % per_shard) * stride`` bytes."""

    tokens: int = 1024
    per_shard: int = 4096

    @property
    def stride(self) -> int:
        return 2 * (self.tokens + 1)


def permute(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Keyed permutation of 0 .. size - 1 (four Feistel rounds with cycle-walking)."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(0, 2**63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.array(numbers, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * key
            left, right = right, left ^ (mixed >> np.uint64(64 - half))
        out[walking] = left << np.uint64(half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], form: ShardFormat, end: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(first_id, start, n_tokens, ids_crc32, ids)``: neighbouring documents joined, each with
    the ``end`` id behind it, and cut into sequences.  ``first_id`` and ``start`` tell the
    document and token that a sequence begins with.  Sequences that end a block of documents
    are padded with ``end``."""
    if max(ranks.values()) > 0xFFFF:
        raise ValueError("ids over 65,535 don't fit this format")
    kind = docs.schema[key].dataType.simpleString()

    def start():
        encode = encoder(ranks)

        def join(keys: list, texts: list) -> dict:
            each = [np.array([*encode(t or ""), end], dtype="<u2") for t in texts]
            flat, begins = np.concatenate(each), np.cumsum([0, *map(len, each)])
            at = np.arange(0, len(flat), form.tokens)
            first = np.searchsorted(begins, at, side="right") - 1
            parts = [flat[a : a + form.tokens] for a in at]
            padded = [np.pad(p, (0, form.tokens - len(p)), constant_values=end).tobytes() for p in parts]
            return {
                "first_id": [keys[i] for i in first], "start": at - begins[first], "n_tokens": [len(p) for p in parts],
                "ids_crc32": [zlib.crc32(p) for p in padded], "ids": padded,
            }

        return join

    return map_texts(docs, key, text, f"first_id {kind}, start long, n_tokens long, ids_crc32 long, ids binary", start, 4_000_000)


def _done(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def slot_of(size: int, seed: int) -> Column:
    """Slot of the sequence with the number in column ``number``."""
    return F.pandas_udf(lambda numbers: pd.Series(permute(numbers.to_numpy(), size, seed)), "long")("number")


def _write_span(slotted: DataFrame, first: int, wide: int, path: str) -> None:
    """Write shards ``first`` to ``first + wide - 1``, unless that was done before."""
    if _done(slotted.sparkSession, path):
        return
    span = slotted.filter((F.col("shard") >= first) & (F.col("shard") < first + wide))
    # The text writer puts the bytes down as they are; the line end is the closing 0.
    lined = span.select("shard", "slot", F.col("ids").cast("string").alias("value"))
    dealt = lined.repartitionByRange(wide, "shard").sortWithinPartitions("shard", "slot").select("shard", "value")
    dealt.write.mode("overwrite").partitionBy("shard").option("lineSep", "\0\0").text(path)


def materialise(
    docs: DataFrame, ranks: dict[bytes, int], out: str, seed: int, form: ShardFormat = ShardFormat(), spans: int = 4,
    end: int = 0, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Write all sequences to shards under ``out`` and return where each one lies:
    ``(number, slot, shard, byte_offset, first_id, start, n_tokens, ids_crc32)``.

    Shards are written in ``spans`` ranges of slots, so at most one range is in flight.  Run
    again with the same arguments after a failure, it goes on with the first range that isn't
    complete.  Null and empty texts have the end id alone; an empty table writes no shard.
    """
    spark = docs.sparkSession
    if not _done(spark, f"{out}/sequences"):
        made = token_sequences(docs, ranks, form, end, key, text).withColumn("row", F.monotonically_increasing_id())
        made.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/sequences")
    rows = spark.read.parquet(f"{out}/sequences").withColumn("part", F.shiftright("row", _ROW_BITS))
    # One row a partition: the numbers before it.
    sizes = rows.groupBy("part").count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    size = rows.count()
    numbered = rows.join(F.broadcast(before), "part").withColumn("number", F.col("before") + F.col("row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    slotted = numbered.withColumn("slot", slot_of(size, seed)).withColumn("shard", F.floor(F.col("slot") / form.per_shard))

    shards = -(-size // form.per_shard)
    wide = max(1, -(-shards // spans))
    cleaned = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        for first in range(0, shards, wide):
            _write_span(slotted, first, wide, f"{out}/shards/from={first}")
    finally:
        spark.conf.set(_CLEANUP, cleaned)
    place = (F.col("slot") % form.per_shard * form.stride).alias("byte_offset")
    return slotted.select("number", "slot", "shard", place, "first_id", "start", "n_tokens", "ids_crc32")


def read_sequences(spark: SparkSession, out: str, first_slot: int = 0, form: ShardFormat = ShardFormat()) -> DataFrame:
    """``(slot, ids)`` from a slot on; earlier shards aren't opened."""
    files = spark.read.format("binaryFile").load(f"{out}/shards").filter(F.col("shard") >= first_slot // form.per_shard)

    def run(batches):
        for batch in batches:
            for shard, content in zip(batch["shard"], batch["content"]):
                ids = np.frombuffer(content, dtype="<u2").reshape(-1, form.tokens + 1)[:, :-1]
                slots = shard * form.per_shard + np.arange(len(ids))
                wanted = slots >= first_slot
                yield pd.DataFrame({"slot": slots[wanted], "ids": ids[wanted].astype(np.int32).tolist()})

    return files.select("shard", "content").mapInPandas(run, "slot long, ids array<int>").orderBy("slot")
