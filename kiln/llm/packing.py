"""Packing token sequences into fixed windows by non-negative least squares.

Documents are cut at window edges; what is left of each is a piece shorter than a window.
Pairs and triples of lengths that fill a window exactly are enumerated, and how often to use
each is fitted to the histogram of lengths.  Pieces that no combination takes are laid end to
end and cut where a window ends.  The driver sees only the histogram, which has one number a
length; pieces find their places by their rank within their length.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.batches import map_texts
from kiln.llm.slots import rows_with
from kiln.llm.tokens import encoder
from kiln.session import cut_lineage

WINDOW = 1024
#: Pieces of one length are ranked in so many parts, so that a common length is no hot group.
PARTS = 256


def fill_window(counts: np.ndarray, step: int = 8, sweeps: int = 40) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which lengths together: ``(times, lengths)``, within ``counts``, where
    ``counts[n]`` pieces have length n and the last length is the window.

    Combinations are the window itself, pairs, and triples whose shortest length is a multiple
    of ``step``.  Their repeats x minimise ||A x - counts|| under x >= 0, by coordinate descent."""
    window = len(counts) - 1
    combos = [(a, window - a) for a in range(1, window // 2 + 1)]
    combos += [(a, b, window - a - b) for a in range(step, window // 3 + 1, step) for b in range(a, (window - a) // 2 + 1)]
    combos = [c for c in combos if all(counts[n] for n in c)]
    left, repeats = counts.astype(float).tolist(), [0.0] * len(combos)
    norms = [sum(c.count(n) for n in c) for c in combos]
    for _ in range(sweeps):
        for j, combo in enumerate(combos):
            move = max(sum(left[n] for n in combo) / norms[j], -repeats[j])
            if move:
                repeats[j] += move
                for n in combo:
                    left[n] -= move
    free, used = counts.tolist(), []
    if free[window]:
        used.append((free[window], (window,)))
    for j in sorted(range(len(combos)), key=lambda j: -repeats[j]):
        times = min(round(repeats[j]), *(free[n] // combos[j].count(n) for n in combos[j]))
        if times > 0:
            used.append((times, combos[j]))
            for n in combos[j]:
                free[n] -= times
    return used


def places(counts: np.ndarray) -> list[tuple[int, int, int, int, int, bool]]:
    """Where the pieces of each length go: ``(length, from_rank, to_rank, sequence, offset,
    in_row)``.  Ranks of a range take one sequence each, at that offset; with ``in_row`` they
    follow each other from there, across sequences."""
    window, rows, taken, sequence = len(counts) - 1, [], [0] * len(counts), 0
    for times, lengths in fill_window(counts):
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], taken[n] + times, sequence, offset, False))
            taken[n] += times
            offset += n
        sequence += times
    at = 0
    for n in range(window, 0, -1):
        if counts[n] > taken[n]:
            rows.append((n, taken[n], int(counts[n]), sequence + at // window, at % window, True))
            at += n * (int(counts[n]) - taken[n])
    return rows


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], end: int, window: int, key: str, text: str) -> DataFrame:
    """``(id, start, length, ids_crc32, doc_tokens)`` of each document, cut at window edges."""
    kind = docs.schema[key].dataType.simpleString()

    def start():
        encode = encoder(ranks)

        def cut(keys: list, texts: list) -> dict:
            rows = []
            for name, body in zip(keys, texts):
                ids = np.array([*encode(body or ""), end], dtype="<u4")
                rows += [(name, at, len(part := ids[at : at + window]), zlib.crc32(part.tobytes()), len(ids)) for at in range(0, len(ids), window)]
            return dict(zip(("id", "start", "length", "ids_crc32", "doc_tokens"), zip(*rows)))

        return cut

    return map_texts(docs, key, text, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long", start)


def _cut_checksums(docs: DataFrame, cuts: DataFrame, ranks: dict[bytes, int], end: int, key: str, text: str) -> DataFrame:
    """``cuts`` with the checksums of both parts.  Only their documents are encoded again."""
    wanted = cuts.select("id", "start", "length", "ids_crc32", "doc_tokens", "room").distinct()
    texts = rows_with(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), wanted.select("id"), "id")
    both = texts.join(wanted.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id"))).drop("_id")

    def run(batches):
        encode = encoder(ranks)
        for batch in batches:
            parts = []
            for row in batch.itertuples(index=False):
                raw = np.array([*encode(row.text or ""), end], dtype="<u4")[row.start : row.start + row.length].tobytes()
                # Documents may share a key; the checksum tells which one was cut.
                parts.append((zlib.crc32(raw[: 4 * row.room]), zlib.crc32(raw[4 * row.room :]), zlib.crc32(raw) == row.ids_crc32))
            batch[["first_crc32", "rest_crc32", "same"]] = np.array(parts, dtype=np.int64).reshape(-1, 3)
            yield batch[batch["same"] == 1].drop(columns=["text", "same"])

    kind = both.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, room long, first_crc32 long, rest_crc32 long"
    return both.select("id", "text", "start", "length", "ids_crc32", "doc_tokens", "room").mapInPandas(run, schema).distinct()


def pack(docs: DataFrame, ranks: dict[bytes, int], end: int = 0, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``(key, start, length, ids_crc32, doc_tokens, sequence_id, offset)``.

    A document's ids are its tokens and then ``end``; each lies in exactly one piece.  All
    sequences but the last are full.  Null and empty texts have the end id alone.  Rows that
    repeat or share a key are packed each on its own; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(token_pieces(docs, ranks, end, window, key, text), "pieces")
    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(PARTS)).cast("int"))
    sizes = parted.groupBy("length", "part").count().toPandas().sort_values(["length", "part"])
    counts = np.bincount(sizes["length"].astype(np.int64), sizes["count"], minlength=window + 1).astype(np.int64)
    sizes["before"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]

    before = spark.createDataFrame([tuple(map(int, r)) for r in sizes[["length", "part", "before"]].to_numpy()], "length long, part int, before long")
    to = spark.createDataFrame(places(counts), "length long, from_rank long, to_rank long, sequence long, at long, in_row boolean")
    order = Window.partitionBy("length", "part").orderBy("id", "start", "ids_crc32", "doc_tokens")
    ranked = parted.withColumn("nth", F.row_number().over(order) - 1).join(F.broadcast(before), ["length", "part"])
    ranked = ranked.select(*names, (F.col("before") + F.col("nth")).alias("rank")).join(F.broadcast(to), "length")
    ranked = ranked.filter("rank >= from_rank and rank < to_rank")
    nth = F.col("rank") - F.col("from_rank")
    along = F.when(F.col("in_row"), F.col("at") + nth * F.col("length")).otherwise(nth * window + F.col("at"))
    placed = cut_lineage(
        ranked.select(*names, (F.col("sequence") + F.floor(along / window)).alias("sequence_id"), (along % window).alias("offset"))
        .withColumn("room", window - F.col("offset")),
        "places",
    )

    whole = placed.filter("length <= room").drop("room")
    cut = placed.filter("length > room")
    sums = _cut_checksums(docs, cut, ranks, end, key, text).withColumnsRenamed({"id": "_id", "start": "_start"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("start") == F.col("_start"))
    both = cut.join(sums, [*[cut[c] == sums[c] for c in ("length", "ids_crc32", "doc_tokens", "room")], same])
    first = F.struct(cut["start"], cut["room"].alias("length"), sums["first_crc32"].alias("ids_crc32"), "sequence_id", "offset")
    rest = F.struct(
        (cut["start"] + cut["room"]).alias("start"), (cut["length"] - cut["room"]).alias("length"), sums["rest_crc32"].alias("ids_crc32"),
        (F.col("sequence_id") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    parts = both.select("id", cut["doc_tokens"], F.explode(F.array(first, rest)).alias("p")).select("id", "p.*", "doc_tokens")
    return whole.unionByName(parts).withColumnRenamed("id", key)
