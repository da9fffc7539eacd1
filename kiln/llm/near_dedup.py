"""Near-duplicate texts by fast similarity sketching, banding and exact verification.

A text is the set of its word shingles.  A sketch fills its coordinates in rounds: each
round throws every shingle into a hashed bin, and a coordinate keeps the smallest value of
the first round that reached it; the last rounds visit each bin in turn, so every coordinate
fills (Dahlgaard, Knudsen and Thorup, 2017).  Texts that agree on a band of coordinates are
candidates.

Equal sets are one text.  Candidates that hang together form a family, and all members of a
family are compared on their full sets, block by block.  A meeting of two blocks reports only
which members hang together, never every pair.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.batches import map_texts
from kiln.llm.blocks import facing_blocks
from kiln.llm.slots import rows_with
from kiln.operators.graph import connected_components
from kiln.session import cut_lineage

#: Coordinates of a sketch.
COORDINATES = 192
#: Bytes of text hashed at once; hashing holds some 50 bytes for each.
PIECE = 250_000
#: Texts in a block; two blocks meet in one step.
BLOCK = 256
_U = np.uint64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's begin."""
    parts = [t.encode().translate(_LOWER) for t in texts]
    raw = np.frombuffer(b" ".join([b"", *parts, b""]), dtype=np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's polynomial comes from running sums; the inverse power moves it to its start.
    powers = np.cumprod(np.full(len(raw), _BASE, dtype=_U))
    inverse = np.cumprod(np.full(len(raw), pow(_BASE, -1, 1 << 64), dtype=_U))
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(_BYTE[raw] * powers)])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(_U))
    edges = np.cumsum([1, *[len(p) + 1 for p in parts]])
    return hashes, np.searchsorted(starts, edges)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than ``words`` make one shingle."""
    hashes, edges = _words([t or "" for t in texts])
    found = []
    for a, b in zip(edges, edges[1:]):
        own, size = hashes[a:b], min(words, b - a)
        total = np.full(max(b - a - size + 1, 0) if size else 0, size, dtype=_U)
        for i in range(size):
            total = mix(total * _U(_BASE) + own[i : i + len(total)])
        found.append(np.unique(total))
    return found


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Coordinates of a non-empty set; two sets agree on each with the chance of their similarity."""
    filled = np.full(size, _MASK, dtype=_U)
    for turn in range(2 * size):
        thrown = mix(shingles + _U((turn + 1) * _BASE & _MASK))
        value = (thrown >> _U(10)) | _U(turn << 54)
        if turn < size:
            np.minimum.at(filled, (thrown % _U(size)).astype(np.intp), value)
        else:
            filled[turn - size] = min(filled[turn - size], value.min())
        if filled.max() != _MASK:
            break
    return filled


def bands(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One number per band of ``rows`` coordinates."""
    grid = coordinates[: len(coordinates) // rows * rows].reshape(-1, rows)
    total = np.arange(len(grid), dtype=_U)
    for column in grid.T:
        total = mix(total * _U(_BASE) + column)
    return total.view(np.int64)


def signatures(docs: DataFrame, words: int, rows: int, key: str, text: str) -> DataFrame:
    """``(id, n_shingles, same, bands)`` per text; ``same`` is equal for equal sets."""

    def work(keys: list, texts: list) -> dict:
        sets = shingle_sets(texts, words)
        return {
            "id": keys,
            "n_shingles": [len(s) for s in sets],
            "same": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "bands": [bands(sketch(s), rows) if len(s) else None for s in sets],
        }

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs, key, text, f"id {kind}, n_shingles long, same binary, bands array<long>", lambda: work, PIECE)


def shared_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of the intersections of every two sets, as a matrix."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    number = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) != 0)
    common = np.bincount(number)[number] > 1
    owner, number = owner[common], np.unique(number[common], return_inverse=True)[1]
    total = np.diag([len(s) for s in sets]).astype(np.float64)
    for start in range(0, int(number.max(initial=-1)) + 1, columns):
        at = slice(*np.searchsorted(number, [start, start + columns]))
        held = np.zeros((len(sets), columns), dtype=np.float32)
        held[owner[at], number[at] - start] = 1
        total += held @ held.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first, len(linked)).min(axis=1))
        if (lower == first).all():
            return first
        first = lower[lower]


def near_links(docs: DataFrame, unique: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """Links ``(a, b)`` between different sets, enough to join all that are linked.  ``unique``
    has one row ``(id, bands)`` a set."""
    spread = unique.select("id", F.explode("bands").alias("band"))
    first = spread.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    near = cut_lineage(spread.join(first, "band").filter("id != first").select("id", "first").distinct(), "candidates")
    families = cut_lineage(connected_components(near, "id", "first").withColumnRenamed("vertex", "id"), "families")
    kind = unique.schema["id"].dataType.simpleString()

    def work(keys: list, texts: list) -> dict:
        return {"id": keys, "shingles": [s.tobytes() for s in shingle_sets(texts, words)]}

    texts = rows_with(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), families, "id")
    sets = map_texts(texts, "id", "text", f"id {kind}, shingles binary", lambda: work, PIECE)
    met = facing_blocks(sets.join(families, "id"), "component", BLOCK)

    def run(batches):
        for batch in batches:
            for ids, raw in zip(batch["ids"], batch["raw"]):
                order = np.argsort(ids)
                ids, sets = np.asarray(ids)[order], [np.frombuffer(raw[i], dtype=_U) for i in order]
                both = shared_counts(sets)
                size = both.diagonal()
                to = smallest_reachable(both * 100 >= (size[:, None] + size - both) * percent)
                moved = to != np.arange(len(to))
                yield pd.DataFrame({"a": ids[moved], "b": ids[to[moved]]})

    return met.select(F.col("m.id").alias("ids"), F.col("m.shingles").alias("raw")).mapInPandas(run, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, rows: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` per row: texts are linked when their sets'
    intersection is at least ``percent`` of the union, and ``component_id`` is the smallest key
    reachable by links.

    Words are parted by ASCII white space, A-Z in lower case.  With ``rows`` coordinates a
    band, a pair at exactly 80 per cent is missed with a chance under 1e-6 for 5 rows; 85 per
    cent allows 6.  Null texts, texts without words and rows without a key link with nothing.
    Rows repeated under one key share its links; other columns are ignored.
    """
    made = cut_lineage(signatures(docs, words, rows, key, text), "signatures")
    able = made.filter(F.col("same").isNotNull() & F.col("id").isNotNull())
    firsts = able.groupBy("same").agg(F.min("id").alias("first"))
    unique = able.join(firsts, "same").filter("id = first").select("id", "bands").dropDuplicates(["id"])
    links = cut_lineage(near_links(docs, unique, words, percent, key, text), "links")
    joined = connected_components(links, "a", "b").withColumnRenamed("vertex", "first")
    named = firsts.join(joined, "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    rows_out = made.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("same")).alias("same"))
    component = F.coalesce("component", "id")
    return rows_out.join(named, "same", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
