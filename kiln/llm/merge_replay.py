"""Byte-level BPE for many texts at once by replaying the merges over their words.

The distinct words of a block of texts form one token array.  An inverted index lists, for
each mergeable pair, the positions where it stands.  Merges are applied in order of rank,
each at all its positions together; only the neighbours of a merged pair are looked up again.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from kiln.llm.batches import map_texts
from kiln.llm.tokens import SPLIT_PATTERN

#: Characters in a block of texts that share one index.
BLOCK_CHARS = 4_000_000


class MergeReplay:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.token = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (ranks[t[:i]] << 32 | ranks[t[i:]], rank)
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        )
        self.pairs, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, -1 if there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1) if len(self.pairs) else np.full(len(keys), -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of each word's."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ids = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        n = len(ids)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(sizes)
        after[ends - 1], before[ends - sizes] = -1, -1
        alive = np.ones(n, dtype=bool)
        rank = np.full(n, -1)
        inner = np.flatnonzero(after >= 0)
        rank[inner] = self.pair_ranks(ids[inner], ids[inner + 1])

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            places = places[rank[places] >= 0]
            places = places[np.argsort(rank[places], kind="stable")]
            found = rank[places]
            starts = np.flatnonzero(np.diff(found, prepend=-1))
            for r, part in zip(found[starts].tolist(), np.split(places, starts[1:])):
                if r not in index:
                    index[r] = []
                    heapq.heappush(queue, r)
                index[r].append(part)

        note(inner)
        while queue:
            r = heapq.heappop(queue)
            at = np.unique(np.concatenate(index.pop(r)))
            at = at[alive[at] & (rank[at] == r)]
            if not len(at):
                continue
            # Of overlapping pairs, as in "aaa", the first, third, ... count.
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            if chained.any():
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
            gone = after[at]
            ids[at], alive[gone] = r, False
            after[at] = after[gone]
            follows = after[at] >= 0
            before[after[at[follows]]] = at[follows]
            rank[at] = -1
            touched = np.unique(np.concatenate([at[follows], before[at][before[at] >= 0]]))
            rank[touched] = self.pair_ranks(ids[touched], ids[after[touched]])
            note(touched)
        return ids[alive], np.add.reduceat(alive, ends - sizes, dtype=np.int64) if len(words) else sizes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text as 32-bit integers."""
        words, sizes = [], []
        for text in texts:
            found = self.words.findall(text)
            words += found
            sizes.append(len(found))
        codes, distinct = pd.factorize(np.array(words, dtype=object)) if words else (np.empty(0, np.int64), [])
        distinct = [w.encode() for w in distinct]
        # A word that is a token needs no merge.
        whole = np.array([self.ranks.get(w, -1) for w in distinct], dtype=np.int64)
        ids, counts = self.replay([w for w, rank in zip(distinct, whole) if rank < 0])
        length = np.ones(len(distinct), dtype=np.int64)
        length[whole < 0] = counts
        start = np.cumsum(length) - length
        table = np.repeat(whole, length)
        table[table < 0] = ids
        table = table.astype("<u4")
        each = length[codes]
        first = np.cumsum(each) - each
        flat = table[np.repeat(start[codes] - first, each) + np.arange(each.sum())]
        edges = np.append(first, len(flat))[np.cumsum([0, *sizes])]
        return [flat[a:b] for a, b in zip(edges, edges[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], summary, schema: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and return ``summary(replay, ids)``, one value a column of
    ``schema``, beside its key.  ``keep_ids`` is the summary that returns the ids themselves.
    Null texts read as empty and have no ids; repeated and null keys are kept."""
    kind = docs.schema[key].dataType.simpleString()
    names = [part.split()[0] for part in schema.split(",")]

    def start():
        replay = MergeReplay(ranks)

        def work(keys: list, texts: list) -> dict:
            found = [summary(replay, ids) for ids in replay.encode([t or "" for t in texts])]
            return {"id": keys} | {name: [f[i] for f in found] for i, name in enumerate(names)}

        return work

    return map_texts(docs, key, text, f"id {kind}, {schema}", start, BLOCK_CHARS).withColumnRenamed("id", key)


def keep_ids(_: MergeReplay, ids: np.ndarray) -> tuple[list[int]]:
    return (ids.tolist(),)
