"""How far the sources of a language differ in the words they use.

Two passes over the texts.  The first counts, exactly, in how many documents each term stands;
terms below the limit go.  The terms that stay are built into minimal perfect hashes, in shards
of bounded size, and broadcast.  The second pass counts every occurrence in dense arrays, one
slot a term and one array a source; a term's slot is verified against the key stored there.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.perfect_hash import PerfectHash, hashes
from kiln.session import cut_lineage, spread

#: ASCII letters, in lower case, and all bytes beyond ASCII make up terms; the rest separates them.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes of text that are split into terms at once.
SLICE = 1 << 20
#: Distinct terms a task holds before it hands its counts on.
HELD = 500_000
#: Terms in a shard of the vocabulary.
SHARD = 20_000
#: Bytes of shards that are broadcast at once; a larger vocabulary takes further passes.
BROADCAST = 64 << 20
#: Counters a task holds over all sources.
CELLS = 1 << 22
#: Sources times terms that one task compares.
BLOCK = 1 << 20


def terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text in order, in lists of bounded size."""
    start = 0
    while start < len(text):
        # A slice ends before a byte that separates terms.
        end = start + SLICE
        while end < len(text) and _FOLD[text[end]] != 32:
            end += 1
        yield text[start:end].translate(_FOLD).split()
        start = end


def _named(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])


def _column(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    return (value.as_py() for value in batch.column(name).cast(pa.binary()))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``(lang, term, docs)``: in how many documents of its language each term stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(found)), pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                        names=["lang", "term", "docs"],
                    )
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), _column(batch, "text")):
                held[lang].update(set().union(*terms(text)))
                if sum(map(len, held.values())) > HELD:
                    yield from flush()
        yield from flush()

    return docs.select("lang", "text").mapInArrow(run, "lang string, term string, docs long").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def vocabulary_shards(kept: DataFrame) -> DataFrame:
    """Perfect hashes of the ``(lang, term)`` rows: ``(lang, shard, shards, table, bytes)``."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"))
    dealt = kept.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards").cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = pickle.dumps(PerfectHash([t.encode() for t in rows["term"]]))
        return pd.DataFrame({"lang": rows["lang"][:1], "shard": rows["shard"][:1], "shards": rows["shards"][:1], "table": [made], "bytes": [len(made)]})

    return dealt.groupBy("lang", "shard").applyInPandas(build, "lang string, shard int, shards int, table binary, bytes long")


class TermCounts:
    """Dense counters of one vocabulary's terms, an array for each (lang, source)."""

    def __init__(self, shards: list[tuple[str, int, int, bytes]]):
        self.tables: defaultdict[str, dict[int, tuple[int, PerfectHash]]] = defaultdict(dict)
        self.slots: Counter = Counter()
        self.count_of = {}
        for lang, shard, of, table in shards:
            found = pickle.loads(table)
            self.tables[lang][shard] = (self.slots[lang], found)
            self.slots[lang] += found.size
            self.count_of[lang] = of
        self.held: dict[tuple[str, str], np.ndarray] = {}

    def add(self, lang: str, source: str, found: Counter) -> None:
        counts = self.held.setdefault((lang, source), np.zeros(self.slots[lang], dtype=np.int64))
        keys, n = pa.array(found.keys(), pa.binary()), np.fromiter(found.values(), dtype=np.int64, count=len(found))
        hashed = hashes(keys.to_pylist())
        shard = hashed.view(np.int64) % self.count_of[lang]
        for s in np.unique(shard).tolist():
            if s in self.tables[lang]:
                base, table = self.tables[lang][s]
                mine = np.flatnonzero(shard == s)
                slots = table.find(keys.take(pa.array(mine)), hashed[mine])
                known = slots >= 0
                counts[base + slots[known]] += n[mine[known]]

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Counts other than 0, with their terms."""
        for (lang, source), counts in self.held.items():
            for base, table in self.tables[lang].values():
                n = counts[base : base + table.size]
                at = np.flatnonzero(n)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(at)), pa.repeat(source, len(at)), table.keys.take(pa.array(at)).cast(pa.string()), pa.array(n[at])],
                        names=["lang", "source", "term", "n"],
                    )
        self.held.clear()


def occurrences(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``(lang, source, term, n)``: how often each source uses each term of the vocabulary."""
    spark = docs.sparkSession
    passes: list[list] = []
    room = 0
    for row in shards.select("lang", "shard", "bytes").orderBy("lang", "shard").collect():
        if row["bytes"] > room:
            passes.append([])
            room = BROADCAST
        passes[-1].append(row)
        room -= row["bytes"]
    found = spark.createDataFrame([], "lang string, source string, term string, n long")
    for chosen in passes:
        first, last = chosen[0], chosen[-1]
        place = F.struct("lang", "shard")
        at = lambda row: F.struct(F.lit(row["lang"]).alias("lang"), F.lit(row["shard"]).alias("shard"))
        rows = shards.filter((place >= at(first)) & (place <= at(last))).select("lang", "shard", "shards", "table").collect()
        sent = spark.sparkContext.broadcast([(r["lang"], r["shard"], r["shards"], bytes(r["table"])) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            counts = TermCounts(sent.value)

            def add(group: tuple[str, str], words: Counter) -> Iterator[pa.RecordBatch]:
                if group not in counts.held and sum(map(len, counts.held.values())) + counts.slots[group[0]] > CELLS:
                    yield from counts.flush()
                counts.add(*group, words)

            for batch in batches:
                held: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
                for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), _column(batch, "text")):
                    if lang in counts.tables:
                        for some in terms(text):
                            held[lang, source].update(some)
                            if len(held[lang, source]) > HELD:
                                yield from add((lang, source), held.pop((lang, source)))
                for group, words in held.items():
                    yield from add(group, words)
            yield from counts.flush()

        part = docs.mapInArrow(run, "lang string, source string, term string, n long").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
        found = found.unionByName(cut_lineage(part, "occurrences"))
        sent.destroy()
    return found


def share(n: str, total: str, size: str, smooth: int) -> Column:
    """Smoothed share of a term in billionths, from 1, by exact integer division."""
    return F.expr(f"1 + cast({n} + {smooth} as decimal(20,0)) * 1000000000 div cast({total} + {smooth} * {size} as decimal(20,0))")


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum of differences of every two sources over the terms of one block."""
    sources, names = pd.factorize(rows["source"])
    absent = rows["term"].isna().to_numpy()
    shares = rows["share"].to_numpy()
    columns, found = pd.factorize(rows["term"][~absent])
    table = np.empty((len(names), len(found)), dtype=np.int64)
    table[sources[absent]] = shares[absent][:, None]
    table[sources[~absent], columns] = shares[~absent]
    lang, parts = rows["lang"].iloc[0], []
    for i, name in enumerate(names):
        apart = np.abs(table - table[i]).sum(axis=1)
        other = np.arange(len(names)) != i
        parts.append(pd.DataFrame({"lang": lang, "source": name, "item": names[other], "value": apart[other]}))
    return pd.concat(parts)


def divergence(
    docs: DataFrame, least_docs: int = 30, smooth: int = 5, top: int = 50, lang: str = "lang", source: str = "source", text: str = "text"
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of a language differs.

    Part "pair" has a row for every other source of the language; its value is the sum of the
    two sources' differences over all terms in at least ``least_docs`` of the language's
    documents.  Part "term" has the ``top`` terms that the source uses more than the language
    as a whole does, by how much.  Shares are in billionths, smoothed by ``smooth`` uses of each
    term.  Ranks start at 1 by falling value, ties by item in order of bytes.

    Null texts, languages and sources count as empty strings; a source without any kept term
    is compared like the others, and without kept terms all differences are 0.  Repeated rows
    count each time.  An empty table gives no rows; other columns are ignored.
    """
    named = _named(docs, lang, source, text)
    dealt = spread(named)
    kept = cut_lineage(document_frequencies(dealt).filter(F.col("docs") >= least_docs).select("lang", "term"), "terms")
    counts = occurrences(dealt, cut_lineage(vocabulary_shards(kept), "vocabulary"))

    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = cut_lineage(groups.fillna(0, ["total", "size"]), "sources")
    langs = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.greatest(F.lit(1), F.ceil(F.first("size") * F.count(F.lit(1)) / BLOCK)).cast("int").alias("blocks"),
    )
    known = groups.join(langs, "lang")

    shares = counts.join(known, ["lang", "source"]).withColumn("share", share("n", "total", "size", smooth))
    unused = known.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("size") > 0, share("0", "total", "greatest(size, 1)", smooth)).otherwise(0).alias("share"),
    )
    blocks = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "share").unionByName(unused)
    pairs = blocks.groupBy("lang", "block").applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    everywhere = F.sum("n").over(Window.partitionBy("lang", "term"))
    above = (
        shares.withColumn("everywhere", everywhere)
        .withColumn("value", F.col("share") - share("everywhere", "lang_total", "size", smooth))
        .filter("value > 0")
        .select("lang", "source", F.col("term").alias("item"), "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return ranked(pairs, "pair").unionByName(ranked(above, "term").filter(F.col("rank") <= top))
