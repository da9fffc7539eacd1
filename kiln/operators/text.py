"""Corpus statistics: words, sections, tokens, TF-IDF, symbol histograms, code sizes.

Tokenising is regex work inside the JVM (``regexp_extract_all`` over Unicode letter
classes); counting is ordinary partial-plus-final aggregation.  Only the Huffman
report moves an alphabet-sized table to the driver, and LZW, a byte-serial codec,
runs per document in Arrow batches.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stop words dropped before lemmatising.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "he", "i", "in", "is", "it",
    "of", "on", "that", "the", "to", "was", "with",
)

# Runs of characters that are not ASCII white space.
WORD = r"[^ \t\n\x0B\f\r]+"
LETTERS = r"\p{L}+"


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-ASCII-white-space characters; 0 for NULL or empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def split_sections(df: DataFrame, key: str, text: str, pattern: str = r"\r?\n") -> DataFrame:
    """Pieces of each text cut at every match of ``pattern``, in order, empty pieces kept."""
    return df.filter(F.col(text).isNotNull()).select(
        key, F.posexplode(F.split(F.col(text), pattern, -1)).alias("seq", "section")
    ).withColumn("seq", F.col("seq").cast("int"))


def token_array(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Lower-cased letter runs of a text with stop words removed, in order."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(LETTERS), 0)
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, t))


def tokenize(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    stop_words: Sequence[str] = STOP_WORDS,
    lemmas: DataFrame | None = None,
) -> DataFrame:
    """One row per kept token: ``keys, pos, term``; ``pos`` counts kept tokens from 0.

    ``lemmas`` (``term, lemma``) replaces terms after stop words are dropped; it is
    joined, not collected, so it may be as large as the vocabulary.
    """
    out = df.filter(F.col(text).isNotNull()).select(
        *keys, F.posexplode(token_array(F.col(text), stop_words)).alias("pos", "term")
    ).withColumn("pos", F.col("pos").cast("int"))
    if lemmas is not None:
        lm = lemmas.select(F.col("term").alias("_t"), F.col("lemma").alias("_l"))
        out = out.join(lm, out["term"] == lm["_t"], "left").select(
            *keys, "pos", F.coalesce(F.col("_l"), F.col("term")).alias("term")
        )
    return out


def term_frequency(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per document and term: ``count`` and ``tf = count / kept tokens of the document``."""
    counts = tokens.dropna(subset=list(keys)).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("tf", F.col("count") / F.sum("count").over(Window.partitionBy(*keys)))


def inverse_document_frequency(tokens: DataFrame, keys: Sequence[str], n_docs: DataFrame) -> DataFrame:
    """``df`` = documents containing the term, ``idf = ln(N / df)`` unsmoothed.

    ``n_docs`` is a one-row table with column ``n`` (empty documents included).
    """
    dfs = tokens.select(*keys, "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return dfs.crossJoin(F.broadcast(n_docs)).select(
        "term", "df", F.log(F.col("n") / F.col("df")).alias("idf")
    )


def top_tfidf(tf: DataFrame, idf: DataFrame, keys: Sequence[str], n: int = 10, exclude: Sequence[str] = ()) -> DataFrame:
    """Per document the ``n`` terms with the highest ``tf * idf``, ties to the smaller term."""
    scored = tf.join(idf.select("term", "idf"), "term").withColumn("tfidf", F.col("tf") * F.col("idf"))
    if exclude:
        scored = scored.filter(~F.col("term").isin(*exclude))
    w = Window.partitionBy(*keys).orderBy(F.desc("tfidf"), F.asc("term"))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        *keys, "rank", "term", "tfidf"
    )


def top_terms(tokens: DataFrame, keys: Sequence[str], n: int = 10, exclude: Sequence[str] = ()) -> DataFrame:
    """Per group the ``n`` most frequent terms; ties to the term seen first, then the smaller."""
    counts = tokens.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"), F.min("pos").alias("_first"))
    if exclude:
        counts = counts.filter(~F.col("term").isin(*exclude))
    w = Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc("_first"), F.asc("term"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        *keys, "rank", "term", "count"
    )


def symbol_counts(df: DataFrame, text: str, by: Sequence[str]) -> DataFrame:
    """Occurrences of every Unicode code point per group; each text is exploded to
    code points and counted map-side before the shuffle."""
    chars = F.regexp_extract_all(F.col(text), F.lit("(?s)."), 0)
    return (
        df.filter(F.col(text).isNotNull())
        .select(*by, F.explode(chars).alias("symbol"))
        .groupBy(*by, "symbol")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def huffman_total_bits(counts: Sequence[int]) -> int:
    """Total coded length of an optimal prefix code: the sum of all merged weights.

    Every Huffman tree gives the same total; one symbol is coded with 1 bit.
    """
    weights = [int(c) for c in counts if c > 0]
    if not weights:
        return 0
    if len(weights) == 1:
        return weights[0]
    heapq.heapify(weights)
    total = 0
    while len(weights) > 1:
        a = heapq.heappop(weights)
        b = heapq.heappop(weights)
        total += a + b
        heapq.heappush(weights, a + b)
    return total


def huffman_report(df: DataFrame, text: str) -> DataFrame:
    """One row: ``chars, distinct_symbols, total_bits, ratio`` for one code over the corpus.

    Symbol counts are aggregated in Spark; only the alphabet (at most the number of
    Unicode code points) reaches the driver to build the code.
    """
    counts = symbol_counts(df, text, [])
    alphabet = counts.select("count").collect()
    weights = [r[0] for r in alphabet]
    chars = sum(weights)
    bits = huffman_total_bits(weights)
    ratio = (8.0 * chars / bits) if bits else None
    spark = df.sparkSession
    return spark.createDataFrame(
        [(chars, len(weights), bits, ratio)], "chars bigint, distinct_symbols bigint, total_bits bigint, ratio double"
    )


def lzw_code_count(data: bytes) -> int:
    """Codes emitted by LZW over bytes with an unbounded dictionary seeded by the 256 bytes.

    A dictionary entry is keyed by ``prefix_code * 256 + next_byte``, so each step is
    one integer lookup.
    """
    if not data:
        return 0
    table: dict[int, int] = {}
    nxt = 256
    w = data[0]
    codes = 0
    for b in data[1:]:
        k = (w << 8) | b
        c = table.get(k)
        if c is None:
            codes += 1
            table[k] = nxt
            nxt += 1
            w = b
        else:
            w = c
    return codes + 1


def lzw_report(df: DataFrame, key: str, text: str, extra: Sequence[str], threshold: float = 2.0) -> DataFrame:
    """Per non-empty text: UTF-8 ``bytes``, LZW ``codes``, ``ratio = 8 bytes / (12 codes)``
    and ``repetitive = ratio >= threshold``.  LZW is serial within a text, so each
    text is coded in a Python task over Arrow batches; texts are spread over tasks."""

    def code(batches):
        for pdf in batches:
            raw = [t.encode("utf-8") for t in pdf[text]]
            out = pdf[[key, *extra]].copy()
            out["bytes"] = [len(b) for b in raw]
            out["codes"] = [lzw_code_count(b) for b in raw]
            yield out

    types = dict(df.dtypes)
    schema = ", ".join([f"`{key}` {types[key]}", *[f"`{c}` {types[c]}" for c in extra], "bytes bigint", "codes bigint"])
    coded = df.filter(F.col(text).isNotNull() & (F.length(text) > 0)).select(key, *extra, text).mapInPandas(code, schema)
    ratio = 8.0 * F.col("bytes") / (12.0 * F.col("codes"))
    return coded.withColumn("ratio", ratio).withColumn("repetitive", F.col("ratio") >= threshold)


def sentences(df: DataFrame, key: str, text: str) -> DataFrame:
    """Sentences of each text, cut after '.', '!' or '?' and at line breaks."""
    return df.filter(F.col(text).isNotNull()).select(
        key, F.posexplode(F.split(F.col(text), r"(?<=[.!?])\s+|\r?\n", -1)).alias("sentence_no", "sentence")
    ).filter(F.length(F.trim("sentence")) > 0)
