"""From raw documents to packed training sequences.

Five stages, each over all that the one before kept: language identification, exact and near
duplicates, secrets, packing.  Run with ``run(spark, tables)``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import exact_dedup, language, near_dedup, packing, secret_scan, tokens
from kiln.llm.slots import rows_without
from kiln.session import cut_lineage, prepare, table

#: Texts that share less than this with every language's profile are no language.
LEAST_LIKENESS = 0.2


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str, languages: Collection[str] | None = None) -> DataFrame:
    """Documents in a known language, or in one of ``languages`` if given.

    Texts without letters, nulls included, and texts unlike all profiles go.  Rows with a null
    key stay; of repeated keys all rows go if one does.  Without any document, or without any
    named language to learn from, nothing is left."""
    found = language.identify(docs, language.learn_profiles(docs))
    unlike = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_LIKENESS)
    if languages is not None:
        unlike |= ~F.col("lang_pred").isin(*languages)
    return rows_without(docs, cut_lineage(found.filter(unlike & F.col("doc_id").isNotNull()).select("doc_id"), "rejected"), "doc_id")


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first of each group of equal texts, by key; null and empty texts are equal.  No
    documents give none."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first of each group of texts that share at least 80 per cent of five-word shingles.

    Texts without words are like no other and stay.  Rows with a null key stay; rows that
    repeat a key stay or go together.  No documents give none."""
    found = near_dedup.near_duplicates(docs)
    return rows_without(docs, cut_lineage(found.filter(~F.col("kept")).select("doc_id"), "dropped"), "doc_id")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets in their texts masked; a column ``n_chars`` is counted again.
    Null texts, null and repeated keys stay as they are."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens.  A null or empty
    text is its end token alone; no documents give no pieces."""
    return packing.pack(docs, tokens.json_vocabulary(tokens.tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language identification", keep_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next reads it."""
    docs = table(prepare(spark), tables, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
