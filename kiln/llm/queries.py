"""Jobs that run the corpus operators over whole tables with production parameters.

Each takes ``(spark, tables)``, the folder with the Parquet tables, and returns a compact
account of what its operator decided for every row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import centroids, exact_dedup, language, merge_replay, near_dedup, packing, quality, secret_scan, source_audit, streaming_bpe, tokens, training_order, url_filter, vector_links
from kiln.llm.url_filter import UrlRule
from kiln.session import cut_lineage, prepare, scratch_path, table


URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the url filter lets in, and by which rule or template."""
    pages = table(prepare(spark), tables, "pages").select("page_id", "url")
    found = url_filter.filter_urls(pages, URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    docs = table(prepare(spark), tables, "documents")
    found = exact_dedup.exact_copies(docs, digest_all=True)
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    docs = table(prepare(spark), tables, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    base = [r.kind for r in secret_scan.BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score of every document's text, learned from the labels outside the held-out fifth."""
    docs = table(prepare(spark), tables, "documents")
    kept_out = language.held_out(F.col("doc_id"), 5, 0)
    rows = cut_lineage(quality.text_features(docs), "features")
    model = quality.train(rows.filter(~kept_out), table(spark, tables, "labels"))
    scored = quality.score(rows, model)
    return scored.select("doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the named ones outside the held-out quarter."""
    docs = table(prepare(spark), tables, "documents")
    kept_out = language.held_out(F.col("doc_id"), 4, 2)
    profiles = language.learn_profiles(docs.filter(~kept_out))
    found = language.identify(docs, profiles)
    return found.select("doc_id", kept_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text they decode to."""
    docs = table(prepare(spark), tables, "documents")
    ranks = tokens.rank_file(tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken"))

    def digest(replay: merge_replay.MergeReplay, ids) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(replay.decode(ids)).hexdigest()

    return merge_replay.encode_texts(docs, ranks, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    docs = table(prepare(spark), tables, "documents")
    return packing.pack(docs, tokens.json_vocabulary(tokens.tokenizer_file("byte_bpe_50k.json")))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    return near_dedup.near_duplicates(table(prepare(spark), tables, "documents"), words=3, percent=85, rows=6)


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    return vector_links.vector_links(table(prepare(spark), tables, "embeddings"))


def training_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token shards in training order and list each sequence's place."""
    docs = table(prepare(spark), tables, "documents")
    ranks = tokens.json_vocabulary(tokens.tokenizer_file("byte_bpe_50k.json"))
    return training_order.materialise(docs, ranks, scratch_path(spark, "training"), seed=20250101)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings in 40 clusters after five exact rounds, with how tight each cluster is."""
    found = centroids.with_inertia(centroids.cluster(table(prepare(spark), tables, "embeddings")))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroids.digest_of(F.col("centroid")).alias("centroid_sha256"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_audit.divergence(table(prepare(spark), tables, "documents"))


def streamed_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, encoded as a stream, with checksums of its ids and of the
    text they decode to."""
    docs = table(prepare(spark), tables, "documents")
    merges = streaming_bpe.read_merges(tokens.tokenizer_file("byte_bpe_50k.json"))
    return streaming_bpe.checksums(docs, merges)
