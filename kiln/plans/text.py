"""Corpus statistics job over ``documents``: words, sections, tokens, TF-IDF, codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import text as T
from kiln.operators.verbs import verb_lexicon
from kiln.operators.windows import top_n_per_group

# A line feed, optionally after a carriage return: the section heading pattern.
SECTION_PATTERN = r"\r?\n"


def documents(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.spread(session.table(spark, base, "documents"))


def documents_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Texts dealt out by document, some 16 MB of the table to a part: terms are then counted, summed
    and ranked where their document lies, and only the texts are shuffled."""
    session.prepare(spark)
    docs = session.table(spark, base, "documents").select("doc_id", "text")
    return docs.repartition(8 * docs.rdd.getNumPartitions(), "doc_id")


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    return documents(spark, base).select("doc_id", T.word_count(F.col("text")).alias("words"))


def split_sections(spark: SparkSession, base: str) -> DataFrame:
    return T.split_sections(documents(spark, base), "doc_id", "text", SECTION_PATTERN)


def tokenize_documents(spark: SparkSession, base: str) -> DataFrame:
    return T.tokenize(documents(spark, base), ["doc_id"], "text")


def term_frequency(spark: SparkSession, base: str) -> DataFrame:
    tokens = T.tokenize(documents_by_id(spark, base), ["doc_id"], "text")
    return T.term_frequency(tokens, ["doc_id"]).select("doc_id", "term", "count", "tf")


def _n_docs(spark: SparkSession, base: str) -> DataFrame:
    return documents(spark, base).agg(F.count(F.lit(1)).alias("n"))


def inverse_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    return T.inverse_document_frequency(tokenize_documents(spark, base), ["doc_id"], _n_docs(spark, base))


def top_tfidf_terms(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    tokens = T.tokenize(documents_by_id(spark, base), ["doc_id"], "text")
    tf = T.term_frequency(tokens, ["doc_id"])
    idf = T.inverse_document_frequency(tokens, ["doc_id"], _n_docs(spark, base))
    return T.top_tfidf(tf, idf, ["doc_id"], n)


def section_tokens(spark: SparkSession, base: str) -> DataFrame:
    sections = T.split_sections(documents_by_id(spark, base), "doc_id", "text", SECTION_PATTERN)
    return T.tokenize(sections, ["doc_id", "seq"], "section")


def section_top_terms(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Each section's most frequent terms; section 0 (front matter) is not reported.  The report is
    written as a table, which the result reads."""
    tokens = section_tokens(spark, base).filter(F.col("seq") >= 1)
    report = T.top_terms(tokens, ["doc_id", "seq"], n).select("doc_id", "seq", "rank", "term", "count")
    return session.cut_lineage(report, "section-terms")


def section_top_tfidf(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """TF-IDF per section, document frequency counted over all sections (front matter too)."""
    tokens = section_tokens(spark, base)
    n_sections = split_sections(spark, base).agg(F.count(F.lit(1)).alias("n"))
    tf = T.term_frequency(tokens, ["doc_id", "seq"])
    idf = T.inverse_document_frequency(tokens, ["doc_id", "seq"], n_sections)
    return T.top_tfidf(tf.filter(F.col("seq") >= 1), idf, ["doc_id", "seq"], n)


def verbs_near_keyword(
    spark: SparkSession, base: str, keyword: str = "with", n: int = 10, lexicon: DataFrame | None = None
) -> DataFrame:
    """Top ``n`` verb lemmas in sentences containing ``keyword`` as a substring.

    ``lexicon`` holds ``term, lemma, tag``, verbs tagged ``VB``, a term once.  Without one, the verbs
    are those that the documents themselves inflect as such.
    """
    docs = documents(spark, base)
    if lexicon is None:
        lexicon = session.cut_lineage(verb_lexicon(T.tokenize(docs, ["doc_id"], "text", stop_words=())), "lexicon")
    sents = T.sentences(docs, "doc_id", "text").filter(F.lower("sentence").contains(keyword.lower()))
    terms = T.tokenize(sents, ["doc_id", "sentence_no"], "sentence", stop_words=()).groupBy("term").count()
    verbs = terms.join(lexicon.filter(F.col("tag") == "VB"), "term").groupBy("lemma").agg(F.sum("count").alias("count"))
    return top_n_per_group(verbs.withColumn("_all", F.lit(1)), ["_all"], [F.desc("count"), F.asc("lemma")], n).select(
        "rank", "lemma", "count"
    )


def symbol_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return T.symbol_counts(documents(spark, base), "text", ["source"]).select("source", "symbol", "count")


def huffman_code_size(spark: SparkSession, base: str) -> DataFrame:
    return T.huffman_report(documents(spark, base), "text")


def lzw_compressibility(spark: SparkSession, base: str) -> DataFrame:
    return T.lzw_report(documents(spark, base), "doc_id", "text", ["source"]).select(
        "doc_id", "source", "bytes", "codes", "ratio", "repetitive"
    )


WORD_COUNTS_SQL = r"""
SELECT doc_id, CAST(coalesce(len(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')), 0) AS BIGINT) AS words FROM documents
"""

SPLIT_SECTIONS_SQL = r"""
SELECT doc_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS seq, unnest(parts) AS section
FROM (SELECT doc_id, regexp_split_to_array(text, '\r?\n') AS parts FROM documents WHERE text IS NOT NULL)
"""

_STOP_LIST = ", ".join(f"'{w}'" for w in T.STOP_WORDS)

TOKENIZE_DOCUMENTS_SQL = (
    r"""
WITH t AS (SELECT doc_id, list_filter(regexp_extract_all(lower(text), '\p{L}+'), lambda x: NOT list_contains(["""
    + _STOP_LIST
    + r"""], x)) AS toks FROM documents WHERE text IS NOT NULL)
SELECT doc_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS term FROM t
"""
)

TERM_FREQUENCY_SQL = (
    "WITH tok AS (" + TOKENIZE_DOCUMENTS_SQL + ")\n"
    "SELECT doc_id, term, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS tf FROM tok GROUP BY 1, 2"
)

INVERSE_DOCUMENT_FREQUENCY_SQL = (
    "WITH tok AS (" + TOKENIZE_DOCUMENTS_SQL + ")\n"
    "SELECT term, count(DISTINCT doc_id) AS df, ln((SELECT count(*) FROM documents) / count(DISTINCT doc_id)) AS idf "
    "FROM tok GROUP BY 1"
)

SYMBOL_FREQUENCIES_SQL = """
SELECT source, symbol, count(*) AS count FROM (
  SELECT source, unnest(string_split(text, '')) AS symbol FROM documents WHERE text IS NOT NULL AND text <> '')
GROUP BY 1, 2
"""

TOP_TFIDF_TERMS_SQL = (
    "WITH tok AS (" + TOKENIZE_DOCUMENTS_SQL + "),\n"
    "tf AS (SELECT doc_id, term, count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS tf FROM tok GROUP BY 1, 2),\n"
    "idf AS (SELECT term, ln((SELECT count(*) FROM documents) / count(DISTINCT doc_id)) AS idf FROM tok GROUP BY 1),\n"
    "s AS (SELECT doc_id, term, tf * idf AS tfidf, row_number() OVER (PARTITION BY doc_id ORDER BY tf * idf DESC, term) AS rank\n"
    "      FROM tf JOIN idf USING (term))\n"
    "SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, tfidf FROM s WHERE rank <= 10"
)

SECTION_TOP_TERMS_SQL = (
    r"""
WITH sec AS (SELECT doc_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS seq, unnest(parts) AS section
             FROM (SELECT doc_id, regexp_split_to_array(text, '\r?\n') AS parts FROM documents WHERE text IS NOT NULL)),
t AS (SELECT doc_id, seq, list_filter(regexp_extract_all(lower(section), '\p{L}+'), lambda x: NOT list_contains(["""
    + _STOP_LIST
    + r"""], x)) AS toks FROM sec WHERE seq >= 1),
tok AS (SELECT doc_id, seq, generate_subscripts(toks, 1) AS pos, unnest(toks) AS term FROM t),
c AS (SELECT doc_id, seq, term, count(*) AS count, min(pos) AS first FROM tok GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id, seq ORDER BY count DESC, first, term) AS rank FROM c)
SELECT doc_id, seq, CAST(rank AS INTEGER) AS rank, term, count FROM r WHERE rank <= 10
"""
)
