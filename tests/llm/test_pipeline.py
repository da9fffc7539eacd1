"""The corpus pipeline over small tables with odd rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm.batches import map_texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the cat and dog were there with them under old trees while rain fell over hills".split(),
    "de": "der hund und die katze waren nicht dort weil regen auf das alte haus fiel".split(),
}


def prose(lang, seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def texts():
    """Made-up documents: two languages, copies, near copies, an invented password and odd rows."""
    near = prose("en", 1, 200).split()
    rows = [(i, prose(lang, i), lang) for i, lang in enumerate(["en", "de"] * 4, start=10)]
    rows += [(20, " ".join(near), "en"), (21, " ".join([*near, "dog"]), "en"), (22, prose("en", 10), None), (22, prose("en", 10), None)]
    rows += [(30, None, "en"), (31, "", None), (32, "12 34 \u00bd", "de"), (33, prose("de", 3) + " password: abcdefghijklmn", "de"), (None, prose("en", 7), "en")]
    return [(i, t, lang, "s", None if t is None else len(t)) for i, t, lang in rows]


def test_stages_keep_clean_documents(spark, data_dir):
    docs = spark.createDataFrame(texts(), DOCS)
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns
        seen.append(docs.collect())
    ids = [sorted(r.doc_id for r in rows if r.doc_id is not None) for rows in seen]
    assert ids[0] == [*range(10, 18), 20, 21, 22, 22, 33]
    assert ids[1] == [*range(10, 18), 20, 21, 33]
    assert ids[2] == ids[3] == [*range(10, 18), 20, 33]
    masked = next(r for r in seen[3] if r.doc_id == 33)
    assert masked.text.endswith("[secret]") and masked.n_chars == len(masked.text)
    only = corpus_pipeline.keep_languages(spark, spark.createDataFrame(texts(), DOCS), data_dir, languages=["de"])
    assert {r.doc_id for r in only.collect()} == {11, 13, 15, 17, 33, None}


@pytest.mark.parametrize("rows", [[], texts()])
def test_whole_pipeline(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == ({*range(10, 18), 20, 33, None} if rows else set())


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10_000).alias("text"))
    lengths = map_texts(docs, "doc_id", "text", "id long, n long", lambda: lambda keys, texts: {"id": keys, "n": [len(t) for t in texts]})
    assert lengths.agg(F.count("id"), F.sum("n")).first() == (3000, 30_000_000)
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long").collect()
    assert max(r["n"] for r in sizes) < 8_000_000 and sum(r["n"] for r in sizes) > 30_000_000
