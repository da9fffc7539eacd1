"""Verb lexicon and the verbs of a keyword's sentences, on made-up texts."""

from __future__ import annotations

from kiln.operators.verbs import verb_lexicon
from kiln.plans import text


def test_inflected_words_are_verbs(spark):
    words = (
        "walk walks walked walking use us used using stop stopped stopping try tries tried trying hop hope hoped hoping "
        "during red bed bing table tables was be went thing king ring"
    )
    rows = [(w,) for w in words.split() * 2] + [(None,)]
    found = verb_lexicon(spark.createDataFrame(rows, "term string")).collect()
    lemmas = {r.term: r.lemma for r in found}
    want = {
        "walk": "walk walks walked walking",
        "use": "use used using",
        "stop": "stop stopped stopping",
        "try": "try tries tried trying",
        "hope": "hope hoped hoping",
        "be": "was be",
        "go": "went",
    }
    assert lemmas == {form: lemma for lemma, forms in want.items() for form in forms.split()}
    assert len(found) == len(lemmas) and {r.tag for r in found} == {"VB"}


def test_verbs_near_keyword_counts_every_form(spark, tmp_path):
    texts = ["We walk with them. They walked with us during lunch! She was walking alone.", "He talked with care; talking helps. We talk.", None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = text.verbs_near_keyword(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(1, "talk", 2), (2, "walk", 2)]
    lexicon = spark.createDataFrame([("lunch", "lunch", "VB"), ("walk", "walk", "NN")], "term string, lemma string, tag string")
    own = text.verbs_near_keyword(spark, str(tmp_path), lexicon=lexicon).collect()
    assert [tuple(r) for r in own] == [(1, "lunch", 1)]
