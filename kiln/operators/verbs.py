"""A verb lexicon read off a corpus: a word is a verb if the corpus inflects it as one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.text import STOP_WORDS

# Forms of common irregular English verbs.
IRREGULAR = {
    "be": "am is are was were been being",
    "begin": "begins began begun beginning",
    "bring": "brings brought bringing",
    "build": "builds built building",
    "come": "comes came coming",
    "do": "does did done doing",
    "feel": "feels felt feeling",
    "find": "finds found finding",
    "get": "gets got gotten getting",
    "give": "gives gave given giving",
    "go": "goes went gone going",
    "have": "has had having",
    "hold": "holds held holding",
    "keep": "keeps kept keeping",
    "know": "knows knew known knowing",
    "make": "makes made making",
    "run": "runs ran running",
    "say": "says said saying",
    "see": "sees saw seen seeing",
    "take": "takes took taken taking",
    "tell": "tells told telling",
    "think": "thinks thought thinking",
    "write": "writes wrote written writing",
}


def _stems(term: Column) -> Column:
    """What a regular form can come from: ``(form, lemma)`` for -s, -ed and -ing, with a dropped e,
    a doubled last letter and y for i taken back.  What precedes a suffix holds a vowel (so "king"
    is no form), and a lemma has three letters or more."""

    def cut(suffix: str, end: str = "", stem: str = r".*[aeiouy].*") -> Column:
        lemma = F.concat(F.regexp_extract(term, rf"^({stem}){suffix}$", 1), F.lit(end))
        return F.when(F.length(lemma) >= 3, lemma)

    def undoubled(suffix: str) -> Column:
        return cut(rf"\2{suffix}", stem=r".*[aeiouy].*([b-df-hj-np-tv-z])")

    found = {
        "s": [cut("s"), cut("es"), cut("ies", "y", ".+")],
        "ed": [cut("ed"), cut("ed", "e"), cut("ied", "y", ".+"), undoubled("ed")],
        "ing": [cut("ing"), cut("ing", "e"), undoubled("ing")],
    }
    pairs = [F.struct(F.lit(form).alias("form"), lemma.alias("lemma")) for form, lemmas in found.items() for lemma in lemmas]
    return F.filter(F.array(*pairs), lambda p: p["lemma"].isNotNull())


def verb_lexicon(tokens: DataFrame) -> DataFrame:
    """``term, lemma, tag``: every verb form among the column ``term``, tagged ``VB``, once each.

    A term belongs to the longest known word that it can come from ("used" to "use", not "us").
    A word with both an -ed and an -ing form is a verb; so "during" and "red" are none.  Stop
    words are verbs only as forms of an irregular one.  NULL terms are left out.
    """
    words = tokens.select("term").filter("term is not null").distinct()
    fixed = tokens.sparkSession.createDataFrame(
        [(form, lemma) for lemma, forms in IRREGULAR.items() for form in [lemma, *forms.split()]], "term string, lemma string"
    )
    stems = words.join(F.broadcast(fixed), "term", "left_anti").select("term", F.explode(_stems(F.col("term"))).alias("s")).select("term", "s.*")
    known = stems.filter(~F.col("lemma").isin(*STOP_WORDS)).join(words.withColumnRenamed("term", "lemma"), "lemma", "left_semi")
    forms = known.groupBy("term").agg(F.max_by(F.struct("form", "lemma"), F.struct(F.length("lemma"), "lemma")).alias("s")).select("term", "s.*")
    verbs = forms.groupBy("lemma").agg(F.collect_set("form").alias("forms")).filter("array_contains(forms, 'ed') and array_contains(forms, 'ing')")
    regular = forms.join(verbs, "lemma", "left_semi").select("term", "lemma").unionByName(verbs.select(F.col("lemma").alias("term"), "lemma"))
    # A verb's base form can look like a form of another one; it is its own then.
    own = F.struct(F.col("term") == F.col("lemma"), "lemma")
    once = regular.groupBy("term").agg(F.max_by("lemma", own).alias("lemma"))
    return once.unionByName(fixed.join(words, "term", "left_semi")).select("term", "lemma", F.lit("VB").alias("tag"))
