"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile is a list of the most frequent n-grams, most frequent first.  A text gets the
language whose profile is nearest to its own by out-of-place distance: the sum, over the
text's n-grams, of how far apart the two ranks lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.batches import map_texts

#: N-grams in a profile.
PROFILE = 400
UNKNOWN = "und"
#: Characters of one text whose n-grams are held at once.
SLICE_CHARS = 1_000_000
_BETWEEN = regex.compile(r"\P{L}+")


def slices(text: str) -> Iterator[str]:
    """Parts of a long text, cut between words."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        gap = _BETWEEN.search(text, start + SLICE_CHARS)
        if not gap:
            break
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:] if start else text


def ngrams(text: str) -> np.ndarray:
    """Codes of all 1-, 2- and 3-grams of a text's words, in lower case and padded by a
    space: 21 bits a character, so different n-grams have different codes."""
    words = f" {_BETWEEN.sub(' ', text.lower()).strip()} "
    chars = np.frombuffer(words.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    if len(chars) < 3:
        return np.empty(0, dtype=np.int64)
    one, two = chars[1:-1], (chars[:-1] << 21) | chars[1:]
    three = (two[:-1] << 21) | chars[2:]
    # An n-gram whose middle is a space spans two words.
    return np.concatenate([one[one != 32], two, three[one != 32]])


def counted(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and how often each occurs, or the sum of its weights."""
    if weights is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")
        codes, weights = codes[order], weights[order]
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, dtype=np.int64)
    if weights is None:
        return codes[starts], np.diff(np.append(starts, len(codes)))
    return codes[starts], np.add.reduceat(weights, starts) if len(starts) else weights


def count_ngrams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts together and their counts, a slice at a time."""
    codes, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    held: list[np.ndarray] = []
    size = 0
    for text in texts:
        for part in slices(text):
            held.append(ngrams(part))
            size += len(held[-1])
            if size > 2 * SLICE_CHARS:
                more, n = counted(np.concatenate(held))
                codes, counts = counted(np.concatenate([codes, more]), np.concatenate([counts, n])) if len(codes) else (more, n)
                held, size = [], 0
    if not held:
        return codes, counts
    more, n = counted(np.concatenate(held))
    return counted(np.concatenate([codes, more]), np.concatenate([counts, n])) if len(codes) else (more, n)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes; ties in order of code."""
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        codes, counts = codes[keep], counts[keep]
    return codes[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> dict[str, list[int]]:
    """Profile of each non-null ``lang`` over all its texts.  Counts are summed within each
    task before they are shuffled; the result has ``size`` numbers a language."""

    def start():
        def count(langs: list, texts: list) -> dict:
            out: dict = {"lang": [], "code": [], "n": []}
            for one in sorted(set(langs)):
                codes, n = count_ngrams(t for name, t in zip(langs, texts) if name == one)
                out["lang"] += [one] * len(codes)
                out["code"].append(codes)
                out["n"].append(n)
            return {k: v if k == "lang" else np.concatenate(v) for k, v in out.items()}

        return count

    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    totals = map_texts(known, lang, text, "lang string, code long, n long", start).groupBy("lang", "code").agg(F.sum("n").alias("n"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "code"))), 1, size)
    # Each partition of codes hands on its best ones, so no task gets a whole vocabulary.
    first = totals.groupBy("lang", F.pmod("code", F.lit(64)).alias("part")).agg(best.alias("top"))
    top = first.select("lang", F.explode("top").alias("gram")).select("lang", "gram.*").groupBy("lang")
    rows = top.agg(F.slice(F.array_sort(F.collect_list(F.struct("n", "code"))), 1, size)["code"].alias("codes")).collect()
    return {r["lang"]: r["codes"] for r in sorted(rows, key=lambda r: r["lang"])}


def _scorer(profiles: dict[str, list[int]], size: int):
    langs = list(profiles)
    vocabulary = np.unique(np.concatenate([np.asarray(p, dtype=np.int64) for p in profiles.values()] or [np.empty(0, np.int64)]))
    # One row a language; an n-gram outside a profile is as far away as can be.
    ranks = np.full((len(langs), len(vocabulary) + 1), -1, dtype=np.int64)
    for row, profile in zip(ranks, profiles.values()):
        row[np.searchsorted(vocabulary, profile)] = np.arange(len(profile))

    def score(text: str | None) -> tuple[str, float]:
        mine = ranked(*count_ngrams([text or ""]), size)
        if not len(mine) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(vocabulary, mine)
        at[np.append(vocabulary, -1)[at] != mine] = len(vocabulary)
        theirs = ranks[:, at]
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(mine)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], 1.0 - float(apart[best]) / (size * len(mine))

    return score


def identify(docs: DataFrame, profiles: dict[str, list[int]], key: str = "doc_id", text: str = "text", size: int = PROFILE) -> DataFrame:
    """``(key, lang_pred, score)`` per row.  The score is 1 for a text whose n-grams all have
    the profile's ranks and 0 for one that shares none.  Ties go to the first language by
    name.  Null texts, texts without a letter, and all texts if there are no profiles get
    ``und`` and 0.  Repeated and null keys are kept; other columns are ignored."""
    kind = docs.schema[key].dataType.simpleString()

    def start():
        score = _scorer(profiles, size)

        def judge(keys: list, texts: list) -> dict:
            found = [score(t) for t in texts]
            return {"id": keys, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return judge

    return map_texts(docs, key, text, f"id {kind}, lang_pred string, score double", start).withColumnRenamed("id", key)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row is kept from training: a fixed share by the checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))
