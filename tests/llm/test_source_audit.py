"""Word use of sources against a plain recount, and perfect hashes."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from kiln.llm import perfect_hash, source_audit


def recount(rows, least, smooth, top):
    """The same figures by plain dictionaries."""
    pattern = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    docs = [(lang or "", source or "", [t.translate(lower) for t in pattern.findall(text or "")]) for lang, source, text in rows]
    out = []
    for lang in {d[0] for d in docs}:
        seen = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = [t for t, n in seen.items() if n >= least]
        uses = {s: Counter() for name, s, _ in docs if name == lang}
        for name, s, found in docs:
            if name == lang:
                uses[s].update(t for t in found if seen[t] >= least)
        share = lambda counts, t: 1 + 10**9 * (counts[t] + smooth) // (counts.total() + smooth * len(kept))
        whole = sum(uses.values(), Counter())
        for s, mine in uses.items():
            pairs = [(-sum(abs(share(mine, t) - share(other, t)) for t in kept), o.encode(), o) for o, other in uses.items() if o != s]
            above = [(share(whole, t) - share(mine, t), t.encode(), t) for t in kept if mine[t] and share(mine, t) > share(whole, t)]
            for part, found, limit in (("pair", pairs, None), ("term", above, top)):
                out += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)


def texts(seed, n=300):
    draw = random.Random(seed)
    words = ["sun", "Moon", "moon", "ríver", "Été", "中文", "tree", "x", "rare", "\U0001f600", "a_b", "don't"]
    rows = [(draw.choice(["en", "de", None, ""]), draw.choice(["web", "web", "web", "books", None, "￿", "\U0001f600"]),
             draw.choice([" ", "1", "-"]).join(draw.choices(words, weights=range(1, 13), k=draw.randint(0, 30)))) for _ in range(n)]
    return rows + [("en", "silent", None), ("en", "silent", "12 34"), ("fr", "web", "one"), ("fr", "books", ""), *rows[:5]]


@pytest.mark.parametrize("least", [1, 20, 10_000])
def test_equals_a_plain_recount(spark, monkeypatch, least):
    rows = texts(least)
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], "lang string, source string, text string, term string, n int")
    got = source_audit.divergence(docs, least_docs=least, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == recount(rows, least, 5, 4)


def test_vocabulary_in_several_shards_and_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "SHARD", 3)
    monkeypatch.setattr(source_audit, "BROADCAST", 2500)
    monkeypatch.setattr(source_audit, "BLOCK", 10)
    rows = texts(5)
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_audit.divergence(docs, least_docs=5).collect())) == recount(rows, 5, 5, 50)


def test_no_documents(spark):
    assert source_audit.divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = " ".join(random.Random(1).choices(["one", "TWO", "über", "12"], k=500)).encode()
    want = [t for part in source_audit.terms(text) for t in part]
    monkeypatch.setattr(source_audit, "SLICE", 7)
    assert [t for part in source_audit.terms(text) for t in part] == want


@pytest.mark.parametrize("size", [0, 1, 2, 5, 5000])
def test_perfect_hash(size):
    keys = [f"k{i}".encode() for i in range(size)]
    table = perfect_hash.PerfectHash(keys)
    asked = keys + [b"stranger", b""]
    slots = table.find(pa.array(asked, pa.binary()), perfect_hash.hashes(asked)).tolist()
    assert sorted(slots[:size]) == list(range(size)) and slots[size:] == [-1, -1]
    assert [table.keys[s].as_py() for s in slots[:size]] == keys
