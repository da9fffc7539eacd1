"""Streamed byte-level BPE against the tokenizers library and against plain merging."""

import hashlib
import random
from array import array

import pytest
from tokenizers import Tokenizer

from kiln.llm import streaming_bpe, tokens


@pytest.fixture(scope="module")
def merges():
    return streaming_bpe.read_merges(tokens.tokenizer_file("byte_bpe_50k.json"))


def texts(n=2000):
    draw = random.Random(4)
    letters = [*"aab  \n\t'sdtre.,!012\x1c\x85 éñ中ß😀", " the", "aaaa", "   ", "<|endoftext|>", "<|endof"]
    return ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(n)]


def long_texts():
    draw = random.Random(5)
    return ["a" * 9000, " " * 5000 + "x", "".join(draw.choices("abcdeghinorstu", k=20_000)), "-=" * 4000 + "é" * 3000, " the" * 3000]


def test_equals_the_library(merges, monkeypatch):
    monkeypatch.setattr(streaming_bpe, "SLICE", 50)
    encoder, decoder = streaming_bpe.Encoder(merges), streaming_bpe.Decoder(merges)
    library = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    for text in texts() + long_texts():
        ids = b"".join(encoder.encode(text))
        assert array("I", ids).tolist() == library.encode(text, add_special_tokens=False).ids
        # One id at a time, so that characters of several tokens are cut.
        assert "".join(decoder.decode(ids[i : i + 4] for i in range(0, len(ids), 4))) == text


def test_bytes_that_are_no_text_are_replaced_as_in_the_library(merges):
    library = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    decoder, draw = streaming_bpe.Decoder(merges), random.Random(6)
    for _ in range(500):
        ids = draw.choices(range(256), k=12)
        assert "".join(decoder.decode([array("I", ids).tobytes()])) == library.decode(ids, skip_special_tokens=False)


def test_no_text_changes_tokens_beyond_the_lookahead():
    """All short texts over small merge lists: what follows never reaches further left."""
    draw = random.Random(7)
    for _ in range(60):
        made, pairs = [b"a", b"b"], []
        for _ in range(6):
            pair = (draw.choice(made), draw.choice(made))
            if pair not in pairs and b"".join(pair) not in made:
                pairs.append(pair)
                made.append(b"".join(pair))
        ids = {bytes([b]): b for b in range(256)} | {a + b: 256 + i for i, (a, b) in enumerate(pairs)}
        encoder = streaming_bpe.Encoder(streaming_bpe.Merges(pairs, ids))
        for _ in range(300):
            text = bytes(draw.choices(b"ab", k=30))
            whole, end = encoder.merge(text), 0
            for size in (10, 17, 24):
                at = 0
                for i, token in enumerate(encoder.merge(text[:size])):
                    at += encoder.sizes[token]
                    if at <= size - encoder.lookahead:
                        assert whole[i] == token


def test_merges_out_of_order_are_refused(merges):
    with pytest.raises(ValueError, match="before the merges"):
        streaming_bpe.Encoder(streaming_bpe.Merges([(b"ab", b"c"), (b"a", b"b")], merges.ids))


def test_checksums_of_whole_texts(spark, merges):
    library = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    rows = [(i, t, "x") for i, t in enumerate([None, "", " ", *texts(50), *long_texts()])] + [(None, "null key", "x"), (1, "repeated key", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for key, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((key, len(ids), sha(array("I", ids).tobytes()), sha((text or "").encode())))
    got = streaming_bpe.checksums(docs, merges)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert {r.doc_id: len(r.ids) for r in streaming_bpe.encode_texts(docs.limit(9), merges).collect()} == {k: n for k, n, *_ in want[:9]}
    assert streaming_bpe.checksums(docs.filter("false"), merges).collect() == []
