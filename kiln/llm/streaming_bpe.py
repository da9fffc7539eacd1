"""Byte-level BPE as a stream: tokens leave as soon as no further text can change them.

How far text can change tokens to its left follows from the merge list.  Take two texts that
begin alike.  Merges are applied in order, and the place up to which both have the same tokens
starts at the end of what they share.  It moves left only when a merge ``u v`` joins the last
common token, ``u``, to what follows, and the next such merge ``u' v'`` comes later in the list and has
a ``v'`` that begins with ``u``.  So the longest chain of merges, each one's right side beginning
with the left side before it, bounds the way by the sum of its left sides: the lookahead.
Tokens that end further than this from the end of the text read so far are final.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kiln.llm.tokens import SPLIT_PATTERN, byte_characters
from kiln.session import spread

#: Characters of a text that are cut into words at once.
SLICE = 1 << 18
#: Bytes of a long word that are read between two looks at what is final.
STRIDE = 1 << 9
#: Words whose tokens are remembered, and their greatest length.
WORDS, WORD_CHARS = 1 << 18, 64
_ID, NONE = (1 << 32) - 1, 1 << 62


@dataclass(frozen=True, eq=False)
class Merges:
    """Merge list of a tokenizer: pairs of tokens in order, ids, and special tokens."""

    pairs: list[tuple[bytes, bytes]]
    ids: dict[bytes, int]
    special: dict[str, int] = field(default_factory=dict)

    def lookahead(self) -> int:
        """Bytes after a token that decide whether it is final."""
        reach: dict[bytes, int] = {}
        for left, right in self.pairs:
            before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
            reach[left] = max(reach.get(left, 0), before + len(left))
        return max(reach.values(), default=0)


def read_merges(path: str) -> Merges:
    """Merge list of a byte-level tokenizer's JSON file."""
    byte_of = byte_characters()
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
        raise ValueError("special tokens that take in their surroundings are not supported")
    as_bytes = lambda token: bytes(byte_of[c] for c in token)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
    ids = {as_bytes(token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return Merges([(as_bytes(a), as_bytes(b)) for a, b in pairs], ids, special)


class Encoder:
    """Text to token ids.  Memory is bounded: words of any length pass through a window."""

    def __init__(self, merges: Merges):
        made = {bytes([b]) for b in range(256)}
        # Place in the list and id of the new token, in one number that sorts by place.
        self.merges: dict[tuple[int, int], int] = {}
        self.sizes = {i: len(token) for token, i in merges.ids.items()}
        for rank, (left, right) in enumerate(merges.pairs):
            if left not in made or right not in made:
                raise ValueError("a merge comes before the merges that make its parts")
            made.add(left + right)
            self.merges.setdefault((merges.ids[left], merges.ids[right]), rank << 32 | merges.ids[left + right])
        self.of_byte = [merges.ids[bytes([b])] for b in range(256)]
        self.lookahead = merges.lookahead()
        self.stride = max(STRIDE, *self.sizes.values())
        self.special = merges.special
        self.marks = regex.compile("|".join(regex.escape(s) for s in sorted(merges.special, key=len, reverse=True)) or r"(?!)")
        white = SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.words = regex.compile(white)
        self.known: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a word: the first merge of the list that fits anywhere is applied, leftmost
        place first, until none fits."""
        find = self.merges.get
        ids = [self.of_byte[b] for b in data]
        fits = [find(pair, NONE) for pair in zip(ids, ids[1:])]
        while fits and (first := min(fits)) != NONE:
            at = fits.index(first)
            new = first & _ID
            ids[at : at + 2] = (new,)
            del fits[at]
            if at:
                fits[at - 1] = find((ids[at - 1], new), NONE)
            if at < len(fits):
                fits[at] = find((new, ids[at + 1]), NONE)
        return ids

    def stream(self, parts: Iterator[bytes]) -> Iterator[list[int]]:
        """Tokens of one word that comes in parts, each as soon as it is final."""
        held = b""
        for part in parts:
            held += part
            if len(held) >= self.lookahead + self.stride:
                final, end = [], 0
                for token in self.merge(held):
                    if end + self.sizes[token] > len(held) - self.lookahead:
                        break
                    final.append(token)
                    end += self.sizes[token]
                yield final
                held = held[end:]
        yield self.merge(held)

    def long_word(self, text: str, start: int, end: int) -> Iterator[bytes]:
        parts = (text[i : min(i + self.stride, end)].encode() for i in range(start, end, self.stride))
        for ids in self.stream(parts):
            yield array("I", ids).tobytes()

    def word(self, text: str) -> bytes:
        if len(text) > self.stride:
            return b"".join(self.long_word(text, 0, len(text)))
        found = array("I", self.merge(text.encode())).tobytes()
        if len(text) <= WORD_CHARS:
            if len(self.known) >= WORDS:
                self.known.clear()
            self.known[text] = found
        return found

    def _plain(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            end = min(at + SLICE, len(text))
            words = self.words.findall(text, at, end)
            if end < len(text):
                # What follows may belong to the last word, so it is read again.
                last = words.pop()
                end -= len(last)
            if words:
                known = self.known
                yield b"".join([known.get(w) or self.word(w) for w in words])
            else:
                end = self.words.match(text, at).end()
                yield from self.long_word(text, at, end)
            at = end

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text as unsigned 32-bit integers in the machine's order, part by part."""
        at = 0
        for mark in self.marks.finditer(text):
            yield from self._plain(text[at : mark.start()])
            yield array("I", [self.special[mark[0]]]).tobytes()
            at = mark.end()
        yield from self._plain(text[at:] if at else text)


class Decoder:
    """Token ids to text, part by part.  A character whose bytes come in several tokens is held
    back until it is whole; bytes that are no UTF-8 become replacement characters."""

    def __init__(self, merges: Merges):
        byte_of = byte_characters()
        self.token = {i: token for token, i in merges.ids.items()}
        for text, i in merges.special.items():
            self.token[i] = bytes(byte_of[c] for c in text) if all(c in byte_of for c in text) else text.encode()

    def decode(self, parts: Iterator[bytes]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield state.decode(b"".join(map(self.token.__getitem__, memoryview(ids).cast("I"))))
        yield state.decode(b"", True)


@lru_cache(maxsize=1)
def _coders(merges: Merges) -> tuple[Encoder, Decoder]:
    return Encoder(merges), Decoder(merges)


def _map_texts(docs: DataFrame, key: str, text: str, schema: str, merges: Merges, summary) -> DataFrame:
    kind = docs.schema[key].dataType.simpleString()
    names = [part.split()[0] for part in schema.split(",")]
    # A worker process keeps the broadcast list, and so its tables, from task to task.
    sent = docs.sparkSession.sparkContext.broadcast(merges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(sent.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                found = [summary(encoder, decoder, value.as_py() or "") for value in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*found))], names=["id", *names])

    return spread(docs.select(key, text)).mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", key)


def _checksums(encoder: Encoder, decoder: Decoder, text: str) -> tuple[int, str, str]:
    ids, decoded, size = hashlib.sha256(), hashlib.sha256(), 0

    def seen() -> Iterator[bytes]:
        nonlocal size
        for part in encoder.encode(text):
            size += len(part) // 4
            ids.update(part)
            yield part

    for part in decoder.decode(seen()):
        decoded.update(part.encode())
    return size, ids.hexdigest(), decoded.hexdigest()


def checksums(docs: DataFrame, merges: Merges, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)`` per row: every whole text is encoded, its ids
    are decoded again, and neither is ever held as a whole.

    Null texts read as empty and have no ids; repeated and null keys are kept, an empty table
    gives no rows, and other columns are ignored."""
    return _map_texts(docs, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", merges, _checksums)


def encode_texts(docs: DataFrame, merges: Merges, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)`` per row, with the whole text's token ids; odd rows as in ``checksums``."""
    whole = lambda encoder, _, body: (array("I", b"".join(encoder.encode(body))).tolist(),)
    return _map_texts(docs, key, text, "ids array<long>", merges, whole)
