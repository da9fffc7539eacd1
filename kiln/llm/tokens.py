"""Vocabulary files of byte-level BPE tokenizers and plain encoding with them."""

from __future__ import annotations

import base64
import json
import os

#: Cuts a text into the pieces that are encoded separately; each rank file goes with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rank_file(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> dict[str, int]:
    """Characters that stand for bytes in a tokenizer's JSON file: printable Latin-1 bytes are
    written as themselves, the others, in order, as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def json_vocabulary(path: str) -> dict[bytes, int]:
    """The same from a tokenizer's JSON file, without its special tokens."""
    byte_of = byte_characters()
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}


def encoder(ranks: dict[bytes, int]):
    """Function from a text to its token ids; strings of special tokens are ordinary text."""
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
