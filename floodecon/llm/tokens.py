"""Whole-text encoding with a byte-level BPE tokenizer of the ``tokenizers`` library.

Byte-level tokenizers encode each word on its own, and never join what stands before a
single space with what follows it. So texts are cut at spaces, and each different chunk
passes through the library's BPE model once per worker. Texts in which a cut could matter
(runs of white space, markup of special tokens) are encoded whole.
"""

from __future__ import annotations

import gc
import os
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

CACHE_CHUNKS = 700_000
SLICE_CHARS = 2 << 20

# What the byte-level pre-tokenizer takes for a word.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WHOLE = re.compile(r" (?:\s|\Z)|<\|")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 256 + k for k, byte in enumerate(hidden)}


def slices(column: pa.Array) -> Iterator[list[str]]:
    """A text column as lists of whole texts, each ended by its size; nulls are empty texts."""
    held, size = [], 0
    for text in column:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    yield held


@contextmanager
def growing(*caches: dict) -> Iterator[None]:
    """Fill caches without searching them for reference cycles, which takes long; empty those too full."""
    for known in caches:
        if len(known) > CACHE_CHUNKS:
            known.clear()
    collecting = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if collecting:
            gc.enable()


class Chunks(dict):
    """Ids of what follows a space up to the next one, encoded when first asked for."""

    def __init__(self, model) -> None:
        self.tokenize = model.tokenize
        self.letters = {byte: letter for byte, letter in byte_letters().items() if byte != letter}
        self.space = chr(byte_letters()[0x20])
        self.pack = [struct.Struct(f"<{count}I").pack for count in range(64)]
        self.words: dict[str, bytes] = {}  # ends of chunks and words within them

    def ids(self, letters: str) -> bytes:
        ids = [token.id for token in self.tokenize(letters)]
        return self.pack[len(ids)](*ids) if len(ids) < len(self.pack) else np.array(ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        if (known := self.words.get(word)) is None:
            letters = word if word.isascii() else word.encode().decode("latin-1")
            known = self.words[word] = self.ids(letters.translate(self.letters))
        return known

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha():
            letters = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(self.letters)
            found = self.ids(self.space + letters)
        elif chunk[:-1].isalpha() and chunk[-1] in ".,:;!?":
            found = self[chunk[:-1]] + self.word(chunk[-1])
        else:
            found = b"".join(map(self.word, WORD.findall(" " + chunk)))
        self[chunk] = found
        return found


class Encoder:
    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.chunks = Chunks(self.tokenizer.model)

    def _encode(self, text: str) -> bytes:
        if _WHOLE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *chunks = text.split(" ")
        return b"".join([*map(self.chunks.word, WORD.findall(first)), *map(self.chunks.__getitem__, chunks)])

    def encode(self, column: pa.Array) -> list[bytes]:
        """Token ids of every text as little-endian 32-bit integers; a null is an empty text."""
        out = []
        for texts in slices(column):
            with growing(self.chunks, self.chunks.words):
                out += map(self._encode, texts)
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)
