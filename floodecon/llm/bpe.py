"""Byte-pair encoding by speculation: guess the longest tokens, then check the seams.

A row of tokens is what merging would give exactly if every two neighbours would stay
apart when merged on their own. So each new word is first cut greedily into the longest
tokens, all seams of many words are checked at once, and only words with a bad seam are
merged step by step. Words recur, so each worker keeps the ids of those it has met.

Reads tokenizer files of the ``tokenizers`` library with a lower-casing word split and a
word-end suffix, and gives the same ids and the same decoded text as that library.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from floodecon.llm.tokens import byte_letters, growing, slices

NEVER = np.iinfo(np.int64).max


class WordCodec:
    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.suffix = spec["model"]["end_of_word_suffix"]
        self.ids: dict[str, int] = spec["model"]["vocab"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = {byte: letter for byte, letter in byte_letters().items() if byte != letter}
        names = {i: text for text, i in (self.ids | special).items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self._load_merges([pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]])

    def _load_merges(self, merges: list[list[str]]) -> None:
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}  # parts -> (rank, whole)
        size = len(self.names)
        left, right, made = np.full(size, -1), np.full(size, -1), np.full(size, NEVER)
        for rank, (a, b) in enumerate(merges):
            whole = self.ids[a + b]
            self.merges[self.ids[a], self.ids[b]] = (rank, whole)
            if made[whole] == NEVER:
                left[whole], right[whole], made[whole] = self.ids[a], self.ids[b], rank
        self.left, self.right, self.made = left, right, made
        keys = np.array([a << 32 | b for a, b in self.merges])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([rank for rank, _ in self.merges.values()])[order]
        # Only tokens that merging can arrive at may be guessed.
        self.guesses = {text: i for text, i in self.ids.items() if self.merge(text) == [i]}
        self.reach: dict[str, int] = {}  # length of the longest token by its first two letters
        for text in self.guesses:
            self.reach[text[:2]] = max(self.reach.get(text[:2], 1), len(text))

    def merge(self, word: str) -> list[int]:
        """Merge a word's letters step by step, the earliest learned pair first."""
        body = word.removesuffix(self.suffix)
        parts = [self.ids[letter] for letter in body[:-1]] + [self.ids[body[-1] + word[len(body) :]]] if body else [self.ids[c] for c in word]
        merges, none = self.merges, (NEVER, 0)
        pairs = [merges.get(pair, none) for pair in zip(parts, parts[1:])]
        while pairs and (first := min(pairs)) is not none:
            at = pairs.index(first)
            parts[at : at + 2] = [first[1]]
            del pairs[at]
            if at:
                pairs[at - 1] = merges.get((parts[at - 1], parts[at]), none)
            if at < len(pairs):
                pairs[at] = merges.get((parts[at], parts[at + 1]), none)
        return parts

    def guess(self, word: str) -> list[int]:
        """Cut a word into the longest tokens, from its start."""
        known, reach, out, start, last = self.guesses, self.reach, [], 0, len(word) - 1
        while (end := known.get(word[start:] + self.suffix)) is None:
            stop = min(last, start + reach.get(word[start : start + 2], 1))
            while (token := known.get(word[start:stop])) is None:
                stop -= 1
            out.append(token)
            start = stop
        out.append(end)
        return out

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring tokens would stay apart under merging.

        While both tokens are built up, parts of them meet at the seam: the last part of
        one and the first of the other. They join if their merge comes before the merges
        that take either part further; of equal merges, the one on the left comes first.
        """
        good = np.ones(len(left), bool)
        index, a, a_until = np.arange(len(left)), left, np.full(len(left), NEVER)
        while len(index):
            rows, b, b_until = index, right[index], np.full(len(index), NEVER)
            a_now, a_end = a, a_until
            while len(rows):
                keys = a_now << 32 | b
                at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
                good[rows[(rank < a_end) & (rank <= b_until) & (rank < NEVER)]] = False
                deeper = (self.left[b] >= 0) & good[rows]
                rows, a_now, a_end = rows[deeper], a_now[deeper], a_end[deeper]
                b, b_until = self.left[b[deeper]], self.made[b[deeper]]
            deeper = (self.right[a] >= 0) & good[index]
            index, a, a_until = index[deeper], self.right[a[deeper]], self.made[a[deeper]]
        return good

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words given in byte letters."""
        guesses = [self.guess(word) for word in words]
        lengths = np.array([len(g) for g in guesses], np.int64)
        flat = np.array([i for g in guesses for i in g], np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        seams = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, inverse = np.unique(flat[seams] << 32 | flat[seams + 1], return_inverse=True)
        good = self.apart(pairs >> 32, pairs & 0xFFFFFFFF)[inverse] if len(pairs) else np.ones(0, bool)
        for k in np.unique(owner[seams[~good]]):
            guesses[k] = self.merge(words[k] + self.suffix)
        return guesses

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            text = text.lower()
            if text.isalpha():
                return [text]
            if text[:-1].isalpha() and text[-1] in ".,:;!?":
                return [text[:-1], text[-1]]
        else:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower-cased alike at a word's end
        found = self.word.findall(text.lower())
        return [(w if w.isascii() else w.encode().decode("latin-1")).translate(self.letters) for w in found]

    def _learn(self, chunks: list[str]) -> None:
        plain = {chunk: self._words(chunk) for chunk in chunks if "<|" not in chunk}
        known = self.words
        if words := list(set().union(*plain.values()) - known.keys()):
            for word, ids in zip(words, self.encode_words(words), strict=True):
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for chunk, found in plain.items():
            self.chunks[chunk] = known[found[0]] if len(found) == 1 else b"".join(map(known.__getitem__, found))
        for chunk in chunks:
            if chunk not in plain:  # may hold special tokens
                self.chunks[chunk] = b"".join(map(self._part, self.split_special.split(chunk)))

    def _part(self, text: str) -> bytes:
        ids = [i for word in self.encode_words(self._words(text)) for i in word] if text not in self.special else []
        return self.special.get(text) or struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of whole texts as little-endian 32-bit integers."""
        cut = [text.split(" ") for text in texts]  # words never span a space
        with growing(self.chunks, self.words):
            if new := list(set().union(*cut) - self.chunks.keys()):
                self._learn(new)
        for chunks in cut:
            yield b"".join(map(self.chunks.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The tokens' texts with a space between each two; special tokens are kept."""
        return self.decode_bytes(ids).decode()

    def decode_bytes(self, ids: bytes) -> bytes:
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def codec(path: str) -> WordCodec:
    """The worker's codec for a tokenizer file, kept between tasks."""
    return WordCodec(path)


def round_trip(path: str):
    """A column function giving a text's ``ids`` (little-endian 32-bit integers) and ``decoded`` text.

    A null is an empty text, which has no tokens and decodes to an empty text.
    """

    @F.arrow_udf("ids binary, decoded string")
    def both(text: pa.Array) -> pa.Array:
        coder, ids = codec(path), []
        for texts in slices(text):
            ids += coder.encode(texts)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(coder.decode_bytes, ids), pa.string())], ["ids", "decoded"])

    return both
