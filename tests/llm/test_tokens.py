"""Encoders, token files, packing, language scores and revisits against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floodecon.llm import bpe, language, packing, parts, ppm, revisits, token_files, tokens

# Made-up fragments that are hard to cut: white space, markup, contractions, marks, letters that change case oddly.
FRAGMENTS = [" ", "  ", "\n", "\t", "a", "The", "ing", "'s", "1", ".", "é", "é", "\x1c", " ", "ſ", "Σ", "İ", "가", "😀", "<|", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name, tokenizers_dir):
    path = os.path.join(tokenizers_dir, name)
    library = Tokenizer.from_file(path)
    coder = tokens.encoder(path) if name.startswith("byte") else bpe.codec(path)

    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1, max_size=20))
    @settings(max_examples=150, deadline=None)
    def check(texts):
        got = list(coder.encode(pa.array(texts) if name.startswith("byte") else texts))
        for text, ids in zip(texts, got, strict=True):
            want = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == want
            if name.startswith("word"):
                assert coder.decode(ids) == library.decode(want, skip_special_tokens=False)

    check()


def test_word_round_trip_in_spark(odd, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = odd.select("text", bpe.round_trip(path)("text").alias("c")).collect()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.c.ids, "<u4").tolist() == ids and r.c.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, odd, odd_texts, tmp_path, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = odd.where("doc_id is not null")
    token_files.write(rows, str(tmp_path / "ids"), path, end_id=0)
    stored = {r.doc_id: r.ids for r in token_files.read(spark, str(tmp_path / "ids")).collect()}
    layout = {r.doc_id: r for r in token_files.layout(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for i, text in odd_texts:
        if i is None:
            continue
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert stored[i] == want
        assert (layout[i].start, layout[i].n_tokens, layout[i].ids_crc32) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    assert [r.doc_id for r in token_files.read(spark, str(tmp_path / "ids"), [5]).collect()] == [5]


def test_pieces_fill_sequences_without_gaps(spark, odd, no_rows, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    packed = packing.pack_documents(odd, path, end_id=2, capacity=128).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter(r.doc_id for r in odd.collect())
    assert all(r.length == 128 for r in packed if r.piece)
    bins = defaultdict(list)
    for r in packed:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack_documents(no_rows, path, end_id=2, capacity=128).count() == 0


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1), st.just(60))
@settings(max_examples=200, deadline=None)
def test_plan_places_every_piece_once(counts, capacity):
    plan = packing.Plan(counts, capacity)
    used: dict[int, list[tuple[int, int]]] = defaultdict(list)
    runs = sorted(plan.runs)
    for k, run in enumerate(runs):
        end = runs[k + 1].rank if k + 1 < len(runs) and runs[k + 1].length == run.length else counts[run.length]
        for at in range(end - run.rank):
            used[run.sequence + at].append((run.offset, run.length))
    assert Counter(n for parts in used.values() for _, n in parts) == Counter(counts)
    assert all(sum(n for _, n in parts) <= capacity and sum(3 * n > capacity for _, n in parts) <= 2 for parts in used.values())
    total = sum(n * c for n, c in counts.items())
    assert -(-total // capacity) <= len(used) == plan.sequences


def test_context_probabilities_sum_to_one():
    known = ppm.count(pa.array(["the theme of them", "then", "", None]), np.ones(4, bool))
    model = ppm.Trie(ppm.shorten(known, ppm.NEAR - 1), known)
    for context in (b"\xff\xff\xffth", b"\xff\xffthe", b"zzzzz", b" them"):
        packed = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        total = (10 ** model.log10(packed)).sum()
        assert total <= 1 + 1e-9 and total > 0.98  # one symbol of 257 is not a byte


def _log10(text: str | None, follows: dict[bytes, Counter]) -> float:
    """Log-probability of a text and its end, byte by byte, from the counts of what follows each context."""
    data, total = b"\xff" * ppm.ORDER + (text or "").encode().lower() + b"\xff", 0.0
    for at in range(ppm.ORDER, len(data)):
        ruled_out: set[int] = set()
        for start in range(at - ppm.ORDER, at + 1):
            left = {byte: n for byte, n in follows.get(data[start:at], {}).items() if byte not in ruled_out}
            if data[at] in left:
                total += math.log10(left[data[at]] / (sum(left.values()) + len(left)))
                break
            if left:
                total += math.log10(len(left) / (sum(left.values()) + len(left)))
            ruled_out |= left.keys()
        else:
            total -= math.log10(ppm.SYMBOLS - len(ruled_out))
    return total


def test_language_scores(spark, odd, odd_texts, no_rows, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 100_000)  # several parts
    marked = odd.select("doc_id", "text", F.coalesce(F.col("doc_id") != 5, F.lit(True)).alias("training"))
    trained = [text for i, text in odd_texts if i != 5]
    count = Counter(word for text in trained for word in [*(text or "").encode().lower().split(), None])
    n, v = sum(count.values()), len(count)
    follows: dict[bytes, Counter] = defaultdict(Counter)
    for text in trained:
        data = b"\xff" * ppm.ORDER + (text or "").encode().lower() + b"\xff"
        for at in range(ppm.ORDER, len(data)):
            for start in range(at - ppm.ORDER, at + 1):
                follows[data[start:at]][data[at]] += 1
    got = language.score(marked).collect()
    assert len(got) == len(odd_texts) and all(r.score < 0 and math.isfinite(r.score) for r in got)
    for r in got:
        if r.doc_id is not None:
            text = dict(odd_texts)[r.doc_id]
            words = [*(text or "").encode().lower().split(), None]
            want = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
            assert (r.n_tokens, r.train_tokens) == (len(words), n) and math.isclose(r.base_score, want, rel_tol=1e-9)
            assert math.isclose(r.score, _log10(text, follows), rel_tol=1e-9)
    blank = language.score(odd.where("doc_id = 4").select("doc_id", "text", F.lit(False).alias("training")))
    assert math.isclose(blank.first().score, -2 * math.log10(257))  # no context is known: every symbol is as likely
    assert language.score(no_rows.select("doc_id", "text", F.lit(True).alias("training"))).count() == 0


def test_rare_contexts_count_in_a_large_corpus(spark):
    common = spark.range(1200).selectExpr("id AS doc_id", "repeat('a', 2000) AS text", "true AS training")
    rare = spark.createDataFrame([(-1, "zyxwvu", True), (-2, "zyxwvu", False)], "doc_id long, text string, training boolean")
    scores = {r.doc_id: r.score for r in language.score(common.union(rare)).where("doc_id < 0").collect()}
    # Only the first byte is a surprise; each later one followed its context the only time that it was seen.
    assert math.isclose(scores[-2], math.log10(1 / (1201 + 2)) + 6 * math.log10(1 / 2), rel_tol=1e-9)


def test_parts_are_bounded_and_the_same_on_every_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 20_000)
    path = str(tmp_path / "documents")
    spark.range(4000).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 10) AS text").coalesce(1).write.parquet(path)  # one row group
    before, placed = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    try:
        for split in (before, "16k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            placed.append({r.doc_id: r.part for r in parts.divide(spark.read.parquet(path))[0].collect()})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    held = Counter(placed[0].values())
    assert placed[0] == placed[1] and len(held) > 10 and max(held.values()) < 2 * 4000 / len(held)


def test_revisits(spark):
    day = dt.datetime(2024, 5, 1, 12)
    rows = [  # a made-up crawl
        (1, "http://www.Example.org/a/?utm_source=x&b=2&a=1#top", day, 200, {"etag": '"v1"', "content-type": "text/html", "age": "1"}, "first"),
        (2, "https://example.org/a?a=1&b=2", day + dt.timedelta(hours=1), 200, {"etag": '"v2"', "content-length": "6"}, "second"),
        (3, "https://example.org/a?a=1&b=2", day + dt.timedelta(hours=2), 304, {"etag": 'W/"v2"', "content-length": "0", "age": "9"}, None),
        (4, "https://example.org/a?b=2&a=1", day + dt.timedelta(days=9), 304, {"etag": '"v1"'}, None),
        (5, "https://example.org/a?b=2&a=1", day + dt.timedelta(hours=1), 304, {"etag": '"v1"'}, None),
        (6, "https://example.org/a?b=2&a=1", day, 304, {}, None),
        (7, None, day, 304, None, None),
        (8, "https://example.org/b", None, 304, None, None),
    ]
    schema = "record_id long, url string, at timestamp, status int, headers map<string,string>, body string"
    got = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(rows, schema)).collect()}
    assert {i: r.outcome for i, r in got.items()} == {3: "same tag", 4: "changed", 5: "same tag", 6: "no response", 7: "no response", 8: "no response"}
    assert got[3].body == "second" and got[3].headers == {"etag": 'W/"v2"', "content-length": "6", "age": "9"}
    assert got[5].body == "first" and got[4].body is None and got[4].response_id is None
