"""Quality scores, rules, line dedup, near duplicates and digests against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from floodecon.llm import classifier, digest, line_dedup, near_duplicates, weak_rules
from floodecon.llm.cuckoo import CuckooFilter


def test_classifier_tells_held_out_texts_apart(spark):
    draw = np.random.default_rng(3)
    good, bad = ["river", "bank", "rises", "slowly"], ["buy", "cheap", "pills", "now"]  # made-up vocabulary
    texts = [(" ".join(draw.choice(good if label else bad, 12)), label) for label in (0, 1) * 60]
    weights = classifier.train(spark.createDataFrame(texts[:80], "text string, label int"))
    score = classifier.scorer(spark, weights)
    rows = spark.createDataFrame(texts[80:], "text string, label int").select("label", score("text").alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.label) for r in rows)


def test_classifier_on_odd_rows(spark, odd, no_rows):
    weights = classifier.train(no_rows.select("text", F.lit(1).alias("label")))
    assert not weights.any()
    scores = [r[0] for r in odd.select(classifier.scorer(spark, weights)("text")).collect()]
    assert scores == [0.5] * odd.count()


def test_rule_counts_match_plain_python(odd, odd_texts):
    got = weak_rules.counts(odd.drop("n_lines")).collect()
    for (_, text), row in zip(odd_texts, got, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_rules_learn_which_votes_count(spark):
    """Two rules agree on the bad texts, a third votes at random; no labels are given."""
    draw = np.random.default_rng(5)
    rows = [(-1 if bad and draw.random() < 0.9 else 0, -1 if bad and draw.random() < 0.9 else 1, int(draw.choice([-1, 0, 0, 0]))) for bad in draw.random(2000) < 0.2]
    ratios = weak_rules.learn(spark.createDataFrame(rows, "a int, b int, c int"), ["a", "b", "c"])
    assert ratios["a"][-1] < -2 and ratios["b"][-1] < -2 and abs(ratios["c"][-1]) < abs(ratios["a"][-1])


def test_rules_on_no_rows(no_rows):
    assert weak_rules.judge(weak_rules.counts(no_rows)).count() == 0


def _cleaned(texts, minimum):
    keys = [[line.strip(" \t\n\v\f\r").encode().lower() for line in (text or "").split("\n")] for text in texts]
    shared = {key for key, n in Counter(key for own in keys for key in set(own)).items() if key and n >= minimum}
    return ["\n".join(line for line, key in zip((text or "").split("\n"), own, strict=True) if key not in shared) for text, own in zip(texts, keys, strict=True)]


def test_lines_of_many_documents_go(odd, odd_texts):
    got = line_dedup.drop_shared_lines(odd.drop("n_lines"), min_documents=3).select("doc_id", "text", "n_dropped").collect()
    want = _cleaned([text for _, text in odd_texts], 3)
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, text) for (i, _), text in zip(odd_texts, want, strict=True))
    assert sum(r.n_dropped for r in got) >= 12


def test_copies_alone_do_not_make_a_line_shared(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(12)]
    texts = [f"Menu\nAll rights reserved\n{text}" for text in own]  # two lines of three are shared
    copied = "A line of copies\n" + " ".join(f"c{k}" for k in range(60))
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts + [copied] * 12)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_lines(spark, docs, "").collect()}
    assert [got[i] for i in range(24)] == own + [copied] * 12


def test_removing_documents_restores_their_lines(spark):
    old = spark.createDataFrame([(i, "common\nrare %d" % i) for i in range(3)], "doc_id long, text string")
    new = spark.createDataFrame([(9, "common\nnew\nrare 1")], "doc_id long, text string")
    index = line_dedup.add(line_dedup.empty_index(spark, 3), old)
    grown = line_dedup.add(index, new)
    assert line_dedup.drop_shared_lines(new, grown).first().text == "new\nrare 1"
    shrunk = line_dedup.remove(line_dedup.remove(grown, new), old.where("doc_id = 0"))
    assert line_dedup.drop_shared_lines(new, shrunk).first().text == "common\nnew\nrare 1"
    assert {(r.key, r.documents) for r in line_dedup.remove(grown, new).references.collect()} == {(r.key, r.documents) for r in index.references.collect()}


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = CuckooFilter()
    table.insert(keys[:10])
    table.insert(keys[10:3000])  # far more than the first table has room for
    table = CuckooFilter.load(table.dump())
    assert table.contains(keys[:3000]).all() and table.contains(keys[3000:]).mean() < 0.01
    table.remove(keys[:1500])
    assert table.contains(keys[1500:3000]).all() and table.contains(keys[:1500]).mean() < 0.01


def test_removing_a_key_spares_its_likes_in_other_tables():
    old, new = np.array([[7, 3]], np.uint64), np.array([[7, 3 + (1 << 10)]], np.uint64)  # alike in a small table only
    table = CuckooFilter([np.zeros((16, 4), np.uint16)])
    table.insert(old)
    table.tables.append(np.zeros((1 << 12, 4), np.uint16))
    table.insert(new)
    table.remove(new)
    assert table.contains(old).all()


@pytest.mark.parametrize("block", [near_duplicates.LIST_BLOCK, 3])
def test_near_duplicates_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", block)
    draw = np.random.default_rng(11)
    texts: list[str | None] = [None, "", "one two", "one two", "ONE  two"]
    for _ in range(4):
        words = [f"w{i}" for i in draw.integers(0, 500, 120)]
        for _ in range(12):  # a chain of edits, so groups hold pairs below the limit
            words[int(draw.integers(0, 120))] = "edit%d" % draw.integers(0, 10_000)
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        size = min(3, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    rows = [*enumerate(texts), (None, texts[7]), (7, texts[7])]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85, size=3).collect()
    assert len(got) == len(rows)
    for r in got:
        want = None if r.doc_id is None else least[r.doc_id]
        assert (r.component_id, r.kept) == (want, want == r.doc_id)


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_signatures_miss_hardly_any_pair(percent):
    n, p = near_duplicates.COORDINATES, percent / 100
    missed = sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(near_duplicates.least_matches(percent)))
    assert missed <= 1e-5 or near_duplicates.least_matches(percent) == 1


def test_near_duplicates_of_no_rows(no_rows):
    assert near_duplicates.near_duplicates(no_rows).count() == 0


def test_digests(odd, odd_texts, no_rows):
    got = digest.compare_edited(odd).collect()
    assert len(got) == len(odd_texts) and digest.compare_edited(no_rows).count() == 0
    texts = dict(odd_texts)
    seen: dict[str, str] = {}
    for r in got:
        if r.doc_id is not None:
            assert seen.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint
    by_id = {r.doc_id: r for r in got}
    assert by_id[5].near_next == 1.0 and by_id[8].near_next > 0.5 and by_id[10].near_next < 0.2
    assert by_id[14].near_edited > 0.3


def test_postings_are_not_broadcast(spark):
    values = F.transform(F.sequence(F.lit(1), F.lit(near_duplicates.COORDINATES)), lambda i: (F.col("id") % i).cast("int"))
    classes = spark.range(40).select(F.col("id").alias("class"), values.alias("signature"))
    assert "BroadcastExchange" not in near_duplicates.post(classes, 12)._jdf.queryExecution().toString()
