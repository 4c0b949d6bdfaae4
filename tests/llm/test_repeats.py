"""Suffix arrays and the removal of repeated passages, against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from floodecon.llm import repeats
from floodecon.llm.suffixes import common_prefixes, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 5, 256])
def test_suffix_array_orders_suffixes_like_sorting_them(letters):
    draw = np.random.default_rng(letters)
    for _ in range(150):
        data = (draw.integers(0, letters, draw.integers(0, 60)) + (256 - letters)).astype(np.uint8)
        depth = int(draw.integers(1, 70))
        for wanted in (None, draw.random(len(data)) < 0.4):
            order = suffix_array(data, depth, wanted)
            suffixes = [data.tobytes()[i : i + depth] for i in order]
            assert suffixes == sorted(suffixes)
            assert sorted(order) == list(range(len(data)) if wanted is None else np.flatnonzero(wanted))
            for a, b, common in zip(suffixes, suffixes[1:], common_prefixes(data, order, depth)[1:], strict=False):
                plain = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
                assert common == plain


def plain_removal(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    for name, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if name is not None else 0):
            first[data[i : i + length]] = min(name, first.get(data[i : i + length], name))
    out = []
    for name, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1 if name is not None else 0):
            if first[data[i : i + length]] < name:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        out.append((name, kept, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


def passages() -> list[tuple[int, str]]:
    """Made-up texts from shared phrases, with copies, runs of one letter, ids in no order, and one id twice."""
    draw = random.Random(3)
    phrases = ["".join(draw.choices("abcdé 가", k=draw.randint(20, 90))) for _ in range(40)] + ["-" * 120, "ab" * 60]
    texts = ["".join(draw.choices(phrases, k=draw.randint(0, 6))) for _ in range(150)]
    ids = draw.sample(range(-5, 10**12), len(texts) - 1)
    return [*zip([*ids, ids[0]], texts, strict=True), (7, texts[3]), (7, texts[3]), (8, texts[3])]


def order(row: tuple) -> tuple:
    return (row[0] is None, row[0] or 0, row[1:])


@pytest.mark.parametrize("wide", [repeats.WIDE, 3])
def test_removes_what_earlier_documents_hold(spark, odd_texts, monkeypatch, wide):
    monkeypatch.setattr(repeats, "WIDE", wide)  # 3: most shared anchors are split
    for rows in (passages(), odd_texts):
        found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in found), key=order) == sorted(plain_removal(rows, 50), key=order)


def test_takes_other_columns_and_no_rows(odd, no_rows):
    assert repeats.remove_repeats(odd).count() == odd.count()
    assert repeats.remove_repeats(no_rows).count() == 0
