from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up rows: nulls, empties, copies, long words, special-token markup and odd white space."""
    base = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix strange purple potions. " * 3
    long = " ".join(f"word{i % 977} and" for i in range(30_000))
    texts = [None, "", " ", "\n\n", "a", base, base, base.upper(), base + "Extra.", base.replace("wizards", "witches")]
    texts += ["x" * 5000, "<|endoftext|> tail <|endoftext|>", "tab\t \n  runs  of\r\nspace ", "ΣΑΣ İstanbul ǅ é 가", long]
    texts += [f"Shared footer line\n own line {i} stays here." for i in range(12)]
    return [*enumerate(texts), (None, base), (None, None)]


@pytest.fixture(scope="session")
def odd(spark, odd_texts):
    """The odd rows with further columns, some named like those that operators add."""
    rows = [(i, text, "en", i, 1.0, "x") for i, text in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines long, score double, part string")


@pytest.fixture(scope="session")
def no_rows(odd):
    return odd.where("false")


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
