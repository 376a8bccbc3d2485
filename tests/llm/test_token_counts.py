"""Token counts against the tokenizers library.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from railcheck.llm import token_counts
from railcheck.llm.token_counts import count_tokens, default_tokenizer, load_counter


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def odd_texts() -> list[str]:
    rng = random.Random(7)
    letters = "aaabcdeeinorstt  '.,\n\t09éß漢字😀  \x1c\x85" + "ÀĀ"
    return ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(400)] + [
        "It's they'll we'd I'M", "   three  spaces   ", "a" * 3000, "ab" * 1000, "x<|endoftext|>y <|endoftext|><|endoftext|>", "<|endoftext|", "\x00", "٣ ½ Ⅷ", "é" * 20]


def test_counts_equal_the_library(library):
    counter = load_counter(default_tokenizer())
    for text in odd_texts():
        assert counter(text) == library(text), text


def test_long_texts_are_counted_in_parts(library, monkeypatch):
    monkeypatch.setattr(token_counts, "_PART_CHARS", 50)
    monkeypatch.setattr(token_counts, "_KNOWN_WORDS", 20)
    counter = token_counts.TokenCounter(default_tokenizer())
    for text in ["  ".join(odd_texts()), "\n ".join(odd_texts()), "b" * 500 + " " * 200 + "c"]:
        assert counter(text) == library(text)


def test_every_row_returns_once(spark, library):
    texts = [None, "", " ", "two words", "two words", "long " * 30000]
    rows = [(k // 2, text, "old") for k, text in enumerate(texts)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted((r.doc_id or 0, r.text or "", r.n_tokens) for r in count_tokens(docs).collect())
    assert found == sorted((doc or 0, text or "", library(text) if text else 0) for doc, text, _ in rows)
    assert count_tokens(docs.limit(0)).count() == 0
