"""Spelling variants against brute force.  All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from railcheck.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def occurrences(seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(4, 9)))
        out += [word] * rng.choice([1, 2, 5, 40, 600])
        for _ in range(8):
            k, letter = rng.randrange(len(word) + 1), rng.choice("abéz")
            out += [word[:k] + letter + word[k + rng.randint(0, 1):], word[:k] + word[k + 1:]] * rng.choice([1, 2, 3, 60])
    return out


@pytest.mark.parametrize("seed, block_rows", [(1, 2048), (2, 7)])
def test_variants_match_brute_force(spark, monkeypatch, seed, block_rows):
    monkeypatch.setattr(spellings, "BLOCK_ROWS", block_rows)
    words = occurrences(seed)
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 2}
    expected = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        expected[word] = form, n, len(near), counts.get(form)
    table = spark.createDataFrame([(w, 1) for w in [*words, None, "", "a"]], "word string, n int")
    rows = spellings.spelling_variants(table, min_length=5).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        last = r.word
        while expected[last][0]:
            last = expected[last][0]
        assert r.root == last
    assert any(r.form and r.root != r.form for r in rows)


def test_very_long_and_no_words(spark):
    long = "x" * 20000
    table = spark.createDataFrame([(long,)] * 30 + [(long[:-1],)] * 2 + [(long + "y",)] * 2 + [("y" + long[2:],)] * 2, "word string")
    assert {(len(r.word), r.n_near, r.form == long) for r in spellings.spelling_variants(table).collect()} == {
        (20000, 2, False), (19999, 2, True), (20001, 1, True), (19999, 1, False)}
    assert spellings.spelling_variants(table.limit(0)).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ab-cÉDe9xyz", "w"), (2, None, None), (3, "", None), (None, "Straße ŁÓDŹ ab", None)], "doc_id long, text string, word string")
    assert sorted((r.doc_id or 0, r.word) for r in spellings.letter_runs(docs, 2).collect()) == [
        (0, "ab"), (0, "straße"), (0, "Ód"), (1, "ab"), (1, "cÉde"), (1, "xyz")]
