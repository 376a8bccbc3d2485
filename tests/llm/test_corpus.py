"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railcheck.llm import main_text, pieces, pitman_yor, quality, warc
from railcheck.llm.decontaminate import drop_leaked, find_leaks
from railcheck.llm.fingerprints import distance, edit_likeness, near_fingerprints
from railcheck.llm.passages import remove_repeated_passages
from railcheck.llm.shards import assign_shards, permuted
from railcheck.llm.similar import _teams, similar_groups
from railcheck.llm.words import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def corpus(seed: int = 3) -> list[tuple[int, str | None]]:
    """Random texts with copies, near copies, a shared passage, repeated lines and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéüß", k=rng.randint(2, 7))) for _ in range(400)]
    make = lambda n: rng.choices(words, k=n)
    texts: list[str | None] = [" ".join(make(rng.randint(1, 200))) for _ in range(60)]
    base, passage = make(150), " ".join(make(40))
    for _ in range(15):
        own = list(base)
        for k in rng.sample(range(150), rng.randint(0, 12)):
            own[k] = rng.choice(words)
        texts.append(" ".join(own).title() if rng.random() < 0.3 else " ".join(own))
    texts += [texts[0], texts[0], texts[61], f"{texts[5]}\n{passage}\t{texts[6]}", f"{passage} {texts[7]}", "la " * 90, "la la la", "la la la"]
    texts += [None, "", " \n ", "one", "One", "\x00 \x85   x"]
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string").withColumn("start", F.lit("extra"))


def test_repeated_passages_match_brute_force(docs):
    seen, expected = set(), {}
    for doc, text in corpus():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[doc] = len(words), sum(gone), [w for w, g in zip(words, gone) if not g]
    rows = remove_repeated_passages(docs, sketch_bits=16).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in rows} == expected
    assert all(r.start == "extra" for r in rows)


def test_similar_groups_match_brute_force(docs):
    sets, root = {}, {}
    for doc, text in corpus():
        words = lower(text)
        sets[doc] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[doc] = doc
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert found == {doc: (len(sets[doc]), root[doc]) for doc in sets}


def test_documents_that_never_meet_are_not_compared():
    """Each document meets the next on a shingle of their own; the chain stays cut into pairs."""
    rows = [(k, 0, 0, 0, doc, 0, 9, bytes(64)) for k in range(50) for doc in (k, k + 1)]
    names = ["shingle", "low", "high", "block", "doc", "place", "size", "sketch"]
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)
    found = [tuple(r.values()) for b in _teams(80)(iter([batch])) for r in b.to_pylist()]
    assert sorted(found) == [(k, doc) for k in range(50) for doc in (k, k + 1)]


def test_leaks_match_brute_force(spark, docs):
    texts = dict(corpus())
    items = [(1, " ".join(texts[15].split()[3:40]).upper() if texts[15] else ""), (2, "too short"), (3, None), (4, " ".join(texts[70].split()[:30])),
             (5, " ".join(texts[20].split()[1:4])), (6, "LA la"), (7, " ")]
    table = spark.createDataFrame(items, "item_id long, text string")
    shingles = lambda t, n=5: {tuple(w[k:k + n]) for w in [lower(t)] for k in range(len(w) - n + 1)}
    expected = {(doc, item) for item, t in items for n in [min(5, len(lower(t)))] for doc, text in texts.items()
                if n and len(shingles(t, n) & shingles(text, n)) >= 0.8 * len(shingles(t, n))}
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()} == expected
    assert drop_leaked(docs, table).count() == len(texts) - len({doc for doc, _ in expected})
    assert find_leaks(docs, table.limit(0)).count() == 0


def test_quality_on_held_out_texts():
    rng = random.Random(5)
    good = lambda: " ".join("".join(rng.choices(["an", "der", "ti", "on", "le"], k=3)) for _ in range(rng.randint(5, 80)))
    texts = [good() if k % 2 else re.sub(" ", "$$$ ", good()) for k in range(600)]
    labels = np.arange(600) % 2
    scorer = quality.Scorer(quality.train(texts[:400], labels[:400].astype(float), epochs=4))
    assert ((scorer(pa.array(texts[400:])) >= 0.5) == labels[400:]).mean() > 0.95
    odd = [None, "", "x", texts[0] * 50]
    together = scorer(pa.array(odd))
    assert np.allclose(together, [scorer(pa.array([t], pa.string()))[0] for t in odd]) and together[0] == together[1]


def test_quality_learns_from_all_excerpts_of_any_script(spark):
    texts = ["short", "Ж" * 900, "".join(chr(0x4E00 + k) for k in range(3000))]
    found = [bytes(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "text string").select(quality._excerpts(F.col("text"))).collect()]
    length = quality.TRAIN_EXCERPTS * quality.CHUNK
    assert [len(x) for x in found] == [5, length, length]
    assert all(x[-quality.CHUNK:] == t.encode()[-quality.CHUNK:] for x, t in zip(found[1:], texts[1:]))


def test_pieces_equal_the_library_and_decode_back():
    from sentencepiece import SentencePieceProcessor

    path = pieces.default_model()
    own, library = pieces.load_pieces(path), SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "  Hello   world\n\tthe é ﬁ Ａ ", "日本語 😀😀 x", "</s> <0x0A>", "a" * 300, " " * 50 + "b" + " " * 33, "\x00a"]
    texts += [text for _, text in corpus()]
    ids = pieces.encode(texts, own)
    assert ids.to_pylist() == [None if t is None else library.encode(t) for t in texts]
    assert pieces.decode(ids, own).to_pylist() == texts


def test_main_text_leaves_out_everything_else():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Menu</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies. Accept, please.</p></div><article><h1>Short &amp; sweet</h1>
      <p><b>First   long paragraph, with words; and points.<br><p>Second one &#233;.<form><p>Sign up</p></form><aside><p>Aside.</p></aside>
      <section class="comments"><p>A reader says, at length, that this is all wrong.</p></section></article><footer>&copy; x</footer></body></html>"""
    assert main_text.main_text(page) == "Short & sweet\nFirst long paragraph, with words; and points.\nSecond one é."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<script>var a='</p>'") == ""


@pytest.mark.parametrize("around", ["article", "div", "main"])
@pytest.mark.parametrize("inner", ["<div>{}</div>", "<section><div>{}</div></section>", "<blockquote>{}</blockquote>", "<ul><li>{}</ul>", "<table><tr><td>{}</table>"])
def test_main_text_keeps_what_surrounds_a_long_part(around, inner):
    long = [f"Paragraph {k} goes on, and on; it has much to say, as long ones do, about nothing at all." for k in range(10)]
    part = inner.format("".join(f"<p>{text}</p>" for text in long))
    page = f"<body><nav>Menu</nav><{around}><h1>Title</h1><p>Intro.</p>{part}<p>The end.</p></{around}><footer>f</footer></body>"
    assert main_text.main_text(page).split("\n") == ["Title", "Intro.", *long, "The end."]


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', "form id=aspnetForm", 'div id="page-widget"><div class="promo-on"'])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_main_text_opens_wrappers_around_the_article(wrapper, element):
    page = f"""<body><div class="logo">Site</div><{wrapper}><{element}><h1>Title</h1><p>The article says, in a few words, what it is about.</p>
      <p>It goes on, and then it ends.</p></{element}><div class="sidebar"><p>Links, and more.</p></div><form><p>Search</p></form>
      <div id="comments" class="comments-area"><p>{"A reader says, at length, that this is wrong. " * 20}</p></div></{wrapper.split()[0]}></body>"""
    assert main_text.main_text(page) == "Title\nThe article says, in a few words, what it is about.\nIt goes on, and then it ends."


def test_main_text_leaves_out_teasers_and_comments():
    text = "The article says, in a few words, what it is about."
    page = """<body><div class="text"><h1>Title</h1><p>{0}</p></div><div class="related"><article>One</article><article>Two</article></div>
      <div class="comments"><p>{1}</p></div></body>"""
    assert main_text.main_text(page.format(text, "A reader says, at length, that this is wrong. " * 20)) == f"Title\n{text}"


def test_fingerprints(spark, docs):
    rows = edit_likeness(docs).orderBy(F.desc("doc_id")).collect()
    texts = dict(corpus())
    assert [r.doc_id for r in rows] == sorted(texts, reverse=True)
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and r.n_chars == len(texts[r.doc_id] or "")
    rng = random.Random(1)
    codes = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(60)]
    codes += [(a ^ 1 << rng.randrange(63), b ^ 1 << rng.randrange(63)) for a, b in codes] + [(a ^ 7 << 60, b) for a, b in codes[:5]]
    found = spark.createDataFrame(codes, "high long, low long")
    expected = sum(((a ^ c).bit_count() + (b ^ d).bit_count()) <= 3 for k, (a, b) in enumerate(codes) for c, d in codes[:k])
    near = near_fingerprints(found, 3)
    assert near.count() == near.distinct().count() == expected
    assert near.where(distance(("high", "low"), ("high2", "low2")) > 3).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "u", "é" * 600), (2, None, "é" * 600), (3, "a\r\nb", "short"), (4, "u", "short"), (5, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, str(tmp_path))
    rows = {r.page_id: r for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        1: ("revisit", 2, 1200), 2: ("response", None, 1200), 3: ("response", None, 5), 4: ("response", None, 5), 5: ("response", None, 0)}
    assert bytes(rows[2].payload).decode() == "é" * 600


def test_archives_keep_pages_without_id(spark, tmp_path):
    pages = [(None, "u", "é" * 600), (None, "v", "é" * 600), (3, "w", "é" * 600), (None, None, None)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = warc.read_archives(index, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.record_type, r.payload_bytes) for r in rows) == [
        (0, "response", 0), (0, "response", 1200), (0, "response", 1200), (3, "response", 1200)]


@pytest.mark.parametrize("n", [1, 2, 24, 25, 1003])
def test_permutation_and_shards(spark, n):
    numbers = spark.range(n)
    assert sorted(r.x for r in numbers.select(permuted(F.col("id"), n).alias("x")).collect()) == list(range(n))
    slots: dict[int, list[int]] = {}
    for r in assign_shards(numbers, ["id"], 7).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert n < 7 or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_language_model(docs):
    rows = {r.doc_id: r for r in pitman_yor.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    texts = {doc: [*lower(text), "\n"] for doc, text in corpus()}
    counts: dict[str, int] = {}
    for doc, words in texts.items():
        for word in words if doc % 5 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for doc, words in texts.items():
        row = rows[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        assert row.score < 0


def test_language_model_knows_order_and_spelling(spark):
    lines = ["the train leaves the old station at noon", "a late train waits near the old bridge", "the station master waits at the bridge"]
    tried = [lines[0], "noon old the at station leaves train the", "the stationed", "the qxzvkjwpy"]
    rows = [(k, text) for k, text in enumerate(tried)] + [(10 + k, lines[k % 3]) for k in range(30)]
    scores = {r.doc_id: r.score for r in pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 10).collect()}
    assert scores[0] > scores[1] + 3
    assert scores[2] > scores[3] + 1


def test_language_model_returns_every_row(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b c"), (None, "a"), (None, None)], "doc_id long, text string")
    found = pitman_yor.score_texts(rows, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 2), (1, 3), (1, 4)]


def test_word_sequences_take_little_room():
    # Made-up words, three quarters of them from a small vocabulary.
    rng = np.random.default_rng(1)
    said = np.where(rng.random(400_000) < 0.75, rng.integers(0, 500, 400_000), rng.integers(0, 50_000, 400_000))
    texts = [" ".join(f"w{x}" for x in part) for part in np.split(said, 800)]
    parts = [(*pitman_yor._counted(x), pa.array(range(x.first_row, x.first_row + len(x))), np.ones(len(x))) for x in text_slices(pa.array(texts))]
    row = pitman_yor._joined(0, parts)
    packed = row["data"][0].as_py()
    assert len(packed) < 3 * len(said)
    held = pitman_yor.Slice(packed, 5)
    words = np.array([x.decode() for x in held.words.to_pylist()])
    assert [" ".join(words[held.line[held.doc == k]]) for k in range(800)] == [f"{text} \n" for text in texts]


@pytest.mark.parametrize("kind", "Bilfd")
def test_packed_numbers_come_back(kind):
    numbers = np.array([0, 1, 200, 7, 7]).astype(kind)
    assert [x.tolist() for x in pitman_yor.unpack(pitman_yor.pack(numbers, numbers[:0]), kind * 2)] == [numbers.tolist(), []]


def test_context_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    before2, before, word = (x.ravel() for x in np.meshgrid(*[np.arange(6)] * 3))
    base = np.array([0.3, 0.25, 0.2, 0.15, 0.07, 0.03])
    scores = pitman_yor.context_scores(before2, before, word, rng.poisson(2, len(word)), base[word])
    assert np.bincount(before2 * 6 + before, 10 ** scores) == pytest.approx(np.ones(36))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert remove_repeated_passages(none, sketch_bits=16).count() == similar_groups(none).count() == edit_likeness(none).count() == 0
    assert pitman_yor.score_texts(none, F.lit(True)).count() == assign_shards(none.select("doc_id"), ["doc_id"]).count() == 0
