"""Page reading on broken markup, and text scores that depend on the text alone.

All pages and texts are made up for the tests.
"""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from railcheck.llm import quality
from railcheck.llm.main_text import main_text


@pytest.mark.parametrize("page, text", [
    ("<p title='Bob's'>It is the article's first text.</p>", "It is the article's first text."),
    ('<p title="5" tall">First text.</p>', "First text."),
    ('<p data-class="menu">See the <span class="side">left side</span>, or <a class="nav-link" href=x>this</a>.</p>', "See the left side, or this."),
    ("<p>Shown<span hidden> and hidden</span>.<p>a < b, and b > a.", "Shown.\na < b, and b > a."),
    ("<p>Whole text.</p><p class=", "Whole text."),
])
def test_stray_quotes_and_inline_names(page, text):
    assert main_text(page) == text


def test_ratios_find_an_article_without_its_element():
    text = [f"Paragraph {k} goes on, and on; it has much to say, as long ones do." for k in range(6)]
    page = f"""<body><div><ul><li>Home<li>News<li>About</ul></div><div><h1>Title</h1>{"".join(f"<p>{t}</p>" for t in text)}</div>
      <div><ul><li>Imprint<li>Terms</ul></div></body>"""
    assert main_text(page).split("\n") == ["Title", *text]


@pytest.mark.parametrize("part", ["<p ", '<p a="', "<a", "a<", "<!--", "<span hidden>x"])
def test_time_grows_with_the_length_of_broken_pages(part):
    def seconds(size: int) -> float:
        start = time.process_time()
        main_text(part * (size // len(part)))
        return time.process_time() - start

    assert seconds(400_000) < 8 * seconds(100_000) + 0.5


def _plain_score(net: quality.Network, text: str) -> float:
    """The network applied to one text, byte by byte."""
    data = text.encode()
    at = lambda i: data[i] if 0 <= i < len(data) else 0
    window = lambda i: [at(i + k) for k in range(8)]
    flag = lambda i: float(i < len(data) and any(window(i)) and any(window(i) == window(i - lag) for lag in range(2, quality.MAX_LAG + 1)))
    length = max(1, len(data))
    response = np.array([net.bias + sum(np.append(net.bytes[at(i + k)], flag(i + k)) @ net.taps[k] for k in range(quality.WIDTH)) for i in range(length)])
    blocks = -(-length // quality.BLOCK)
    chunks = [response[s * quality.BLOCK:s * quality.BLOCK + quality.CHUNK].max(0) for s in range(0, max(1, blocks - 1), 3)]
    return float(1 / (1 + np.exp(-(np.maximum(chunks, 0).mean(0) @ net.out + net.base))))


def test_scores_match_a_plain_convolution_in_any_batch():
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab é$", k=rng.randint(1, 500))) for _ in range(40)]
    net = quality.train(texts, np.arange(40) % 2.0, epochs=2)
    asked = ["Thank you", "Thank you", "Thank you", "", "x", "ab" * 40, "\0\0a", *texts[:8], "Thank you"]
    got = quality.Scorer(net)(pa.array(asked))
    assert np.allclose(got, [_plain_score(net, text) for text in asked], atol=1e-4)
    assert np.ptp(got[[0, 1, 2, -1]]) < 1e-6
