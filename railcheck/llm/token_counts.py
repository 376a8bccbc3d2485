"""Token counts under a byte-level BPE tokenizer, without making the tokens.

A text is cut into words by the tokenizer's pattern.  Within a word the
adjacent pair of lowest rank is merged again and again (of equal ranks the
leftmost): pairs wait in a heap, and the symbols form a linked list, so a word
of n bytes takes O(n log n) steps however long it is.  The count is the number
of bytes less the number of merges; no token ids are made.

The counts equal those of the ``tokenizers`` library on the same file without
added begin or end tokens.  A special token's string inside a text counts as
one token, as it does there by default.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The word pattern of byte-level tokenizers.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No word goes on from a visible character to white space, so a text can be cut there.
_CUT = regex.compile(r"(?<=\S)\s")
#: Characters of a long text that are split into words at a time.
_PART_CHARS = 1 << 20
#: Words whose counts a worker remembers, and the longest of them.
_KNOWN_WORDS, _KNOWN_CHARS = 800_000, 64
#: Texts taken out of an Arrow batch at a time.
_TEXTS = 64


def default_tokenizer() -> str:
    """The tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class _Known(dict):
    """Token counts of words; one that is missing is counted, and kept unless it is long."""

    def __init__(self, count):
        self.count = count

    def __missing__(self, word: str) -> int:
        own = self.count(word)
        if len(word) <= _KNOWN_CHARS:
            self[word] = own
        return own


class TokenCounter:
    """Counts the tokens of texts with the merge ranks of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model, split = saved["model"], saved["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not (split["add_prefix_space"] or saved["normalizer"] or model.get("ignore_merges")))
        if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in saved["added_tokens"]):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        self.byte_ids = [ids[letter] for letter in _byte_letters()]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        #: Ranks of the symbols that can follow each symbol, and the symbol that a merge of each rank makes.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 1)]
        for rank, (a, b) in enumerate(pairs):
            self.ranks[ids[a]][ids[b]] = rank
        self.made = [ids[a + b] for a, b in pairs]
        special = sorted((t["content"] for t in saved["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known = _Known(self.count_word)

    def count_word(self, word: str) -> int:
        """Bytes of a word less the merges that can be made in it."""
        ids, ranks, made = self.byte_ids, self.ranks, self.made
        # The last symbol stands for the word's end; no pair has it.
        symbols = [ids[b] for b in word.encode()] + [-1]
        n = len(symbols) - 1
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # Rank and place of a pair in one number, so that the least is the leftmost of lowest rank.
        heap = [ranks[a][b] * n + k for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if b in ranks[a]]
        heapify(heap)
        merges = 0
        while heap:
            rank, left = divmod(heappop(heap), n)
            own, right = symbols[left], after[left]
            # A pair that has changed since it was pushed has another rank, or none.
            if own < 0 or ranks[own].get(symbols[right]) != rank:
                continue
            merges += 1
            own = symbols[left] = made[rank]
            symbols[right] = -1
            right = after[left] = after[right]
            before[right] = left
            rank = ranks[own].get(symbols[right])
            if rank is not None:
                heappush(heap, rank * n + left)
            if left:
                rank = ranks[symbols[before[left]]].get(own)
                if rank is not None:
                    heappush(heap, rank * n + before[left])
        return n - merges

    def _count_words(self, text: str) -> int:
        total = sum(map(self.known.__getitem__, _WORDS.findall(text)))
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        return total

    def _count_plain(self, text: str) -> int:
        total, low = 0, 0
        while len(text) - low > _PART_CHARS:
            cut = _CUT.search(text, low + _PART_CHARS)
            if cut is None:
                break
            total += self._count_words(text[low:cut.start()])
            low = cut.start()
        return total + self._count_words(text[low:] if low else text)

    def __call__(self, text: str | None) -> int:
        """Tokens of a whole text; none for NULL and for an empty text."""
        if not text:
            return 0
        found = self.special.findall(text) if self.special else []
        if not found:
            return self._count_plain(text)
        return len(found) + sum(map(self._count_plain, self.special.split(text)))


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in the column ``name``.

    A NULL or empty text has 0 tokens.  Every row returns once with all its
    columns; an existing column called ``name`` is replaced.  Rows are counted
    where they are read, without a shuffle, and a very long text is counted in
    parts.  The tokenizer file must be readable on every worker; it defaults
    to the one in TOKENIZER_DIR.
    """
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(path)
        for batch in batches:
            yield pa.array([counter(text) for k in range(0, len(batch), _TEXTS) for text in batch.slice(k, _TEXTS).to_pylist()], pa.int64())

    return docs.withColumn(name, counted("text"))
