"""Groups spelling variants: words that differ from a much more frequent word by one letter.

Plan
----
1. Two words one edit apart share the first or the second half of the shorter
   one.  Every word is listed under both halves, for its own length and for
   the length below it, so only words of equal half and fitting length meet.
2. The lists are dealt to tasks in blocks of bounded size.  A list longer than
   that is cut into parts, and every two parts meet in a block of their own.
3. A block is a bit-sliced index: for each position and letter, the set of
   words that have the letter there, as bits.  A word is read against it
   letter by letter.  Four sets advance together: words that agree so far, and
   words with one letter replaced, missing or added, which compare the letter
   with the same, the previous and the next position.  Each step is a few
   operations on whole machine words of 64 vocabulary words.
4. Words are ordered by falling frequency, so the first bit of a result is the
   most frequent near word.  Blocks return one row per word, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Rows of a block, and of a part of a long list.
BLOCK_ROWS = 2048
#: Words read against a block's index at a time.
_QUERIES = 1024


def letter_runs(docs: DataFrame, min_length: int = 1, name: str = "word") -> DataFrame:
    """One row per longest run of Latin letters (to U+00FF) in ``text``, with A-Z in lower case.

    The other columns are kept.  Runs of fewer than ``min_length`` letters and
    NULL texts give no row.
    """
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    runs = docs.select(*[c for c in docs.columns if c not in ("text", name)], F.explode(found).alias(name))
    word = F.col(name)
    # `lower` would also change letters beyond Z; it is the faster one for plain words.
    lower = F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return runs.withColumn(name, lower)


def _bitsets(kinds: np.ndarray, places: np.ndarray, n_kinds: int, n_places: int) -> np.ndarray:
    """For each kind, the set of places that have it, one bit a place."""
    sets = np.zeros((n_kinds, -(-n_places // 64) * 8), np.uint8)
    np.bitwise_or.at(sets, (kinds, places >> 3), np.left_shift(1, places & 7).astype(np.uint8))
    return sets.view("<u8")


class PositionIndex:
    """Bitsets over some words for every position and letter."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        alphabet, self.letters = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
        #: A letter that no word has, for places beyond a word's end.
        self.none = len(alphabet)
        self.by_length = _bitsets(self.lengths, np.arange(len(words)), int(self.lengths.max(initial=0)) + 2, len(words))

    def at(self, position: int) -> np.ndarray:
        """For each letter, the words that have it at a position."""
        there = np.flatnonzero(self.lengths > position) if position >= 0 else np.zeros(0, np.int64)
        return _bitsets(self.letters[self.starts[there] + position], there, self.none + 1, len(self.lengths))

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words one edit away from each of the given words: those of the same or greater length, and the shorter ones."""
        lengths, starts = self.lengths[queries], self.starts[queries]
        shape = len(queries), self.by_length.shape[1]
        same = np.full(shape, ~np.uint64(0))
        replaced, missing, added = (np.zeros(shape, np.uint64) for _ in range(3))
        up, down = np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
        before, here, after = self.at(-1), self.at(0), self.at(1)
        for position in range(int(lengths.max(initial=0))):
            inside = position < lengths
            letter = np.full(len(queries), self.none)
            letter[inside] = self.letters[starts[inside] + position]
            agree, later = here[letter], after[letter]
            replaced = replaced & agree | same & ~agree
            missing = missing & before[letter] | same
            added = (added | same) & later
            same = same & agree
            ends = np.flatnonzero(lengths == position + 1)
            if len(ends):
                own, longer, shorter = (self.by_length[position + 1 + k] for k in (0, 1, -1))
                up[ends] = replaced[ends] & own | (added[ends] | same[ends]) & longer
                down[ends] = missing[ends] & shorter
            before, here, after = here, after, self.at(position + 2)
        return up, down


def _alike(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of equal value: each row's kind, and for each kind the set of its rows (none for NULL)."""
    kinds = np.unique(column.fill_null(0).to_numpy(), return_inverse=True)[1].ravel() + 1
    kinds[column.is_null().to_numpy()] = 0
    rows = np.flatnonzero(kinds)
    return kinds, _bitsets(kinds[rows], rows, int(kinds.max()) + 1, len(kinds))


def _search(table: pa.Table) -> pa.Table:
    """How many near words each word has within the lists of one block, and the most frequent of them."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    index, n = PositionIndex(table["word"].to_pylist()), len(table)
    listed, in_list = _alike(table["list"])
    # Words that share the first half too meet there, and words of one part of a long list in the part's own block.
    elsewhere = [_alike(table[column]) for column in ("half", "part") if table[column].null_count < n]
    longer = table["longer"].to_numpy()
    counts, best = np.zeros(n, np.int64), np.zeros(n, np.int64)
    by_length = np.argsort(index.lengths, kind="stable")
    for low in range(0, n, _QUERIES):
        rows = by_length[low:low + _QUERIES]
        up, down = index.near(rows)
        found = np.where(longer[rows][:, None], down, up) & in_list[listed[rows]]
        for kinds, sets in elsewhere:
            found &= ~sets[kinds[rows]]
        counts[rows] = np.bitwise_count(found).sum(1)
        first = (found != 0).argmax(1)
        bits = found[np.arange(len(rows)), first]
        # The number of bits below the lowest one that is set.
        best[rows] = first * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
    hit = np.flatnonzero(counts)
    near = pa.array(best[hit])
    return pa.table([table["word"].take(pa.array(hit)), pa.array(counts[hit]), table["n"].take(near), table["word"].take(near)],
                    names=["word", "n_near", "near_n", "near"])


def _lists(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Every word under the halves that a word one edit away may share with it."""
    word, length = F.col("word"), F.char_length("word")
    entries = []
    for longer in (False, True):
        short = length - int(longer)
        half = F.floor(short / 2).cast("int")
        first, second = F.substr(word, F.lit(1), half), F.substr(word, length - (short - half) + 1, short - half)
        entries += [F.struct(F.lit(longer).alias("longer"), F.xxhash64(short, F.lit(side), text).alias("list"), skip.alias("half"))
                    for side, text, skip in ((1, first, F.lit(None).cast("long")), (2, second, F.xxhash64(first)))]
    return (vocabulary.select("word", "n", F.inline(F.array(*entries)))
            .where(~F.col("longer") | (F.char_length("word") > min_length)))


def near_words(vocabulary: DataFrame, min_length: int = 1) -> DataFrame:
    """``word, n_near, near, near_n``: for words with near words, their number and the most frequent one.

    ``vocabulary`` has distinct words of at least ``min_length`` letters in
    ``word`` and their frequency in ``n``.  Two words are near if exactly one
    letter is inserted, deleted or replaced.  Of equally frequent near words
    the first in code-point order counts.
    """
    lists = _lists(vocabulary, min_length)
    long = lists.groupBy("list").count().where(F.col("count") > BLOCK_ROWS).select(
        "list", F.ceil(F.col("count") / BLOCK_ROWS).alias("parts"))
    dealt = lists.join(long, "list", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word", F.lit(1)), "parts"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    meeting = F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other"))
    blocks = vocabulary.count() * 4 // BLOCK_ROWS + 1
    dealt = dealt.select("word", "n", "longer", "half", meeting.alias("list"), F.when(F.col("part") != F.col("other"), F.col("part")).alias("part"))
    found = (dealt.withColumn("block", F.pmod("list", F.lit(blocks))).groupBy("block")
             .applyInArrow(_search, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from word to word ends.  Every round doubles the steps taken."""
    forms = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = cut_lineage(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10) -> DataFrame:
    """The likely intended form of every word of a corpus.

    ``words`` has one row per occurrence in the column ``word``; others are
    ignored.  Distinct words of at least ``min_length`` letters and
    ``min_count`` occurrences return once, with

    * ``n``: occurrences; ``n_near``: number of words one letter away;
    * ``form``: the most frequent near word (of equals the first in code-point
      order) if it occurs at least ``ratio`` times as often, with its count
      ``form_n``; else both are NULL;
    * ``root``: the last word reached by following forms; the word itself if
      it has none.

    NULL words are ignored; an empty table gives no rows.
    """
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = cut_lineage(counted.where(F.col("n") >= min_count))
    rare = F.col("near_n") >= F.col("n") * F.lit(ratio)
    formed = cut_lineage(vocabulary.join(near_words(vocabulary, min_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(rare, F.col("near")).alias("form"), F.when(rare, F.col("near_n")).alias("form_n")))
    roots = _last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
