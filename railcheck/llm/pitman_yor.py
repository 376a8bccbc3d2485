"""Log probability of texts under a hierarchical Pitman-Yor language model.

Each context of up to two words before a word is a restaurant in the
Chinese-restaurant picture: its customers are the words seen there, seated at
tables, and every table sends one customer to the restaurant of the context
that is one word shorter.  Above them stands the distribution of words without
context, learned from the counts of all words, and above that the spelling: a
hierarchy of the same kind over the bytes of a word, with contexts of up to
``ORDER`` bytes.  So a word never seen still has the probability of its spelling.

Seating is sampled by Gibbs sweeps: restaurant after restaurant is emptied and
seated again given the state of all others.  A word's probability is the mean
over the sweeps after the burn-in.

The corpus is cut into slices of whole texts, each with a list of its words.
The lists are dealt out by word, to count each word in the whole corpus and to
number it; common words get small numbers.  Then every word of every text is
dealt out with the two before it, by the word just before, so that a context
and all longer ones that end with it meet in one task, which seats them, scores
their words and adds up the scores by document.  The number of these groups
grows with the corpus.  Only the spelling restaurants travel to all tasks;
their contexts are hashed to ``2 ** CONTEXT_BITS`` restaurants per length.

Word sequences are by far the most data, so they travel as compressed bytes
(see :func:`pack`), which take a fifth of the room of lists of hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import output_dir
from .words import Texts, mix, split_words, text_slices

ORDER = 4
CONTEXT_BITS = 13
DISCOUNT = 0.6
STRENGTH = 1.0
WORD_STRENGTH = 100.0
SWEEPS = 6
BURN_IN = 3
#: Bytes and the end of a word.
_SYMBOLS = 257
#: The end of a text counts as a word; no other word holds a line feed.
_END = b"\n"
#: A slice ends with the text that brings it to this many bytes.
_SLICE = 4 << 20
#: Numbers of a slice or of its share in a group, packed; ``ids`` are its documents where they are needed.
_ROW = "slice long, part long, ids array<long>, data binary"
_DISHES = "level long, code long, up long, customers long"
#: Words that one group counts, and word sequences that one group of contexts holds, on average.
_WORDS, _GROUP = 150_000, 1_000_000


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes.  The first bytes of all numbers lie together, then the second ones: small numbers take little room."""
    planes = [np.ascontiguousarray(np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T).ravel() for x in arrays]
    data = np.concatenate([np.array([len(x) for x in arrays], np.int64).view(np.uint8), *planes])
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(packed: bytes, kinds: str) -> list[np.ndarray]:
    """The arrays given to :func:`pack`; ``kinds`` has a type character for each."""
    data = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), np.uint8)
    found, at = [], 8 * len(kinds)
    for kind, n in zip(kinds, data[:at].view(np.int64)):
        size = np.dtype(kind).itemsize
        found.append(np.ascontiguousarray(data[at:at + n * size].reshape(size, n).T).ravel().view(kind))
        at += n * size
    return found


def _short(x: np.ndarray) -> np.ndarray:
    """Numbers rounded to 16 binary digits (within a hundred-thousandth), whose last byte is zero and so takes no room."""
    return ((x.astype(np.float32).view(np.uint32) + np.uint32(128)) & np.uint32(0xFFFFFF00)).view(np.float32)


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column without NULLs."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def spelling(words: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every byte and end of the words: its word, its symbol, and the restaurant of each context length."""
    data, offsets = _binary(words)
    lengths = np.diff(offsets) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    symbols = np.full(len(word), _SYMBOLS - 1, np.int64)
    symbols[place < lengths[word] - 1] = data
    contexts, code = [np.zeros(len(word), np.int64)], np.zeros(len(word), np.uint64)
    for k in range(1, ORDER + 1):
        before = np.full(len(word), 300, np.uint64)
        before[k:][place[k:] >= k] = symbols[:-k][place[k:] >= k]
        code = mix(code * np.uint64(512) + before + np.uint64(1))
        contexts.append((code >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64))
    return word, symbols, contexts


def seat(customers: np.ndarray, expected: np.ndarray, tables: np.ndarray, room: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers are seated again one after the other.

    The next customer opens a table in proportion to ``(STRENGTH + DISCOUNT *
    tables of the restaurant) * expected``, against ``seated - DISCOUNT *
    tables of the dish`` for joining one.  The first 32 customers are seated
    singly, later ones in groups of a sixteenth of those seated, within which
    the chance hardly changes.
    """
    others = np.bincount(room, tables)[room] - tables
    own, seated = np.ones(len(customers)), np.ones(len(customers))
    while True:
        at = np.flatnonzero(seated < customers)
        if not len(at):
            return own
        group = np.minimum(customers[at] - seated[at], np.where(seated[at] < 32, 1, seated[at] // 16))
        new = (STRENGTH + DISCOUNT * (others[at] + own[at])) * expected[at]
        own[at] += rng.binomial(group.astype(np.int64), new / (new + seated[at] - DISCOUNT * own[at]))
        seated[at] += group


@dataclass
class Model:
    """Spelling restaurants by context length, one array row per sample, and the word restaurant.

    A dish adds ``own`` to its probability, and the parent's probability
    counts ``share`` of its restaurant.
    """

    codes: list[np.ndarray]
    own: list[np.ndarray]
    share: list[np.ndarray]
    total: int
    types: int
    discount: float

    def spell(self, words: pa.Array) -> np.ndarray:
        """Probability of each word's spelling, averaged over the samples."""
        word, symbols, contexts = spelling(words)
        # Most words share their short sequences of bytes; each is looked up once.
        code = symbols
        for context in contexts[1:]:
            code = code << CONTEXT_BITS | context
        _, first, same = np.unique(code, return_index=True, return_inverse=True)
        symbols, contexts = symbols[first], [x[first] for x in contexts]
        p = np.full((len(self.own[0]), len(first)), 1 / _SYMBOLS)
        for k, codes in enumerate(self.codes):
            wanted = contexts[k] * _SYMBOLS + symbols
            at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            p *= self.share[k][:, contexts[k]]
            p += np.where(codes[at] == wanted, self.own[k][:, at], 0)
        return np.mean([np.exp(np.bincount(word, np.log(row)[same], minlength=len(words))) for row in p], axis=0)

    def log10(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Log probability of each word without context, seen ``counts`` times in training."""
        spelled = np.maximum(self.spell(words), 1e-300)
        seen = np.maximum(counts - self.discount, 0)
        return np.log10((seen + (WORD_STRENGTH + self.discount * self.types) * spelled) / (WORD_STRENGTH + self.total))


def sample(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], seed: int = 1) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Gibbs sampling of the spelling restaurants.

    ``levels[k]`` holds the dishes of contexts of k bytes: sorted codes
    ``restaurant * 257 + symbol``, the code of the dish one level up, and the
    customers (used for the longest contexts only; others are fed by tables).
    """
    rng, rooms = np.random.default_rng(seed), 1 << CONTEXT_BITS
    codes = [level[0] for level in levels]
    up = [np.searchsorted(codes[max(k - 1, 0)], level[1]) if k else np.zeros(len(level[0]), np.int64) for k, level in enumerate(levels)]
    room = [c // _SYMBOLS for c in codes]
    tables = [np.ones(len(c)) for c in codes]
    customers = [np.maximum(np.bincount(up[k + 1], minlength=len(c)), 1).astype(float) if k < ORDER else levels[k][2].astype(float) for k, c in enumerate(codes)]
    own, share = [[] for _ in codes], [[] for _ in codes]
    for sweep in range(SWEEPS):
        for k in range(ORDER, -1, -1):
            expected = np.full(len(codes[0]), 1 / _SYMBOLS)
            for level in range(k):
                guests, opened = (np.bincount(room[level], x[level])[room[level]] for x in (customers, tables))
                expected = (customers[level] - DISCOUNT * tables[level] + (STRENGTH + DISCOUNT * opened) * expected) / (STRENGTH + guests)
                expected = expected[up[level + 1]]
            tables[k] = seat(customers[k], expected, tables[k], room[k], rng)
            if k:
                customers[k - 1] = np.maximum(np.bincount(up[k], tables[k], minlength=len(codes[k - 1])), 1)
        if sweep >= BURN_IN:
            for k in range(ORDER + 1):
                guests, opened = (np.bincount(room[k], x[k], minlength=rooms) for x in (customers, tables))
                own[k].append((customers[k] - DISCOUNT * tables[k]) / (STRENGTH + guests[room[k]]))
                share[k].append((STRENGTH + DISCOUNT * opened) / (STRENGTH + guests))
    return codes, [np.array(x) for x in own], [np.array(x) for x in share]


def _counted(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of some texts and their hashes; then all words in order, each text followed by its end."""
    words = split_words(texts, lower=True)
    hashes, first, word = np.unique(words.hash, return_index=True, return_inverse=True)
    lengths = (words.end - words.start)[first]
    ends = np.cumsum(lengths)
    data = texts.data[np.repeat(words.start[first] - (ends - lengths), lengths) + np.arange(lengths.sum())]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    line = np.full(len(word) + len(texts), len(first))
    line[np.arange(len(word)) + words.text_of()] = word
    return _words(data, lengths), hashes, line


def _words(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _rows(rows: list[tuple[int, int, pa.Array | None, bytes]]) -> pa.Table:
    """Rows of slice, part, ids and data."""
    ids = pa.array([None if x[2] is None else x[2].to_pylist() for x in rows], pa.list_(pa.int64()))
    return pa.table({"slice": pa.array([x[0] for x in rows], pa.int64()), "part": pa.array([x[1] for x in rows], pa.int64()),
                     "ids": ids, "data": pa.array([x[3] for x in rows], pa.binary())})


def _joined(number: int, parts: list[tuple]) -> pa.Table:
    """The row of a slice whose texts were read in parts; ``part`` is the number of its words."""
    spelled, hashes, lines, ids, learn = zip(*parts)
    merged = np.concatenate(hashes)
    _, first, same = np.unique(merged, return_index=True, return_inverse=True)
    own, end = np.split(same, np.cumsum([len(x) for x in hashes])[:-1]), len(first)
    line = np.concatenate([np.append(x, end)[line] for x, line in zip(own, lines)])
    # Common words come first; the last word is the end of every text.
    order = np.argsort(-np.bincount(line, minlength=end + 1)[:end], kind="stable")
    place = np.full(end + 1, end, np.int32)
    place[order] = np.arange(end)
    data, offsets = _binary(pa.concat_arrays([pa.concat_arrays(spelled).take(pa.array(first[order])), pa.array([_END], pa.large_binary())]))
    row = _rows([(number, end + 1, pa.concat_arrays(ids), pack(data, np.diff(offsets).astype(np.int32), place[line], np.concatenate(learn).astype(np.uint8)))])
    return row.append_column("tokens", pa.array([len(line)], pa.int64()))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: a row per slice of texts, read again by :class:`Slice`."""
    number, parts, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        ids, learn = batch.column(1), batch.column(2).to_numpy(zero_copy_only=False)
        for texts in text_slices(batch.column(0)):
            rows = slice(texts.first_row, texts.first_row + len(texts))
            parts.append((*_counted(texts), ids[rows], learn[rows]))
            size += len(texts.data)
            if size >= _SLICE:
                yield from _joined(number, parts).to_batches()
                number, parts, size = number + 1, [], 0
    if parts:
        yield from _joined(number, parts).to_batches()


class Slice:
    """A slice's distinct ``words``, the places in them of all words of its texts (``line``), and each one's text (``doc``).

    ``learn`` tells which texts are for training.  ``order`` sorts the words
    by the group that counts them, and ``bounds`` are the groups' places in it.
    """

    def __init__(self, packed: bytes, groups: int) -> None:
        data, lengths, self.line, self.learn = unpack(packed, "BiiB")
        self.words, self.end = _words(data, lengths), len(lengths) - 1
        ends = self.line == self.end
        self.doc = np.cumsum(ends) - ends
        offsets = np.concatenate([[0], np.cumsum(lengths[:-1], dtype=np.int64)])
        hashes = np.append(split_words(Texts(0, data[:-1], offsets)).hash, np.uint64(1))
        group = (mix(hashes) % np.uint64(groups)).astype(np.int64)
        # In alphabetical order, as neighbours with the same beginning take less room.
        sorted_words = pa.compute.sort_indices(self.words).to_numpy()
        self.order = sorted_words[np.argsort(group[sorted_words], kind="stable")]
        self.bounds = np.searchsorted(group[self.order], np.arange(groups + 1))


def _dealt_words(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task: the words of each slice and their counts in training texts, by the group that counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch["slice"].to_pylist(), batch["data"]):
                held = Slice(packed.as_py(), groups)
                learned = np.bincount(held.line, held.learn[held.doc], held.end + 1).astype(np.int64)[held.order]
                words, rows = held.words.take(pa.array(held.order)), []
                for part in np.flatnonzero(np.diff(held.bounds)):
                    low, high = held.bounds[part:part + 2]
                    data, offsets = _binary(words[low:high])
                    rows.append((number, int(part), None, pack(data, np.diff(offsets).astype(np.int32), learned[low:high])))
                yield from _rows(rows).to_batches()

    return run


def _ranked(rows: pa.Table) -> pa.Table:
    """Task: rank and training count of the words of one group, for each slice that holds some; under slice -1 their spelling dishes."""
    rows, part = rows.sort_by("slice"), rows["part"][0].as_py()
    data, lengths, learned = zip(*(unpack(x.as_py(), "Bil") for x in rows["data"]))
    found = _words(np.concatenate(data), np.concatenate(lengths)).dictionary_encode()
    place = found.indices.to_numpy()
    seen = np.bincount(place, np.concatenate(learned)).astype(np.int64)
    rank = np.empty(len(seen), np.int64)
    rank[np.argsort(-seen, kind="stable")] = np.arange(len(seen))
    cuts = np.cumsum([0, *map(len, lengths)])
    out = [(x, part, None, pack(rank[place[low:high]], seen[place[low:high]])) for x, low, high in zip(rows["slice"].to_pylist(), cuts, cuts[1:])]
    if seen.any():
        out.append((-1, part, None, _dishes(found.dictionary.filter(pa.array(seen > 0)), seen[seen > 0])))
    return _rows(out)


def _dishes(words: pa.Array, seen: np.ndarray) -> bytes:
    """Spelling dishes of distinct words, and under level -1 the totals of tokens, words, and words seen once and twice."""
    _, symbols, contexts = spelling(words)
    parts = [(np.full(4, -1), np.arange(4), np.zeros(4, np.int64), np.array([seen.sum(), len(seen), (seen == 1).sum(), (seen == 2).sum()]))]
    for k in range(ORDER + 1):
        codes, first, counts = np.unique(contexts[k] * _SYMBOLS + symbols, return_index=True, return_counts=True)
        parts.append((np.full(len(codes), k), codes, (contexts[max(k - 1, 0)] * _SYMBOLS + symbols)[first], counts))
    return pack(*(np.concatenate(x).astype(np.int64) for x in zip(*parts)))


def _listed_dishes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["data"]:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in unpack(packed.as_py(), "llll")], ["level", "code", "up", "customers"])


def fit(dishes: DataFrame) -> Model:
    """Learn from the packed spelling dishes of distinct words.

    A word's first table in the word restaurant sends it to the spelling
    once; further tables are so rare that they are left out.
    """
    rows = (dishes.mapInArrow(_listed_dishes, _DISHES).groupBy("level", "code")
            .agg(F.min("up").alias("up"), F.sum("customers").alias("customers")).toPandas().sort_values(["level", "code"]))
    level = {k: tuple(x[c].to_numpy() for c in ("code", "up", "customers")) for k, x in rows.groupby("level")}
    if -1 not in level:  # nothing to learn from: every byte is equally likely
        flat = [np.zeros((1, n)) for n in (1, 1 << CONTEXT_BITS)]
        return Model([np.array([-1])] * (ORDER + 1), [flat[0]] * (ORDER + 1), [flat[1] + 1] * (ORDER + 1), 0, 0, 0.5)
    total, types, once, twice = (int(x) for x in level[-1][2])
    return Model(*sample([level[k] for k in range(ORDER + 1)]), total, types, min(0.95, max(0.05, once / max(1, once + 2 * twice))))


def _sequences(sent: Broadcast, word_groups: int, groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Task: all words of a slice with the two before them, dealt out by the word just before.

    ``counted`` has the ranks and training counts of the slice's words.  A
    row of its own, under a negative part, has the tokens, known tokens and
    base score of the slice's documents.
    """

    def run(held: pa.Table, counted: pa.Table) -> pa.Table:
        model, name, own = sent.value, held["slice"][0].as_py(), Slice(held["data"][0].as_py(), word_groups)
        counted = counted.sort_by("part")
        found = [unpack(x.as_py(), "ll") for x in counted["data"]]
        # A word's number is made of its rank in the group that counted it and of that group.
        found = [(rank * word_groups + part, seen) for part, (rank, seen) in zip(counted["part"].to_pylist(), found)]
        number, seen = np.empty((2, own.end + 1), np.int64)
        number[own.order], seen[own.order] = (np.concatenate(x) for x in zip(*found))
        base = np.log10((seen + 0.1) / (model.total + 0.1 * (model.types + 1)))
        sums = [np.bincount(own.doc, x[own.line], len(own.learn)) for x in (np.ones(len(seen)), seen > 0, base)]
        rows = [(name, -1 - name, held["ids"][0].values, pack(*sums))]

        # Words are renamed in the order of their numbers, as sorted numbers take less room.
        by_number = np.argsort(number)
        rank = np.empty(len(number), np.int64)
        rank[by_number] = np.arange(len(number))
        number, score = number[by_number], _short(model.log10(own.words, seen)[by_number])
        word, end = rank[own.line], rank[own.end]
        # The end of a text also stands before its first word.
        before, before2 = np.full((2, len(word)), end)
        before[1:] = word[:-1]
        before2[1:] = np.where(before[1:] == end, end, before[:-1])
        group = (mix(number.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort((group[before] * len(number) + before) * len(number) + before2, kind="stable")
        bounds = np.searchsorted(group[before[order]], np.arange(groups + 1))
        text = (own.doc * 2 + own.learn[own.doc]).astype(np.int32)
        for part in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[part]:bounds[part + 1]]
            said, place = np.unique(word[at], return_inverse=True)
            rows.append((name, int(part), None, pack(np.diff(number[before[at]], prepend=0), number[before2[at]], place.astype(np.int32),
                                                     text[at], np.diff(number[said], prepend=0), score[said])))
        return _rows(rows)

    return run


def context_scores(before2: np.ndarray, before: np.ndarray, word: np.ndarray, trained: np.ndarray, base: np.ndarray, seed: int = 1) -> np.ndarray:
    """Log probability of each word after the two before it.

    ``trained`` counts the sequence in training, where equal sequences are
    added up, and ``base`` is the word's probability without context.  All
    sequences with the same ``before`` must be given together.
    """
    number = lambda x, y: np.unique(x * (int(y.max()) + 1) + y, return_index=True, return_inverse=True)[1:]
    short, far, said = (np.unique(x, return_inverse=True)[1] for x in (before, before2, word))
    at2, dish2 = number(short, said)
    _, long = number(short, far)
    at3, dish3 = number(long, said)
    rooms, up, base = (short[at2], long[at3]), dish2[at3], base[at2]
    customers = [None, np.bincount(dish3, trained)]
    tables = [None, np.minimum(customers[1], 1)]
    customers[0] = np.bincount(up, tables[1])
    tables[0] = np.minimum(customers[0], 1)

    def probability(k: int, expected: np.ndarray) -> np.ndarray:
        guests, opened = (np.bincount(rooms[k], x[k])[rooms[k]] for x in (customers, tables))
        return (customers[k] - DISCOUNT * tables[k] + (STRENGTH + DISCOUNT * opened) * expected) / (STRENGTH + guests)

    rng, total = np.random.default_rng(seed), np.zeros(len(up))
    for sweep in range(SWEEPS):
        tables[1] = np.minimum(seat(customers[1], probability(0, base)[up], tables[1], rooms[1], rng), customers[1])
        customers[0] = np.bincount(up, tables[1])
        tables[0] = np.minimum(seat(customers[0], base, tables[0], rooms[0], rng), customers[0])
        if sweep >= BURN_IN:
            total += probability(1, probability(0, base)[up])
    return np.log10(total / (SWEEPS - BURN_IN))[dish3]


def _seated(rows: pa.Table) -> pa.Table:
    """Scores of the words of one group of contexts, added up by document for each slice that holds some."""
    part = rows["part"][0].as_py()
    if part < 0:
        return rows
    rows, parts = rows.sort_by("slice"), []
    for packed in rows["data"]:
        before, before2, place, text, said, base = unpack(packed.as_py(), "lliilf")
        parts.append((before2, np.cumsum(before), np.cumsum(said)[place], text & 1, base[place], text >> 1))
    *sequences, base, doc = (np.concatenate(x) for x in zip(*parts))
    scores, out, low = context_scores(*sequences, 10.0 ** base.astype(float), seed=part), [], 0
    for name, own in zip(rows["slice"].to_pylist(), parts):
        docs, place = np.unique(own[-1], return_inverse=True)
        sums = np.bincount(place, scores[low:low + len(place)])
        out.append((name, part, None, pack(np.diff(docs, prepend=0).astype(np.int32), _short(sums))))
        low += len(place)
    return _rows(out)


def _document_sums(rows: pa.Table) -> pa.Table:
    """Task: tokens, known tokens, base score and model score of a slice's documents."""
    rows = rows.sort_by("part")
    tokens, known, base = unpack(rows["data"][0].as_py(), "ddd")
    score = np.zeros(len(tokens))
    for packed in rows["data"][1:]:
        docs, sums = unpack(packed.as_py(), "if")
        score[np.cumsum(docs)] += sums
    return pa.table({"doc_id": rows["ids"][0].values, "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64), "base_score": base, "score": score})


def _stored(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as Parquet and read again; takes far less room than a checkpoint.

    Spark reads thousands of rows of a file at once, so rows as large as
    slices need files of few rows.
    """
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    The model learns from rows where ``learn`` is true.  ``score`` is the
    log10 probability of the whole text (A-Z read as a-z), with its end as a
    last token; ``base_score`` is that of an additively smoothed unigram
    model.  A NULL text counts as empty.  Every row of ``docs`` gives one row,
    also where ``doc_id`` is NULL or repeats.  Word counts are kept in the
    shared output folder.
    """
    texts = docs.select("text", F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"))
    folder = f"{output_dir(docs.sparkSession, 'language-model')}/{uuid.uuid4().hex}"
    slices = _stored(texts.mapInArrow(_slices, f"{_ROW}, tokens long"), f"{folder}/slices", 2)
    words, tokens = slices.agg(F.sum("part"), F.sum("tokens")).first()
    word_groups, groups = 1 + (words or 0) // _WORDS, 1 + (tokens or 0) // _GROUP
    counted = _stored(slices.select("slice", "data").mapInArrow(_dealt_words(word_groups), _ROW)
                      .groupBy("part").applyInArrow(_ranked, _ROW), f"{folder}/words")
    model = fit(counted.where("slice = -1").select("data"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    dealt = slices.select("slice", "ids", "data").groupBy("slice").cogroup(counted.where("slice >= 0").groupBy("slice")).applyInArrow(_sequences(sent, word_groups, groups), _ROW)
    sums = dealt.groupBy("part").applyInArrow(_seated, _ROW).groupBy("slice").applyInArrow(
        _document_sums, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
