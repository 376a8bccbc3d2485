"""SentencePiece encoding and decoding by suffix-array matching, in numpy.

The tables of a BPE model with byte fallback are read with the sentencepiece
library; the encoding itself is done here, a batch of texts at a time:

1. A text is cut before each run of space marks that follows another
   character.  No piece crosses such a cut, so each distinct word of a batch
   is encoded once.
2. The distinct words are joined into one string and its suffixes are sorted
   by as many characters as the longest piece has.  A binary search finds the
   range of suffixes that start with a piece, for all pieces at once.
3. Each occurrence is an edge from its first to its last character.  Sorted
   by position, the edges are relaxed from left to right.  The BPE encoding
   is the one path on which every two neighbouring pieces also stay apart
   when their joint text is encoded alone, so an edge is taken if it stays
   apart from the edge that ends where it starts.

Characters that no piece covers become one piece per UTF-8 byte.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .words import release_memory

MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"
#: Characters of text whose distinct words are collected, and of distinct words that are encoded together.
_BATCH_CHARS, _WORD_CHARS = 6_000_000, 300_000
#: A worker remembers pairs of pieces in a table of two to this power places.
_PAIR_BITS = 20


def default_model() -> str:
    """The model file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Pieces:
    """Tables of a model: piece texts, the pieces for bytes, and how pieces grow from others."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        control = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        ids = {self.texts[i]: i for i in range(size) if i not in control and not (model.is_byte(i) or model.is_unused(i))}
        if any(_MARK in text.lstrip(_MARK) for text in ids):
            raise ValueError("pieces with a space mark after another character are not supported")
        spelled = [b"" if i in control else text.replace(_MARK, " ").encode() for i, text in enumerate(self.texts)]
        for byte, i in enumerate(self.byte_ids):
            spelled[i] = bytes([byte])
        self.spelled = pa.array(spelled, pa.binary())
        self.ids, self.rank = ids, {text: -model.get_score(i) for text, i in ids.items()}
        line = "" if any("\n" in text for text in ids) else "\n"
        self.words = re.compile(f"{_MARK}*[^{_MARK}{line}]+|{_MARK}+" + (f"|{line}" if line else ""))
        # A piece's left and right edge over time: (text at the edge, rank at which it is absorbed).
        self._left: dict[int, list[tuple[str, float]]] = {}
        self._right: dict[int, list[tuple[str, float]]] = {}
        self._pairs, self._pair_apart = np.full(1 << _PAIR_BITS, -1), np.zeros(1 << _PAIR_BITS, bool)
        own = []
        for text in sorted(ids, key=len):
            halves = self._halves(text)
            if halves is None:
                continue
            i = ids[text]
            own.append(text)
            if len(text) == 1:
                self._left[i] = self._right[i] = [(text, np.inf)]
            else:
                rank = self.rank[text]
                self._left[i] = [(text, np.inf), (halves[0], rank), *self._left[ids[halves[0]]][1:]]
                self._right[i] = [(text, np.inf), (halves[1], rank), *self._right[ids[halves[1]]][1:]]
        self.own, self.own_ids = own, np.array([ids[text] for text in own], np.int64)
        self.own_lengths = np.array([len(text) for text in own])
        self.longest = max(map(len, own))

    def _halves(self, text: str) -> tuple[str, str] | None:
        """The two pieces that merge last when a piece's text is encoded; None if it ends as several pieces."""
        parts, last = list(text), ("", text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                return None
            k = ranks.index(best)
            last = parts[k], parts[k + 1]
            parts[k:k + 2] = ["".join(last)]
        return last

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether no merge ever crosses the border between two pieces.

        While both texts grow, the pieces at the border change.  Two that
        stand there at the same time merge if their joint rank comes before
        the ranks at which either is absorbed; of equal ranks the left merge
        comes first.
        """
        right, left = self._right[a], self._left[b]
        for i, (x, x_end) in enumerate(right):
            x_from = right[i + 1][1] if i + 1 < len(right) else -np.inf
            for j, (y, y_end) in enumerate(left):
                y_from = left[j + 1][1] if j + 1 < len(left) else -np.inf
                if x_from <= y_end and y_from < x_end:
                    rank = self.rank.get(x + y, np.inf)
                    if rank < x_end and rank <= y_end and rank < np.inf:
                        return False
        return True

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces stay apart when their joint text is encoded; negative ids are characters without piece."""
        plain = (left >= 0) & (right >= 0)
        codes, back = np.unique(left[plain] << 32 | right[plain], return_inverse=True)
        place = (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)
        found = self._pair_apart[place]
        # A pair that is new, or whose place another one has taken, is judged anew.
        new = np.flatnonzero(self._pairs[place] != codes)
        found[new] = [self._stay_apart(code >> 32, code & 0xFFFFFFFF) for code in codes[new].tolist()]
        self._pairs[place[new]], self._pair_apart[place[new]] = codes[new], found[new]
        out = np.ones(len(left), bool)
        out[plain] = found[back]
        return out


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def occurrences(codes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a piece stands in a string of code points: (start, index into ``pieces.own``)."""
    # Characters become one to three non-zero digits each, so that byte order is character order.
    alphabet, letters = np.unique(codes, return_inverse=True)
    digits = 1 if len(alphabet) < 254 else 2 if len(alphabet) < 254 ** 2 else 3
    coded = np.stack([letters // 254 ** k % 254 + 1 for k in reversed(range(digits))], 1).astype(np.uint8)
    width = -(-digits * pieces.longest // 8) * 8
    flat = np.concatenate([coded.ravel(), np.zeros(width, np.uint8)])
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(flat, width)[:len(codes) * digits:digits])
    order = np.lexsort([suffixes[:, k:k + 8].copy().view(">u8").ravel().astype(np.uint64) for k in reversed(range(0, width, 8))])
    ranked = suffixes[order].view(f"S{width}").ravel()
    # Pieces with a character that the string lacks cannot occur.
    text = _code_points("".join(pieces.own))
    place = np.minimum(np.searchsorted(alphabet, text), len(alphabet) - 1)
    starts = np.concatenate([[0], np.cumsum(pieces.own_lengths)])
    there = np.flatnonzero(np.logical_and.reduceat(alphabet[place] == text, starts[:-1]))
    low = np.zeros((len(there), width), np.uint8)
    row = np.repeat(np.arange(len(there)), pieces.own_lengths[there])
    column = np.arange(len(row)) - np.repeat(np.cumsum(pieces.own_lengths[there]) - pieces.own_lengths[there], pieces.own_lengths[there])
    letter = place[np.repeat(starts[there], pieces.own_lengths[there]) + column]
    for k in range(digits):
        low[row, column * digits + k] = letter // 254 ** (digits - 1 - k) % 254 + 1
    high = np.where(np.arange(width) < (pieces.own_lengths[there] * digits)[:, None], low, np.uint8(255))
    first = np.searchsorted(ranked, low.view(f"S{width}").ravel(), "left")
    last = np.searchsorted(ranked, high.view(f"S{width}").ravel(), "right")
    counts = last - first
    at = order[np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
    return at, np.repeat(there, counts)


def encode_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in a row, and where each word's ids start (and the last one's end)."""
    lengths = np.array([len(w) for w in words], np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    codes = _code_points("".join(words))
    at, piece = occurrences(codes, pieces)
    word_start = np.repeat(bounds[:-1], lengths)
    end = at + pieces.own_lengths[piece]
    inside = end <= np.repeat(bounds[1:], lengths)[at]
    at, end, ids = at[inside], end[inside], pieces.own_ids[piece[inside]]
    covered = np.zeros(len(codes), bool)
    covered[at[end - at == 1]] = True
    bare = np.flatnonzero(~covered)
    at, end, ids = np.append(at, bare), np.append(end, bare + 1), np.append(ids, -1 - codes[bare].astype(np.int64))
    # Edges by how far from the word's start they end; those of one distance cannot depend on each other.
    distance = end - word_start[at]
    order = np.argsort(distance.astype(np.uint16) if lengths.max() < 1 << 16 else distance, kind="stable")
    at, end, ids = at[order], end[order], ids[order]
    cuts = np.searchsorted(distance[order], np.arange(1, lengths.max() + 2))
    best, before = np.zeros(len(codes) + 1, np.int64), np.full(len(codes) + 1, -1)
    for low, high in zip(cuts[:-1], cuts[1:]):
        start, own = at[low:high], ids[low:high]
        first = start == word_start[start]
        later = np.flatnonzero(~first & (before[start] >= 0))
        ok = np.append(np.flatnonzero(first), later[pieces.apart(best[start[later]], own[later])])
        best[end[low:high][ok]] = own[ok]
        before[end[low:high][ok]] = start[ok]
    # A word's end is no end of an edge of the next word, so one array serves all words.
    path, word, here = [], np.arange(len(words)), bounds[1:].copy()
    while len(word):
        path.append((word, best[here]))
        here = before[here]
        going = here > bounds[:-1][word]
        word, here = word[going], here[going]
    counts = np.bincount(np.concatenate([w for w, _ in path]), minlength=len(words))
    ends = np.cumsum(counts)
    ids = np.empty(ends[-1], np.int64)
    for k, (word, own) in enumerate(path):
        ids[ends[word] - 1 - k] = own
    word = np.repeat(np.arange(len(words)), counts)
    if (ids < 0).any():
        as_bytes = {c: [pieces.byte_ids[b] for b in chr(-1 - c).encode()] for c in np.unique(ids[ids < 0]).tolist()}
        sizes = np.ones(len(ids), np.int64)
        wide = np.flatnonzero(ids < 0)
        sizes[wide] = [len(as_bytes[c]) for c in ids[wide].tolist()]
        starts = np.cumsum(sizes) - sizes
        spread = np.repeat(ids, sizes)
        for k in range(4):
            more = wide[sizes[wide] > k]
            spread[starts[more] + k] = [as_bytes[c][k] for c in ids[more].tolist()]
        word, ids = np.repeat(word, sizes), spread
    return ids.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1))


def _encode_in_runs(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """:func:`encode_words` for runs of words of bounded length, which bounds its memory."""
    ends = np.cumsum([len(w) for w in words])
    ids, bounds, low = [], [np.zeros(1, np.int64)], 0
    while low < len(words):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _WORD_CHARS, "right")))
        own, cuts = encode_words(words[low:high], pieces)
        ids.append(own)
        bounds.append(bounds[-1][-1] + cuts[1:])
        low = high
    return np.concatenate(ids), np.concatenate(bounds)


def encode(texts: list[str | None], pieces: Pieces) -> pa.ListArray:
    """Piece ids of every text; NULL stays NULL and an empty text has none."""
    split = [pieces.words.findall(_MARK + text.replace(" ", _MARK)) if text else [] for text in texts]
    counts = [len(words) for words in split]
    index = {word: k for k, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    if not index:
        ids, sizes = np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    else:
        own, bounds = _encode_in_runs(list(index), pieces)
        used = np.fromiter(map(index.__getitem__, chain.from_iterable(split)), np.int64, sum(counts))
        lengths = np.diff(bounds)[used]
        ends = np.cumsum(lengths)
        ids = own[np.repeat(bounds[used] - (ends - lengths), lengths) + np.arange(ends[-1])]
        sizes = np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])])
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    mask = pa.array([t is None for t in texts])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=mask)


def decode(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The text of each list of piece ids; runs of byte pieces are read as UTF-8, control pieces are silent."""
    parts = pieces.spelled.take(ids.flatten())
    offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), parts), b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())
    # The space mark that was put before the first word.
    texts = pc.replace_substring_regex(texts, r"\A ", "")
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)


def _mapped(df: DataFrame, fields: list[StructField], convert) -> DataFrame:
    """``df`` with more columns, which ``convert`` makes from a batch."""
    out = StructType([*df.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, made in convert(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, *made], out.names)
        batch = part = made = None  # the last batch is freed too
        release_memory()

    return df.mapInArrow(run, out)


def encode_texts(docs: DataFrame, model: str | None = None, name: str = "pieces", decoded: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of ``text`` in the array column ``name``.

    ``decoded`` names a further column for the text that the ids stand for,
    to check a round trip.  Existing columns of these names are replaced.  A
    NULL text has NULL ids.  The model file must be readable on every worker;
    it defaults to the one in TOKENIZER_DIR.
    """
    more = [name] + [decoded] * (decoded is not None)
    path, docs = model or default_model(), docs.drop(*more)
    at = docs.columns.index("text")
    fields = [StructField(column, kind) for column, kind in zip(more, (ArrayType(IntegerType()), StringType()))]

    def convert(batch: pa.RecordBatch):
        pieces, low = load_pieces(path), 0
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _BATCH_CHARS, "right")))
            part = batch.slice(low, high - low)
            ids = encode(part.column(at).to_pylist(), pieces)
            yield part, [ids] if decoded is None else [ids, decode(ids, pieces)]
            low = high

    return _mapped(docs, fields, convert)


def decode_pieces(df: DataFrame, column: str = "pieces", model: str | None = None, name: str = "decoded") -> DataFrame:
    """``df`` with the text of the piece ids in ``column``; NULL stays NULL."""
    path, df = model or default_model(), df.drop(name)
    at = df.columns.index(column)
    return _mapped(df, [StructField(name, StringType())], lambda batch: [(batch, [decode(batch.column(at), load_pieces(path))])])
