"""Text quality from a small byte-level convolutional network in numpy.

A document is read as UTF-8 bytes.  Learned filters slide over every byte of
it.  Each filter keeps its strongest response per chunk (max pooling); chunks
overlap and together cover the whole document, however long.  The chunks'
responses are averaged and a logistic unit turns them into one probability.

Next to a learned embedding of the byte, the filters see whether the last
eight bytes also stand up to ``MAX_LAG`` bytes earlier, which shows stuttering
text that no short filter could recognise from the bytes alone.

The network learns from a bounded sample of labelled documents
(``TRAIN_DOCS``, with ``TRAIN_EXCERPTS`` excerpts of ``CHUNK`` bytes from
each) and has about two thousand weights, so it travels with the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .words import text_slices

TRAIN_DOCS = 5000
TRAIN_EXCERPTS = 4
#: Bytes per pooling block; a chunk is four blocks and shares one with the next.
BLOCK = 64
CHUNK = 4 * BLOCK
WIDTH = 5
FILTERS = 16
EMBEDDING = 6
MAX_LAG = 24
#: Zero bytes after each text, so that no filter or earlier byte reaches into another text.
GAP = MAX_LAG + WIDTH
_SLICE = 1 << 19


@dataclass
class Network:
    """Weights; ``taps[k]`` maps an embedded byte and the repeat flag at offset k to filter responses."""

    bytes: np.ndarray
    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    base: float


def repeats(data: np.ndarray) -> np.ndarray:
    """1 where the eight bytes that start here also start up to MAX_LAG bytes earlier."""
    code = data.astype(np.uint64)
    for width in (1, 2, 4):
        code = (code[:-width] << np.uint64(8 * width)) | code[width:] if len(code) > width else code[:0]
    flags = np.zeros(len(data), np.uint8)
    live = (code != 0)
    for lag in range(2, min(MAX_LAG + 1, len(code))):
        flags[lag:len(code)] |= code[lag:] == code[:-lag]
    flags[:len(code)] &= live
    return flags


def _pool(blocks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean over each text's chunks of the greatest response; blocks of text i are bounds[i]:bounds[i + 1]."""
    counts = np.diff(bounds)
    chunks = np.maximum(1, -(-(counts - 1) // 3))
    text = np.repeat(np.arange(len(counts)), chunks)
    first = bounds[:-1][text] + 3 * (np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks))
    last = bounds[1:][text] - 1
    best = blocks[first]
    for k in (1, 2, 3):
        best = np.maximum(best, blocks[np.minimum(first + k, last)])
    return np.add.reduceat(best, np.cumsum(chunks) - chunks, axis=0) / chunks[:, None]


class Scorer:
    """Applies a network to many texts with table look-ups in place of multiplications."""

    def __init__(self, net: Network):
        size = net.bytes.shape[1]
        tap = np.einsum("be,kef->kbf", net.bytes, net.taps[:, :size]).astype(np.float32)
        pair = lambda a, b: (tap[a][:, None] + tap[b][None]).reshape(65536, -1)
        self.net, self.first, self.second, self.third = net, pair(0, 1) + net.bias.astype(np.float32), pair(2, 3), tap[4]
        bits = (np.arange(32)[:, None] >> np.arange(WIDTH)) & 1
        self.flags = (bits @ net.taps[:, size]).astype(np.float32)

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; NULL counts as empty."""
        if not len(column):
            return np.zeros(0)
        gap = [pa.scalar(x, pa.large_string()) for x in ("", "\0" * GAP)]
        padded = pc.binary_join_element_wise(column.cast(pa.large_string()).fill_null(""), *gap)
        return np.concatenate([self._score(t.data, t.offsets) for t in text_slices(padded, _SLICE)])

    def _score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.maximum(np.diff(offsets) - GAP, 1)
        counts = -(-lengths // BLOCK)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        text = np.repeat(np.arange(len(counts)), counts)
        starts = offsets[:-1][text] + BLOCK * (np.arange(bounds[-1]) - bounds[:-1][text])
        ends = np.minimum(starts + BLOCK, (offsets[:-1] + lengths)[text])
        flags = repeats(np.concatenate([np.zeros(MAX_LAG, np.uint8), data]))[MAX_LAG:]
        blocks = np.empty((len(starts), FILTERS), np.float32)
        step = 4096  # blocks whose responses are in memory at a time
        for low in range(0, len(starts), step):
            own = slice(low, low + step)
            a, b = int(starts[own][0]), int(ends[own][-1])
            code = lambda k: data[a + k:b + k].astype(np.int64)
            seen = sum(flags[a + k:b + k].astype(np.int64) << k for k in range(WIDTH))
            response = self.first[code(0) << 8 | code(1)]
            response += self.second[code(2) << 8 | code(3)]
            response += self.third[code(4)]
            response += self.flags[seen]
            edges = np.stack([starts[own], ends[own]], 1).ravel() - a
            # The gaps between texts form groups of their own, which are skipped.
            real = np.ones(len(edges), bool)
            real[1::2] = edges[1::2] < np.append(edges[2::2], edges[-1])
            blocks[own] = np.maximum.reduceat(response, edges[real], axis=0)[np.flatnonzero(np.arange(len(edges))[real] % 2 == 0)]
        np.maximum(blocks, 0, out=blocks)
        return 1 / (1 + np.exp(-(_pool(blocks, bounds) @ self.net.out + self.net.base)))


def train(texts: list[str | bytes], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit a network by Adam on excerpts cut to TRAIN_EXCERPTS chunks."""
    rng = np.random.default_rng(seed)
    length = TRAIN_EXCERPTS * CHUNK
    data = np.zeros((len(texts), length + WIDTH - 1), np.uint8)
    sizes = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        raw = (text.encode() if isinstance(text, str) else text)[:length]
        data[i, :len(raw)] = np.frombuffer(raw, np.uint8)
        sizes[i] = max(1, -(-len(raw) // CHUNK))
    flags = repeats(np.pad(data, ((0, 0), (0, MAX_LAG))).ravel()).reshape(len(texts), -1)[:, :data.shape[1]]
    size = EMBEDDING
    weights = [rng.normal(0, 0.5, (256, size)), rng.normal(0, 0.2, (WIDTH, size + 1, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.2, FILTERS), np.zeros(1)]
    means, squares, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            pick = order[low:low + batch]
            table, taps, bias, out, base = weights
            codes, own, wanted = data[pick], flags[pick], labels[pick]
            n = len(pick)
            tap = np.einsum("be,kef->kbf", table, taps[:, :size]).astype(np.float32)
            response = np.zeros((n, length, FILTERS), np.float32) + bias.astype(np.float32)
            for k in range(WIDTH):
                response += tap[k][codes[:, k:k + length]]
                response += own[:, k:k + length, None] * taps[k, size].astype(np.float32)
            chunked = response.reshape(n, TRAIN_EXCERPTS, CHUNK, FILTERS)
            at = chunked.argmax(2)
            best = np.take_along_axis(chunked, at[:, :, None], 2)[:, :, 0]
            real = (np.arange(TRAIN_EXCERPTS) < sizes[pick, None])[:, :, None] / sizes[pick, None, None]
            pooled = (np.maximum(best, 0) * real).sum(1)
            score = 1 / (1 + np.exp(-(pooled @ out + base)))
            error = (score - wanted) / n
            spread = error[:, None, None] * out * real * (best > 0)
            place = at + (np.arange(TRAIN_EXCERPTS) * CHUNK)[:, None]
            row = np.arange(n)[:, None, None]
            slopes = [np.zeros_like(table), np.zeros_like(taps), spread.sum((0, 1)), pooled.T @ error, error.sum(keepdims=True)]
            for k in range(WIDTH):
                byte = codes[row, place + k]
                slopes[1][k, :size] = np.einsum("ncfe,ncf->ef", table[byte], spread)
                slopes[1][k, size] = (own[row, place + k] * spread).sum((0, 1))
                np.add.at(slopes[0], byte, spread[..., None] * taps[k, :size].T)
            step += 1
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
                weights[i] = weights[i] - rate * (1 - epoch / epochs) * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    table, taps, bias, out, base = weights
    return Network(table, taps, bias, out, float(base[0]))


def _excerpts(text: Column) -> Column:
    """Bytes of the whole text up to TRAIN_EXCERPTS chunks, else of evenly spaced excerpts of it."""
    text = text.cast("binary")
    gap = (F.length(text) - CHUNK) / (TRAIN_EXCERPTS - 1)
    parts = [text.substr((gap * k).cast("int") + 1, F.lit(CHUNK)) for k in range(TRAIN_EXCERPTS)]
    return F.when(F.length(text) <= CHUNK * TRAIN_EXCERPTS, text).otherwise(F.concat(*parts))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> Network | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1), at most ``limit`` of them chosen by hash.

    Labels without value or text are left out.  Without both classes there is
    nothing to learn and the result is None.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("_quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).withColumnRenamed("doc_id", "_labelled"))
    # At most ``limit`` rows of two numbers.
    rows = (docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
            .select("doc_id", _excerpts(F.col("text")).alias("text"), "_quality").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    if len({r["_quality"] for r in rows}) < 2:
        return None
    return train([r.text for r in rows], np.array([r["_quality"] for r in rows], float))


def score_quality(docs: DataFrame, network: Network | None, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text in column ``name``.

    NULL counts as an empty text, and without a network every score is 0.5.
    An existing column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    if network is None:
        return docs.withColumn(name, F.lit(0.5))
    text_at, out = docs.columns.index("text"), StructType([*docs.schema.fields, StructField(name, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scorer(batch.column(text_at)).astype(float))], out.names)

    return docs.mapInArrow(run, out)
