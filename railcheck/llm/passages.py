"""Removal of passages that repeat word for word anywhere in a corpus.

A window is ``window`` consecutive words of one document.  Every word covered
by a window that also starts earlier (in a document of smaller id, or earlier
in the same one) is removed, so one copy of each passage stays.

The work takes two passes over the texts:

1. Each partition counts its phrases in a count-min sketch.  The merged
   sketches overestimate how often a window occurs, never underestimate it:
   a window is counted by its anchor, the phrase of ``window // 2`` words
   with the least hash inside it, and equal windows have equal anchors.
   Neighbouring windows mostly share an anchor, so far fewer phrases than
   windows need counting.
2. Only windows estimated to repeat are shuffled and grouped exactly, by
   96 bits of hash.  An estimate that is too high costs time, not
   correctness.

The sketch has a fixed size (``SKETCH_BITS``), so it is safe to broadcast;
in a larger corpus it lets more single windows through to the exact pass.
Repeats inside a task are settled there, so a passage that a third of all
documents share reaches the exact pass about once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from .words import Texts, highest, inside, lowest, mix, sequence_hashes, split_words, text_slices

WINDOW_WORDS = 20
#: Two sketch rows of 2 ** SKETCH_BITS cells; one bit per cell is broadcast (32 MB in all).
SKETCH_BITS = 27
_ROWS = 2
_BAND_BITS = 22
#: Windows held in a task before repeats among them are settled.
_HELD_WINDOWS = 1 << 20


def _anchors(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase hashes, the anchor of every window start, and which starts are real windows."""
    size = max(1, window // 2)
    phrases = sequence_hashes(hashes, size, seed=7)
    return phrases, lowest(phrases, window - size + 1), inside(bounds, window)


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)


def _sketch_parts(window: int, bits: int):
    """Task: the sketch cells hit by each slice of texts, by band of the sketch."""
    band_bits = min(_BAND_BITS, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                words = split_words(texts)
                phrases, anchors, real = _anchors(words.hash, words.bounds, window)
                if not len(anchors):
                    continue
                reach = window - max(1, window // 2) + 1
                shown = np.zeros(len(phrases) + reach - 1, np.uint64)
                shown[reach - 1:reach - 1 + len(anchors)] = np.where(real, anchors, np.uint64(0))
                picked = phrases[highest(shown, reach) == phrases]
                bands, cells = [], []
                for row in range(_ROWS):
                    cell = np.sort(_cells(picked, row, bits))
                    cuts = np.searchsorted(cell, np.arange(1, 1 << (bits - band_bits), dtype=np.uint64) << np.uint64(band_bits))
                    for k, part in enumerate(np.split(cell, cuts)):
                        if len(part):
                            bands.append((row << (bits - band_bits)) + k)
                            cells.append((part & np.uint64((1 << band_bits) - 1)).astype(np.uint32).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(bands, pa.int32()), pa.array(cells, pa.binary())], ["band", "cells"])

    return run


def _merge_sketches(band_bits: int):
    """Task: one bit per cell of a band, set where all partitions together counted two or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, counts = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([band], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["band", "cells"])

        for batch in batches:
            for own, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != band:
                    if band is not None:
                        yield done()
                    band, counts = own, np.zeros(1 << band_bits, np.uint8)
                hit, times = np.unique(np.frombuffer(cells.as_buffer(), np.uint32), return_counts=True)
                counts[hit] = np.minimum(counts[hit] + np.minimum(times, 2), 2)
        if band is not None:
            yield done()

    return run


def repeated_cells(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged sketch of a one-column text table: a bit per cell that was hit more than once."""
    band_bits = min(_BAND_BITS, bits)
    parts = texts.mapInArrow(_sketch_parts(window, bits), "band int, cells binary")
    merged = parts.repartition("band").sortWithinPartitions("band").mapInArrow(_merge_sketches(band_bits), "band int, cells binary")
    out = np.zeros(_ROWS << max(0, bits - 3), np.uint8)
    size = 1 << (band_bits - 3)
    for row in merged.toLocalIterator():
        out[row.band * size:(row.band + 1) * size] = np.frombuffer(row.cells, np.uint8)
    return out.reshape(_ROWS, -1)


def _windows(window: int, bits: int, sketch):
    """Task: windows estimated to repeat; ``again`` marks those that surely have an earlier equal."""

    def settled(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        low, high, doc, start = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, doc, low))
        before, after = order[:-1], order[1:]
        again = np.zeros(len(low), bool)
        again[after] = (low[after] == low[before]) & (high[after] == high[before]) & ((doc[after] != doc[before]) | (start[after] != start[before]))
        # Settled rows need no company, so their keys are spread.
        low = np.where(again, mix(doc.astype(np.uint64) * np.uint64(1 << 20) + start.astype(np.uint64)), low)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (low.view(np.int64), high, doc, start, again)], ["low", "high", "doc", "start", "again"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, held, count = sketch.value, [], 0
        for batch in batches:
            ids = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(0)):
                words = split_words(texts)
                _, anchors, real = _anchors(words.hash, words.bounds, window)
                at = np.flatnonzero(real)
                for row in range(_ROWS):
                    cell = _cells(anchors[at], row, bits)
                    at = at[(repeated[row][(cell >> np.uint64(3)).astype(np.int64)] >> (7 - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1]
                if not len(at):
                    continue
                text = words.text_of()[at]
                held.append((sequence_hashes(words.hash, window, 1)[at], (sequence_hashes(words.hash, window, 2)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                             ids[texts.first_row + text].astype(np.int64), (at - words.bounds[text]).astype(np.int32)))
                count += len(at)
                if count >= _HELD_WINDOWS:
                    yield settled(held)
                    held, count = [], 0
        if held:
            yield settled(held)

    return run


def _cut(names: list[str], text_at: int, window: int):
    """Task: drop the words covered by the listed window starts, with the white space after them."""

    def cut(texts: Texts, starts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words = split_words(texts)
        lengths = np.diff(words.bounds)
        change = np.zeros(len(words.start) + 1, np.int32)
        counts = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        at = np.repeat(words.bounds[:-1], counts) + starts.flatten().to_numpy(zero_copy_only=False)
        np.add.at(change, at, 1)
        np.add.at(change, np.minimum(at + window, len(change) - 1), -1)
        gone = np.cumsum(change[:-1]) > 0
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), np.minimum(words.bounds[:-1], len(gone))) * (lengths > 0)
        # A removed word goes with all bytes up to the next word or the end of its text.
        following = np.append(words.start[1:], len(texts.data))
        last = np.zeros(len(gone), bool)
        last[words.bounds[1:][lengths > 0] - 1] = True
        following[last] = texts.offsets[1:][lengths > 0]
        edges = np.zeros(len(texts.data) + 1, np.int8)
        np.add.at(edges, words.start[gone], 1)
        np.add.at(edges, following[gone], -1)
        keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[texts.offsets]
        data = texts.data[keep]
        return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)), lengths, removed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, starts = batch.column(text_at), batch.column(batch.num_columns - 1)
            for texts in text_slices(column):
                rows = slice(texts.first_row, texts.first_row + len(texts))
                kept, lengths, removed = cut(texts, starts[rows])
                kept = kept.cast(column.type)
                if column.null_count:
                    kept = pa.compute.if_else(column[rows].is_null(), pa.scalar(None, column.type), kept)
                columns = [batch.column(k)[rows] for k in range(batch.num_columns - 1)]
                columns[text_at] = kept
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lengths, pa.int64()), pa.array(removed, pa.int64())], names)

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` (before) and ``n_removed``.

    Needs columns ``doc_id`` (integer) and ``text``; the others pass through,
    except that existing columns called ``n_words`` or ``n_removed`` are
    replaced.  A NULL text stays NULL with no words.  A text shorter than the
    window is kept whole.  Rows that repeat a ``doc_id`` count as one document
    when windows are ordered; a row without id keeps its whole text.  The
    white space between kept words stays as it was.
    """
    docs = docs.drop("n_words", "n_removed")
    spark = docs.sparkSession
    texts = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select("text", F.col("doc_id").cast("long").alias("doc"))
    sketch = spark.sparkContext.broadcast(repeated_cells(texts.select("text"), window, sketch_bits))
    windows = texts.mapInArrow(_windows(window, sketch_bits, sketch), "low long, high int, doc long, start int, again boolean")
    place = F.rank().over(Window.partitionBy("low", "high").orderBy("doc", "start"))
    later = (windows.withColumn("place", place).where("again or place > 1")
             .groupBy("doc").agg(F.collect_set("start").alias("_window_starts")).withColumnRenamed("doc", "_window_doc"))
    joined = docs.join(later, docs["doc_id"] == later["_window_doc"], "left").drop("_window_doc")
    out = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return joined.mapInArrow(_cut(out.names, docs.columns.index("text"), window), out)
