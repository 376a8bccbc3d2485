"""Benchmark items found inside documents, so that leaked ones can be dropped.

An item leaks into a document when the document holds at least ``threshold``
of the item's distinct five-word shingles (A-Z read as a-z).  Items are short
and documents can be very long, so likeness of the two sets says little; what
counts is containment.  An item of fewer than five words is one shingle of its
own length.  The search is a size-partitioned MinHash:

* Documents are partitioned by their number of shingles, in powers of two.
* One hash per shingle is dealt into slots and each slot keeps its least
  hash.  A partition has as many slots per document as its size demands, so
  an item's shingle stays the least of its slot even in the longest document
  and the chance to miss a contained item stays below ``MISS``.
* An item that agrees with a document in any slot is a candidate, and its
  containment is then counted exactly over all the document's shingles.

Benchmarks are read in blocks of at most ``BLOCK_SHINGLES`` shingles.  Each
block is sent to all tasks and costs one pass over the documents, so neither
table is ever held whole by one process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import inside, mix, sequence_hashes, split_words, text_slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS = 1e-9
BLOCK_SHINGLES = 2_000_000
_SLOT_BITS = 40


def shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: (first row, text of each distinct shingle, its hash), by text and hash."""
    for texts in text_slices(column):
        words = split_words(texts, lower=True)
        real = inside(words.bounds, size)
        hashes = sequence_hashes(words.hash, size)[real]
        text = words.text_of()[:len(real)][real]
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        yield texts.first_row, text[new], hashes[new]


def slot_bits(size_class: int, common: int) -> int:
    """Bits of the slot number for documents of up to ``2 ** size_class`` shingles.

    A shingle loses its slot to a smaller hash with a chance of at most half
    the slot's load.  ``common`` shared shingles all lose theirs with that
    chance to the power of ``common``, which is kept below MISS.
    """
    load = 2 * MISS ** (1 / common)
    return min(_SLOT_BITS, size_class + max(0, int(np.ceil(-np.log2(load)))))


def _slots(hashes: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
    return mix(hashes) >> np.asarray(64 - bits, np.uint64)


class _Block:
    """A bounded block of items: ids, and the distinct shingle hashes of each."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], threshold: float):
        self.ids, self.sets = ids, sets
        self.sizes = np.array([len(s) for s in sets])
        self.common = int(np.ceil(threshold * self.sizes.min() - 1e-9))
        hashes, item = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item = hashes[order], item[order]


def _blocks(items: DataFrame, size: int, threshold: float) -> Iterator[tuple[int, _Block]]:
    """Items with at least one word, in blocks of bounded size; each block has one length of shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.concatenate([np.diff(split_words(texts).bounds) for texts in text_slices(batch.column(1))] or [np.zeros(0, int)])
            for length in range(1, size + 1):
                own = batch.filter(pa.array(np.minimum(words, size) == length))
                for first, text, hashes in shingles(own.column(1), length):
                    at, start = np.unique(text, return_index=True)
                    parts = [part.tobytes() for part in np.split(hashes, start[1:])] if len(at) else []
                    yield pa.RecordBatch.from_arrays([own.column(0).take(pa.array(at + first)), pa.array([length] * len(at), pa.int32()),
                                                      pa.array(parts, pa.binary())], ["item", "length", "hashes"])

    held: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    found = items.select(F.col("item_id").cast("long").alias("item"), "text").where("item is not null and text is not null")
    for row in found.mapInArrow(run, "item long, length int, hashes binary").toLocalIterator():
        own = np.frombuffer(row.hashes, np.uint64)
        ids, sets = held.setdefault(row.length, ([], []))
        if ids and sum(map(len, sets)) + len(own) > BLOCK_SHINGLES:
            yield row.length, _Block(ids, sets, threshold)
            ids, sets = held[row.length] = [], []
        ids.append(row.item)
        sets.append(own)
    for length, (ids, sets) in held.items():
        yield length, _Block(ids, sets, threshold)


def _search(sent, size: int, threshold: float):
    """Task: (doc, item, containment) for the items of one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: _Block = sent.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, text, hashes in shingles(batch.column(1), size):
                if not len(text):
                    continue
                counts = np.bincount(text)
                classes = np.ceil(np.log2(np.maximum(counts, 1))).astype(int)
                bits = np.array([slot_bits(k, block.common) for k in range(classes.max() + 1)])[classes][text]
                # The least hash of each slot of each document.
                slots = _slots(hashes, bits)
                order = np.lexsort((hashes, slots, text))
                lead = np.ones(len(order), bool)
                lead[1:] = (text[order][1:] != text[order][:-1]) | (slots[order][1:] != slots[order][:-1])
                signature = order[lead]
                # Equal least hashes lie in equal slots, so a look-up by hash compares slot by slot.
                low = np.searchsorted(block.hashes, hashes[signature], "left")
                high = np.searchsorted(block.hashes, hashes[signature], "right")
                hits = high - low
                at = np.repeat(low, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
                pairs = np.unique(np.stack([np.repeat(text[signature], hits), block.item[at]]), axis=1)
                starts = np.searchsorted(text, np.arange(len(counts) + 1))
                docs, items, shares = [], [], []
                for doc, item in pairs.T:
                    own = hashes[starts[doc]:starts[doc + 1]]
                    wanted = block.sets[item]
                    place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    share = float((own[place] == wanted).mean())
                    if share >= threshold:
                        docs.append(int(ids[first + doc]))
                        items.append(block.ids[item])
                        shares.append(share)
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(items, pa.int64()), pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, threshold: float = CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment`` for every item that leaked into a document.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; further columns are ignored.  NULL ids or texts match nothing,
    and neither does an item without words.  An item of fewer than ``size``
    words leaks if they stand in the document in a row.  Repeated rows give one result each time their id and
    text differ from others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc is not null and text is not null")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for length, block in _blocks(items, size, threshold):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        found = found.unionByName(texts.mapInArrow(_search(sent, length, threshold), found.schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def drop_leaked(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, threshold: float = CONTAINMENT) -> DataFrame:
    """``docs`` without those that hold a leaked benchmark item."""
    leaked = find_leaks(docs, items, size, threshold).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")
