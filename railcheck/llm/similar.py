"""Groups of documents that share most of their word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct
five-word shingles (A-Z read as a-z) is at least 0.8.  A document with fewer
words has its whole word sequence as its one shingle.  Links are found by
prefix filtering:

1. Frequency tables of all shingles and words put rare shingles first.  In that order two
   linked documents must share a shingle among the first ``n - ceil(0.8 n) + 1``
   of each, so documents are joined on those prefix shingles only, and
   shingles from passages that many documents share stay out of the join.
2. Documents that meet there pass a length filter, a positional filter, and a
   suffix filter: a parity sketch per document whose differing bits never
   exceed the number of differing shingles.
3. Documents that are left together on a shingle form a team, named after the
   first of them; teams of one name are one team.  Teams overlap, but do not
   merge into the long chains that a large corpus has.  A second sketch thins
   them out.  Then each pair of a team is counted exactly, unless links
   already join the two documents.

Groups of thousands of copies never turn into rows of pairs: tasks report one
row per document that links it to its group, copies of equal sets take part
once, and large groups are compared block against block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators.components import connected_components
from ..session import cut_lineage
from .words import inside, mix, release_memory, sequence_hashes, shingle_sets, split_words, text_slices, word_cells

SHINGLE_WORDS = 5
#: Least similarity in percent.
PERCENT = 80
#: Cells of the shingle frequency table, 4 bytes each.
_FREQUENCY_BITS = 18
_FREQUENCY_BANDS = 16
_SKETCH_WORDS = 8
_LONG_SKETCH_WORDS = 128
#: Documents of a group that are compared with each other in one go.
_BLOCK = 16384
#: Rows that a task compares together.
_HELD_BYTES = 24 << 20
#: Bits of the table that tells which documents take part in the exact comparison.
_LISTED_BITS = 24


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _run(rows: DataFrame, schema: str, *tasks: Task) -> DataFrame:
    """``rows`` after the tasks, which follow each other in one worker process and leave it no memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in tasks:
            batches = task(batches)
        yield from batches
        release_memory()

    return rows.mapInArrow(run, schema)


def _frequency_cell(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes + np.uint64(77)) >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.int64)


def frequencies(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles and words of the one-column table fall in each cell of two tables."""
    cells, words = 1 << _FREQUENCY_BITS, 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells + words, np.uint32)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                own = split_words(part, lower=True)
                total[:cells] += np.bincount(_frequency_cell(sequence_hashes(own.hash, size)[inside(own.bounds, size)]), minlength=cells).astype(np.uint32)
                total[cells:] += np.bincount(word_cells(own.hash), minlength=words).astype(np.uint32)
        if total.any():
            parts = [x.tobytes() for x in np.split(total, _FREQUENCY_BANDS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_FREQUENCY_BANDS), pa.int32()), pa.array(parts, pa.binary())], ["band", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for band, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[band] = total.get(band, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.float64)
        if total:
            parts = [x.astype(np.float32).tobytes() for x in total.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(parts, pa.binary())], ["band", "counts"])

    schema = "band int, counts binary"
    rows = _run(_run(texts, schema, count).repartition("band"), schema, merge).collect()
    out = np.zeros((_FREQUENCY_BANDS, (cells + words) // _FREQUENCY_BANDS), np.float32)
    for row in rows:
        out[row.band] = np.frombuffer(row.counts, np.float32)
    return out.ravel()[:cells], out.ravel()[cells:]


def commonness(shingles: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of shingle cells, doubling above the usual load, and the commonness of word cells in eighths of a doubling."""
    usual = max(1.0, float(np.median(shingles)))
    return np.floor(np.log2(np.maximum(shingles / usual, 1))).astype(np.int64), np.round(8 * np.log2(words + 1)).astype(np.int64)


def _sketches(hashes: np.ndarray, bounds: np.ndarray, words: int = _SKETCH_WORDS) -> np.ndarray:
    """Parity of the number of shingles in each of ``64 * words`` cells, for each document."""
    out = np.zeros((len(bounds) - 1, 8 * words), np.uint8)
    for low in range(0, len(out), 512):
        own = bounds[low:low + 513]
        bits = mix(hashes[own[0]:own[-1]] + np.uint64(99)) % np.uint64(64 * words)
        cells = np.repeat(np.arange(len(own) - 1), np.diff(own)) * (64 * words) + bits.astype(np.int64)
        odd = np.bincount(cells, minlength=(len(own) - 1) * 64 * words).astype(np.uint8) & 1
        out[low:low + 512] = np.packbits(odd).reshape(-1, 8 * words)
    return out


def _measure(size: int, words: int = _SKETCH_WORDS):
    """Task: per document its number of shingles, a 128-bit digest of the set, and the parity sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingle_sets(batch.column(0), size):
                total = np.zeros((2, len(part.hashes) + 1), np.uint64)
                for k in range(2):
                    np.cumsum(mix(part.hashes + np.uint64(k + 1)), out=total[k, 1:])
                digest = (total[:, part.bounds[1:]] - total[:, part.bounds[:-1]]).view(np.int64)
                ids = batch.column(1)[part.first_row:part.first_row + len(part.bounds) - 1]
                sketch = _sketches(part.hashes, part.bounds, words)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(part.bounds)), pa.array(digest[0]), pa.array(digest[1]), pa.array([x.tobytes() for x in sketch], pa.binary())],
                    ["doc", "size", "low", "high", "sketch"])

    return run


def _prefixes(size: int, percent: int, classes):
    """Task: the prefix shingles of every document; of equal sets in a slice only the first speaks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, words = classes.value
        for batch in batches:
            ids = batch.column(1).to_numpy(zero_copy_only=False)
            for part in shingle_sets(batch.column(0), size, words):
                sizes = np.diff(part.bounds)
                if not len(part.hashes):
                    continue
                text = np.repeat(np.arange(len(sizes)), sizes)
                # Shingles of common passages last, then those of common words; equals stay in order of hash.
                hashes = part.hashes[np.lexsort((part.commonness + (passages[_frequency_cell(part.hashes)] << 12), text))]
                place = np.arange(len(text)) - part.bounds[:-1][text]
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(part.hashes), dtype=np.uint64)])
                first = np.zeros(len(sizes), bool)
                first[np.unique(total[part.bounds[1:]] - total[part.bounds[:-1]], return_index=True)[1]] = True
                keep = first[text] & (place < (sizes - (percent * sizes + 99) // 100 + 1)[text])
                text = text[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), pa.array(ids[part.first_row + text].astype(np.int64)), pa.array(place[keep].astype(np.int32)), pa.array(sizes[text].astype(np.int32))],
                    ["shingle", "doc", "place", "size"])

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Larger batches cut at group ends, with each row's group number; rows come sorted by the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []

    def joined(last: bool) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        batch = held[0]
        if len(held) > 1:
            batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        held.clear()
        new = np.zeros(batch.num_rows, bool)
        for k in range(keys):
            key = batch.column(k).to_numpy()
            new[1:] |= key[1:] != key[:-1]
        end = batch.num_rows if last else int(np.flatnonzero(new)[-1]) if new.any() else 0
        if end < batch.num_rows:
            held.append(batch.slice(end))
        if end:
            yield batch.slice(0, end), np.cumsum(new[:end])

    key = lambda batch, row: [batch.column(k)[row] for k in range(keys)]
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        # Nothing can leave before the first group held has ended.
        if held and sum(x.nbytes for x in held) > _HELD_BYTES and key(held[0], 0) != key(held[-1], -1):
            yield from joined(False)
    if held:
        yield from joined(True)


def _near_rows(group: np.ndarray, part: np.ndarray, size: np.ndarray, sketch: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of a group that pass the length and suffix filters, by their distance in rows.

    Yields the rows and the number of differing bits.  In groups of two
    blocks only rows of different blocks are compared.
    """
    ends = np.searchsorted(group, group, "right")
    mixed = np.zeros(len(group), bool)
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    mixed[:] = np.repeat(np.minimum.reduceat(part, edges) != np.maximum.reduceat(part, edges), np.diff(np.append(edges, len(group))))
    left = np.arange(len(group))
    step = 1
    while True:
        left = left[left + step < ends[left]]
        if not len(left):
            return
        right = left + step
        ok = ~mixed[left] | (part[left] != part[right])
        small, large = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        ok &= 100 * small >= percent * large
        a, b = left[ok], right[ok]
        apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
        # At least percent / (100 + percent) of all shingles must be shared.
        near = (100 + percent) * apart <= (100 - percent) * (size[a] + size[b])
        yield a[near], b[near], apart[near]
        step += 1


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id with the least id that its links lead to, without the latter itself."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            break
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    while (root[root] != root).any():
        root = root[root]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def _link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (a, b)], ["u", "v"])


def _binary_rows(column: pa.Array, width: int) -> np.ndarray:
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].view(np.uint64).reshape(-1, width)


def _teams(percent: int, words: int = _SKETCH_WORDS):
    """Task: documents of a group joined by links that may hold, each with the least of them.

    Rows come sorted by group and document.  Groups are kept apart, so a team
    does not grow beyond documents that meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in _whole_groups(batches, 3):
            block, doc, place, size = (batch.column(k).to_numpy() for k in (3, 4, 5, 6))
            found = []
            for a, b, _ in _near_rows(group, block, size, _binary_rows(batch.column(7), words), percent):
                # Where a pair's first common shingle stands, all others they share come later.
                after = np.minimum(size[a] - place[a], size[b] - place[b])
                ok = (100 + percent) * after >= percent * (size[a] + size[b])
                found.append(np.stack([a[ok], b[ok]]))
                if sum(x.shape[1] for x in found) > 1 << 20:
                    found = [np.stack(_roots(*np.concatenate(found, 1)))]
            if found:
                rows, first = _roots(*np.concatenate(found, 1))
                heads = np.unique(first)
                yield pa.RecordBatch.from_arrays([pa.array(doc[np.append(x, heads)]) for x in (first, rows)], ["team", "doc"])

    return run


def _linked(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough."""
    if len(one) > len(two):
        one, two = two, one
    at = np.searchsorted(two, one)
    shared = int((two[np.minimum(at, len(two) - 1)] == one).sum())
    return 100 * shared >= percent * (len(one) + len(two) - shared)


def _verify(shingle_words: int, percent: int):
    """Task: exact links among the documents of candidate groups, each pair counted at most once."""

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The batch with each text's shingle hashes in its place."""
        sets = [x.tobytes() for part in shingle_sets(batch.column(5), shingle_words) for x in np.split(part.hashes, part.bounds[1:-1])]
        return pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sets, pa.large_binary())], batch.schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in _whole_groups(map(hashed, batches), 3):
            block, doc = batch.column(3).to_numpy(), batch.column(4).to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(5)]
            size = np.array([len(x) for x in sets])
            bounds = np.concatenate([[0], np.cumsum(size)])
            sketch = _sketches(np.concatenate(sets), bounds, _LONG_SKETCH_WORDS).view(np.uint64)
            root = np.arange(len(doc))
            for a, b, _ in _near_rows(group, block, size, sketch, percent):
                open_ = np.flatnonzero(root[a] != root[b])
                for one, two in zip(a[open_].tolist(), b[open_].tolist()):
                    x, y = one, two
                    while root[x] != x:
                        x = root[x]
                    while root[y] != y:
                        y = root[y]
                    if x != y and _linked(sets[one], sets[two], percent):
                        root[max(x, y)] = min(x, y)
                while (root[root] != root).any():
                    root = root[root]
            moved = root != np.arange(len(doc))
            yield _link_batch(doc[moved], doc[root[moved]])

    return run


def _in_blocks(rows: DataFrame, key: str, *columns: str | Column) -> DataFrame:
    """Rows keyed by group and pair of blocks: ``key, low, high, block``, then ``columns``.

    A group of up to _BLOCK rows is one block.  Of a larger one each block
    meets each other block once.
    """
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(key)) / _BLOCK).cast("int")
    return (rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *columns))


def _listed(candidates: DataFrame) -> Task:
    """Task: leaves out most rows whose ``doc`` is not in ``candidates``.

    A bit table of fixed size travels to the tasks, so that a following join
    moves few texts of documents that take no part.
    """
    cell = F.col("doc").bitwiseXOR(F.shiftrightunsigned("doc", _LISTED_BITS)).bitwiseAND(F.lit((1 << _LISTED_BITS) - 1))
    bits = np.zeros(1 << (_LISTED_BITS - 3), np.uint8)
    rows = (candidates.select(cell.alias("cell")).groupBy(F.shiftright("cell", 3).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1, cast(cell & 7 as int))")).alias("bits")).toPandas())
    bits[rows["at"].to_numpy(int)] = rows["bits"].to_numpy(int)
    sent = candidates.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy().view(np.uint64)
            cells = ((doc ^ (doc >> np.uint64(_LISTED_BITS))) & np.uint64((1 << _LISTED_BITS) - 1)).astype(np.int64)
            yield batch.filter(pa.array(sent.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1))

    return run


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to from the
    document, itself included.  ``docs`` needs ``doc_id`` (integer, unique)
    and ``text``; other columns are ignored.  A document without words, or
    with a NULL text, has no shingles and links with nothing.  A row without
    ``doc_id`` gets its count and no component.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.col("doc_id").cast("long").alias("doc"))
    measured = cut_lineage(_run(texts, "doc long, size long, low long, high long, sketch binary", _measure(size)))
    equal = measured.where("size > 0 and doc is not null").groupBy("low", "high").agg(F.min("doc").alias("same"))
    members = measured.drop("sketch").join(equal, ["low", "high"], "left").select("doc", "size", "same")

    texts = texts.where("text is not null and doc is not null")
    classes = spark.sparkContext.broadcast(commonness(*frequencies(texts.select("text"), size)))
    prefixes = _run(texts, "shingle long, doc long, place int, size int", _prefixes(size, percent, classes))
    # Of two linked documents the smaller one shares a shingle of the shorter index prefix with the larger one's
    # prefix.  A row stays if a smaller document of near size is indexed here, or if it is indexed and a larger one follows.
    by_size = Window.partitionBy("shingle").orderBy("size", "doc")
    indexed = F.expr(f"place <= size - ceil(2 * {percent} * size / {100 + percent})")
    smaller = F.last(F.when(indexed, F.col("size")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    met = (prefixes.select("*", indexed.alias("indexed"), smaller.alias("smaller"), F.lead("size").over(by_size).alias("larger"))
           .where(f"100 * smaller >= {percent} * size or indexed and 100 * size >= {percent} * larger").select("shingle", "doc", "place"))
    met = met.join(measured.select("doc", "size", "sketch"), "doc")
    met = _in_blocks(met, "shingle", "doc", "place", "size", "sketch")
    met = met.repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high", "doc")
    candidates = cut_lineage(_run(met, "team long, doc long", _teams(percent)).distinct())

    # Short sketches say little about long texts.  The few documents left are compared again with longer ones.
    closer = (_run(texts, "doc long, size long, low long, high long, sketch binary", _listed(candidates), _measure(size, _LONG_SKETCH_WORDS))
              .select("doc", "size", "sketch").join(_in_blocks(candidates, "team", "doc"), "doc")
              .select("team", "low", "high", "block", "doc", F.lit(0).alias("place"), "size", "sketch"))
    closer = closer.repartition("team", "low", "high").sortWithinPartitions("team", "low", "high", "doc")
    candidates = cut_lineage(_run(closer, "team long, doc long", _teams(percent, _LONG_SKETCH_WORDS)).distinct())

    teams = (_run(texts, "text string, doc long", _listed(candidates)).join(_in_blocks(candidates, "team", "doc"), "doc")
             .select("team", "low", "high", "block", "doc", "text"))
    links = _run(teams.repartition("team", "low", "high").sortWithinPartitions("team", "low", "high"), "u long, v long", _verify(size, percent))
    copies = members.where("doc <> same").select(F.col("doc").alias("u"), F.col("same").alias("v"))
    joined = connected_components(links.unionByName(copies))
    return (members.join(joined, members["doc"] == joined["node"], "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("root", "doc").alias("component_id")))
