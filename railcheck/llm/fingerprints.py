"""SimHash fingerprints of documents, and the search for near ones.

Every word of a text is hashed to 128 bits and votes on each bit, weighted by
its length, because long words say more about a text than short ones.  A bit
of the fingerprint is 1 where the votes for 1 outweigh those for 0, so texts
that share most words get fingerprints that differ in few bits.  Equal texts
get equal fingerprints.

Only built-in column functions are used.  The votes of two bits share one
64-bit sum, in lanes of 32 bits, which halves the number of sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 128
#: Fingerprints that differ in at most this many bits are near.
RADIUS = 3
#: Rows that are put in order together, and the greatest number of such ranges.
_RANGE_ROWS = 1000
_MOST_RANGES = 10_000
_LANES = 0x0000000100000001
_SPACE = "[ \\t-\\r]+"


def _votes() -> list[Column]:
    """Sums over words: the total weight, then the weight for each pair of bits."""
    hashes = [F.xxhash64("word"), F.xxhash64("word", F.lit(1))]
    weight = F.length("word").cast("long")
    sums = [F.sum(F.shiftrightunsigned(h, j).bitwiseAND(F.lit(_LANES)) * F.least(weight, F.lit(64))).alias(f"s{k}_{j}") for k, h in enumerate(hashes) for j in range(32)]
    return [F.sum(F.least(weight, F.lit(64))).alias("weight"), *sums]


def _half(k: int) -> Column:
    """The k-th 64 bits of the fingerprint from the sums."""
    bits = []
    for j in range(32):
        total = F.col(f"s{k}_{j}")
        for lane, votes in ((0, total.bitwiseAND(F.lit(0xFFFFFFFF))), (32, F.shiftrightunsigned(total, 32))):
            bit = 1 << (j + lane)
            bits.append(F.when(2 * votes > F.col("weight"), F.lit(bit - (1 << 64) if bit >> 63 else bit)).otherwise(F.lit(0).cast("long")))
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


def with_fingerprints(texts: DataFrame, text: str, *keys: str) -> DataFrame:
    """``keys`` with the fingerprint of column ``text`` in two longs, ``high`` and ``low``.

    One row per distinct ``keys``.  A NULL text counts as empty; a text
    without words has the fingerprint 0.
    """
    words = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), _SPACE)).alias("word"))
    return words.groupBy(*keys).agg(*_votes()).select(*keys, _half(0).alias("high"), _half(1).alias("low"))


def as_text(high: Column | str, low: Column | str) -> Column:
    """The fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Number of differing bits of two fingerprints."""
    return F.bit_count(F.col(a[0]).bitwiseXOR(F.col(b[0]))) + F.bit_count(F.col(a[1]).bitwiseXOR(F.col(b[1])))


def near_fingerprints(found: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of different fingerprints (``high, low``) that differ in at most ``radius`` bits.

    Each fingerprint is cut into ``radius + 1`` blocks.  Two near ones agree
    in at least one block, so each block heads a table in which equal blocks
    meet.  A pair is reported by the first block it agrees in, once, with
    the smaller fingerprint as ``high, low`` and the other as ``high2, low2``.
    """
    size = -(-BITS // (radius + 1))
    one = found.select("high", "low").where("high is not null").distinct()
    digits = as_text("high", "low")
    # Blocks are whole hexadecimal digits, the last ones possibly shorter.
    step = max(1, size // 4)
    cuts = [1 + k * step for k in range(radius + 1)]
    blocks = [F.substring(digits, cut, step if k < radius else 32) for k, cut in enumerate(cuts)]
    tables = one.select("high", "low", F.array(*blocks).alias("blocks")).select("high", "low", "blocks", F.posexplode("blocks").alias("table", "block"))
    other = tables.select("table", "block", F.col("high").alias("high2"), F.col("low").alias("low2"), F.col("blocks").alias("blocks2"))
    first = F.array_position(F.zip_with("blocks", "blocks2", lambda a, b: a == b), True) == F.col("table") + 1
    smaller = (F.col("high") < F.col("high2")) | ((F.col("high") == F.col("high2")) & (F.col("low") < F.col("low2")))
    return (tables.join(other, ["table", "block"]).where(smaller & (distance(("high", "low"), ("high2", "low2")) <= radius) & first)
            .select("high", "low", "high2", "low2"))


def _ranges(docs: DataFrame) -> tuple[Column, DataFrame]:
    """The range of ids a row belongs to, and the rows that also close another range.

    Ranges are cut at quantiles of ``doc_id``.  The row that follows a
    range's last one in descending order is the first of the next lower
    range; after the lowest range comes the very first row again.
    """
    n = docs.count()
    count = min(_MOST_RANGES, max(1, n // _RANGE_ROWS))
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", [k / count for k in range(1, count)] or [0.5], 10 * _MOST_RANGES)).first()[0] or [0]))
    listed, steps = F.lit(bounds).cast("array<bigint>"), [1 << k for k in reversed(range(len(bounds).bit_length()))]
    # Binary search for the number of bounds up to the id.
    place = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when((at + step <= len(bounds)) & (F.get(listed, at + step - 1) <= F.col("doc_id")), at + step).otherwise(at))
    tops = sorted((r["range"], r["top"]) for r in docs.groupBy(place.alias("range")).agg(F.max("doc_id").alias("top")).collect() if r["top"] is not None)
    closing = [(top, tops[k + 1][0] if k + 1 < len(tops) else tops[0][0]) for k, (_, top) in enumerate(tops)]
    return place, docs.sparkSession.createDataFrame(closing, "top long, closes int")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the next text in descending ``doc_id`` order; the first follows the last.

    Adds ``range`` and ``place``, which number the rows; in each range the
    last row (``guest``) repeats the first row of the range that follows.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    place, closing = _ranges(docs.select("doc_id"))
    here = F.struct(place.alias("range"), F.lit(False).alias("guest"))
    there = F.struct(F.col("closes").alias("range"), F.lit(True).alias("guest"))
    # At most one row per range.
    rows = (own.join(F.broadcast(closing), F.col("doc_id") == F.col("top"), "left")
            .select("doc_id", "text", F.explode(F.when(F.col("closes").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("at"))
            .select("doc_id", "text", "at.range", "at.guest"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), F.xxhash64("text"))
    return rows.select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How alike the fingerprint of each text is to that of an edited copy and of the next document.

    The edited copy has its second half replaced by the start of the next
    document in descending ``doc_id`` order.  Returns one row per document;
    ``near_edited`` and ``near_next`` are the share of equal bits.  NULL texts
    count as empty.  Rows that repeat a ``doc_id`` follow each other.
    """
    rows = with_next(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.coalesce(F.col("next_text").substr(F.lit(1), half), F.lit("")))
    kinds = F.array(F.struct(F.lit(0).alias("edit"), F.col("text").alias("text"), F.lit("").alias("sha")),
                    F.struct(F.lit(1).alias("edit"), edited.alias("text"), F.sha2(edited, 256).alias("sha")))
    keys = ["range", "place", "guest", "doc_id", "n_chars"]
    both = rows.select("range", "place", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), F.explode(kinds).alias("own")).select(*keys, "own.*")
    found = with_fingerprints(both, "text", *keys, "edit", "sha")
    pick = lambda name, edit: F.max(F.when(F.col("edit") == edit, F.col(name)))
    wide = found.groupBy(*keys).agg(F.max("sha").alias("edited_sha256"), *[pick(x, e).alias(f"{x}{e}") for x in ("high", "low") for e in (0, 1)])
    order = Window.partitionBy("range").orderBy("place")
    following = wide.withColumns({"next_high": F.lead("high0").over(order), "next_low": F.lead("low0").over(order)}).where("not guest")
    alike = lambda a, b: 1 - distance(("high0", "low0"), (a, b)) / F.lit(float(BITS))
    return following.select("doc_id", "n_chars", "edited_sha256", as_text("high0", "low0").alias("fingerprint"), as_text("high1", "low1").alias("edited_fingerprint"),
                            alike("high1", "low1").alias("near_edited"), alike("next_high", "next_low").alias("near_next"))
