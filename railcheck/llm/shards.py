"""Reproducible shuffle of a table into shards of equal row count.

Rows are numbered 0 to n - 1 in id order over the whole table.  A Feistel
permutation, keyed by a seed, maps each number to another of the same range,
and the shard and slot of a row follow from that number alone: no row needs
to know any other.  The same table and seed always give the same shards, and
the row that stands in a slot can be computed without reading the others.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ids import assign_ids

SHARDS = 24
SEED = 20240517
ROUNDS = 6
WALKS = 64


def _pass(number: Column, rows: int, columns: int, seed: int) -> Column:
    """One pass of the Feistel network over the cells of a grid, numbered row by row."""
    right = F.pmod(number, F.lit(columns))
    left = ((number - right) / columns).cast("long")
    for k in range(0, ROUNDS, 2):
        left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), F.lit(rows)), F.lit(rows))
        right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(k + 1), left), F.lit(columns)), F.lit(columns))
    return left * columns + right


def permuted(number: Column, n: int, seed: int = SEED) -> Column:
    """Another number of 0 to n - 1 for each number of that range, one to one.

    The network permutes the cells of a nearly square grid with at most
    ``2 * sqrt(n)`` cells too many.  A number that lands on one of those goes
    through again until it is in range (cycle walking).  WALKS passes are
    enough for certain up to about 1,000 rows; beyond that the chance to need
    more is below 1e-70, and it would raise an error, never lose a row.
    """
    rows = isqrt(max(n - 1, 0)) + 1
    columns = max(1, -(-n // rows))
    again = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), _pass(number, rows, columns, seed),
                        lambda x, _: F.when(x < n, x).otherwise(_pass(x, rows, columns, seed)))
    checked = lambda x: F.when(x < n, x).otherwise(F.raise_error(F.lit("cycle walking did not end")).cast("long"))
    once = _pass(number, rows, columns, seed)
    return F.when(once < n, once).otherwise(checked(again))


def assign_shards(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (0 upwards without gaps in each shard).

    Shards differ by at most one row.  Rows that tie in ``order`` may swap
    places; include enough columns to tell rows apart.  NULLs come first.
    Existing columns called ``shard`` or ``slot`` are replaced.
    """
    numbered = assign_ids(df.drop("shard", "slot"), [F.col(c) for c in order], "_number")
    place = numbered.withColumn("_number", permuted(F.col("_number") - 1, numbered.count(), seed))
    slot = ((F.col("_number") - F.pmod("_number", F.lit(shards))) / shards).cast("long")
    return place.withColumns({"shard": F.pmod("_number", F.lit(shards)).cast("int"), "slot": slot}).drop("_number")
