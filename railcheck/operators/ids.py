"""Stable row numbering without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task.  Instead the rows are range-partitioned on the order keys, sorted
within each partition, and numbered locally; a per-partition count (one row
per partition, so its size is bounded by the partition count) gives each
partition its offset.  The result is deterministic for unique order keys, so
a recomputed partition after a lost executor gets the same numbers.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def _num_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(conf))
    except ValueError:
        return 200


def assign_ids(df: DataFrame, order: Sequence[Column], name: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: row numbers 1..n following ``order``.

    Ties in ``order`` get distinct numbers in an unspecified order; give
    unique keys for reproducible ids.
    """
    n = num_partitions or _num_partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition << 33) + position in the
    # partition's (sorted) row order, so the low bits are the local index.
    numbered = (ranged.withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("long"), 33)))
    # Materialise once in the shared checkpoint folder: the counts and the
    # numbered rows must come from the same range partitioning, also when a
    # lost partition is recomputed.
    numbered = cut_lineage(numbered)
    counts = numbered.groupBy("_pid").agg((F.max("_local") + 1).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")
                                                      .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    # One row per partition: bounded by the partition count, so broadcast.
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_local", "_off"))
