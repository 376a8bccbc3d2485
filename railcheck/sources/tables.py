"""Readers for the stored network and the raw OSM tables.

All readers apply the declared schema from :mod:`railcheck.schemas`, so a
scan never infers types and Parquet column pruning / filter pushdown reach the
files.  A "data folder" holds one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os
from typing import Tuple

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Scan one stored table with its declared schema.

    With ``spread``, a table that arrives in fewer scan partitions than the
    cluster has cores (a small file with one row group) is spread
    round-robin over the cores, because every check does heavy per-row
    geometry work.  A large table already has more splits than cores and is
    left as it is, so this never adds a shuffle at scale.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_segments")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rail_stations")


def read_network(spark: SparkSession, data_dir: str) -> Tuple[DataFrame, DataFrame]:
    """The stored segments and stations tables."""
    return read_segments(spark, data_dir), read_stations(spark, data_dir)


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_areas")
