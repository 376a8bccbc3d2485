"""Readers for raw OSM extracts (features, nodes, ways) with declared schemas.

Extracts are read from Parquet or from JSON lines in the same layout; the
schema is always declared, never inferred, so a feature whose tag map or
geometry happens to be empty in a sample cannot change the column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators.ingest import clean_geometry


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported extract format: {fmt}")


def read_raw_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw feature rows exactly as stored (repeats and old versions kept)."""
    return _read(spark, path, schemas.FEATURES, fmt)


def read_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw feature rows with unusable geometries (bad coordinates) set to NULL."""
    return clean_geometry(read_raw_features(spark, path, fmt))


def read_nodes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.NODES, fmt)


def read_ways(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.WAYS, fmt)
