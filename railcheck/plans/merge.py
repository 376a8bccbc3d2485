"""A stored feature table that keeps only the newest version of each element.

The store is a folder of snapshots.  A merge reads the newest complete
snapshot, unions the incoming rows, keeps the highest version per
(element_type, osm_id) with one map-side combined aggregation, and writes the
result as the next snapshot.  Older versions can never replace newer ones,
and merging the same rows again, in another order or split, gives the same
table.  A merge stopped half-way leaves an incomplete snapshot that readers
ignore; running it again produces the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators.ingest import latest_features
from ..sources import sinks
from ..sources.osm import read_raw_features
from ..sources.tables import table_path
from ..session import output_dir


def read_store(spark: SparkSession, store: str) -> DataFrame:
    snap = sinks.latest_snapshot(spark, store)
    return (spark.read.schema(schemas.FEATURES).parquet(snap) if snap
            else spark.createDataFrame([], schemas.FEATURES))


def merge_feature_versions(spark: SparkSession, incoming: DataFrame, store: str) -> DataFrame:
    """Upsert ``incoming`` raw rows into the store; returns the merged table."""
    merged = latest_features(read_store(spark, store).unionByName(incoming))
    target = sinks.next_snapshot(spark, store)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.FEATURES).parquet(target)


def merge_feature_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = output_dir(spark, "feature_store", data_dir)
    incoming = read_raw_features(spark, table_path(data_dir, "osm_features"))
    return merge_feature_versions(spark, incoming, store)
