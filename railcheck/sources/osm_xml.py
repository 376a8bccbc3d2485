"""OSM nodes and ways from OSM XML, the format in which raw OSM data is published.

Spark reads an XML file in one task, element by element, so a large extract
should come as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ELEMENT = "_id bigint, _version int, _timestamp timestamp, tag array<struct<_k string, _v string>>"


def _read(spark: SparkSession, path: str, element: str, fields: str) -> DataFrame:
    return (spark.read.format("xml").option("rowTag", element).option("attributePrefix", "_")
            .option("ignoreSurroundingSpaces", "false").schema(f"{_ELEMENT}, {fields}").load(path))


def _tags() -> Column:
    named = F.filter(F.coalesce("tag", F.array().cast("array<struct<_k:string,_v:string>>")), lambda t: t["_k"].isNotNull())
    return F.map_from_entries(named).alias("tags")


def _common() -> list[Column]:
    return [F.col("_id").alias("osm_id"), F.col("_version").alias("version"), F.col("_timestamp").alias("edited_at")]


def read_xml_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Nodes in the layout of :data:`railcheck.schemas.NODES`; a missing coordinate is NULL."""
    nodes = _read(spark, path, "node", "_lon double, _lat double")
    return nodes.select(*_common(), F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), _tags())


def read_xml_ways(spark: SparkSession, path: str) -> DataFrame:
    """Ways in the layout of :data:`railcheck.schemas.WAYS`; a reference without a node id is NULL."""
    ways = _read(spark, path, "way", "nd array<struct<_ref bigint>>")
    refs = F.coalesce(F.transform("nd", lambda n: n["_ref"]), F.array().cast("array<bigint>"))
    return ways.select(*_common(), refs.alias("node_ids"), _tags())
