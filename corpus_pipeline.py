"""Cleaning a text corpus for training, stage by stage.

Every stage takes the documents that the one before it kept.  Each result is
written as Parquet and read again, so a lost machine costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcheck.llm.decontaminate import drop_leaked
from railcheck.llm.jobs import QUALITY_THRESHOLD
from railcheck.llm.passages import remove_repeated_passages
from railcheck.llm.pieces import encode_texts
from railcheck.llm.quality import fit_quality, score_quality
from railcheck.llm.similar import similar_groups
from railcheck.session import output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    network = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, network, "_score").where(F.col("_score") >= QUALITY_THRESHOLD).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id from each group of near duplicates."""
    copies = similar_groups(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat word for word, and drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words").select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts for training."""
    return encode_texts(docs).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each result goes to the shared output folder."""
    folder = f"{output_dir(spark, 'corpus', data_dir)}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
