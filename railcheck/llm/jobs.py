"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from .decontaminate import find_leaks
from .fingerprints import edit_likeness
from .main_text import extract_main_text
from .passages import remove_repeated_passages
from .pitman_yor import score_texts
from .quality import fit_quality, score_quality
from .pieces import encode_texts
from .shards import assign_shards
from .similar import similar_groups
from .token_counts import count_tokens
from .warc import read_archives, write_archives

#: Documents that score lower count as poor.
QUALITY_THRESHOLD = 0.3
#: Tokens that fit into one training sequence.
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document, words removed as repeats, and a digest of the words kept."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document, learned from labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    network = fit_quality(docs, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    return (score_quality(docs, network)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id and the share of the item's shingles present."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similar_groups(_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    coded = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), decoded="decoded")
    # The model writes the space mark for a space, so a mark in the text itself comes back as a space.
    same = F.col("decoded") == F.translate("text", "\u2581", " ")
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", same.alias("round_trip"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near those of an edited copy and of the next document are."""
    return edit_likeness(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared output folder and list the records read back."""
    folder = f"{output_dir(spark, 'page-archives', data_dir)}/{uuid.uuid4().hex}"
    return read_archives(write_archives(_table(spark, data_dir, "pages"), folder), folder).drop("payload")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned outside the held-out fold."""
    return score_texts(_table(spark, data_dir, "documents"), _fold(10) != 0).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                     "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
