"""Each text operator over the ``documents`` table of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaplex.llm import (byte_bpe, huffman_ids, kernel_quality, line_windows, merkle, packing,
                           parity_join, repeated_bytes, repetition, secret_scan, token_counts, word_runs)
from pentaplex.session import run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's byte-level BPE ids, and the bytes decoded from them, as counts and digests."""
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(_documents(spark, data_dir)))
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 ids."""
    return packing.pack_documents(_documents(spark, data_dir))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every text: counts by kind and all spans."""
    return secret_scan.scan_documents(_documents(spark, data_dir))


def rate_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's word and repetition measures, and whether the quality rules keep it."""
    return repetition.rate_documents(_documents(spark, data_dir))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines of three-line windows that an earlier place has."""
    return line_windows.remove_repeated_lines(_documents(spark, data_dir))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every text and of an edited copy, and how alike they are."""
    return merkle.compare_with_edits(_documents(spark, data_dir))


def huffman_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's ids as read back from a Huffman-coded id table in document order."""
    path = run_dir(spark, "huffman-ids")
    tokens = os.path.join(path, "tokens")
    huffman_ids.encode_texts(_documents(spark, data_dir)).write.option("compression", "zstd").parquet(tokens)
    huffman_ids.write_ids(spark.read.parquet(tokens), os.path.join(path, "table"))
    return huffman_ids.read_ids(spark, os.path.join(path, "table"), with_ids=False)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's size in bytes and tokens, and whether it is over 2048 tokens."""
    return token_counts.count_tokens(_documents(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's quality score, learned from the labels of four fifths of the documents."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).select(
        "doc_id", F.col("quality").alias("label"))
    scored = kernel_quality.score_documents(_documents(spark, data_dir), labels, train=fold != 0)
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates: at least 85 % of four-word shingles in common."""
    return parity_join.near_duplicates(_documents(spark, data_dir), width=4, percent=85)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of every text, the longest one, and digests of all runs and of the
    text without their repeats.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    order = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    return word_runs.find_runs(docs).withColumn("most", F.array_max(order)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"), F.floor(-1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every text loses when strings of 100 bytes that occur earlier are removed, and a digest of the rest."""
    cut = repeated_bytes.remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
