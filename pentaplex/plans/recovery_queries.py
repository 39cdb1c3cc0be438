"""Dump-recovery queries over the ``dump_lines`` table: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaplex.operators import recovery as rc
from pentaplex.session import run_dir
from pentaplex.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "dump_lines")


def decode_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.decode_archive(_lines(spark, data_dir))


def split_mixed_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sorts dump lines and writes game, archive and invalid records apart, with their texts."""
    out_dir = out_dir or run_dir(spark, "split_mixed_dump")
    kinds = rc.split_mixed_dump(_lines(spark, data_dir))
    kinds.write.mode("overwrite").partitionBy("kind").parquet(os.path.join(out_dir, "lines"))
    return spark.read.parquet(os.path.join(out_dir, "lines")).select(
        "file_name", "line_no", "kind", "match_id")


def split_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.split_raw_lines(_lines(spark, data_dir))


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.extract_payloads(_lines(spark, data_dir))


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.number_lines(_lines(spark, data_dir))


def read_dump_files(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Dump files under ``path`` as dump lines: file_name, line_no (from 1) and raw bytes.

    Each file is read as one binary record and split on line feeds, so line numbers count
    blank lines too.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "content"))
    hexed = files.select("file_name", F.split(F.hex("content"), "0A", -1).alias("parts"))
    return hexed.select("file_name", F.posexplode("parts").alias("i", "h")).select(
        "file_name", (F.col("i") + 1).cast("int").alias("line_no"),
        F.unhex("h").alias("line"))
