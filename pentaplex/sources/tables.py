"""Declared schemas of the landed tables and readers that apply them.

Every table is read with its declared schema so that nothing is inferred and a drifting
writer fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "download_requests": "riot_id STRING, server STRING, user_id STRING, puuid STRING, "
                         "seq BIGINT, requested_at TIMESTAMP",
    "accounts": "region STRING, game_name STRING, tag STRING, puuid STRING",
    "match_history": "puuid STRING, match_id STRING, started_s BIGINT, queue_id INT, "
                     "match_type STRING",
    "landed_pages": "puuid STRING, start_s BIGINT, page INT, match_ids ARRAY<STRING>",
    "deliveries": "match_id STRING, obtained_at TIMESTAMP, user_id STRING, puuid STRING, "
                  "data_type STRING, data STRING, seq BIGINT",
    "status_log": "user_id STRING, riot_id STRING, server STRING, puuid STRING, status STRING, "
                  "ts TIMESTAMP, failure_reason STRING, seq BIGINT",
    "fetch_log": "task_id STRING, user_id STRING, attempt INT, http_status INT, "
                 "retry_after STRING, limit_type STRING, error STRING",
    "match_catalog": "match_id STRING, status STRING",
    "catalog_commands": "cmd_seq BIGINT, action STRING, match_id STRING, status STRING",
    "rosters": "team_id STRING, puuid STRING",
    "league_rosters": "team_id STRING, puuid STRING",
    "metric_events": "ts TIMESTAMP, player STRING, position STRING, champion STRING, "
                     "metric DOUBLE, seq BIGINT",
    "dump_lines": "file_name STRING, line_no INT, line BINARY",
    "download_attempts": "user_id STRING, puuid STRING, match_id STRING, data_type STRING, attempt INT, "
                         "attempted_at TIMESTAMP, http_status INT, retry_after_s INT, error STRING",
    "topic_log": "seq BIGINT, topic STRING, landed_at TIMESTAMP, key BINARY, value BINARY",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int = 1,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read parquet files as a stream with the declared schema of table ``name``.

    ``path`` is a folder whose files arrive over time, or one landed file (then its folder is
    watched for files of that name only). Files are taken in arrival order, at most
    ``max_files_per_trigger`` per micro-batch. With ``max_bytes_per_trigger`` their size
    counts instead, so a backlog of many small files takes few micro-batches.
    """
    limit = (("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None
             else ("maxBytesPerTrigger", max_bytes_per_trigger))
    reader = spark.readStream.schema(SCHEMAS[name]).option(*limit)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def read_once(spark: SparkSession, data_dir: str, name: str, key: str = "seq") -> DataFrame:
    """A landed table with one row for each ``key``; rows that share a key must be copies.

    Only keys and row positions are shuffled to find the copies, so wide values stay where they are read.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    placed = read_table(spark, data_dir, name).withColumn("place", place)
    copied = placed.groupBy(key).agg(F.count("*").alias("copies"), F.min("place").alias("kept")).filter("copies > 1")
    return placed.join(copied.select(key, "kept"), key, "left").filter("kept is null or place = kept").drop("place", "kept")
