"""Streaming queries over a folder of landed tables: each takes (spark, data_dir).

Each streams its table's landed file (files landing later in the same folder under that name
join the stream), runs the streaming job to the end of the available input with its
checkpoint under a new folder in the shared work folder, and returns the job's final result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pentaplex.session import run_dir
from pentaplex.sources.records import registered_schemas
from pentaplex.sources.tables import read_table, stream_table, table_path
from pentaplex.streaming import jobs, topic_jobs

UTC = dt.timezone.utc
STATUS_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)
METRICS_AS_OF = dt.datetime(2024, 12, 15, tzinfo=UTC)

# Every micro-batch commits the state of all partitions and renews the serving tables, however few rows it
# has. So a backlog is cut by size and not by file.
BATCH_BYTES = 1 << 30


def _stream(spark, data_dir, name):
    return stream_table(spark, table_path(data_dir, name), name, max_bytes_per_trigger=BATCH_BYTES)


def pair_documents_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.pair_documents_stream(spark, _stream(spark, data_dir, "deliveries"),
                                      out_dir or run_dir(spark, "pair_documents_stream"))


def process_matches_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.process_matches_stream(spark, _stream(spark, data_dir, "deliveries"),
                                       out_dir or run_dir(spark, "process_matches_stream"))


def hourly_pair_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.hourly_pair_files(spark, _stream(spark, data_dir, "deliveries"),
                                  out_dir or run_dir(spark, "hourly_pair_files"))


def latest_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.latest_status_stream(spark, _stream(spark, data_dir, "status_log"),
                                     out_dir or run_dir(spark, "latest_status_stream"))


def monthly_average_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           as_of=METRICS_AS_OF) -> DataFrame:
    return jobs.monthly_average_stream(spark, _stream(spark, data_dir, "metric_events"),
                                       out_dir or run_dir(spark, "monthly_average_stream"), as_of)


def player_stats_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.player_stats_stream(spark, _stream(spark, data_dir, "deliveries"),
                                    out_dir or run_dir(spark, "player_stats_stream"))


def plan_requests_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         as_of=STATUS_AS_OF) -> DataFrame:
    return jobs.plan_requests_stream(
        spark, _stream(spark, data_dir, "download_requests"), read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "match_history"), out_dir or run_dir(spark, "plan_requests_stream"),
        as_of)


def publish_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.publish_stats(spark, _stream(spark, data_dir, "deliveries"),
                              out_dir or run_dir(spark, "publish_stats"))


def match_topics_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    schemas = registered_schemas(read_table(spark, data_dir, "topic_log"))
    return topic_jobs.match_topics_stream(spark, _stream(spark, data_dir, "topic_log"), schemas,
                                          out_dir or run_dir(spark, "match_topics_stream"))
