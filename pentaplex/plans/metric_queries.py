"""Metric-event queries over a folder of landed tables: each takes (spark, data_dir)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaplex.operators import metrics as mt
from pentaplex.session import run_dir
from pentaplex.sources.tables import read_table

# Default "now" that decides which month is live.
METRICS_AS_OF = dt.datetime(2024, 12, 15, tzinfo=dt.timezone.utc)


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.monthly_average(read_table(spark, data_dir, "metric_events"))


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.running_average(read_table(spark, data_dir, "metric_events"))


def split_current_month(spark: SparkSession, data_dir: str, as_of=METRICS_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Routes monthly averages: writes current rows to the live output (replaced each run)
    and appends past rows to the history table; returns every routed row."""
    out_dir = out_dir or run_dir(spark, "split_current_month")
    routed = mt.split_current_month(
        mt.monthly_average(read_table(spark, data_dir, "metric_events")), as_of).select(
        "player", "position", "champion", "month", "average", "route")
    routed.write.mode("overwrite").partitionBy("route").parquet(os.path.join(out_dir, "routed"))
    back = spark.read.parquet(os.path.join(out_dir, "routed"))
    back.filter(F.col("route") == "current").drop("route").write.mode("overwrite").parquet(
        os.path.join(out_dir, "live"))
    back.filter(F.col("route") == "past").drop("route").write.mode("append").parquet(
        os.path.join(out_dir, "history"))
    return back.select("player", "position", "champion", "month", "average", "route")
