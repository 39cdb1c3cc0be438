"""Monthly averages of per-player metric events, batch and running.

Events count once per seq; null and NaN metrics are skipped; late events count for their own
month. Groups are (player, position, champion, UTC month), exact text, null position its own
group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaplex.functions.domain import ts_month_label
from pentaplex.functions.scan import running_sums

GROUP = ["player", "position", "champion", "month"]
DEFAULT_SEQ_SPAN = 1 << 20


def usable_events(events: DataFrame) -> DataFrame:
    """Distinct-seq events with a real metric, and their UTC month."""
    return (events.filter(F.col("metric").isNotNull() & ~F.isnan("metric"))
            .dropDuplicates(["seq"])
            .withColumn("month", ts_month_label(F.col("ts"))))


def group_key(cols: list[str]) -> Column:
    """The group's key: its parts joined with ':', a null part written as empty."""
    return F.concat_ws(":", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def monthly_average(events: DataFrame) -> DataFrame:
    """total, n and average per group; a partial aggregate, so hot players combine map-side."""
    agg = usable_events(events).groupBy(*GROUP).agg(
        F.sum("metric").alias("total"), F.count("*").alias("n"))
    return agg.select(group_key(GROUP).alias("key"), *GROUP, "total", "n",
                      (F.col("total") / F.col("n")).alias("average"))


def running_average(events: DataFrame, seq_span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """For every event, the count and mean of its group's events up to and including it."""
    rows = usable_events(events).select("seq", *GROUP, "metric")
    summed = running_sums(rows, GROUP, "seq",
                          {"n": F.lit(1).cast("bigint"), "total": F.col("metric")}, seq_span)
    return summed.select("seq", "player", "month", "n",
                         (F.col("total") / F.col("n")).alias("average"))


def route_month(month: Column, as_of) -> Column:
    """'current' for the month of as_of, 'past' before it, 'future' after it."""
    label = ts_month_label(F.lit(as_of).cast("timestamp"))
    return F.when(month == label, "current").when(month < label, "past").otherwise("future")


def split_current_month(averages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Monthly averages with their route: the live output, the history table, or future."""
    return averages.withColumn("route", route_month(F.col("month"), as_of))
