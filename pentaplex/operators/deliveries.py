"""Validation and reduction of delivered match documents, before they are paired.

Everything here is a narrow, map-side projection, so it runs before any shuffle: documents
are checked and shrunk to their declared fields where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaplex.functions.domain import DATA_TYPES, SUMMARY, TIMELINE
from pentaplex.functions.json import is_json_object, parse_summary, parse_timeline


def rejection_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first of null_match_id, unknown_type, null_data, else null.

    The type must be exactly POSTMATCH or BYTIME: case and spaces count.
    """
    return df.withColumn(
        "reason",
        F.when(F.col("match_id").isNull(), "null_match_id")
        .when(~F.coalesce(F.col("data_type").isin(DATA_TYPES), F.lit(False)), "unknown_type")
        .when(F.col("data").isNull(), "null_data"),
    )


def filter_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per distinct seq with the reason it cannot enter pairing (null when it can)."""
    return (rejection_reason(deliveries).select("seq", "match_id", "data_type", "reason")
            .dropDuplicates(["seq"]))


def quarantine(deliveries: DataFrame) -> DataFrame:
    """Tag every delivery row with the reason it is kept out of pairing, JSON included.

    ``reason`` is null_match_id, unknown_type, null_data or invalid_json; null keeps the row.
    """
    tagged = rejection_reason(deliveries)
    return tagged.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & ~is_json_object(F.col("data")), "invalid_json")
        .otherwise(F.col("reason")),
    )


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Rows that enter pairing: known match, exact type, data one JSON object.

    Copies sharing a seq are still present; pairing and the document tables drop them.
    """
    return (quarantine(deliveries).filter(F.col("reason").isNull())
            .select("match_id", "seq", "data_type", "data"))


def parse_payloads(deliveries: DataFrame) -> DataFrame:
    """Per distinct seq with data: whether data is one JSON object, and summary basics."""
    rows = deliveries.filter(F.col("data").isNotNull())
    valid = is_json_object(F.col("data"))
    summary = F.when(valid & (F.col("data_type") == SUMMARY),
                     F.from_json("data", "participants ARRAY<STRING>, winning_team INT"))
    return rows.select(
        "seq", "match_id", valid.alias("valid_json"),
        F.size(summary["participants"]).cast("int").alias("n_participants"),
        summary["winning_team"].alias("winning_team"),
    ).withColumn("n_participants",
                 F.when(F.col("n_participants") >= 0, F.col("n_participants"))).dropDuplicates(["seq"])


def summary_documents(valid: DataFrame) -> DataFrame:
    """Distinct-seq summaries reduced to the declared payload: match_id, seq, summary."""
    return (valid.filter(F.col("data_type") == SUMMARY)
            .select("match_id", "seq", parse_summary(F.col("data")).alias("summary"))
            .dropDuplicates(["seq"]))


def timeline_documents(valid: DataFrame) -> DataFrame:
    """Distinct-seq timelines reduced to their gold frames: match_id, seq, timeline."""
    return (valid.filter(F.col("data_type") == TIMELINE)
            .select("match_id", "seq", parse_timeline(F.col("data")).alias("timeline"))
            .dropDuplicates(["seq"]))


def reduce_summary(deliveries: DataFrame) -> DataFrame:
    """One row per (seq, slot) of each valid summary, with match fields and declared fields."""
    docs = summary_documents(valid_deliveries(deliveries))
    return docs.select(
        "seq", "match_id",
        F.col("summary.started_s").alias("started_s"),
        F.col("summary.duration_s").alias("duration_s"),
        F.col("summary.queue_id").alias("queue_id"),
        F.col("summary.winning_team").alias("winning_team"),
        F.explode("summary.participants").alias("p"),
    ).select(
        "seq", "match_id", "started_s", "duration_s", "queue_id", "winning_team",
        "p.slot", "p.puuid", "p.team", "p.position", "p.champion_id", "p.kills", "p.deaths",
        "p.assists", "p.gold_earned", "p.gold_spent", "p.dead_s", "p.items",
    )


def reduce_timeline(deliveries: DataFrame) -> DataFrame:
    """One row per frame of each valid timeline, numbered from 0 in document order."""
    docs = timeline_documents(valid_deliveries(deliveries))
    return (docs.select("seq", "match_id", F.posexplode("timeline.frames").alias("frame", "f"))
            .select("seq", "match_id", F.col("frame").cast("int").alias("frame"),
                    F.col("f.second").alias("second"), F.col("f.gold").alias("gold")))


def peek_log(deliveries: DataFrame, n: int = 10) -> DataFrame:
    """The n records with the smallest seq (copies count once), with the data length."""
    return (deliveries.select("seq", "match_id", "data_type",
                              F.char_length("data").cast("int").alias("data_chars"))
            .dropDuplicates(["seq"]).orderBy("seq").limit(n))
