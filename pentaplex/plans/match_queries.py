"""Match-processing queries over a folder of landed tables: each takes (spark, data_dir).

They read ``deliveries`` (and ``rosters``) with declared schemas and return DataFrames; the
work is all in ``pentaplex.operators``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pentaplex.operators import deliveries as dl
from pentaplex.operators import match_stats as ms
from pentaplex.operators import matchups
from pentaplex.operators import player_stats as ps
from pentaplex.operators.pairing import pair_documents as pairs_of
from pentaplex.operators.pairing import unpaired_documents as held_rows
from pentaplex.session import run_dir
from pentaplex.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> ms.MatchDocuments:
    """Deliveries validated and reduced once, into a new folder under the shared folder."""
    return ms.MatchDocuments(read_table(spark, data_dir, "deliveries"),
                             run_dir(spark, "match_documents"))


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What pairing needs of the valid deliveries, stored once; their documents stay behind."""
    path = os.path.join(run_dir(spark, "arrivals"), "valid")
    dl.valid_deliveries(read_table(spark, data_dir, "deliveries")).drop("data").write.parquet(path)
    return spark.read.parquet(path)


def filter_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.filter_deliveries(read_table(spark, data_dir, "deliveries"))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.parse_payloads(read_table(spark, data_dir, "deliveries"))


def reduce_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.reduce_summary(read_table(spark, data_dir, "deliveries"))


def reduce_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.reduce_timeline(read_table(spark, data_dir, "deliveries"))


def pair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_of(_arrivals(spark, data_dir))


def unpaired_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_rows(_arrivals(spark, data_dir))


def enrich_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.enrich_match(_docs(spark, data_dir).all_pairs(timeline=True))


def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.player_match_stats(_docs(spark, data_dir).latest())


def team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.team_match_stats(_docs(spark, data_dir).latest())


def game_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.game_match_stats(_docs(spark, data_dir).latest(timeline=True))


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.match_summary(_docs(spark, data_dir).latest())


def match_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.match_contribution(_docs(spark, data_dir).latest())


def team_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.team_dominance(_docs(spark, data_dir).latest())


def player_gold(spark: SparkSession, data_dir: str, step_s: int = 60) -> DataFrame:
    return ms.player_gold(_docs(spark, data_dir).latest(timeline=True), step_s)


def team_gold(spark: SparkSession, data_dir: str, step_s: int = 60) -> DataFrame:
    return ms.team_gold(_docs(spark, data_dir).latest(timeline=True), step_s)


def stats_gold_records(spark: SparkSession, data_dir: str, step_s: int = 60) -> DataFrame:
    return ms.stats_gold_records(_docs(spark, data_dir).latest(timeline=True), step_s)


def player_month_kda(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.player_month_kda(_docs(spark, data_dir).latest())


def player_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.player_global(_docs(spark, data_dir).latest())


def player_spider(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.player_spider(_docs(spark, data_dir).latest())


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.top_items(_docs(spark, data_dir).latest())


def team_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.team_period(_docs(spark, data_dir).latest(shared=True),
                          read_table(spark, data_dir, "rosters"))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.period_rollup(_docs(spark, data_dir).latest())


def stats_player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.stats_player_records(_docs(spark, data_dir).latest(shared=True)).select(
        "puuid", "period", "kind", "champion_id", "position", "matches_played", "winrate")


def stats_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = ps.stats_match_records(_docs(spark, data_dir).latest(shared=True),
                                     read_table(spark, data_dir, "rosters"))
    return records.select("match_id", "kind", "team100_id", "team200_id", "winning_team")


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchups.lane_matchups(_docs(spark, data_dir).latest(timeline=True))


def team_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchups.team_lineups(_docs(spark, data_dir).latest(), read_table(spark, data_dir, "league_rosters"))


def peek_topic(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return dl.peek_log(read_table(spark, data_dir, "deliveries"), n)
