"""Catalog queries and jobs over a folder of landed tables: each takes (spark, data_dir).

Jobs that change the catalog write its new version as a parquet folder (one writer assumed)
and return the per-command outcomes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaplex.operators import catalog as cat
from pentaplex.operators.match_stats import MatchDocuments
from pentaplex.session import run_dir
from pentaplex.sources.tables import read_table


def _tables(spark, data_dir):
    return (read_table(spark, data_dir, "match_catalog"),
            read_table(spark, data_dir, "catalog_commands"))


def write_version(catalog: DataFrame, out_dir: str) -> str:
    """Write a catalog version as a new parquet folder and return its path."""
    path = os.path.join(out_dir, "match_catalog")
    catalog.write.mode("overwrite").parquet(path)
    return path


def validate_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.validate_match_ids(read_table(spark, data_dir, "catalog_commands"))


def lookup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.lookup_matches(*_tables(spark, data_dir))


def _changed(spark, name, outcomes, catalog, out_dir):
    out_dir = out_dir or run_dir(spark, name)
    write_version(catalog, out_dir)
    outcomes.write.mode("overwrite").parquet(os.path.join(out_dir, "outcomes"))
    return spark.read.parquet(os.path.join(out_dir, "outcomes"))


def insert_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, catalog = cat.insert_matches(*_tables(spark, data_dir))
    return _changed(spark, "insert_matches", outcomes, catalog, out_dir)


def delete_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, catalog = cat.delete_matches(*_tables(spark, data_dir),
                                           read_table(spark, data_dir, "match_history"))
    return _changed(spark, "delete_matches", outcomes, catalog, out_dir)


def advance_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, catalog = cat.advance_matches(*_tables(spark, data_dir))
    return _changed(spark, "advance_matches", outcomes, catalog, out_dir)


def apply_catalog_commands(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    outcomes, catalog = cat.apply_commands(*_tables(spark, data_dir),
                                           read_table(spark, data_dir, "match_history"))
    return _changed(spark, "apply_catalog_commands", outcomes, catalog, out_dir)


def match_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.match_players(*_tables(spark, data_dir), read_table(spark, data_dir, "match_history"))


def player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.player_matches(read_table(spark, data_dir, "accounts"),
                              read_table(spark, data_dir, "match_history"),
                              read_table(spark, data_dir, "match_catalog"))


def refresh_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brings match statuses and player links up to date with match lists and processed documents.

    Writes the new version as two tables, ``match_catalog`` and ``player_match``.
    """
    out_dir = out_dir or run_dir(spark, "refresh_catalog")
    latest = MatchDocuments(read_table(spark, data_dir, "deliveries"), out_dir).latest(shared=True)
    path = os.path.join(out_dir, "refreshed")
    cat.refresh_catalog(read_table(spark, data_dir, "match_catalog"), read_table(spark, data_dir, "match_history"),
                        latest).write.parquet(path)
    refreshed = spark.read.parquet(path)
    write_version(refreshed.select("match_id", "status"), out_dir)
    refreshed.select("match_id", F.explode("puuids").alias("puuid")).write.parquet(os.path.join(out_dir, "player_match"))
    return refreshed
