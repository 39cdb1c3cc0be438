"""Download-planning queries over a folder of landed tables: each takes (spark, data_dir)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaplex.functions.domain import SERVERS
from pentaplex.operators import acquisition as aq
from pentaplex.operators import progress
from pentaplex.session import run_dir
from pentaplex.sources.tables import read_table

UTC = dt.timezone.utc
# Default "now" of a planning run, and of month-task planning.
PLAN_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)
# Documents of earlier matches are not repaired.
REPAIR_SINCE = dt.datetime(2024, 7, 1, tzinfo=UTC)
# Default time of status events.
STATUS_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "download_requests")


def route_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.route_region(_requests(spark, data_dir))


def parse_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.parse_handles(_requests(spark, data_dir))


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = aq.resolve_accounts(_requests(spark, data_dir), read_table(spark, data_dir, "accounts"))
    return resolved.select("seq", "user_id", "puuid", "source")


def request_status_events(spark: SparkSession, data_dir: str, as_of=STATUS_AS_OF) -> DataFrame:
    resolved = aq.resolve_accounts(_requests(spark, data_dir), read_table(spark, data_dir, "accounts"))
    return aq.request_status_events(resolved, as_of)


def month_windows(spark: SparkSession, data_dir: str, min_month: str = aq.DEFAULT_MIN_MONTH,
                  include_min_month: bool = True) -> DataFrame:
    requests = _requests(spark, data_dir)
    latest = requests.agg(F.max("requested_at").alias("as_of"))
    return aq.month_windows(F.col("as_of"), latest, min_month, include_min_month)


def _players(spark, data_dir):
    resolved = aq.resolve_accounts(_requests(spark, data_dir), read_table(spark, data_dir, "accounts"))
    return resolved.filter(F.col("puuid").isNotNull())


def plan_month_tasks(spark: SparkSession, data_dir: str, as_of=PLAN_AS_OF) -> DataFrame:
    return aq.plan_month_tasks(_players(spark, data_dir), as_of)


def list_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.list_matches(read_table(spark, data_dir, "match_history"))


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.concat_pages(read_table(spark, data_dir, "landed_pages"))


def plan_download_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = aq.concat_pages(read_table(spark, data_dir, "landed_pages"))
    return aq.expand_types(listed.select("puuid", "match_id"))


def _ranked_tasks(spark, data_dir):
    ranked = aq.ranked_history(read_table(spark, data_dir, "match_history"))
    return aq.expand_types(ranked.select("puuid", "match_id").dropDuplicates())


def skip_known_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.skip_known_matches(_ranked_tasks(spark, data_dir),
                                 read_table(spark, data_dir, "match_catalog"))


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.admit_requests(_requests(spark, data_dir), read_table(spark, data_dir, "status_log"))


def attach_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every task with its landed document; tasks without one are also written to ``missing``."""
    out_dir = out_dir or run_dir(spark, "attach_documents")
    tasks = aq.attach_documents(_ranked_tasks(spark, data_dir), read_table(spark, data_dir, "deliveries"))
    tasks.filter("not found").select("puuid", "match_id", "data_type").write.mode("overwrite").parquet(
        os.path.join(out_dir, "missing"))
    return tasks


def request_urls(spark: SparkSession, data_dir: str, as_of=PLAN_AS_OF) -> DataFrame:
    """Match lists are asked for in every region in which a request names the player."""
    requests = _requests(spark, data_dir)
    regions = requests.select("puuid", aq.region_of(F.col("server")).alias("region")).dropDuplicates()
    months = aq.plan_month_tasks(requests, as_of).join(regions, "puuid")
    return aq.request_urls(requests, _ranked_tasks(spark, data_dir), months, read_table(spark, data_dir, "match_history"))


def wrap_deliveries(spark: SparkSession, data_dir: str, as_of=PLAN_AS_OF) -> DataFrame:
    """Landed documents re-wrapped as delivery records obtained at ``as_of``."""
    deliveries = read_table(spark, data_dir, "deliveries")
    docs = deliveries.filter(F.col("match_id").isNotNull()).select(
        "user_id", "puuid", "match_id", "data_type", "seq",
        F.try_parse_json("data").alias("document")).filter(F.col("document").isNotNull())
    return aq.wrap_deliveries(docs, as_of)


def classify_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.classify_attempts(read_table(spark, data_dir, "fetch_log")).select(
        "task_id", "attempt", "retry", "wait_s", "scope")


def _july_tasks(requests: DataFrame) -> DataFrame:
    start = int(dt.datetime(2024, 7, 1, tzinfo=UTC).timestamp())
    end = int(dt.datetime(2024, 8, 1, tzinfo=UTC).timestamp()) - 1
    return requests.select(
        "seq", aq.region_of(F.col("server")).alias("region"), F.lit("matchIds").alias("stage"),
        "user_id", "puuid", F.lit(start).cast("bigint").alias("start_s"),
        F.lit(end).cast("bigint").alias("end_s"))


def validate_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.validate_tasks(_july_tasks(_requests(spark, data_dir))).select("seq", "errors", "valid")


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.latest_status(read_table(spark, data_dir, "status_log"))


def _backlog(spark, data_dir):
    return aq.backlog(_requests(spark, data_dir), read_table(spark, data_dir, "match_history"))


def backlog_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.backlog_depth(_backlog(spark, data_dir))


def rank_backlog(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    lookups = _backlog(spark, data_dir).filter(F.col("stage") == "riotId")
    return aq.rank_backlog(lookups, n).select("region", "rank", "seq")


def enqueue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup backlog after July month tasks of every request are validated and pushed."""
    requests = _requests(spark, data_dir)
    lookups = _backlog(spark, data_dir).filter(F.col("stage") == "riotId")
    return aq.enqueue_tasks(lookups, _july_tasks(requests))


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.download_progress(_requests(spark, data_dir), read_table(spark, data_dir, "match_history"),
                    read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "fetch_log"))


def plan_downloads(requests: DataFrame, accounts: DataFrame, history: DataFrame,
                   catalog: DataFrame, as_of=PLAN_AS_OF, min_month: str = aq.DEFAULT_MIN_MONTH):
    """The acquisition plan as DataFrames: rejects, status events, month and download tasks.

    A request is planned when its server is one of the exact codes and its handle has two
    parts; its player is the supplied puuid, else the account found by region, name and tag.
    """
    parts = aq.handle_parts(F.col("riot_id"))
    reason = (F.when(~F.coalesce(F.col("server").isin(SERVERS), F.lit(False)), "unknown_server")
              .when(F.size(parts) != 2, "invalid_handle"))
    checked = requests.withColumn("reason", reason)
    rejects = checked.filter(F.col("reason").isNotNull())
    resolved = aq.resolve_accounts(checked.filter(F.col("reason").isNull()).drop("reason"), accounts)
    # Every request gets a status event; a rejected request fails as not found.
    failed = aq.request_status_events(rejects.withColumn("puuid", F.lit(None).cast("string")), as_of)
    events = aq.request_status_events(resolved, as_of).unionByName(
        failed.withColumn("puuid", F.lit(None).cast("string")))
    month_tasks = aq.plan_month_tasks(resolved.filter(F.col("puuid").isNotNull()), as_of, min_month)
    ranked = aq.ranked_history(history).select(
        "puuid", "match_id", aq.window_start_of(F.col("started_s")).alias("start_s"))
    listed = month_tasks.join(ranked, ["puuid", "start_s"])
    tasks = aq.skip_known_matches(
        aq.expand_types(listed.select("user_id", "puuid", "match_id")), catalog)
    return {"rejects": rejects, "status_events": events, "month_tasks": month_tasks,
            "download_tasks": tasks.dropDuplicates()}


def download_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  as_of=PLAN_AS_OF) -> DataFrame:
    """Whole acquisition job: writes rejects, status events, month and download tasks.

    Outputs land as parquet under ``out_dir`` (a new folder under the shared folder when not
    given); the download tasks are returned as read back from their written table.
    """
    out_dir = out_dir or run_dir(spark, "download_plan")
    plan = plan_downloads(_requests(spark, data_dir), read_table(spark, data_dir, "accounts"),
                          read_table(spark, data_dir, "match_history"),
                          read_table(spark, data_dir, "match_catalog"), as_of)
    for name, df in plan.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "download_tasks")).select(
        "user_id", "puuid", "match_id", "data_type")


def repair_downloads(spark: SparkSession, data_dir: str, out_dir: str | None = None, since=REPAIR_SINCE) -> DataFrame:
    """Finds listed ranked matches that lack a usable summary or timeline, and why.

    Writes them to ``missing``, and a new download task for each missing document to ``download_tasks``.
    """
    out_dir = out_dir or run_dir(spark, "repair_downloads")
    history = read_table(spark, data_dir, "match_history")
    path = os.path.join(out_dir, "missing")
    progress.missing_documents(history, read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "download_attempts"),
                               int(since.timestamp())).write.parquet(path)
    missing = spark.read.parquet(path)
    progress.repair_tasks(missing, history).write.parquet(os.path.join(out_dir, "download_tasks"))
    return missing
