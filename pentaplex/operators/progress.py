"""Per-user download progress: completed, failed with a reason, or still processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaplex.functions.domain import DATA_TYPES
from pentaplex.functions.json import is_json_object
from pentaplex.operators.acquisition import classify_attempts, expand_types, ranked_history


def failure_reason(status, error, retryable_exhausted):
    """Status-log failure reason of a terminal failed attempt."""
    return (F.when(retryable_exhausted, "RETRIES_EXCEEDED")
            .when(status == 404, "NOT_FOUND")
            .when(status.isin(408, 504) | F.lower(F.coalesce(error, F.lit(""))).contains("timeout"),
                  "TIMEOUT")
            .when(status.isNull(), "NETWORK_ERROR")
            .otherwise("UNKNOWN_ERROR"))


def download_progress(requests: DataFrame, history: DataFrame, deliveries: DataFrame,
                      fetch_log: DataFrame) -> DataFrame:
    """Each user's status from their ranked download tasks, deliveries and fetch attempts.

    A fetch task is judged by its last attempt, transport errors included. FAILED, with the reason
    of the user's last failed task, when that attempt had no success and gets no retry; COMPLETED when every task of the user has a delivered
    document; else PROCESSING. Columns: user_id, tasks, delivered, status, failure_reason.
    """
    players = requests.filter(F.col("puuid").isNotNull()).select("user_id", "puuid").dropDuplicates()
    matches = ranked_history(history).select("puuid", "match_id").dropDuplicates()
    tasks = expand_types(players.join(matches, "puuid").select("user_id", "match_id")).dropDuplicates()
    landed = (deliveries.filter(F.col("match_id").isNotNull() & F.col("data").isNotNull()
                                & F.col("data_type").isin(DATA_TYPES))
              .select("user_id", "match_id", "data_type").dropDuplicates()
              .withColumn("_landed", F.lit(True)))
    per_user = (tasks.join(landed, ["user_id", "match_id", "data_type"], "left")
                .groupBy("user_id")
                .agg(F.count("*").alias("tasks"), F.count("_landed").alias("delivered")))
    attempts = classify_attempts(fetch_log)
    status = F.col("http_status")
    ok = F.coalesce(status.between(200, 299), F.lit(False))
    retryable = status.isNull() | status.isin(408, 429) | status.between(500, 599)
    last = attempts.groupBy("user_id", "task_id").agg(F.max_by(
        F.struct("attempt", "retry", "http_status", "error"), "attempt").alias("last")).select(
        "user_id", "task_id", "last.*")
    terminal = last.filter(~ok & ~F.col("retry")).withColumn(
        "reason", failure_reason(status, F.col("error"), retryable & (F.col("attempt") >= 3)))
    failures = terminal.groupBy("user_id").agg(
        F.max_by("reason", F.struct("attempt", "task_id")).alias("failure_reason"))
    users = (requests.select("user_id").union(fetch_log.select("user_id")).distinct())
    joined = users.join(per_user, "user_id", "left").join(failures, "user_id", "left")
    tasks_n = F.coalesce(F.col("tasks"), F.lit(0))
    delivered_n = F.coalesce(F.col("delivered"), F.lit(0))
    return joined.select(
        "user_id", tasks_n.alias("tasks"), delivered_n.alias("delivered"),
        F.when(F.col("failure_reason").isNotNull(), "FAILED")
        .when((tasks_n > 0) & (delivered_n == tasks_n), "COMPLETED")
        .otherwise("PROCESSING").alias("status"),
        "failure_reason")


def missing_documents(history: DataFrame, deliveries: DataFrame, attempts: DataFrame, since_s: int) -> DataFrame:
    """Documents that listed ranked matches since ``since_s`` still lack: match_id, data_type, cause and players.

    A document is there if some delivery of exactly that match and type holds a JSON object. The cause is the
    first that holds: ``damaged`` (only unusable documents landed), ``lost`` (fetched, but never landed), ``failed``
    (tried in vain) or ``never_tried``. ``players`` counts those whose match list has the match.
    """
    listed = ranked_history(history).filter(F.col("started_s") >= since_s).select("match_id").distinct()
    key = ["match_id", "data_type"]
    # Documents are judged where they are read; only one flag per match and type is shuffled.
    landed = deliveries.filter(F.col("data_type").isin(DATA_TYPES)).groupBy(*key).agg(
        F.max(is_json_object(F.col("data"))).alias("usable"))
    tried = attempts.groupBy(*key).agg(F.coalesce(F.max(F.col("http_status") == 200), F.lit(False)).alias("fetched"))
    missing = expand_types(listed).join(landed, key, "left").filter("usable is null or not usable").join(tried, key, "left")
    players = history.select("match_id", "puuid").distinct().groupBy("match_id").agg(F.count("puuid").alias("players"))
    cause = (F.when(F.col("usable").isNotNull(), "damaged").when(F.col("fetched"), "lost")
             .when(F.col("fetched").isNotNull(), "failed").otherwise("never_tried"))
    return missing.select(*key, cause.alias("cause")).join(players, "match_id")


def repair_tasks(missing: DataFrame, history: DataFrame) -> DataFrame:
    """One new download task for each missing document, on behalf of one player whose list has the match."""
    player = history.groupBy("match_id").agg(F.min("puuid").alias("puuid"))
    return missing.join(player, "match_id").select("puuid", "match_id", "data_type")
