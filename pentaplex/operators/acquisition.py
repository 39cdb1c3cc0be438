"""Download planning: from player requests to match download tasks.

Remote lookups of the live service (account by handle, match list by month, documents by
match) are joins against tables of landed responses. Month windows are calendar months, so a
match's window is computed from its start time instead of a range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaplex.functions.domain import (DATA_TYPES, RANKED_SOLO_QUEUE, RANKED_TYPE, REGIONS,
                                        STAGES, SUMMARY, TASK_REGIONS, TIMELINE, UUID_PATTERN,
                                        epoch_of_date, month_start_s, queue_of, region_of,
                                        utc_date)

DEFAULT_MIN_MONTH = "202407"

# Remote API routes: regional host, then the account, match-list and match paths.
API_BASE = "https://{region}.api.riotgames.com/"
ACCOUNT_ROUTE = "riot/account/v1/accounts/by-riot-id/{game_name}/{tag}"
MATCH_ROUTE = "lol/match/v5/matches/"
MATCH_LIST_ROUTE = "by-puuid/%s/ids?startTime=%d&endTime=%d&queue=420&type=ranked&start=%d&count=100"
PAGE_SIZE = 100


def route_region(requests: DataFrame) -> DataFrame:
    """seq, server, region (exact server code, else null) and the account-lookup queue."""
    region = region_of(F.col("server"))
    return requests.select("seq", "server", region.alias("region"),
                           queue_of(region).alias("queue"))


def handle_parts(riot_id: Column) -> Column:
    """The parts of a handle split on every '#' (empty parts kept)."""
    return F.split(riot_id, "#", -1)


def parse_handles(requests: DataFrame) -> DataFrame:
    """Game name and tag of each handle; valid exactly when it has two parts."""
    parts = handle_parts(F.col("riot_id"))
    valid = F.coalesce(F.size(parts) == 2, F.lit(False))
    return requests.select(
        "seq", "riot_id",
        F.when(valid, F.get(parts, 0)).alias("game_name"),
        F.when(valid, F.get(parts, 1)).alias("tag"),
        valid.alias("valid"))


def account_index(accounts: DataFrame) -> DataFrame:
    """One puuid per (region, game_name, tag): the smallest, repeated rows counted once."""
    return accounts.groupBy("region", "game_name", "tag").agg(F.min("puuid").alias("found_puuid"))


def resolve_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests with ``puuid`` resolved and ``source``: supplied, lookup or not_found.

    Keeps every request column; lookups join on (region, game_name, tag), and requests with a
    supplied puuid or a malformed handle carry a null region so they never match. Accounts grow with the
    players, so they are sorted and merged, not broadcast.
    """
    parts = handle_parts(F.col("riot_id"))
    needs_lookup = F.col("puuid").isNull() & (F.size(parts) == 2)
    keyed = requests.select(
        "*",
        F.when(needs_lookup, region_of(F.col("server"))).alias("_region"),
        # Without a lookup, the name only spreads the requests over tasks.
        F.when(needs_lookup, F.get(parts, 0)).otherwise(F.coalesce("puuid", "riot_id")).alias("_game_name"),
        F.when(needs_lookup, F.get(parts, 1)).alias("_tag"))
    index = account_index(accounts).hint("merge")
    joined = keyed.join(
        index,
        (keyed["_region"] == index["region"]) & (keyed["_game_name"] == index["game_name"])
        & (keyed["_tag"] == index["tag"]),
        "left")
    source = (F.when(F.col("puuid").isNotNull(), "supplied")
              .when(F.col("found_puuid").isNotNull(), "lookup").otherwise("not_found"))
    return joined.select(
        *[keyed[c] for c in requests.columns if c != "puuid"],
        F.coalesce(keyed["puuid"], F.col("found_puuid")).alias("puuid"),
        source.alias("source"))


def request_status_events(resolved: DataFrame, as_of) -> DataFrame:
    """One status record per request: FAILED/NOT_FOUND without a puuid, else PROCESSING."""
    failed = F.col("puuid").isNull()
    return resolved.select(
        "seq", "user_id", "riot_id", "server", "puuid",
        F.when(failed, "FAILED").otherwise("PROCESSING").alias("status"),
        F.when(failed, "NOT_FOUND").alias("failure_reason"),
        F.lit(as_of).cast("timestamp").alias("ts"))


def _month_start(yyyymm: str) -> dt.date:
    return dt.date(int(yyyymm[:4]), int(yyyymm[4:6]), 1)


def month_sequence(first: Column, last_instant: Column) -> Column:
    """Month-start dates from ``first`` to the month of ``last_instant``; empty if first is later."""
    last = F.trunc(utc_date(F.unix_seconds(last_instant)), "month")
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))


def window_bounds(month_start: Column) -> list[Column]:
    """start_s and end_s (next month's start minus one second) of a month-start date."""
    start = epoch_of_date(month_start)
    end = epoch_of_date(F.add_months(month_start, 1)) - 1
    return [start.alias("start_s"), end.alias("end_s")]


def month_windows(as_of: Column, frame: DataFrame, min_month: str = DEFAULT_MIN_MONTH,
                  include_min_month: bool = True) -> DataFrame:
    """UTC calendar-month windows from min_month to the month of ``as_of``, oldest first.

    ``frame`` is a one-row DataFrame in which ``as_of`` is evaluated (it may be an aggregate).
    """
    first = _month_start(min_month)
    if not include_min_month:
        first = (dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1))
    months = frame.select(F.explode(month_sequence(F.lit(first), as_of)).alias("m"))
    return months.select(F.date_format("m", "yyyy-MM").alias("month"), *window_bounds(F.col("m")))


def plan_month_tasks(players: DataFrame, as_of, min_month: str = DEFAULT_MIN_MONTH) -> DataFrame:
    """One match-list task per distinct (puuid, user_id) and month window, no join needed."""
    months = month_sequence(F.lit(_month_start(min_month)), F.lit(as_of).cast("timestamp"))
    return (players.select("puuid", "user_id").dropDuplicates()
            .select("puuid", "user_id", F.explode(months).alias("m"))
            .select("puuid", "user_id", *window_bounds(F.col("m"))))


def ranked_history(history: DataFrame) -> DataFrame:
    """Ranked solo matches of the history: queue 420 and type exactly 'ranked'."""
    return history.filter((F.col("queue_id") == RANKED_SOLO_QUEUE)
                          & (F.col("match_type") == RANKED_TYPE))


def window_start_of(started_s: Column) -> Column:
    """Epoch second of the UTC month start containing ``started_s``."""
    return month_start_s(started_s)


def list_matches(history: DataFrame, first_month: str = DEFAULT_MIN_MONTH,
                 last_month: str = "202412") -> DataFrame:
    """Distinct (puuid, window start_s, match_id) of ranked matches inside the month range."""
    lo = int(dt.datetime(*_month_start(first_month).timetuple()[:3],
                         tzinfo=dt.timezone.utc).timestamp())
    last = _month_start(last_month)
    nxt = dt.datetime(last.year + (last.month == 12), last.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    hi = int(nxt.timestamp()) - 1
    ranked = ranked_history(history).filter(F.col("started_s").between(lo, hi))
    return (ranked.select("puuid", window_start_of(F.col("started_s")).alias("start_s"), "match_id")
            .dropDuplicates())


def concat_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Ids of each (puuid, start_s) page list up to the first short page, with positions."""
    key = Window.partitionBy("puuid", "start_s")
    ordered = key.orderBy("page")
    n = F.size("match_ids")
    rows = pages.select(
        "puuid", "start_s", "page", "match_ids",
        F.min(F.when(n < page_size, F.col("page"))).over(key).alias("last_page"),
        F.coalesce(F.sum(n).over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"))
    rows = rows.filter(F.col("last_page").isNull() | (F.col("page") <= F.col("last_page")))
    return rows.select("puuid", "start_s", "before",
                       F.posexplode("match_ids").alias("i", "match_id")).select(
        "puuid", "start_s", (F.col("before") + F.col("i")).cast("int").alias("position"),
        "match_id")


def expand_types(tasks: DataFrame) -> DataFrame:
    """Two tasks per listed match: the summary and the timeline."""
    return tasks.withColumn("data_type", F.explode(F.array(*[F.lit(t) for t in DATA_TYPES])))


def skip_known_matches(tasks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tasks whose match id is not in the catalog (exact comparison)."""
    return tasks.join(catalog.select("match_id"), "match_id", "left_anti")


def latest_status(status_log: DataFrame) -> DataFrame:
    """The record with the highest seq of each user: log order, not timestamp."""
    cols = [c for c in status_log.columns if c != "user_id"]
    latest = F.max_by(F.struct(*cols), "seq")
    return status_log.groupBy("user_id").agg(latest.alias("r")).select("user_id", "r.*")


def admit_requests(requests: DataFrame, status_log: DataFrame) -> DataFrame:
    """admitted is false while the user's latest status is exactly PROCESSING."""
    processing = (latest_status(status_log).filter(F.col("status") == "PROCESSING")
                  .select("user_id", F.lit(True).alias("_blocked")))
    return (requests.join(processing, "user_id", "left")
            .select("seq", "user_id", F.col("_blocked").isNull().alias("admitted")))


def landed_documents(deliveries: DataFrame) -> DataFrame:
    """Latest landed document per (match_id, data_type): non-null id and data, exact type."""
    ok = (F.col("match_id").isNotNull() & F.col("data").isNotNull()
          & F.col("data_type").isin(DATA_TYPES))
    return (deliveries.filter(ok).groupBy("match_id", "data_type")
            .agg(F.max_by("data", "seq").alias("data")))


def attach_documents(tasks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each task with its landed document: POSTMATCH takes the summary, any other the timeline."""
    docs = landed_documents(deliveries).withColumnRenamed("data_type", "doc_type")
    wanted = F.when(F.col("data_type") == SUMMARY, F.lit(SUMMARY)).otherwise(F.lit(TIMELINE))
    keyed = tasks.withColumn("doc_type", wanted)
    return (keyed.join(docs, ["match_id", "doc_type"], "left")
            .select("puuid", "match_id", "data_type", "data",
                    F.col("data").isNotNull().alias("found")))


def _segment(text: Column) -> Column:
    """``text`` percent-encoded as a path segment (space as %20)."""
    return F.regexp_replace(F.url_encode(text), r"\+", "%20")


def _api_url(region: Column, *path: Column) -> Column:
    return F.concat(F.format_string(API_BASE.replace("{region}", "%s"), region), *path)


def request_urls(requests: DataFrame, tasks: DataFrame, month_tasks: DataFrame, history: DataFrame) -> DataFrame:
    """The remote URL of every account lookup, match-list page and document task.

    Output: kind (account, match_list, summary, timeline), key (request seq; player, month start and offset
    of the page; match id), url. Requests and matches of no known server have none.
    """
    parts = handle_parts(F.col("riot_id"))
    region = region_of(F.col("server"))
    account = requests.filter((F.size(parts) == 2) & region.isNotNull()).select(
        F.lit("account").alias("kind"), F.col("seq").cast("string").alias("key"),
        _api_url(region, F.lit(ACCOUNT_ROUTE.split("{")[0]), _segment(F.get(parts, 0)), F.lit("/"),
                 _segment(F.get(parts, 1))).alias("url"))
    match_region = region_of(F.substring_index(F.col("match_id"), "_", 1))
    base = _api_url(match_region, F.lit(MATCH_ROUTE), F.col("match_id"))
    docs = tasks.filter(match_region.isNotNull()).select(
        F.when(F.col("data_type") == SUMMARY, "summary").otherwise("timeline").alias("kind"),
        F.col("match_id").alias("key"),
        F.when(F.col("data_type") == SUMMARY, base)
        .otherwise(F.concat(base, F.lit("/timeline"))).alias("url"))
    return account.unionByName(match_list_urls(month_tasks, history)).unionByName(docs)


def match_list_urls(month_tasks: DataFrame, history: DataFrame) -> DataFrame:
    """The URL of every page of the match lists that month tasks (region, puuid, start_s, end_s) ask for.

    A list is read until a page has fewer than 100 ids. So a month with none has one page, and one with
    exactly 100 has two.
    """
    listed = (ranked_history(history).select("puuid", window_start_of(F.col("started_s")).alias("start_s"), "match_id")
              .dropDuplicates().groupBy("puuid", "start_s").agg(F.count("match_id").alias("n")))
    last = F.coalesce("n", F.lit(0)) - F.coalesce("n", F.lit(0)) % PAGE_SIZE
    pages = (month_tasks.filter("region is not null and puuid != ''")
             .select("region", "puuid", "start_s", "end_s").dropDuplicates()
             .join(listed, ["puuid", "start_s"], "left")
             .withColumn("offset", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(PAGE_SIZE).cast("bigint")))))
    return pages.select(
        F.lit("match_list").alias("kind"), F.concat_ws(":", "puuid", "start_s", "offset").alias("key"),
        _api_url(F.col("region"), F.lit(MATCH_ROUTE), F.format_string(
            MATCH_LIST_ROUTE, _segment(F.col("puuid")), F.col("start_s"), F.col("end_s"), F.col("offset"))).alias("url"))


def wrap_deliveries(fetched: DataFrame, as_of) -> DataFrame:
    """Delivery records of fetched documents: obtained time, and the document as JSON text.

    ``fetched`` holds user_id, puuid, match_id, data_type, document (a parsed value) and seq.
    """
    return fetched.select(
        "match_id", F.lit(as_of).cast("timestamp").alias("obtained_at"), "user_id", "puuid",
        "data_type", F.to_json("document").alias("data"), "seq")


# Integer Retry-After: optional sign and digits only.
RETRY_AFTER_PATTERN = r"\A[+-]?[0-9]+\z"
MAX_RETRIES = 3
MAX_BACKOFF_S = 30


def classify_attempts(fetch_log: DataFrame) -> DataFrame:
    """Label each fetch attempt: retry, wait before the retry, and the rate-limit scope."""
    status = F.col("http_status")
    integer_after = F.coalesce(F.col("retry_after").rlike(RETRY_AFTER_PATTERN), F.lit(False))
    retryable = (status.isNull() | (status == 408) | status.between(500, 599)
                 | ((status == 429) & integer_after))
    retry = retryable & (F.col("attempt") < MAX_RETRIES)
    scope = F.when(status == 429, F.col("limit_type"))
    after = F.col("retry_after").try_cast("bigint")
    wait = (F.when(~retry, F.lit(0))
            .when(status == 429,
                  F.when(F.col("limit_type").isin("application", "method"),
                         F.greatest(F.coalesce(after, F.lit(0)), F.lit(0))).otherwise(0))
            .otherwise(F.least(F.lit(MAX_BACKOFF_S).cast("bigint"),
                               F.pow(F.lit(2), F.least(F.greatest(F.col("attempt"), F.lit(0)),
                                                       F.lit(16))).cast("bigint"))))
    return fetch_log.select("task_id", "attempt", F.coalesce(retry, F.lit(False)).alias("retry"),
                            wait.cast("bigint").alias("wait_s"), scope.alias("scope"),
                            "user_id", "http_status", "error")


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Errors of each task, in order: region, stage, user_id, puuid, time; valid when none."""
    checks = [
        ("region", ~F.coalesce(F.col("region").isin(TASK_REGIONS), F.lit(False))),
        ("stage", ~F.coalesce(F.col("stage").isin(STAGES), F.lit(False))),
        ("user_id", ~F.coalesce(F.col("user_id").rlike(UUID_PATTERN), F.lit(False))),
        ("puuid", F.col("puuid").isNull() | (F.col("puuid") == "")),
        ("time", F.coalesce((F.col("start_s") < 0) | (F.col("end_s") < 0)
                            | (F.col("start_s") > F.col("end_s")), F.lit(True))),
    ]
    errors = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))
    return tasks.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def backlog(requests: DataFrame, history: DataFrame) -> DataFrame:
    """The pending work queues built from requests, month tasks and download tasks.

    A player's month and download tasks wait in every region where a request names the player.
    Columns: region, stage, task (its key as text), seq (push order within the stage).
    """
    routed = requests.select("seq", "puuid", "user_id", region_of(F.col("server")).alias("region"))
    lookups = routed.filter(F.col("region").isNotNull()).select(
        "region", F.lit("riotId").alias("stage"), F.col("seq").cast("string").alias("task"), "seq")
    players = (routed.filter(F.col("puuid").isNotNull() & F.col("region").isNotNull())
               .groupBy("puuid", "region").agg(F.max("seq").alias("seq")))
    months = (ranked_history(history)
              .select("puuid", window_start_of(F.col("started_s")).alias("start_s"), "match_id")
              .dropDuplicates(["puuid", "match_id"])
              .join(players, "puuid"))
    month_tasks = months.select("region", "puuid", "start_s", "seq").dropDuplicates(
        ["region", "puuid", "start_s"]).select(
        "region", F.lit("matchIds").alias("stage"),
        F.concat_ws(":", "puuid", F.col("start_s").cast("string")).alias("task"), "seq")
    match_tasks = expand_types(months).select(
        "region", F.lit("match").alias("stage"),
        F.concat_ws(":", "match_id", "data_type").alias("task"), "seq")
    return lookups.unionByName(month_tasks).unionByName(match_tasks)


def backlog_depth(backlog_df: DataFrame) -> DataFrame:
    """Pending tasks per region and stage over the fixed 12-queue grid, 0 when empty."""
    spark = backlog_df.sparkSession
    grid = spark.createDataFrame([(r, s) for r in REGIONS for s in STAGES], "region string, stage string")
    counts = backlog_df.groupBy("region", "stage").agg(F.count("*").alias("n"))
    return (grid.join(counts, ["region", "stage"], "left")
            .select(F.concat_ws("-", "region", "stage").alias("queue"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("length")))


def rank_backlog(backlog_df: DataFrame, n: int = 10) -> DataFrame:
    """The next n tasks each regional worker takes: riotId, matchIds, match; newest first."""
    stage_rank = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    w = Window.partitionBy("region").orderBy(stage_rank, F.desc("seq"))
    return (backlog_df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("region", "stage", "task", F.col("rank").cast("int").alias("rank"), "seq"))


def enqueue_tasks(backlog_df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Validated month tasks pushed in front of their region's backlog.

    Valid tasks get seqs above every seq already queued (the queue top plus the task's own
    seq, so their relative order is kept), and a worker takes them next.
    Returns the new backlog; invalid tasks are left out (see ``validate_tasks``).
    """
    top = backlog_df.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    valid = validate_tasks(tasks).filter("valid")
    pushed = valid.select(
        "region", F.lit("matchIds").alias("stage"),
        F.concat_ws(":", "puuid", F.col("start_s").cast("string")).alias("task"),
        (top + 1 + F.col("seq")).alias("seq"))
    return backlog_df.unionByName(pushed)
