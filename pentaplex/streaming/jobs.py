"""Structured Streaming jobs. Each reads its source as a stream, checkpoints its progress and
state under ``out_dir``, and writes outputs that a replayed batch overwrites rather than
duplicates (batch-id folders, or the exactly-once file sink).

``run`` drives a query with the available-now trigger: everything present is processed, in
as many micro-batches as the source limits allow, and the query stops; started again with the
same ``out_dir`` it resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaplex.functions.domain import DATA_TYPES, month_label
from pentaplex.functions.json import RESULT_SCHEMA, SUMMARY_SCHEMA, parse_summary, parse_timeline
from pentaplex.operators import acquisition as aq
from pentaplex.operators import deliveries as dl
from pentaplex.operators import metrics as mt
from pentaplex.operators import outputs as out
from pentaplex.operators.match_stats import participants, player_match_stats
from pentaplex.streaming.pairing import PAIR_SCHEMA, pair_stream
from pentaplex.streaming.versions import VersionedTable


# State lives in RocksDB, on disk and not on the heap. Batches without data are left out: a stream with
# timers would never run out of them.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Settings that a query takes over when it starts, and that the session then gets back."""
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run(stream: DataFrame, out_dir: str, name: str, sink: str | None = None,
        batch: Callable[[DataFrame, int], None] | None = None, mode: str = "append") -> None:
    """Run one streaming query to the end of the available input, checkpointed under out_dir."""
    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
              .trigger(availableNow=True))
    with settings(stream.sparkSession, STREAM_CONF):
        query = writer.foreachBatch(batch).start() if batch is not None else writer.format("parquet").start(sink)
    query.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; a replay of the batch overwrites it."""
    return os.path.join(root, f"batch={batch_id:010d}")


def spread(stream: DataFrame) -> DataFrame:
    """A stream's rows dealt to all tasks, before their documents are parsed.

    A single task reads a row group, and landed files often have only one, however large they are.
    """
    return stream.repartition("seq")


def checked_documents(tagged: DataFrame, out_dir: str, payload: Column | None = None) -> DataFrame:
    """Land a stream of deliveries and stream its valid documents from there: match_id, seq, data_type, payload.

    ``tagged`` has a ``reason`` for rows that can't be paired; these go to ``rejects``. The source is read and
    checked once, whatever is done with the documents. By default they have no payload. Only what is written is
    kept meanwhile: the whole text of a document that is rejected, else its payload.
    """
    spark, checked = tagged.sparkSession, os.path.join(out_dir, "checked")
    payload = F.lit(None).cast("string") if payload is None else payload

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("reason").isNull()
        rows = batch.withColumns({"payload": F.when(valid, payload), "data": F.when(~valid, F.col("data"))}).persist()
        rows.filter(~valid).drop("payload").write.mode("overwrite").parquet(batch_path(os.path.join(out_dir, "rejects"), batch_id))
        rows.filter(valid).select("match_id", "seq", "data_type", "payload").write.mode("overwrite").parquet(batch_path(checked, batch_id))
        rows.unpersist()

    schema = "match_id string, seq bigint, data_type string, payload string"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(checked)
    run(tagged, out_dir, "checked", batch=per_batch)
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(checked)


def keep_late(pairs: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """A batch's pairs; documents that came too late to be paired go to ``late``."""
    pairs.filter("reason is not null").write.mode("overwrite").parquet(
        batch_path(os.path.join(out_dir, "late"), batch_id))
    return pairs.filter("reason is null").drop("reason")


def reduced_payload():
    """Reduced JSON of a valid document: declared summary or timeline fields only."""
    return F.when(F.col("data_type") == "POSTMATCH", F.to_json(parse_summary(F.col("data")))) \
        .otherwise(F.to_json(parse_timeline(F.col("data"))))


def summary_payload(schema: str = SUMMARY_SCHEMA) -> Column:
    """Reduced JSON of a summary, for jobs that need a timeline only to have arrived.

    A timeline that comes too late is then kept without its text.
    """
    return F.when(F.col("data_type") == "POSTMATCH", F.to_json(F.from_json("data", schema)))


def pair_documents_stream(spark: SparkSession, stream: DataFrame, out_dir: str,
                          ttl_ms: int | None = None) -> DataFrame:
    """Pairs as deliveries stream in; rejects quarantined. Returns the pairs written so far.

    Documents that came too late to be paired are in the ``pairs`` table with the reason ``late``.
    """
    pairs = pair_stream(checked_documents(dl.quarantine(spread(stream)), out_dir), ttl_ms)
    sink = os.path.join(out_dir, "pairs")
    run(pairs.drop("summary", "timeline", "replaced"), out_dir, "pairs", sink=sink)
    return spark.read.schema("match_id string, pair_seq bigint, summary_seq bigint, timeline_seq bigint, "
                             "reason string").parquet(sink).filter("reason is null").drop("reason")


def _matches_of(pairs: DataFrame) -> DataFrame:
    """Pairs with their reduced payloads parsed back into documents."""
    return pairs.select("match_id", "pair_seq", "summary_seq", "timeline_seq",
                        parse_summary(F.col("summary")).alias("summary"),
                        parse_timeline(F.col("timeline")).alias("timeline"))


def process_matches_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Validate, pair, then per micro-batch write archive records and the player, team and game
    records of each match's newest pair. Returns (match_id, kind, pairs) over all batches."""
    pairs = pair_stream(checked_documents(dl.quarantine(spread(stream)), out_dir, reduced_payload()))
    archive_root = os.path.join(out_dir, "archive")
    records_root = os.path.join(out_dir, "records")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        matches = _matches_of(keep_late(batch.persist(), out_dir, batch_id)).persist()
        out.archive_records(matches).write.mode("overwrite").parquet(
            batch_path(archive_root, batch_id))
        newest = (matches.groupBy("match_id").agg(
            F.max_by(F.struct("pair_seq", "summary", "timeline"), "pair_seq").alias("m"),
            F.count("*").alias("pairs"))
            .select("match_id", "m.pair_seq", "pairs", "m.summary", "m.timeline"))
        out.fan_out_records(newest).write.mode("overwrite").parquet(
            batch_path(records_root, batch_id))
        matches.unpersist()
        batch.unpersist()

    run(pairs, out_dir, "process", batch=per_batch)
    archive = spark.read.parquet(archive_root)
    counts = archive.groupBy("match_id").agg(F.count("*").alias("pairs"))
    kinds = spark.read.parquet(records_root).select("match_id", "kind").distinct()
    return (kinds.unionByName(archive.select("match_id", F.lit("archive").alias("kind")).distinct())
            .join(counts, "match_id").select("match_id", "kind", "pairs"))


def _hour_folder(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%d--%H")


def _committed_batch(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether some hour folder already holds the committed output of this batch."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "*", f"batch-{batch_id:010d}", "_SUCCESS"))
    fs = pattern.getFileSystem(conf)
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def hourly_pair_files(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Every pair as one JSON line {matchId, POSTMATCH, BYTIME} in 'yyyy-MM-dd--HH' folders of
    the writing hour. A replayed batch whose lines are already committed is skipped. Returns
    the lines read back: match_id, postmatch, bytime (documents as JSON text)."""
    pairs = pair_stream(checked_documents(dl.quarantine(spread(stream)), out_dir, F.col("data")))
    root = os.path.join(out_dir, "hourly")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if _committed_batch(spark, root, batch_id):
            return
        head = F.regexp_replace(F.to_json(F.struct(F.col("match_id").alias("matchId"))), r"\}$", "")
        # In valid JSON, line breaks stand only between tokens.
        summary, timeline = (F.translate(c, "\r\n", "  ") for c in ("summary", "timeline"))
        line = F.concat(head, F.lit(',"POSTMATCH":'), summary, F.lit(',"BYTIME":'), timeline, F.lit("}"))
        folder = os.path.join(root, _hour_folder(), f"batch-{batch_id:010d}")
        keep_late(batch.persist(), out_dir, batch_id).select(line.alias("value")).write.mode("overwrite").text(folder)
        batch.unpersist()

    run(pairs, out_dir, "hourly", batch=per_batch)
    lines = spark.read.text(os.path.join(root, "*", "batch-*"))
    return lines.select(F.get_json_object("value", "$.matchId").alias("match_id"),
                        F.get_json_object("value", "$.POSTMATCH").alias("postmatch"),
                        F.get_json_object("value", "$.BYTIME").alias("bytime"))


def latest_status_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Every user's latest status (highest seq) kept current; each batch upserts the users it
    touched into the serving table. Returns the current serving rows."""
    latest = stream.groupBy("user_id").agg(
        F.max_by(F.struct("status", "ts", "failure_reason", "seq"), "seq").alias("r"))
    serving = VersionedTable(spark, os.path.join(out_dir, "serving"), "user_id string, status string, ts timestamp, "
                             "failure_reason string, seq bigint", ["user_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "r.*").persist()
        serving.merge(batch_id, rows)
        rows.unpersist()

    run(latest, out_dir, "latest_status", batch=per_batch, mode="update")
    return serving.read()


def monthly_average_stream(spark: SparkSession, stream: DataFrame, out_dir: str, as_of) -> DataFrame:
    """Monthly averages kept current as events stream in; each batch upserts touched groups and
    writes the as_of month's rows to the live output. Returns the current serving rows."""
    events = (stream.filter(F.col("metric").isNotNull() & ~F.isnan("metric"))
              .dropDuplicates(["seq"])
              .withColumn("month", month_label(F.unix_seconds("ts"))))
    agg = events.groupBy(*mt.GROUP).agg(F.sum("metric").alias("total"), F.count("*").alias("n"))
    group = ", ".join(f"{c} string" for c in mt.GROUP)
    serving = VersionedTable(spark, os.path.join(out_dir, "serving"),
                             f"{group}, n bigint, total double, average double, route string", mt.GROUP)
    live = os.path.join(out_dir, "live")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*mt.GROUP, "n", "total", (F.col("total") / F.col("n")).alias("average"),
                            mt.route_month(F.col("month"), as_of).alias("route")).persist()
        serving.merge(batch_id, rows)
        rows.filter(F.col("route") == "current").write.mode("overwrite").parquet(
            batch_path(live, batch_id))
        rows.unpersist()

    run(agg, out_dir, "monthly_average", batch=per_batch, mode="update")
    return serving.read()


def player_stats_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Monthly KDA and win rate per player, updated as pairs arrive. Returns the current rows.

    Sums are kept per player and month. A match counts by its latest pair, so each pair adds its players'
    figures and takes back those of the match's pair before it. Players without an id share a row.
    """
    pairs = pair_stream(checked_documents(dl.quarantine(spread(stream)), out_dir, summary_payload(RESULT_SCHEMA)), keep_summary=True)
    group, sums = ["puuid", "month"], ["matches", "wins", "kills", "deaths", "assists"]
    serving = VersionedTable(spark, os.path.join(out_dir, "serving"), "puuid string, month string, "
                             + ", ".join(f"{c} bigint" for c in sums), group)

    def figures(summaries: DataFrame, sign: int) -> DataFrame:
        rows = participants(summaries.select("match_id", "pair_seq", parse_summary(F.col("summary")).alias("summary")))
        one = {"matches": F.lit(1), "wins": F.coalesce(F.col("win"), F.lit(False)).cast("int")}
        return rows.select(*group, *[(sign * one.get(c, F.coalesce(c, F.lit(0)))).cast("bigint").alias(c) for c in sums])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = keep_late(batch.persist(), out_dir, batch_id)
        before = pairs.filter("replaced is not null").withColumn("summary", F.col("replaced"))
        changes = figures(pairs, 1).unionByName(figures(before, -1)).groupBy(*group).agg(
            *[F.sum(c).alias(c) for c in sums]).persist()
        touched = serving.matching(serving.before(batch_id), changes)
        now = touched.unionByName(changes).groupBy(*group).agg(*[F.sum(c).alias(c) for c in sums])
        serving.merge(batch_id, now.filter("matches > 0"), keys=changes)
        changes.unpersist()
        batch.unpersist()

    run(pairs, out_dir, "player_stats", batch=per_batch)
    return serving.read().select(*group, "matches", "wins", (
        (F.col("kills") + F.col("assists")) / F.greatest("deaths", F.lit(1))).cast("double").alias("kda"))


def plan_requests_stream(spark: SparkSession, stream: DataFrame, accounts: DataFrame,
                         history: DataFrame, out_dir: str, as_of, first_month: str = "202407",
                         last_month: str = "202412") -> DataFrame:
    """Requests to status events and download tasks as they arrive (stream-static joins).
    Returns the distinct download tasks written so far. Match lists grow, so they are not broadcast."""
    resolved = aq.resolve_accounts(stream, accounts)
    run(aq.request_status_events(resolved, as_of), out_dir, "status_events",
        sink=os.path.join(out_dir, "status_events"))
    listed = aq.list_matches(history, first_month, last_month).select("puuid", "match_id").hint("merge")
    tasks = (resolved.filter(F.col("puuid").isNotNull()).select("user_id", "puuid")
             .join(listed, "puuid")
             .withColumn("data_type", F.explode(F.array(*[F.lit(t) for t in DATA_TYPES])))
             .dropDuplicates(["user_id", "puuid", "match_id", "data_type"]))
    sink = os.path.join(out_dir, "download_tasks")
    run(tasks.select("user_id", "puuid", "match_id", "data_type"), out_dir, "download_tasks",
        sink=sink)
    return spark.read.schema("user_id string, puuid string, match_id string, data_type string") \
        .parquet(sink)


def publish_stats(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Per-participant match statistics, from each match's latest pair, in two serving stores: a parquet table
    and JSON lines. Returns both stores read back, tagged with ``store``.

    Each batch writes the same version to both. Readers take the last version that both have, so they never
    disagree, also when a run stops between the two writes.
    """
    pairs = pair_stream(checked_documents(dl.quarantine(spread(stream)), out_dir, summary_payload()))
    schema = player_match_stats(_matches_of(spark.createDataFrame([], PAIR_SCHEMA))).schema
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    stores = {name: VersionedTable(spark, os.path.join(out_dir, f"stats_{name}"), columns, ["match_id"], kind)
              for name, kind in (("table", "parquet"), ("jsonl", "json"))}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = keep_late(batch.persist(), out_dir, batch_id)
        newest = pairs.groupBy("match_id").agg(F.max("pair_seq").alias("pair_seq"))
        stats = player_match_stats(_matches_of(pairs.join(newest, ["match_id", "pair_seq"], "left_semi"))).persist()
        for store in stores.values():
            store.merge(batch_id, stats, keys=newest)
        stats.unpersist()
        batch.unpersist()

    run(pairs, out_dir, "publish", batch=per_batch)
    return read_published(stores)


def read_published(stores: dict[str, VersionedTable]) -> DataFrame:
    """The rows of all stores at the last version that each of them has, tagged with ``store``."""
    common = set.intersection(*[set(store.versions()) for store in stores.values()])
    return reduce(DataFrame.unionByName, [store.read(max(common, default=-1)).withColumn("store", F.lit(name))
                                          for name, store in stores.items()])
