"""Match processing between topics: framed documents in, framed records out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaplex.functions.json import parse_summary, parse_timeline
from pentaplex.operators import deliveries as dl
from pentaplex.operators.match_stats import score_of
from pentaplex.operators.outputs import fan_out_records, utf16_bytes
from pentaplex.sources import records, topics
from pentaplex.streaming.jobs import checked_documents, keep_late, reduced_payload, run, spread
from pentaplex.streaming.pairing import pair_stream

INPUT = "match-data"
ARCHIVE = "match-to-store"
OUTPUTS = {"player": "match-player-data", "team": "match-team-data", "game": "match-game-data"}


def latest_schemas(schemas: DataFrame, names: list[str]) -> dict[str, tuple[int, str]]:
    """(id, text) of each topic's highest schema version. Only these few rows reach the driver."""
    newest = schemas.withColumn("topic", F.regexp_replace("subject", "-value$", "")).filter(F.col("topic").isin(names)).groupBy(
        "topic").agg(F.max_by(F.struct("schema_id", "schema"), F.struct("version", "schema_id")).alias("s"))
    found = {r.topic: (r.s.schema_id, r.s.schema) for r in newest.collect()}
    missing = sorted(set(names) - set(found))
    if missing:
        raise ValueError(f"no schema is registered for {', '.join(missing)}")
    return found


def document_rows(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Framed match documents as deliveries, with the reason for those that can't be paired."""
    decoded = records.decode_messages(messages.filter(F.col("topic") == INPUT).select("seq", "value"), schemas)
    field = {"match_id": "matchId", "data_type": "dataType", "data": "data"}
    rows = decoded.select("seq", F.col("reason").alias("broken"), *[
        F.try_element_at("fields", F.lit(name)).alias(column) for column, name in field.items()])
    return dl.quarantine(rows).withColumn("reason", F.coalesce("broken", "reason")).drop("broken")


def enriched(pairs: DataFrame) -> DataFrame:
    """Pairs with both documents, whose participants also have their score and share of time alive."""
    summary = parse_summary(F.col("summary"))
    more = F.transform(summary["participants"], lambda p: p.withField("score", score_of(p)).withField(
        "living_share", 1 - F.try_divide(p["dead_s"], summary["duration_s"])))
    return pairs.select("match_id", "pair_seq", F.lit(1).alias("pairs"), summary.withField("participants", more).alias("summary"),
                        parse_timeline(F.col("timeline")).alias("timeline"))


def match_topics_stream(spark: SparkSession, stream: DataFrame, schemas: DataFrame, out_dir: str) -> DataFrame:
    """Pair the match documents of a topic log and publish four framed records for each pair.

    ``stream`` has seq, topic and value; ``schemas`` has the registry's columns. Rejected messages go to
    ``rejects`` with their reason. Returns the messages of all four topics: topic, pair_seq, match_id, schema_id
    and value.
    """
    kept = os.path.join(out_dir, "schemas")
    schemas.write.mode("overwrite").parquet(kept)
    schemas = spark.read.schema(records.REGISTRY).parquet(kept)
    latest, root = latest_schemas(schemas, [ARCHIVE, *OUTPUTS.values()]), os.path.join(out_dir, "topics")
    pairs = pair_stream(checked_documents(document_rows(spread(stream), schemas), out_dir, reduced_payload()))

    def message(rows: DataFrame, topic: str, values: dict[str, Column]) -> DataFrame:
        schema_id, text = latest[topic]
        return rows.select("pair_seq", "match_id", F.lit(schema_id).cast("int").alias("schema_id"),
                           records.encode_record(schema_id, text, {"matchId": F.col("match_id"), **values}).alias("value"))

    def document(name: str, column: str) -> Column:
        """Archived documents are UTF-16 where the schema takes bytes."""
        kinds = {field[0]: field[1] for field in records.record_fields(latest[ARCHIVE][1])[1]}
        return utf16_bytes(F.to_json(column)) if kinds.get(name) == "bytes" else F.to_json(column)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        whole = enriched(keep_late(batch.persist(), out_dir, batch_id)).persist()
        topics.write_batch(message(whole, ARCHIVE, {"POSTMATCH": document("POSTMATCH", "summary"),
                                                    "BYTIME": document("BYTIME", "timeline")}), ARCHIVE, root, batch_id)
        sections = fan_out_records(whole, keys=("match_id", "pair_seq")).persist()
        for kind, topic in OUTPUTS.items():
            topics.write_batch(message(sections.filter(F.col("kind") == kind), topic, {"data": F.col("data")}), topic, root, batch_id)
        for table in (sections, whole, batch):
            table.unpersist()

    run(pairs, out_dir, "topics", batch=per_batch)
    written = [topic for topic in (ARCHIVE, *OUTPUTS.values())]
    found = spark.read.schema("pair_seq bigint, match_id string, schema_id int, value binary")
    return found.option("recursiveFileLookup", "true").parquet(*[os.path.join(root, t) for t in written]).select(
        F.element_at(F.split(F.input_file_name(), "/"), -3).alias("topic"), "pair_seq", "match_id", "schema_id", "value")
