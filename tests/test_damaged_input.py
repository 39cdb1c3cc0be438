"""Long, late, repeated and malformed input. All documents here are made up for the tests."""

import json

import pytest

from pentaplex.functions.json import is_json_object
from pentaplex.operators.deliveries import filter_deliveries, parse_payloads, peek_log
from pentaplex.operators.progress import download_progress
from pentaplex.plans import recovery_queries
from pentaplex.sources.tables import SCHEMAS
from pentaplex.streaming import jobs

TYPES = {"POSTMATCH": "summary", "BYTIME": "timeline"}


def participant(puuid, **fields):
    return {"puuid": puuid, "team": 100, "kills": 2, "deaths": 1, "assists": 3, **fields}


def summary(*players):
    return json.dumps({"started_s": 1725200000, "duration_s": 1800, "winning_team": 100,
                       "participants": list(players)})


def delivery(seq, data_type, data, match_id="EUW1_0000000001"):
    return (match_id, None, "u", "p", data_type, data, seq)


def land(spark, folder, rows):
    """Add one file to a landing folder and stream it from there, one file per batch."""
    spark.createDataFrame(rows, SCHEMAS["deliveries"]).coalesce(1).write.mode("append").parquet(str(folder))
    return (spark.readStream.schema(SCHEMAS["deliveries"]).option("maxFilesPerTrigger", 1).parquet(str(folder)))


@pytest.mark.parametrize("size", [1_000, 100_000, 2_000_000])
def test_archive_documents_of_any_size_decode(spark, tmp_path, size):
    text = json.dumps({"note": "ab\U0001F600é" * (size // 5)}, ensure_ascii=False)
    latin1 = ("﻿" + text).encode("utf-16-le").decode("latin-1")
    line = json.dumps({"matchId": "M", "POSTMATCH": latin1, "BYTIME": latin1}).encode()
    spark.createDataFrame([("a.txt", 1, bytearray(line))], SCHEMAS["dump_lines"]).write.parquet(
        str(tmp_path / "dump_lines.parquet"))
    (row,) = recovery_queries.decode_archive(spark, str(tmp_path)).collect()
    assert (row.postmatch, row.bytime, row.reason) == (text, text, None)
    out = str(tmp_path / "out")
    assert [r.kind for r in recovery_queries.split_mixed_dump(spark, str(tmp_path), out).collect()] == ["archive"]
    (stored,) = spark.read.parquet(f"{out}/lines").collect()
    assert stored.postmatch == text and stored.text == line.decode()


@pytest.mark.parametrize("text, whole", [
    ('{"a": 1}', True), (' \n{"a": [1, {"b": null}]}\t', True), ("{'a':1}", False), ('{"a":"\t"}', False),
    ('{"a":1},2],[{}', False), ('{"a":1}{"b":2}', False), ('{"a":1', False), ("[1]", False), ("", False),
    ('{"a":1,"a":2}', True), (None, False)])
def test_only_whole_objects_count_as_json(spark, text, whole):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json_object(df.t)).first()[0] is whole


def test_document_texts_stay_out_of_the_shuffle(spark, data_root):
    deliveries = spark.read.parquet(f"{data_root}/sf0.001/deliveries.parquet")
    for query in (filter_deliveries, parse_payloads, peek_log):
        plan = query(deliveries)._jdf.queryExecution().optimizedPlan().toString()
        aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
        assert " data#" not in aggregate and "(data#" not in aggregate, query


def test_late_documents_are_kept_apart_and_copies_ignored(spark, tmp_path):
    first, second = delivery(5, "POSTMATCH", summary(participant("a"))), delivery(3, "BYTIME", "{}")
    third = delivery(6, "BYTIME", "{}")
    for rows in ([first], [second], [first, third]):
        pairs = jobs.pair_documents_stream(spark, land(spark, tmp_path / "in", rows), str(tmp_path / "out"))
    assert [tuple(r) for r in pairs.collect()] == [("EUW1_0000000001", 6, 5, 6)]
    late = spark.read.parquet(str(tmp_path / "out/pairs")).filter("reason = 'late'").collect()
    assert [(r.pair_seq, r.timeline_seq) for r in late] == [(3, 3)]


def test_a_newer_summary_takes_a_match_from_players_it_no_longer_names(spark, tmp_path):
    unknown = participant("b")
    del unknown["kills"]
    batches = [[delivery(1, "POSTMATCH", summary(participant("a"), unknown)), delivery(2, "BYTIME", "{}")],
               [delivery(3, "POSTMATCH", summary(participant("c"), unknown)), delivery(4, "BYTIME", "{}")]]
    for rows in batches:
        stats = jobs.player_stats_stream(spark, land(spark, tmp_path / "in", rows), str(tmp_path / "out"))
    assert {(r.puuid, r.matches, r.wins) for r in stats.collect()} == {("b", 1, 1), ("c", 1, 1)}


def test_pretty_printed_documents_stay_on_one_line(spark, tmp_path):
    pretty = json.dumps(json.loads(summary(participant("a"))), indent=2)
    rows = [delivery(1, "POSTMATCH", pretty), delivery(2, "BYTIME", '{\r\n"frames": []}')]
    (row,) = jobs.hourly_pair_files(spark, land(spark, tmp_path / "in", rows), str(tmp_path / "out")).collect()
    assert row.match_id == "EUW1_0000000001" and json.loads(row.postmatch) == json.loads(pretty)


def test_progress_follows_the_last_attempt_of_each_task(spark):
    attempts = [("t1", "ok", 0, 404, None, None, None), ("t1", "ok", 1, 200, None, None, None),
                ("t2", "gone", 0, 404, None, None, None), ("t3", "cut", 3, None, None, None, "reset by peer")]
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("download_requests", "match_history", "deliveries")}
    got = download_progress(*empty.values(), spark.createDataFrame(attempts, SCHEMAS["fetch_log"])).collect()
    assert {(r.user_id, r.status, r.failure_reason) for r in got} == {
        ("ok", "PROCESSING", None), ("gone", "FAILED", "NOT_FOUND"), ("cut", "FAILED", "RETRIES_EXCEEDED")}
