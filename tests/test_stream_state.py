"""Streams that stop, wait and take figures back. All documents here are made up for the tests."""

import collections
import json
import time

import duckdb
import pytest
from pentaplex.streaming import jobs
from pentaplex.streaming.versions import VersionedTable
from tests.test_damaged_input import delivery, land, participant, summary


def test_a_half_that_waits_too_long_is_forgotten(spark, tmp_path):
    other = "KR_0000000002"
    batches = [[delivery(1, "POSTMATCH", "{}")], [delivery(2, "POSTMATCH", "{}", other)],
               [delivery(3, "BYTIME", "{}"), delivery(4, "BYTIME", "{}", other)]]
    for n, rows in enumerate(batches):
        pairs = jobs.pair_documents_stream(spark, land(spark, tmp_path / "in", rows), str(tmp_path / "out"), ttl_ms=60_000 if n else 1)
        time.sleep(0.1)
    assert [r.match_id for r in pairs.collect()] == [other]


def test_players_lose_a_match_that_a_newer_pair_takes_back(spark, tmp_path):
    batches = [[summary(participant("a"), participant(None))], [summary(participant(None), participant("b"))], [summary()],
               [summary(participant("c"), participant(None, kills=5)), summary(participant("d"), participant(None))]]
    want = [{("a", 1), (None, 1)}, {("b", 1), (None, 1)}, set(), {("d", 1), (None, 1)}]
    seq = 0
    for documents, expected in zip(batches, want):
        rows = []
        for document in documents:
            rows += [delivery(seq, "POSTMATCH", document), delivery(seq + 1, "BYTIME", "{}")]
            seq += 2
        stats = jobs.player_stats_stream(spark, land(spark, tmp_path / "in", rows), str(tmp_path / "out"))
        assert {(r.puuid, r.matches) for r in stats.collect()} == expected
    assert {r.kda for r in stats.collect()} == {5.0}


def test_both_stores_hold_the_latest_pair_of_each_match(spark, tmp_path, monkeypatch):
    other = "KR_0000000002"
    first = [delivery(1, "POSTMATCH", summary(participant("a", slot=1))), delivery(2, "BYTIME", "{}"),
             delivery(3, "POSTMATCH", summary(participant("x", slot=1)), other), delivery(4, "BYTIME", "{}", other)]
    second = [delivery(5, "POSTMATCH", summary(participant("b", slot=1))), delivery(6, "BYTIME", "{}")]

    def publish(rows):
        stream = land(spark, tmp_path / "in", rows) if rows else (
            spark.readStream.schema(spark.read.parquet(str(tmp_path / "in")).schema).parquet(str(tmp_path / "in")))
        return {(r.store, r.match_id, r.puuid) for r in jobs.publish_stats(spark, stream, str(tmp_path / "out")).collect()}

    def both(match, puuid):
        return {(store, match, puuid) for store in ("table", "jsonl")}

    assert publish(first) == both("EUW1_0000000001", "a") | both(other, "x")
    merge = VersionedTable.merge

    def stop(table, *args, **more):
        if table.kind == "json":
            raise OSError("stopped for the test")
        merge(table, *args, **more)

    monkeypatch.setattr(VersionedTable, "merge", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        publish(second)
    monkeypatch.setattr(VersionedTable, "merge", merge)
    assert publish([]) == both("EUW1_0000000001", "b") | both(other, "x")


def test_a_serving_table_keeps_two_versions_and_no_half_written_one(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k string, v int", ["k"])
    for version, rows in enumerate([[("a", 1), (None, 1)], [("b", 2)], [(None, 3)], [("a", 4)]]):
        table.merge(version, spark.createDataFrame(rows, "k string, v int"))
    assert table.versions() == [2, 3]
    assert {tuple(r) for r in table.read().collect()} == {("a", 4), ("b", 2), (None, 3)}
    (tmp_path / "t/version=0000000003/_SUCCESS").unlink()  # as if the last write had stopped
    assert {tuple(r) for r in table.read().collect()} == {("a", 1), ("b", 2), (None, 3)}
