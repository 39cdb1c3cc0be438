"""A backlog of many small files: micro-batches follow its size. All rows here are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Row

from pentaplex.plans import stream_queries
from pentaplex.sources.tables import SCHEMAS
from pentaplex.streaming import jobs
from pentaplex.streaming.pairing import PairUp
from tests.test_damaged_input import participant, summary

NOON = dt.datetime(2024, 12, 1, 12)


def land(spark, data_dir, name, rows, files=3):
    """Write a table as a folder of ``files`` small files."""
    frame = spark.createDataFrame(rows, SCHEMAS[name]).repartition(files)
    frame.write.parquet(os.path.join(data_dir, f"{name}.parquet"))


def batches(out, query):
    return len([f for f in os.listdir(os.path.join(out, "_checkpoints", query, "commits")) if f.isdigit()])


@pytest.fixture
def no_broadcast(spark):
    """Lets every join fail that collects one of its sides to broadcast it."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_metric_events_of_small_files_share_a_batch(spark, tmp_path):
    data_dir, out = str(tmp_path), str(tmp_path / "out")
    land(spark, data_dir, "metric_events", [(NOON, f"p{i % 4}", "TOP", "Ashe", float(i), i) for i in range(40)])
    got = stream_queries.monthly_average_stream(spark, data_dir, out)
    assert {(r.player, r.n, r.average) for r in got.collect()} == {(f"p{k}", 10, 18.0 + k) for k in range(4)}
    assert batches(out, "monthly_average") == 1


def test_requests_of_small_files_share_a_batch(spark, tmp_path):
    data_dir, out = str(tmp_path), str(tmp_path / "out")
    land(spark, data_dir, "download_requests", [("a#1", "KR", f"u{i}", None, i, NOON) for i in range(40)])
    land(spark, data_dir, "accounts", [("asia", "a", "1", "p")])
    land(spark, data_dir, "match_history", [("p", "KR_1", int(NOON.timestamp()), 420, "ranked")])
    got = stream_queries.plan_requests_stream(spark, data_dir, out)
    assert {(r.user_id, r.match_id, r.data_type) for r in got.collect()} == {
        (f"u{i}", "KR_1", kind) for i in range(40) for kind in ("POSTMATCH", "BYTIME")}
    assert spark.read.parquet(os.path.join(out, "status_events")).count() == 40
    assert batches(out, "status_events") == batches(out, "download_tasks") == 1


def test_status_records_of_small_files_share_a_batch(spark, tmp_path):
    data_dir, out = str(tmp_path), str(tmp_path / "out")
    land(spark, data_dir, "status_log", [(f"u{i % 4}", "a#1", "KR", None, "PROCESSING", NOON, None, i) for i in range(40)])
    got = stream_queries.latest_status_stream(spark, data_dir, out)
    assert {(r.user_id, r.seq) for r in got.collect()} == {(f"u{k}", 36 + k) for k in range(4)}
    assert batches(out, "latest_status") == 1


def test_requests_are_planned_without_broadcasting_accounts_or_match_lists(spark, tmp_path, no_broadcast):
    data_dir, out = str(tmp_path), str(tmp_path / "out")
    land(spark, data_dir, "download_requests", [("a#1", "KR", "u1", None, 1, NOON), ("a", "KR", "u2", None, 2, NOON),
                                                ("a#1", "KR", "u3", "q", 3, NOON), (None, "KR", "u4", None, 4, NOON)])
    land(spark, data_dir, "accounts", [("asia", "a", "1", "p"), ("asia", "q", "1", "r")])
    land(spark, data_dir, "match_history", [(p, f"KR_{p}", int(NOON.timestamp()), 420, "ranked") for p in "pqr"])
    got = stream_queries.plan_requests_stream(spark, data_dir, out)
    assert {(r.user_id, r.match_id) for r in got.collect()} == {("u1", "KR_p"), ("u3", "KR_q")}
    events = spark.read.parquet(os.path.join(out, "status_events")).collect()
    assert {(r.seq, r.puuid) for r in events} == {(1, "p"), (2, None), (3, "q"), (4, None)}


def test_later_status_records_are_merged_without_a_broadcast(spark, tmp_path, no_broadcast):
    data_dir, out = str(tmp_path), str(tmp_path / "out")
    for first in (0, 2):
        rows = [(f"u{i}", "a#1", "KR", None, "PROCESSING", NOON, None, i + first) for i in range(first, first + 4)]
        spark.createDataFrame(rows, SCHEMAS["status_log"]).write.mode("append").parquet(f"{data_dir}/status_log.parquet")
        got = stream_queries.latest_status_stream(spark, data_dir, out)
    assert {(r.user_id, r.seq) for r in got.collect()} == {("u0", 0), ("u1", 1), ("u2", 4), ("u3", 5), ("u4", 6), ("u5", 7)}


def land_match(spark, data_dir):
    """One match whose summary and timeline are delivered in files of their own."""
    land(spark, data_dir, "deliveries", [("KR_1", NOON, "u", None, "POSTMATCH", summary(participant("p", slot=1)), 1),
                                         ("KR_1", NOON, "u", None, "BYTIME", "{}", 2)], files=2)


@pytest.fixture
def levels(monkeypatch):
    """Whether each batch of pairs was kept when its first output was written."""
    kept, keep_late = [], jobs.keep_late
    monkeypatch.setattr(jobs, "keep_late", lambda batch, *more: kept.append(batch.storageLevel.useDisk) or keep_late(batch, *more))
    return kept


def test_matches_are_paired_once_for_all_outputs(spark, tmp_path, levels):
    land_match(spark, str(tmp_path))
    got = stream_queries.process_matches_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == {("KR_1", kind, 1) for kind in ("archive", "player", "team", "game")}
    assert levels == [True] and batches(str(tmp_path / "out"), "checked") == 1


def test_a_new_match_is_paired_with_one_write_to_each_state():
    calls = []

    class State:
        def __getattr__(self, name):
            return lambda *args: calls.append(name)

    pairing = PairUp()
    pairing.slot = pairing.applied = State()
    rows = [Row(seq=seq, data_type=kind, payload=text) for seq, kind, text in
            [(4, "BYTIME", "t"), (1, "POSTMATCH", "old"), (3, "POSTMATCH", "s"), (4, "BYTIME", "t")]]
    assert [tuple(r) for r in pairing.handleInputRows(("KR_1",), iter(rows), None)] == [("KR_1", 4, 3, 4, "s", "t", None, None)]
    assert calls == ["exists", "appendList", "update"]


def test_hourly_lines_come_from_pairs_made_once(spark, tmp_path, levels):
    land_match(spark, str(tmp_path))
    (row,) = stream_queries.hourly_pair_files(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert (row.match_id, row.bytime) == ("KR_1", "{}") and levels == [True]
    assert batches(str(tmp_path / "out"), "checked") == 1


def test_player_stats_check_small_files_in_one_batch(spark, tmp_path):
    land_match(spark, str(tmp_path))
    (row,) = stream_queries.player_stats_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert (row.puuid, row.matches) == ("p", 1) and batches(str(tmp_path / "out"), "checked") == 1


def test_published_stats_check_small_files_in_one_batch(spark, tmp_path):
    land_match(spark, str(tmp_path))
    got = stream_queries.publish_stats(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.store, r.puuid) for r in got.collect()) == [("jsonl", "p"), ("table", "p")]
    assert batches(str(tmp_path / "out"), "checked") == 1


def test_pairing_checks_small_files_in_one_batch(spark, tmp_path):
    land_match(spark, str(tmp_path))
    got = stream_queries.pair_documents_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert [tuple(r) for r in got.collect()] == [("KR_1", 2, 1, 2)] and batches(str(tmp_path / "out"), "checked") == 1


def test_documents_of_one_row_group_are_checked_by_many_tasks(spark, tmp_path):
    land(spark, str(tmp_path), "deliveries", [(f"KR_{i // 2}", NOON, "u", None, ("POSTMATCH", "BYTIME")[i % 2], "{}", i)
                                              for i in range(40)], files=1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = stream_queries.pair_documents_stream(spark, str(tmp_path), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert pairs.count() == 20
    assert len([f for f in os.listdir(tmp_path / "out/checked/batch=0000000000") if f.endswith(".parquet")]) > 1


def payloads(spark, out):
    return {r.data_type: r.payload for r in spark.read.parquet(str(out / "checked/batch=0000000000")).collect()}


def test_player_stats_carry_only_results_through_pairing(spark, tmp_path):
    land_match(spark, str(tmp_path))
    stream_queries.player_stats_stream(spark, str(tmp_path), str(tmp_path / "out"))
    carried = payloads(spark, tmp_path / "out")
    assert set(json.loads(carried["POSTMATCH"])["participants"][0]) <= {"puuid", "team", "kills", "deaths", "assists"}
    assert carried["BYTIME"] is None


def test_published_stats_carry_no_timelines_through_pairing(spark, tmp_path):
    land_match(spark, str(tmp_path))
    stream_queries.publish_stats(spark, str(tmp_path), str(tmp_path / "out"))
    carried = payloads(spark, tmp_path / "out")
    assert json.loads(carried["POSTMATCH"])["participants"][0]["slot"] == 1 and carried["BYTIME"] is None
