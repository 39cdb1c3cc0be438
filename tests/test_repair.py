"""Repairing downloads and refreshing the catalog, against a plain Python reading of the rules."""

import collections
import json

import duckdb
import pytest

from pentaplex.operators import acquisition
from pentaplex.operators import catalog as catalogs
from pentaplex.plans import acquisition_queries, catalog_queries
from pentaplex.sources.tables import SCHEMAS

TYPES = ("POSTMATCH", "BYTIME")


def rows_of(data_dir, name, columns):
    return duckdb.connect().execute(f"select {columns} from '{data_dir}/{name}.parquet'").fetchall()


def is_object(text):
    try:
        return isinstance(json.loads(text or ""), dict)
    except ValueError:
        return False


def listed_matches(data_dir, since=0):
    return {m for m, q, t, s in rows_of(data_dir, "match_history", "match_id, queue_id, match_type, started_s")
            if q == 420 and t == "ranked" and s >= since}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_documents_and_their_causes(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    landed = collections.defaultdict(bool)
    for match, kind, data in rows_of(data_dir, "deliveries", "match_id, data_type, data"):
        landed[match, kind] |= is_object(data)
    tried = collections.defaultdict(bool)
    for match, kind, status in rows_of(data_dir, "download_attempts", "match_id, data_type, http_status"):
        tried[match, kind] |= status == 200
    players = collections.defaultdict(set)
    for match, puuid in rows_of(data_dir, "match_history", "match_id, puuid"):
        players[match].add(puuid)
    want = set()
    for key in ((match, kind) for match in listed_matches(data_dir, 1719792000) for kind in TYPES):
        if not landed.get(key):
            cause = "damaged" if key in landed else "never_tried" if key not in tried else "lost" if tried[key] else "failed"
            want.add((*key, cause, len(players[key[0]])))
    got = acquisition_queries.repair_downloads(spark, data_dir, str(tmp_path / "out")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and len({r.cause for r in got}) == 4
    tasks = spark.read.parquet(str(tmp_path / "out/download_tasks")).collect()
    assert {(t.match_id, t.data_type) for t in tasks} == {w[:2] for w in want} and len(tasks) == len(want)
    assert all(t.puuid in players[t.match_id] for t in tasks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_catalog(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    slots, latest = collections.defaultdict(dict), {}
    for _, match, kind, data in sorted(set(rows_of(data_dir, "deliveries", "seq, match_id, data_type, data")), key=lambda r: r[0]):
        if match is not None and kind in TYPES and is_object(data):
            slots[match][kind] = json.loads(data)
            if len(slots[match]) == 2:
                latest[match] = slots.pop(match)["POSTMATCH"]
    players = collections.defaultdict(set)
    for match, puuid in rows_of(data_dir, "match_history", "match_id, puuid"):
        players[match].add(puuid)
    for match, summary in latest.items():
        players[match].update(p["puuid"] for p in summary["participants"] if p["puuid"] is not None)
    stored = dict(rows_of(data_dir, "match_catalog", "match_id, status"))
    want = {}
    for match in {*stored, *latest, *listed_matches(data_dir)}:
        status = stored.get(match, "QUEUED")
        want[match] = ("DOWNLOADED" if status == "QUEUED" and match in latest else status, sorted(players[match]))
    refreshed = catalog_queries.refresh_catalog(spark, data_dir, str(tmp_path / "out"))
    got = refreshed.collect()
    assert len(got) == len(want) and {r.match_id: (r.status, r.puuids) for r in got} == want
    again = catalogs.refresh_catalog(
        spark.read.parquet(str(tmp_path / "out/match_catalog")), spark.read.schema(SCHEMAS["match_history"]).parquet(
            f"{data_dir}/match_history.parquet"), spark.read.parquet(str(tmp_path / "out/latest")))
    assert again.exceptAll(refreshed).count() == refreshed.exceptAll(again).count() == 0


def test_a_player_s_tasks_wait_in_every_region_that_asked(spark):
    # Made-up requests of one player on two servers.
    requests = spark.createDataFrame([("a#b", s, "u", "p", n, None) for n, s in enumerate(["KR", "KR", "EUW1", "??"])],
                                     SCHEMAS["download_requests"])
    history = spark.createDataFrame([("p", m, 1725200000, 420, "ranked") for m in ("KR_1", "KR_1", "KR_2")], SCHEMAS["match_history"])
    depth = {r.queue: r.length for r in acquisition.backlog_depth(acquisition.backlog(requests, history)).collect()}
    assert len(depth) == 12 and {queue: n for queue, n in depth.items() if n} == {
        "asia-riotId": 2, "europe-riotId": 1, "asia-matchIds": 1, "europe-matchIds": 1, "asia-match": 4, "europe-match": 4}


def test_month_tasks_reach_to_the_month_of_the_run(spark, data_root):
    tasks = acquisition_queries.plan_month_tasks(spark, f"{data_root}/sf0.001")
    assert {r.start_s for r in tasks.select("start_s").distinct().collect()} == {
        1719792000, 1722470400, 1725148800, 1727740800, 1730419200, 1733011200, 1735689600}
