"""Catalog jobs against a direct simulation of the command log, one command at a time."""

import re

import duckdb
import pytest

from pentaplex.plans import catalog_queries as cq

SERVERS = "EUW1 EUN1 RU TR1 NA1 BR1 LA1 LA2 KR JP1 OC1 PH2 SG2 TH2 TW2 VN2".split()
ID = re.compile(r"(?:%s)_[0-9]{10}" % "|".join(SERVERS))


def valid(mid):
    return mid is not None and ID.fullmatch(mid) is not None


def load(data_dir):
    con = duckdb.connect()
    catalog = dict(con.execute(f"select match_id, status from '{data_dir}/match_catalog.parquet'").fetchall())
    commands = con.execute(
        f"select cmd_seq, action, match_id, status from '{data_dir}/catalog_commands.parquet' order by cmd_seq"
    ).fetchall()
    linked = {r[0] for r in con.execute(f"select match_id from '{data_dir}/match_history.parquet'").fetchall()}
    return catalog, commands, linked


def simulate(catalog, commands, linked, actions):
    table = dict(catalog)
    out = {}
    for seq, action, mid, status in commands:
        if action not in actions:
            continue
        if not valid(mid):
            out[seq] = (action, mid, table.get(mid), "invalid_id")
            continue
        stored = mid in table
        if action == "lookup":
            res = "ok" if stored else "not_found"
        elif action == "insert":
            if status is None or status == "":
                res = "invalid_status"
            elif stored:
                res = "exists"
            else:
                table[mid] = status
                res = "inserted"
        elif action == "delete":
            if not stored:
                res = "not_found"
            elif mid in linked:
                res = "referenced"
            else:
                del table[mid]
                res = "deleted"
        else:
            if not stored:
                res = "not_found"
            elif table[mid] == "QUEUED":
                table[mid] = "DOWNLOADED"
                res = "advanced"
            else:
                res = "unchanged"
        out[seq] = (action, mid, table.get(mid), res)
    return out, table


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_apply_catalog_commands(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    catalog, commands, linked = load(data_dir)
    want, final = simulate(catalog, commands, linked, {"lookup", "insert", "delete", "advance"})
    got = cq.apply_catalog_commands(spark, data_dir, str(tmp_path)).collect()
    assert {r.cmd_seq: (r.action, r.match_id, r.status, r.outcome) for r in got} == want
    written = spark.read.parquet(str(tmp_path / "match_catalog")).collect()
    assert {r.match_id: r.status for r in written} == final


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("action", ["insert", "delete", "advance"])
def test_single_action_jobs(spark, data_root, folder, action, tmp_path):
    data_dir = f"{data_root}/{folder}"
    catalog, commands, linked = load(data_dir)
    want, final = simulate(catalog, commands, linked, {action})
    job = {"insert": cq.insert_matches, "delete": cq.delete_matches, "advance": cq.advance_matches}[action]
    got = {r.cmd_seq: r.outcome for r in job(spark, data_dir, str(tmp_path)).collect()}
    assert got == {k: v[3] for k, v in want.items()}
    written = spark.read.parquet(str(tmp_path / "match_catalog")).collect()
    assert {r.match_id: r.status for r in written} == final


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookup_matches(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    catalog, commands, linked = load(data_dir)
    want = {}
    for seq, action, mid, _ in commands:
        if action == "lookup":
            if not valid(mid):
                want[seq] = (None, "invalid_id")
            elif mid in catalog:
                want[seq] = (catalog[mid], "ok")
            else:
                want[seq] = (None, "not_found")
    got = {r.cmd_seq: (r.status, r.outcome) for r in cq.lookup_matches(spark, data_dir).collect()}
    assert got == want


def test_match_id_patterns(spark):
    rows = [(1, "KR_0123456789"), (2, "KR_012345678"), (3, "EUW_0123456789"), (4, "kr_0123456789"),
            (5, "KR_0123456789\n"), (6, None), (7, "KR_0123456789 "), (8, "EUW1_0123456789")]
    df = spark.createDataFrame(rows, "cmd_seq bigint, match_id string").withColumn("action", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit("lookup"))
    from pentaplex.operators.catalog import validate_match_ids
    got = {r.cmd_seq: r.valid for r in validate_match_ids(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: True}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["validate_match_ids", "match_players", "player_matches"])
def test_read_queries_match_reference_sql(spark, data_root, folder, name):
    from pentaplex.plans import catalog_sql
    from tests.compare import assert_same, duck

    data_dir = f"{data_root}/{folder}"
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    assert_same(getattr(cq, name)(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_command_log_split_into_small_chunks(spark, data_root, folder):
    from pentaplex.operators.catalog import apply_commands
    from pentaplex.sources.tables import read_table

    data_dir = f"{data_root}/{folder}"
    catalog, commands, linked = load(data_dir)
    want, final = simulate(catalog, commands, linked, {"lookup", "insert", "delete", "advance"})
    outcomes, new_catalog = apply_commands(read_table(spark, data_dir, "match_catalog"),
                                           read_table(spark, data_dir, "catalog_commands"),
                                           read_table(spark, data_dir, "match_history"), cmd_span=2)
    assert {r.cmd_seq: (r.action, r.match_id, r.status, r.outcome) for r in outcomes.collect()} == want
    assert {r.match_id: r.status for r in new_catalog.collect()} == final


def test_one_hot_id(spark):
    from pentaplex.operators.catalog import apply_commands

    # Made-up log hammering one id: inserts, advances, deletes and lookups in turns.
    mid = "KR_0000000042"
    cycle = [("insert", "QUEUED"), ("lookup", None), ("advance", None), ("advance", None),
             ("insert", "FAILED"), ("delete", None), ("lookup", None), ("advance", None),
             ("insert", ""), ("insert", "QUEUED")]
    commands = [(i, a, mid, st) for i, (a, st) in enumerate(cycle * 30)]
    cmd_df = spark.createDataFrame(commands, "cmd_seq bigint, action string, match_id string, status string")
    cat_df = spark.createDataFrame([("KR_0000000001", "QUEUED")], "match_id string, status string")
    links = spark.createDataFrame([("KR_0000000001", "x")], "match_id string, puuid string")
    want, final = simulate({"KR_0000000001": "QUEUED"}, commands, set(), {"lookup", "insert", "delete", "advance"})
    for span in (1, 7, 1 << 20):
        outcomes, new_catalog = apply_commands(cat_df, cmd_df, links, cmd_span=span)
        assert {r.cmd_seq: (r.action, r.match_id, r.status, r.outcome) for r in outcomes.collect()} == want
        assert {r.match_id: r.status for r in new_catalog.collect()} == final
