"""Streaming jobs: input split into seq-ordered files, processed in several micro-batches and
across a restart from the checkpoint, must end equal to the batch result."""

import os
import shutil

import duckdb
import pytest

from pentaplex.plans import acquisition_sql, match_sql, metric_sql
from pentaplex.sources.tables import stream_table
from pentaplex.streaming import jobs
from tests.compare import assert_same, duck


def split_table(data_dir, name, order, parts, dest):
    """Write the table as ``parts`` parquet files by contiguous ranges of ``order``."""
    con = duckdb.connect()
    src = f"{data_dir}/{name}.parquet"
    con.execute(f"create table t as select *, ntile({parts}) over (order by {order}) as _part from '{src}'")
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        con.execute(f"copy (select * exclude (_part) from t where _part = {i}) to '{path}' (format parquet)")
        paths.append(path)
    return paths


def staged(tmp_path, data_dir, name, order, parts=4):
    """Files split by order, with a landing folder that receives them over time."""
    files = split_table(data_dir, name, order, parts, str(tmp_path / "all"))
    landing = tmp_path / "landing"
    landing.mkdir()
    return files, landing


def land(files, landing):
    """Copy files into the landing folder with increasing modification times, the order in
    which the file source takes them."""
    import time

    base = time.time()
    for i, f in enumerate(files):
        dest = landing / os.path.basename(f)
        shutil.copy(f, dest)
        stamp = base + int(os.path.basename(f).split("-")[1].split(".")[0])
        os.utime(dest, (stamp, stamp))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairing_survives_restart(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    files, landing = staged(tmp_path, data_dir, "deliveries", "seq", parts=5)
    out = str(tmp_path / "out")
    land(files[:2], landing)
    jobs.pair_documents_stream(spark, stream_table(spark, str(landing), "deliveries"), out)
    land(files[2:], landing)
    pairs = jobs.pair_documents_stream(spark, stream_table(spark, str(landing), "deliveries"), out)
    assert_same(pairs, duck(data_dir), match_sql.PAIR_DOCUMENTS_SQL)
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.filter("reason is null").count() == 0


def test_pairing_rule_on_every_split(spark, tmp_path):
    from pyspark.sql import functions as F
    from pentaplex.streaming.pairing import pair_stream

    # Made-up arrivals: the five orders of the pairing rule, interleaved across matches.
    orders = {"A": "PB", "B": "PPB", "C": "PBB", "D": "PBPB", "E": "PPBB"}
    rows, seq = [], 0
    for i in range(4):
        for mid, order in orders.items():
            if i < len(order):
                rows.append((mid, seq, "POSTMATCH" if order[i] == "P" else "BYTIME"))
                seq += 1
    base = {}
    for mid, s, t in rows:
        base.setdefault(mid, []).append((s, t))
    want = set()
    for mid, arrivals in base.items():
        slots = {}
        for s, t in arrivals:
            slots[t] = s
            if len(slots) == 2:
                want.add((mid, s, slots["POSTMATCH"], slots["BYTIME"]))
                slots = {}
    df = spark.createDataFrame(rows, "match_id string, seq bigint, data_type string")
    for cut in (1, 3, 7):
        folder = tmp_path / f"cut{cut}"
        folder.mkdir()
        for j in range(0, len(rows), cut):
            part = df.filter((F.col("seq") >= j) & (F.col("seq") < j + cut))
            part.coalesce(1).write.parquet(str(folder / f"f{j:04d}"))
        src = (spark.readStream.schema("match_id string, seq bigint, data_type string")
               .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
               .parquet(str(folder)))
        pairs = pair_stream(src.withColumn("payload", F.lit(None).cast("string")))
        out = str(tmp_path / f"out{cut}")
        jobs.run(pairs.drop("summary", "timeline", "reason", "replaced"), out, "p", sink=os.path.join(out, "pairs"))
        got = {tuple(r) for r in spark.read.parquet(os.path.join(out, "pairs")).collect()}
        assert got == want, cut


def test_latest_status_stream(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    files, landing = staged(tmp_path, data_dir, "status_log", "seq")
    out = str(tmp_path / "out")
    land(files[:2], landing)
    jobs.latest_status_stream(spark, stream_table(spark, str(landing), "status_log"), out)
    land(files[2:], landing)
    got = jobs.latest_status_stream(spark, stream_table(spark, str(landing), "status_log"), out)
    sql = acquisition_sql.LATEST_STATUS_SQL
    assert_same(got, duck(data_dir), sql, ["user_id", "status", "ts", "failure_reason", "seq"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_average_stream(spark, data_root, folder, tmp_path):
    import datetime as dt

    data_dir = f"{data_root}/{folder}"
    files, landing = staged(tmp_path, data_dir, "metric_events", "seq")
    out = str(tmp_path / "out")
    as_of = dt.datetime(2024, 12, 15, tzinfo=dt.timezone.utc)
    land(files[:3], landing)
    jobs.monthly_average_stream(spark, stream_table(spark, str(landing), "metric_events"), out, as_of)
    land(files[3:], landing)
    got = jobs.monthly_average_stream(spark, stream_table(spark, str(landing), "metric_events"), out, as_of)
    assert_same(got, duck(data_dir), metric_sql.MONTHLY_AVERAGE_SQL,
                ["player", "position", "champion", "month", "n", "total", "average"])
    assert_same(got, duck(data_dir), metric_sql.SPLIT_CURRENT_MONTH_SQL,
                ["player", "position", "champion", "month", "route"])


def test_player_stats_stream(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    files, landing = staged(tmp_path, data_dir, "deliveries", "seq")
    out = str(tmp_path / "out")
    land(files[:2], landing)
    jobs.player_stats_stream(spark, stream_table(spark, str(landing), "deliveries"), out)
    land(files[2:], landing)
    got = jobs.player_stats_stream(spark, stream_table(spark, str(landing), "deliveries"), out)
    assert_same(got, duck(data_dir), match_sql.PLAYER_MONTH_KDA_SQL,
                ["puuid", "month", "matches", "wins", "kda"])


def test_process_matches_stream(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    files, landing = staged(tmp_path, data_dir, "deliveries", "seq")
    out = str(tmp_path / "out")
    land(files[:2], landing)
    jobs.process_matches_stream(spark, stream_table(spark, str(landing), "deliveries"), out)
    land(files[2:], landing)
    got = jobs.process_matches_stream(spark, stream_table(spark, str(landing), "deliveries"), out)
    sql = match_sql.MATCHES_CTE + """
        SELECT match_id, kind, pairs FROM latest,
               (VALUES ('archive'), ('player'), ('team'), ('game')) k(kind)"""
    assert_same(got, duck(data_dir), sql)


def test_hourly_pair_files(spark, data_root, tmp_path):
    import json

    data_dir = f"{data_root}/sf0.01"
    files, landing = staged(tmp_path, data_dir, "deliveries", "seq", parts=3)
    out = str(tmp_path / "out")
    land(files, landing)
    got = jobs.hourly_pair_files(spark, stream_table(spark, str(landing), "deliveries"), out).collect()
    again = jobs.hourly_pair_files(spark, stream_table(spark, str(landing), "deliveries"), out).collect()
    assert len(again) == len(got)
    con = duckdb.connect()
    docs = dict(con.execute(f"select seq, any_value(data) from '{data_dir}/deliveries.parquet' group by seq").fetchall())
    pairs = duck(data_dir).sql(match_sql.PAIR_DOCUMENTS_SQL).fetchall()
    want = sorted((m, json.dumps(json.loads(docs[s]), sort_keys=True), json.dumps(json.loads(docs[t]), sort_keys=True))
                  for m, _, s, t in pairs)
    have = sorted((r.match_id, json.dumps(json.loads(r.postmatch), sort_keys=True),
                   json.dumps(json.loads(r.bytime), sort_keys=True)) for r in got)
    assert have == want


def test_plan_requests_stream(spark, data_root, tmp_path):
    import datetime as dt
    from pentaplex.sources.tables import read_table

    data_dir = f"{data_root}/sf0.01"
    files, landing = staged(tmp_path, data_dir, "download_requests", "seq")
    out = str(tmp_path / "out")
    land(files, landing)
    got = jobs.plan_requests_stream(
        spark, stream_table(spark, str(landing), "download_requests"),
        read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "match_history"), out,
        dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    sql = acquisition_sql.RESOLVED_CTE + """
        SELECT DISTINCT r.user_id, r.rpuuid AS puuid, h.match_id, t AS data_type
        FROM resolved r JOIN match_history h ON h.puuid = r.rpuuid, (VALUES ('POSTMATCH'), ('BYTIME')) v(t)
        WHERE h.queue_id = 420 AND h.match_type = 'ranked' AND h.started_s BETWEEN 1719792000 AND 1735689599"""
    assert_same(got, duck(data_dir), sql)
    events = spark.read.parquet(os.path.join(out, "status_events"))
    assert events.count() == duckdb.connect().execute(
        f"select count(*) from '{data_dir}/download_requests.parquet'").fetchone()[0]

