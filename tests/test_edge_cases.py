"""Edge rows of the operators, on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from pentaplex.operators import acquisition as aq
from pentaplex.operators.match_stats import match_contribution, team_dominance
from pentaplex.operators.player_stats import player_global
from tests.test_team_stats import made_up_matches

UTC = dt.timezone.utc


def test_handles(spark):
    # Made-up handles: plain, accented and CJK names, empty tag, no tag, two separators.
    rows = [(1, "Ada#EUW"), (2, "Ω 名#01"), (3, "a#"), (4, "plain"), (5, "a#b#c"), (6, " Ada#EUW ")]
    df = spark.createDataFrame(rows, "seq bigint, riot_id string")
    got = {r.seq: (r.game_name, r.tag, r.valid) for r in aq.parse_handles(df).collect()}
    assert got == {1: ("Ada", "EUW", True), 2: ("Ω 名", "01", True), 3: ("a", "", True),
                   4: (None, None, False), 5: (None, None, False), 6: (" Ada", "EUW ", True)}


def test_month_windows(spark):
    one = spark.range(1)
    rows = aq.month_windows(F.lit(dt.datetime(2024, 10, 15, tzinfo=UTC)), one).collect()
    assert [r.month for r in rows] == ["2024-07", "2024-08", "2024-09", "2024-10"]
    rows = aq.month_windows(F.lit(dt.datetime(2024, 10, 15, tzinfo=UTC)), one,
                            include_min_month=False).collect()
    assert [r.month for r in rows] == ["2024-08", "2024-09", "2024-10"]
    feb = aq.month_windows(F.lit(dt.datetime(2024, 2, 10, tzinfo=UTC)), one, "202402").collect()
    assert [(r.start_s, r.end_s) for r in feb] == [(1706745600, 1709251199)]
    assert aq.month_windows(F.lit(dt.datetime(2024, 5, 1, tzinfo=UTC)), one).count() == 0


def test_pages_stop_at_the_first_short_page(spark):
    ids = [f"KR_{i:010d}" for i in range(300)]
    rows = [("p", 0, 0, ids[:100]), ("p", 0, 1, ids[100:200]), ("p", 0, 2, []),
            ("p", 0, 3, ids[200:210]),  # a stale page after the short one
            ("q", 0, 0, ids[:3]), ("q", 0, 1, ids[:3])]
    df = spark.createDataFrame(rows, "puuid string, start_s bigint, page int, match_ids array<string>")
    got = aq.concat_pages(df).collect()
    p = sorted((r.position, r.match_id) for r in got if r.puuid == "p")
    assert p == list(enumerate(ids[:200]))
    assert sorted(r.position for r in got if r.puuid == "q") == [0, 1, 2]


def test_retry_rules(spark):
    rows = [("t", 0, 429, None, "method"), ("t", 1, 404, None, None), ("t", 2, 503, None, None),
            ("u", 0, None, None, None), ("u", 3, None, None, None), ("v", 0, 429, " 5", "method"),
            ("v", 1, 429, "-3", "application"), ("v", 2, 429, "7", "service"),
            ("w", 4, 500, None, None), ("w", 2, 408, None, None)]
    df = spark.createDataFrame(rows, "task_id string, attempt int, http_status int, retry_after string, "
                                     "limit_type string").withColumn("user_id", F.lit("x")) \
        .withColumn("error", F.lit(None).cast("string"))
    got = {(r.task_id, r.attempt): (r.retry, r.wait_s, r.scope) for r in aq.classify_attempts(df).collect()}
    assert got == {("t", 0): (False, 0, "method"), ("t", 1): (False, 0, None), ("t", 2): (True, 4, None),
                   ("u", 0): (True, 1, None), ("u", 3): (False, 0, None), ("v", 0): (False, 0, "method"),
                   ("v", 1): (True, 0, "application"), ("v", 2): (True, 0, "service"),
                   ("w", 4): (False, 0, None), ("w", 2): (True, 4, None)}


def test_latest_status_follows_log_order(spark):
    rows = [("u", "PROCESSING", dt.datetime(2024, 8, 1, tzinfo=UTC), 1),
            ("u", "COMPLETED", dt.datetime(2024, 7, 1, tzinfo=UTC), 2),
            ("u", "COMPLETED", dt.datetime(2024, 7, 1, tzinfo=UTC), 2)]
    df = spark.createDataFrame(rows, "user_id string, status string, ts timestamp, seq bigint")
    (row,) = aq.latest_status(df).collect()
    assert (row.status, row.seq) == ("COMPLETED", 2)


def test_no_deaths_and_zero_scores(spark):
    matches = made_up_matches(spark)
    zeroed = matches.withColumn("summary", F.col("summary").withField(
        "participants", F.transform("summary.participants", lambda p: p.withField("kills", F.lit(0))
                                    .withField("assists", F.lit(0)).withField("deaths", F.lit(0))
                                    .withField("damage", F.lit(0)).withField("building_damage", F.lit(0))
                                    .withField("elite_damage", F.lit(0)).withField("gold_earned", F.lit(0)))))
    shares = match_contribution(zeroed).collect()
    assert shares and all(r.team_share is None and r.match_share is None for r in shares)
    dom = team_dominance(zeroed).collect()
    assert all(r.dominance_100 is None and r.predicted_winning_team == 100 for r in dom)
    no_deaths = matches.withColumn("summary", F.col("summary").withField(
        "participants", F.transform("summary.participants", lambda p: p.withField("deaths", F.lit(0)))))
    kda = {(r.puuid, r.period): r.kda for r in player_global(no_deaths).collect()}
    # kills + assists over max(deaths = 0, 1): July's match has 1 + 1, August's 3 + 1.
    assert kda[("p0", "2024-07")] == 2.0 and kda[("p0", "2024-08")] == 4.0


def test_gold_curves_with_short_and_missing_frames(spark):
    from pentaplex.functions.json import TIMELINE_SCHEMA
    from pentaplex.operators.match_stats import player_gold, team_gold

    # Made-up timeline: no frame at 0 s, a frame with only eight slots, a repeated frame.
    timeline = ('{"frames": [{"second": 60, "gold": [1,2,3,4,5,6,7,8]},'
                ' {"second": 120, "gold": [1,1,1,1,1,2,2,2,2,2]},'
                ' {"second": 120, "gold": [1,1,1,1,1,2,2,2,2,2]}]}')
    matches = made_up_matches(spark).limit(1).withColumn(
        "timeline", F.from_json(F.lit(timeline), TIMELINE_SCHEMA)).withColumn(
        "summary", F.col("summary").withField("duration_s", F.lit(150)))
    rows = {(r.slot, r.second): r.gold for r in player_gold(matches, 60).collect()}
    assert len(rows) == 30
    assert rows[(1, 0)] is None and rows[(8, 60)] == 8 and rows[(9, 60)] is None
    assert rows[(10, 120)] == 2
    teams = {(r.team, r.second): r.gold for r in team_gold(matches, 60).collect()}
    assert teams == {(100, 0): None, (200, 0): None, (100, 60): 15, (200, 60): None,
                     (100, 120): 5, (200, 120): 10}
