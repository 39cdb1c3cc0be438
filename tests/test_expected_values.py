"""Jobs on small made-up inputs, against values worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pentaplex.functions.json import TIMELINE_SCHEMA
from pentaplex.operators import acquisition as aq
from pentaplex.operators.match_stats import match_summary, player_gold, stats_gold_records, team_gold
from pentaplex.operators.matchups import lane_matchups, team_lineups
from pentaplex.operators.player_stats import player_spider, with_team_share
from tests.test_team_stats import made_up_matches

UTC = dt.timezone.utc
JULY, AUGUST, SEPTEMBER = 1719792000, 1722470400, 1725148800


def with_participants(matches, change):
    return matches.withColumn("summary", F.col("summary").withField(
        "participants", F.transform("summary.participants", change)))


def test_summary_metrics_are_sums_over_a_team(spark):
    # Five players a side; kills are 1 each in the first match and 3 each in the second.
    rows = {(r.match_id, r.team): r.metrics for r in match_summary(made_up_matches(spark)).collect()}
    assert len(rows) == 4
    assert rows["KR_0000000001", 100] == {
        "damageDealt": 50.0, "kills": 5.0, "damageDealtToBuildings": 5.0, "buildings": 5.0,
        "damageDealtToEliteMonsters": 5.0, "eliteMonsters": 5.0, "gold": 500.0, "legendaryItems": 5.0}
    assert rows["KR_0000000002", 200]["kills"] == 15.0


def test_spider_axes_of_laners_and_supports(spark):
    matches = with_participants(made_up_matches(spark), lambda p: p.withField(
        "position", F.when(p["slot"] == 1, "UTILITY").when(p["slot"] != 2, "TOP")).withField("building_assists", F.lit(4)))
    rows = {(r.puuid, r.period): r for r in player_spider(matches).collect()}
    shared = {"kda": 2.0, "timeSpentLiving": 1 - 10 / 1800, "visionScore": 2.0, "eliteMonsterKillsAssisted": 1.0,
              "goldUsage": 0.9}
    support, laner, unknown = (rows[p, "2024-07"] for p in ("p0", "p2", "p1"))
    assert support.spider_graph == pytest.approx({**shared, "buildingsKillsAssisted": 5.0, "minionsConceded": 1.0})
    assert laner.spider_graph == pytest.approx({**shared, "buildingsKilled": 1.0, "minionsKilled": 5.0})
    assert unknown.position is None and unknown.spider_graph == laner.spider_graph
    assert (laner.matches_played, laner.winrate, laner.contribution) == (1, 1.0, pytest.approx(0.2))
    assert rows["p9", "2024-07"].winrate == 0.0


def test_team_shares_of_uneven_and_unknown_teams(spark):
    # Slot 1 alone forms team 300, slot 2 has no team, slot 3 has no score.
    matches = with_participants(made_up_matches(spark).limit(1), lambda p: p.withField(
        "team", F.when(p["slot"] == 1, 300).when(p["slot"] != 2, p["team"])).withField(
        "kills", F.when(p["slot"] != 3, p["kills"])))
    shares = {r.slot: r.team_share for r in with_team_share(matches).collect()}
    assert shares == {1: 1.0, 2: None, 3: None, 4: 0.5, 5: 0.5, **{slot: pytest.approx(0.2) for slot in range(6, 11)}}


@pytest.mark.parametrize("step", [1, 7, 60, 1000])
def test_gold_at_each_sample_is_that_of_the_latest_frame(spark, step):
    # Unsorted frames, one repeated, one without a time, one after the end, and none at the start.
    frames = [(130, 3), (20, 1), (61, 2), (61, 2), (None, 9), (400, 8)]
    timeline = json.dumps({"frames": [{"second": s, "gold": [g] * 10} for s, g in frames]})
    matches = made_up_matches(spark).limit(1).withColumn("timeline", F.from_json(F.lit(timeline), TIMELINE_SCHEMA)).withColumn(
        "summary", F.col("summary").withField("duration_s", F.lit(180)))
    want = {t: max(((s, g) for s, g in frames if s is not None and s <= t), default=(0, None))[1]
            for t in range(0, 181, step)}
    assert {(r.slot, r.second): r.gold for r in player_gold(matches, step).collect()} == {
        (slot, t): g for t, g in want.items() for slot in range(1, 11)}
    assert {(r.team, r.second): r.gold for r in team_gold(matches, step).collect()} == {
        (team, t): g and 5 * g for t, g in want.items() for team in (100, 200)}
    (record,) = stats_gold_records(matches, step).collect()
    assert record.player_gold["10"] == list(want.values())


def test_gold_without_frames_or_duration(spark):
    matches = made_up_matches(spark).withColumn("timeline", F.from_json(F.lit("{}"), TIMELINE_SCHEMA)).withColumn(
        "summary", F.col("summary").withField("duration_s", F.when(F.col("match_id") == "KR_0000000001", 60)))
    rows = player_gold(matches).collect()
    assert len(rows) == 20 and all(r.gold is None and r.match_id == "KR_0000000001" for r in rows)


def test_urls_of_lookups_lists_and_documents(spark):
    # Made-up handles and players. p has exactly 100 ranked matches in July and another in August.
    requests = spark.createDataFrame([(1, "Ada L#E/W", "KR"), (2, "Ω#1", "KR"), (3, "no tag", "KR"), (4, "a#b", "XX")],
                                     "seq bigint, riot_id string, server string")
    tasks = spark.createDataFrame([("KR_1", "POSTMATCH"), ("KR_1", "BYTIME"), ("XX_1", "BYTIME")], "match_id string, data_type string")
    months = spark.createDataFrame([("asia", "p", JULY, AUGUST - 1), ("asia", "p", AUGUST, SEPTEMBER - 1),
                                    ("asia", "p", JULY, AUGUST - 1), ("asia", None, JULY, AUGUST - 1), (None, "p", JULY, AUGUST - 1)],
                                   "region string, puuid string, start_s bigint, end_s bigint")
    played = [("p", f"KR_{i}", JULY + i, 420, "ranked") for i in range(100)] + [
        ("p", "KR_0", JULY, 420, "ranked"), ("p", "KR_200", AUGUST, 420, "ranked"), ("p", "KR_201", JULY, 400, "ranked")]
    history = spark.createDataFrame(played, "puuid string, match_id string, started_s bigint, queue_id int, match_type string")
    got = sorted((r.kind, r.key, r.url.split(".com/")[1]) for r in aq.request_urls(requests, tasks, months, history).collect())
    page = "lol/match/v5/matches/by-puuid/p/ids?startTime={}&endTime={}&queue=420&type=ranked&start={}&count=100"
    assert got == sorted([
        ("account", "1", "riot/account/v1/accounts/by-riot-id/Ada%20L/E%2FW"),
        ("account", "2", "riot/account/v1/accounts/by-riot-id/%CE%A9/1"),
        ("match_list", f"p:{JULY}:0", page.format(JULY, AUGUST - 1, 0)),
        ("match_list", f"p:{JULY}:100", page.format(JULY, AUGUST - 1, 100)),
        ("match_list", f"p:{AUGUST}:0", page.format(AUGUST, SEPTEMBER - 1, 0)),
        ("summary", "KR_1", "lol/match/v5/matches/KR_1"),
        ("timeline", "KR_1", "lol/match/v5/matches/KR_1/timeline")])


def test_wrapped_documents_keep_their_content(spark):
    document = {"b": [1, None, "é"], "a": {"x": 1.5}}
    fetched = spark.createDataFrame([("u", "p", "KR_1", "POSTMATCH", 7, json.dumps(document))],
                                    "user_id string, puuid string, match_id string, data_type string, seq bigint, text string")
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    (row,) = aq.wrap_deliveries(fetched.withColumn("document", F.parse_json("text")), at).withColumn(
        "obtained_s", F.unix_seconds("obtained_at")).collect()
    assert json.loads(row.data) == document
    assert (row.user_id, row.puuid, row.match_id, row.data_type, row.seq) == ("u", "p", "KR_1", "POSTMATCH", 7)
    assert row.obtained_s == at.timestamp()


def test_valid_tasks_are_taken_before_the_backlog(spark):
    user = "123e4567-e89b-42d3-a456-426614174000"
    waiting = spark.createDataFrame([("asia", "matchIds", "old:0", 50), ("europe", "matchIds", "far:0", 90)],
                                    "region string, stage string, task string, seq bigint")
    tasks = spark.createDataFrame(
        [(1, "asia", "matchIds", user, "p", 10, 20), (2, "asia", "matchIds", user, "q", 10, 20),
         (3, "asia", "matchIds", "no id", "r", 10, 20), (4, "asia", "matchIds", user, "s", 20, 10)],
        "seq bigint, region string, stage string, user_id string, puuid string, start_s bigint, end_s bigint")
    backlog = aq.enqueue_tasks(waiting, tasks)
    taken = {(r.region, r["rank"]): r.task for r in aq.rank_backlog(backlog).collect()}
    assert taken == {("asia", 1): "q:10", ("asia", 2): "p:10", ("asia", 3): "old:0", ("europe", 1): "far:0"}


def test_opponents_share_a_position(spark):
    # Slots 1 and 6 meet in the middle, slot 2 meets both 7 and 8 at the top; the others have no position.
    matches = with_participants(made_up_matches(spark), lambda p: p.withField(
        "position", F.when(p["slot"].isin(1, 6), "MIDDLE").when(p["slot"].isin(2, 7, 8), "TOP")).withField(
        "champion_id", p["slot"] % 5))
    # The second match ends before the time of the gold lead.
    timeline = F.when(F.col("match_id") == "KR_0000000001", json.dumps({"frames": [
        {"second": 880, "gold": list(range(0, 100, 10))}, {"second": 940, "gold": [0] * 10}]})).otherwise(
        json.dumps({"frames": [{"second": 880, "gold": [5] * 10}]}))
    rows = lane_matchups(matches.withColumn("timeline", F.from_json(timeline, TIMELINE_SCHEMA))).collect()
    assert {tuple(r) for r in rows} == {
        ("MIDDLE", 1, 1, 4, 2, 0.0), ("TOP", 2, 2, 4, 2, 0.0), ("TOP", 2, 3, 2, 2, -60.0), ("TOP", 3, 2, 2, 0, 60.0)}


def test_lineups_leave_out_stand_ins(spark):
    rosters = spark.createDataFrame([("A", p) for p in ("p2", "p0", "p1", "p1", "p9")] + [("B", "p5"), ("B", "p6"), ("B", "p0"),
                                    ("C", "p7"), ("C", "p8"), ("C", "p9"), ("C", None)], "team_id string, puuid string")
    rows = team_lineups(made_up_matches(spark), rosters).collect()
    # Three players with 1 + 1 and 3 + 1 kills and assists, and one death, in each of two matches.
    assert {tuple(r) for r in rows} == {("A", "p0,p1,p2", 2, 2, 3.0), ("C", "p7,p8,p9", 2, 0, 3.0)}
