"""Registered-team statistics on small made-up matches (the landed tables never put three
players of one roster on the same side)."""

from pyspark.sql import functions as F

from pentaplex.functions.json import SUMMARY_SCHEMA
from pentaplex.operators.player_stats import registered_sides, stats_match_records, team_period


def made_up_matches(spark):
    # Made-up players p0..p9 and two matches; roster T1 holds p0-p2, T2 holds p5-p8, and p2 is
    # also on T3 with p3 and p4.
    def participant(slot, kills):
        return {"slot": slot, "puuid": f"p{slot - 1}", "team": 100 if slot <= 5 else 200,
                "position": "TOP", "champion_id": 1, "kills": kills, "deaths": 1, "assists": 1,
                "damage": 10, "building_damage": 1, "elite_damage": 1, "buildings": 1,
                "building_assists": 0, "elite_kills": 1, "elite_assists": 0, "minions": 5,
                "minions_conceded": 1, "vision": 2, "level": slot, "dead_s": 10,
                "gold_earned": 100, "gold_spent": 90, "legendary_items": 1, "items": [1, 2]}

    import json
    docs = []
    for mid, started, kills in [("KR_0000000001", 1719800000, 1), ("KR_0000000002", 1722500000, 3)]:
        doc = {"started_s": started, "duration_s": 1800, "queue_id": 420, "winning_team": 100,
               "participants": [participant(s, kills) for s in range(1, 11)],
               "teams": [{"team": 100, "opened_lanes": 1, "dragons": 2, "void_monsters": 0},
                         {"team": 200, "opened_lanes": 0, "dragons": 1, "void_monsters": 1}]}
        docs.append((mid, 1, json.dumps(doc)))
    df = spark.createDataFrame(docs, "match_id string, pair_seq bigint, doc string")
    return df.select("match_id", "pair_seq", F.from_json("doc", SUMMARY_SCHEMA).alias("summary"))


def rosters(spark):
    rows = [("T1", "p0"), ("T1", "p1"), ("T1", "p2"), ("T3", "p2"), ("T3", "p3"), ("T3", "p4"),
            ("T2", "p5"), ("T2", "p6"), ("T2", "p7"), ("T2", "p8")]
    return spark.createDataFrame(rows, "team_id string, puuid string")


def test_registered_sides(spark):
    got = {tuple(r) for r in registered_sides(made_up_matches(spark), rosters(spark)).collect()}
    want = {(m, 100, "T1") for m in ("KR_0000000001", "KR_0000000002")} | \
        {(m, 100, "T3") for m in ("KR_0000000001", "KR_0000000002")} | \
        {(m, 200, "T2") for m in ("KR_0000000001", "KR_0000000002")}
    assert got == want


def test_team_period_means(spark):
    rows = {(r.team_id, r.period): r for r in team_period(made_up_matches(spark), rosters(spark)).collect()}
    assert set(rows) == {(t, p) for t in ("T1", "T2", "T3") for p in ("2024-07", "2024-08")}
    t1 = rows[("T1", "2024-07")]
    assert t1.matches == 1
    assert t1.spider_graph["totalKills"] == 5.0
    assert t1.spider_graph["teamLevel"] == 3.0
    assert t1.spider_graph["dragonKills"] == 2.0
    assert rows[("T2", "2024-08")].spider_graph["totalKills"] == 15.0


def test_match_records_pick_smallest_team(spark):
    recs = stats_match_records(made_up_matches(spark), rosters(spark)).collect()
    assert len(recs) == 4
    for r in recs:
        assert (r.team100_id, r.team200_id) == ("T1", "T2")
        if r.kind == "Contribution":
            assert abs(sum(r.team_contribution[str(s)] for s in range(1, 6)) - 1) < 1e-12


def test_period_rollup_with_a_calendar(spark):
    import datetime as dt

    from pentaplex.operators.player_stats import period_rollup

    matches = made_up_matches(spark)
    default = {(r.puuid, r.period): r.matches for r in period_rollup(matches).collect()}
    assert default[("p0", "2024-S2")] == 2 and default[("p0", "2024-07")] == 1
    calendar = spark.createDataFrame(
        [("summer", dt.date(2024, 6, 1), dt.date(2024, 7, 31)),
         ("late", dt.date(2024, 8, 1), dt.date(2024, 12, 31))],
        "season string, start_date date, end_date date")
    custom = {(r.puuid, r.period): r.matches for r in period_rollup(matches, calendar).collect()}
    assert custom[("p0", "summer")] == 1 and custom[("p0", "late")] == 1
    assert ("p0", "2024-S2") not in custom and custom[("p0", "2024-08")] == 1
