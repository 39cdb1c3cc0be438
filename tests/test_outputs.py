"""Archive records, the processing job and the share laws of the match statistics."""

import json

import duckdb
import pytest

from pentaplex.functions.json import PARTICIPANT_FIELDS, TEAM_FIELDS
from pentaplex.plans import match_queries as mq
from pentaplex.plans.match_sql import PAIR_DOCUMENTS_SQL

SUMMARY_KEYS = ["started_s", "duration_s", "queue_id", "winning_team"]


def restrict_summary(doc):
    out = {k: doc[k] for k in SUMMARY_KEYS if doc.get(k) is not None}
    if doc.get("participants") is not None:
        out["participants"] = [{k: p[k] for k, _ in PARTICIPANT_FIELDS if p.get(k) is not None}
                               for p in doc["participants"]]
    if doc.get("teams") is not None:
        out["teams"] = [{k: t[k] for k, _ in TEAM_FIELDS if t.get(k) is not None} for t in doc["teams"]]
    return out


def restrict_timeline(doc):
    return {"frames": [{k: f[k] for k in ("second", "gold") if f.get(k) is not None}
                       for f in doc.get("frames", [])]}


def test_share_laws(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    shares = mq.match_contribution(spark, data_dir).collect()
    dom = {r.match_id: r for r in mq.team_dominance(spark, data_dir).collect()}
    by_team = {}
    for r in shares:
        team = 100 if r.slot <= 5 else 200
        by_team.setdefault((r.match_id, team), []).append(r)
    for (mid, team), rows in by_team.items():
        if all(x.team_share is not None for x in rows):
            assert abs(sum(x.team_share for x in rows) - 1) < 1e-9
            d = dom[mid].dominance_100 if team == 100 else dom[mid].dominance_200
            for x in rows:
                assert abs(x.match_share - x.team_share * d) < 1e-12


def test_gold_records_agree_with_curve_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    records = {r.match_id: r for r in mq.stats_gold_records(spark, data_dir).collect()}
    players = mq.player_gold(spark, data_dir).collect()
    teams = mq.team_gold(spark, data_dir).collect()
    assert records
    for r in players:
        curve = records[r.match_id].player_gold[str(r.slot)]
        value = curve[r.second // 60]
        assert (value is None and r.gold is None) or value == float(r.gold)
    for r in teams:
        value = records[r.match_id].team_gold[str(r.team)][r.second // 60]
        assert (value is None and r.gold is None) or value == float(r.gold)
