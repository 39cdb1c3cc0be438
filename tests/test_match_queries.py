import pytest

from pentaplex.plans import match_queries as mq
from pentaplex.plans import match_sql
from tests.compare import assert_same, duck

CASES = [
    ("filter_deliveries", match_sql.FILTER_DELIVERIES_SQL),
    ("pair_documents", match_sql.PAIR_DOCUMENTS_SQL),
    ("unpaired_documents", match_sql.UNPAIRED_DOCUMENTS_SQL),
    ("player_match_stats", match_sql.PLAYER_MATCH_STATS_SQL),
    ("player_month_kda", match_sql.PLAYER_MONTH_KDA_SQL),
    ("team_match_stats", match_sql.TEAM_MATCH_STATS_SQL),
    ("game_match_stats", match_sql.GAME_MATCH_STATS_SQL),
    ("match_contribution", match_sql.MATCH_CONTRIBUTION_SQL),
    ("team_dominance", match_sql.TEAM_DOMINANCE_SQL),
    ("player_global", match_sql.PLAYER_GLOBAL_SQL),
    ("period_rollup", match_sql.PERIOD_ROLLUP_SQL),
    ("top_items", match_sql.TOP_ITEMS_SQL),
    ("peek_topic", match_sql.PEEK_TOPIC_SQL),
    ("reduce_summary", match_sql.REDUCE_SUMMARY_SQL),
    ("reduce_timeline", match_sql.REDUCE_TIMELINE_SQL),
    ("stats_player_records", match_sql.STATS_PLAYER_RECORDS_SQL),
    ("stats_match_records", match_sql.STATS_MATCH_RECORDS_SQL),
    ("enrich_match", match_sql.ENRICH_MATCH_SQL),
    ("lane_matchups", match_sql.LANE_MATCHUPS_SQL),
    ("team_lineups", match_sql.TEAM_LINEUPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(mq, name)(spark, data_dir), duck(data_dir), sql)
