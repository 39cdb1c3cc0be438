"""Reference SQL (DuckDB dialect) stating what the match-processing queries return.

Each constant is a complete query over tables registered under their own names; the tests
run it beside the Spark query and compare the rows. The pairing rule in SQL: a row emits when
its row number minus that of the latest non-switch row (same type as the row before, or the
first row) is odd, and it pairs with the row before it.
"""

# Valid deliveries, their pairs, each match's latest pair and its participants.
MATCHES_CTE = """
WITH valid AS (
  SELECT DISTINCT match_id, seq, data_type, data FROM deliveries
  WHERE match_id IS NOT NULL AND data_type IN ('POSTMATCH', 'BYTIME') AND data IS NOT NULL
    AND (CASE WHEN json_valid(data) THEN json_type(data) END) = 'OBJECT'
),
arrivals AS (
  SELECT match_id, seq, data_type,
         row_number() OVER w AS rn, lag(data_type) OVER w AS prev_type, lag(seq) OVER w AS prev_seq,
         count(*) OVER (PARTITION BY match_id) AS n
  FROM valid WINDOW w AS (PARTITION BY match_id ORDER BY seq)
),
labelled AS (
  SELECT *, (rn - max(CASE WHEN prev_type IS NULL OR prev_type = data_type THEN rn END)
             OVER (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) % 2 = 1
            AS emits
  FROM arrivals
),
pairs AS (
  SELECT match_id, seq AS pair_seq,
         CASE WHEN data_type = 'POSTMATCH' THEN seq ELSE prev_seq END AS summary_seq,
         CASE WHEN data_type = 'BYTIME' THEN seq ELSE prev_seq END AS timeline_seq
  FROM labelled WHERE emits
),
latest AS (
  SELECT match_id, max(pair_seq) AS pair_seq, arg_max(summary_seq, pair_seq) AS summary_seq,
         arg_max(timeline_seq, pair_seq) AS timeline_seq, count(*) AS pairs
  FROM pairs GROUP BY match_id
),
matches AS (
  SELECT l.*, json_transform(v.data, '{"started_s":"BIGINT","duration_s":"INTEGER","queue_id":"INTEGER",
    "winning_team":"INTEGER","participants":[{"slot":"INTEGER","puuid":"VARCHAR","team":"INTEGER",
    "position":"VARCHAR","champion_id":"INTEGER","kills":"INTEGER","deaths":"INTEGER","assists":"INTEGER",
    "damage":"INTEGER","building_damage":"INTEGER","elite_damage":"INTEGER","buildings":"INTEGER",
    "building_assists":"INTEGER","elite_kills":"INTEGER","elite_assists":"INTEGER","minions":"INTEGER",
    "minions_conceded":"INTEGER","vision":"INTEGER","level":"INTEGER","dead_s":"INTEGER",
    "gold_earned":"INTEGER","gold_spent":"INTEGER","legendary_items":"INTEGER","items":["INTEGER"]}],
    "teams":[{"team":"INTEGER","opened_lanes":"INTEGER","dragons":"INTEGER","void_monsters":"INTEGER"}]}') AS s
  FROM latest l JOIN valid v ON v.seq = l.summary_seq
),
parts AS (
  SELECT match_id, s.started_s AS started_s, s.duration_s AS duration_s, s.winning_team AS winning_team,
         strftime(make_timestamp(s.started_s * 1000000), '%Y-%m') AS month,
         unnest(s.participants) AS p
  FROM matches
),
scored AS (
  SELECT *, p.puuid AS puuid, p.team AS team, p.slot AS slot, p.team = winning_team AS win,
         CAST(1000 * p.kills + 500 * p.assists + p.damage + p.building_damage + p.elite_damage
              + p.gold_earned AS BIGINT) AS score
  FROM parts
),
shared AS (
  SELECT *, sum(score) OVER (PARTITION BY match_id, team) AS team_score,
         sum(score) OVER (PARTITION BY match_id) AS match_score
  FROM scored
)
"""

FILTER_DELIVERIES_SQL = """
SELECT DISTINCT seq, match_id, data_type,
  CASE WHEN match_id IS NULL THEN 'null_match_id'
       WHEN data_type IS NULL OR data_type NOT IN ('POSTMATCH', 'BYTIME') THEN 'unknown_type'
       WHEN data IS NULL THEN 'null_data' END AS reason
FROM deliveries
"""

PAIR_DOCUMENTS_SQL = MATCHES_CTE + "SELECT match_id, pair_seq, summary_seq, timeline_seq FROM pairs"

UNPAIRED_DOCUMENTS_SQL = MATCHES_CTE + """
SELECT match_id, data_type, seq AS held_seq FROM labelled WHERE rn = n AND NOT emits
"""

PLAYER_MATCH_STATS_SQL = MATCHES_CTE + """
SELECT match_id, slot, puuid, team, p.position AS position, p.champion_id AS champion_id, month, win,
       p.kills AS kills, p.deaths AS deaths, p.assists AS assists, score
FROM scored
"""

PLAYER_MONTH_KDA_SQL = MATCHES_CTE + """
SELECT puuid, month, count(*) AS matches, count(*) FILTER (WHERE win) AS wins,
       (sum(p.kills) + sum(p.assists)) / greatest(sum(p.deaths), 1) AS kda,
       count(*) FILTER (WHERE win) / count(*) AS winrate
FROM scored GROUP BY puuid, month
"""

TEAM_MATCH_STATS_SQL = MATCHES_CTE + """,
teams AS (SELECT match_id, unnest(s.teams) AS t FROM matches),
sides AS (SELECT m.match_id, x.team, m.s.winning_team AS winning_team
          FROM matches m CROSS JOIN (VALUES (100), (200)) x(team))
SELECT sd.match_id, sd.team, sd.team = sd.winning_team AS win,
       sum(sc.p.kills) AS kills, sum(sc.p.vision) AS vision, sum(sc.p.buildings) AS buildings,
       sum(sc.p.gold_earned) AS gold, avg(sc.p.level) AS level,
       any_value(t.t.opened_lanes) AS opened_lanes, any_value(t.t.dragons) AS dragons,
       any_value(t.t.void_monsters) AS void_monsters
FROM sides sd
LEFT JOIN scored sc ON sc.match_id = sd.match_id AND sc.team = sd.team
LEFT JOIN teams t ON t.match_id = sd.match_id AND t.t.team = sd.team
GROUP BY sd.match_id, sd.team, sd.winning_team
"""

GAME_MATCH_STATS_SQL = MATCHES_CTE + """,
totals AS (SELECT match_id, sum(p.kills) AS kills, sum(p.gold_earned) AS gold FROM parts GROUP BY match_id)
SELECT m.match_id, m.s.started_s AS started_s, m.s.duration_s AS duration_s, m.s.queue_id AS queue_id,
       m.s.winning_team AS winning_team, t.kills, t.gold, m.pairs,
       list_max(list_transform(json_transform(v.data, '{"frames":[{"second":"INTEGER"}]}').frames,
                               lambda f: f.second)) AS last_second
FROM matches m JOIN valid v ON v.seq = m.timeline_seq LEFT JOIN totals t ON t.match_id = m.match_id
"""

MATCH_CONTRIBUTION_SQL = MATCHES_CTE + """
SELECT match_id, slot,
       CASE WHEN team_score <> 0 THEN score / team_score END AS team_share,
       CASE WHEN match_score <> 0 THEN score / match_score END AS match_share
FROM shared
"""

TEAM_DOMINANCE_SQL = MATCHES_CTE + """,
d AS (
  SELECT match_id, any_value(winning_team) AS winning_team,
         CASE WHEN sum(score) <> 0 THEN sum(score) FILTER (WHERE team = 100) / sum(score) END AS dominance_100,
         CASE WHEN sum(score) <> 0 THEN sum(score) FILTER (WHERE team = 200) / sum(score) END AS dominance_200
  FROM scored GROUP BY match_id
)
SELECT match_id, dominance_100, dominance_200, winning_team,
       CASE WHEN dominance_200 > coalesce(dominance_100, -1) THEN 200 ELSE 100 END AS predicted_winning_team
FROM d
"""

PLAYER_GLOBAL_SQL = MATCHES_CTE + """
SELECT puuid, month AS period, count(*) AS matches,
       (sum(p.kills) + sum(p.assists)) / greatest(sum(p.deaths), 1) AS kda,
       count(*) FILTER (WHERE win) / count(*) AS winrate,
       avg(CASE WHEN team_score <> 0 THEN score / team_score END) AS contribution
FROM shared GROUP BY puuid, month
"""

PERIOD_ROLLUP_SQL = MATCHES_CTE + """,
periods AS (
  SELECT *, unnest([month, strftime(make_timestamp(started_s * 1000000), '%Y') || '-S'
            || CAST((month(make_timestamp(started_s * 1000000)) - 1) // 4 + 1 AS VARCHAR)]) AS period
  FROM scored
)
SELECT puuid, period, count(*) AS matches, count(*) FILTER (WHERE win) AS wins,
       (sum(p.kills) + sum(p.assists)) / greatest(sum(p.deaths), 1) AS kda
FROM periods GROUP BY puuid, period
"""

TOP_ITEMS_SQL = MATCHES_CTE + """,
grp AS (SELECT DISTINCT puuid, month AS period, p.champion_id AS champion_id, p.position AS position FROM scored),
items AS (
  SELECT puuid, month AS period, p.champion_id AS champion_id, p.position AS position,
         unnest(list_distinct(list_filter(p.items, lambda i: i <> 0))) AS item
  FROM scored
),
item_counts AS (
  SELECT puuid, period, champion_id, position, item, count(*) AS n
  FROM items GROUP BY puuid, period, champion_id, position, item
),
counted AS (
  SELECT *, row_number() OVER (PARTITION BY puuid, period, champion_id, position ORDER BY n DESC, item) AS rnk
  FROM item_counts
)
SELECT g.puuid, g.period, g.champion_id, g.position,
       coalesce(list(c.item ORDER BY c.rnk) FILTER (WHERE c.item IS NOT NULL), []) AS most_used_item_ids
FROM grp g LEFT JOIN counted c
  ON c.puuid = g.puuid AND c.period = g.period AND c.champion_id IS NOT DISTINCT FROM g.champion_id
 AND c.position IS NOT DISTINCT FROM g.position AND c.rnk <= 6
GROUP BY g.puuid, g.period, g.champion_id, g.position
"""

PEEK_TOPIC_SQL = """
SELECT seq, any_value(match_id) AS match_id, any_value(data_type) AS data_type,
       CAST(length(any_value(data)) AS INTEGER) AS data_chars
FROM deliveries GROUP BY seq ORDER BY seq LIMIT 10
"""

REDUCE_SUMMARY_SQL = MATCHES_CTE + """,
docs AS (
  SELECT seq, match_id, json_transform(data, '{"started_s":"BIGINT","duration_s":"INTEGER",
    "queue_id":"INTEGER","winning_team":"INTEGER","participants":[{"slot":"INTEGER","puuid":"VARCHAR",
    "team":"INTEGER","position":"VARCHAR","champion_id":"INTEGER","kills":"INTEGER","deaths":"INTEGER",
    "assists":"INTEGER","gold_earned":"INTEGER","gold_spent":"INTEGER","dead_s":"INTEGER",
    "items":["INTEGER"]}]}') AS s
  FROM valid WHERE data_type = 'POSTMATCH'
),
rows AS (SELECT seq, match_id, s, unnest(s.participants) AS p FROM docs)
SELECT seq, match_id, s.started_s AS started_s, s.duration_s AS duration_s, s.queue_id AS queue_id,
       s.winning_team AS winning_team, p.slot AS slot, p.puuid AS puuid, p.team AS team,
       p.position AS position, p.champion_id AS champion_id, p.kills AS kills, p.deaths AS deaths,
       p.assists AS assists, p.gold_earned AS gold_earned, p.gold_spent AS gold_spent,
       p.dead_s AS dead_s, p.items AS items
FROM rows
"""

REDUCE_TIMELINE_SQL = MATCHES_CTE + """,
docs AS (
  SELECT seq, match_id,
         json_transform(data, '{"frames":[{"second":"INTEGER","gold":["INTEGER"]}]}').frames AS frames
  FROM valid WHERE data_type = 'BYTIME'
)
SELECT seq, match_id, CAST(i - 1 AS INTEGER) AS frame, frames[i].second AS second, frames[i].gold AS gold
FROM docs, range(1, len(frames) + 1) r(i)
"""

STATS_PLAYER_RECORDS_SQL = MATCHES_CTE + """
SELECT puuid, month AS period, 'Global' AS kind, CAST(NULL AS INTEGER) AS champion_id,
       CAST(NULL AS VARCHAR) AS position, count(*) AS matches_played,
       count(*) FILTER (WHERE win) / count(*) AS winrate
FROM scored GROUP BY puuid, month
UNION ALL
SELECT puuid, month, 'SpiderGraph', p.champion_id, p.position, count(*),
       count(*) FILTER (WHERE win) / count(*)
FROM scored GROUP BY puuid, month, p.champion_id, p.position
"""

STATS_MATCH_RECORDS_SQL = MATCHES_CTE + """,
sides AS (
  SELECT match_id, team, min(team_id) AS team_id FROM (
    SELECT sc.match_id, sc.team, r.team_id FROM scored sc JOIN rosters r ON r.puuid = sc.puuid
    GROUP BY sc.match_id, sc.team, r.team_id HAVING count(DISTINCT sc.puuid) >= 3)
  GROUP BY match_id, team
)
SELECT m.match_id, k.kind,
       (SELECT team_id FROM sides WHERE sides.match_id = m.match_id AND sides.team = 100) AS team100_id,
       (SELECT team_id FROM sides WHERE sides.match_id = m.match_id AND sides.team = 200) AS team200_id,
       m.s.winning_team AS winning_team
FROM matches m, (VALUES ('Summary'), ('Contribution')) k(kind)
"""

ENRICH_MATCH_SQL = MATCHES_CTE + """,
pair_docs AS (
  SELECT p.match_id, p.pair_seq,
         json_transform(s.data, '{"duration_s":"INTEGER","participants":[{"slot":"INTEGER",
           "kills":"INTEGER","deaths":"INTEGER","assists":"INTEGER","damage":"INTEGER",
           "building_damage":"INTEGER","elite_damage":"INTEGER","dead_s":"INTEGER",
           "gold_earned":"INTEGER","gold_spent":"INTEGER"}]}') AS sm,
         json_transform(t.data, '{"frames":[{"second":"INTEGER","gold":["INTEGER"]}]}').frames AS frames
  FROM pairs p JOIN valid s ON s.seq = p.summary_seq JOIN valid t ON t.seq = p.timeline_seq
),
rows AS (
  SELECT match_id, pair_seq, sm.duration_s AS duration_s,
         list_sort(list_filter(frames, lambda f: f.second <= 600))[-1].gold AS gold_600s,
         unnest(sm.participants) AS p
  FROM pair_docs
)
SELECT pair_seq, match_id, p.slot AS slot,
       (p.kills + p.assists) / greatest(p.deaths, 1) AS kda,
       1 - CASE WHEN duration_s <> 0 THEN p.dead_s / duration_s END AS living_share,
       CASE WHEN p.gold_earned <> 0 THEN p.gold_spent / p.gold_earned END AS gold_usage,
       CAST(1000 * p.kills + 500 * p.assists + p.damage + p.building_damage + p.elite_damage
            + p.gold_earned AS BIGINT) AS score,
       gold_600s[p.slot] AS gold_600
FROM rows
"""

LANE_MATCHUPS_SQL = MATCHES_CTE + """,
frames AS (
  SELECT l.match_id, unnest(json_transform(v.data, '{"frames":[{"second":"INTEGER","gold":["INTEGER"]}]}').frames) AS f
  FROM latest l JOIN valid v ON v.seq = l.timeline_seq
),
gold AS (
  SELECT match_id, arg_max(f.gold, f.second) FILTER (f.second <= 900) AS gold
  FROM frames GROUP BY match_id HAVING max(f.second) >= 900
)
SELECT a.p.position AS position, a.p.champion_id AS champion_id, b.p.champion_id AS opponent_id,
       count(*) AS games, count(*) FILTER (a.win) AS wins, avg(g.gold[a.slot] - g.gold[b.slot]) AS gold_lead
FROM scored a JOIN scored b ON a.match_id = b.match_id AND a.p.position = b.p.position
                           AND a.team IN (100, 200) AND b.team = 300 - a.team
LEFT JOIN gold g ON g.match_id = a.match_id
GROUP BY ALL
"""

TEAM_LINEUPS_SQL = MATCHES_CTE + """,
members AS (
  SELECT s.*, r.team_id FROM scored s JOIN (SELECT DISTINCT team_id, puuid FROM league_rosters) r ON r.puuid = s.puuid
  WHERE s.team IN (100, 200)
),
sides AS (
  SELECT match_id, team, team_id, array_to_string(list_sort(list(DISTINCT puuid)), ',') AS lineup, bool_or(win) AS win,
         sum(p.kills) AS kills, sum(p.deaths) AS deaths, sum(p.assists) AS assists
  FROM members GROUP BY match_id, team, team_id HAVING count(DISTINCT puuid) >= 3
)
SELECT team_id, lineup, count(*) AS matches, count(*) FILTER (win) AS wins,
       (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda
FROM sides GROUP BY ALL
"""
