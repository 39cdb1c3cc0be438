"""Reference SQL (DuckDB dialect) stating what the download-planning queries return."""

REGION_CASE = """CASE
  WHEN server IN ('EUW1', 'EUN1', 'RU', 'TR1') THEN 'europe'
  WHEN server IN ('NA1', 'BR1', 'LA1', 'LA2') THEN 'americas'
  WHEN server IN ('KR', 'JP1') THEN 'asia'
  WHEN server IN ('OC1', 'PH2', 'SG2', 'TH2', 'TW2', 'VN2') THEN 'sea' END"""

RESOLVED_CTE = f"""
WITH req AS (
  SELECT *, {REGION_CASE} AS region, string_split(riot_id, '#') AS parts FROM download_requests
),
acc AS (SELECT region, game_name, tag, min(puuid) AS found FROM accounts GROUP BY ALL),
resolved AS (
  SELECT r.*, coalesce(r.puuid, a.found) AS rpuuid,
         CASE WHEN r.puuid IS NOT NULL THEN 'supplied' WHEN a.found IS NOT NULL THEN 'lookup'
              ELSE 'not_found' END AS source
  FROM req r LEFT JOIN acc a
    ON r.puuid IS NULL AND len(r.parts) = 2 AND a.region = r.region
   AND a.game_name = r.parts[1] AND a.tag = r.parts[2]
)
"""

ROUTE_REGION_SQL = f"""
SELECT seq, server, {REGION_CASE} AS region, ({REGION_CASE}) || '-riotId' AS queue FROM download_requests
"""

PARSE_HANDLES_SQL = """
SELECT seq, riot_id,
       CASE WHEN len(string_split(riot_id, '#')) = 2 THEN string_split(riot_id, '#')[1] END AS game_name,
       CASE WHEN len(string_split(riot_id, '#')) = 2 THEN string_split(riot_id, '#')[2] END AS tag,
       len(string_split(riot_id, '#')) = 2 AS valid
FROM download_requests
"""

RESOLVE_ACCOUNTS_SQL = RESOLVED_CTE + "SELECT seq, user_id, rpuuid AS puuid, source FROM resolved"

REQUEST_STATUS_EVENTS_SQL = RESOLVED_CTE + """
SELECT seq, user_id, riot_id, server, rpuuid AS puuid,
       CASE WHEN rpuuid IS NULL THEN 'FAILED' ELSE 'PROCESSING' END AS status,
       CASE WHEN rpuuid IS NULL THEN 'NOT_FOUND' END AS failure_reason,
       TIMESTAMP '2025-01-01 00:00:00' AS ts
FROM resolved
"""

MONTH_WINDOWS_SQL = """
WITH m AS (
  SELECT unnest(generate_series(DATE '2024-07-01',
                CAST(date_trunc('month', CAST(max(requested_at) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE),
                INTERVAL 1 MONTH)) AS m
  FROM download_requests
)
SELECT strftime(m, '%Y-%m') AS month, CAST(epoch(CAST(m AS TIMESTAMP)) AS BIGINT) AS start_s,
       CAST(epoch(CAST(m + INTERVAL 1 MONTH AS TIMESTAMP)) AS BIGINT) - 1 AS end_s
FROM m
"""

PLAN_MONTH_TASKS_SQL = RESOLVED_CTE + """,
m AS (SELECT unnest(generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS m)
SELECT DISTINCT rpuuid AS puuid, user_id, CAST(epoch(m) AS BIGINT) AS start_s,
       CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) - 1 AS end_s
FROM resolved, m WHERE rpuuid IS NOT NULL
"""

LIST_MATCHES_SQL = """
SELECT DISTINCT puuid,
       CAST(epoch(date_trunc('month', make_timestamp(started_s * 1000000))) AS BIGINT) AS start_s, match_id
FROM match_history
WHERE queue_id = 420 AND match_type = 'ranked'
  AND started_s BETWEEN 1719792000 AND 1735689599
"""

CONCAT_PAGES_CTE = """
WITH p AS (
  SELECT *, min(CASE WHEN len(match_ids) < 100 THEN page END) OVER (PARTITION BY puuid, start_s) AS last_page,
         coalesce(sum(len(match_ids)) OVER (PARTITION BY puuid, start_s ORDER BY page
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM landed_pages
),
ids AS (
  SELECT puuid, start_s, before, unnest(match_ids) AS match_id, unnest(range(len(match_ids))) AS i
  FROM p WHERE last_page IS NULL OR page <= last_page
)
"""

CONCAT_PAGES_SQL = CONCAT_PAGES_CTE + """
SELECT puuid, start_s, CAST(before + i AS INTEGER) AS position, match_id FROM ids
"""

PLAN_DOWNLOAD_TASKS_SQL = CONCAT_PAGES_CTE + """
SELECT puuid, match_id, t AS data_type FROM ids, (VALUES ('POSTMATCH'), ('BYTIME')) v(t)
"""

RANKED_TASKS_CTE = """
WITH tasks AS (
  SELECT DISTINCT puuid, match_id, t AS data_type
  FROM match_history, (VALUES ('POSTMATCH'), ('BYTIME')) v(t)
  WHERE queue_id = 420 AND match_type = 'ranked'
)
"""

SKIP_KNOWN_MATCHES_SQL = RANKED_TASKS_CTE + """
SELECT puuid, match_id, data_type FROM tasks WHERE match_id NOT IN (SELECT match_id FROM match_catalog)
"""

ADMIT_REQUESTS_SQL = """
WITH latest AS (SELECT user_id, arg_max(status, seq) AS status FROM status_log GROUP BY user_id)
SELECT r.seq, r.user_id, coalesce(l.status, '') <> 'PROCESSING' AS admitted
FROM download_requests r LEFT JOIN latest l ON l.user_id = r.user_id
"""

ATTACH_DOCUMENTS_SQL = RANKED_TASKS_CTE + """,
docs AS (
  SELECT match_id, data_type, arg_max(data, seq) AS data FROM deliveries
  WHERE match_id IS NOT NULL AND data IS NOT NULL AND data_type IN ('POSTMATCH', 'BYTIME')
  GROUP BY match_id, data_type
)
SELECT t.puuid, t.match_id, t.data_type, d.data, d.data IS NOT NULL AS found
FROM tasks t LEFT JOIN docs d ON d.match_id = t.match_id
 AND d.data_type = CASE WHEN t.data_type = 'POSTMATCH' THEN 'POSTMATCH' ELSE 'BYTIME' END
"""

CLASSIFY_ATTEMPTS_SQL = """
WITH a AS (
  SELECT *, (http_status IS NULL OR http_status = 408 OR http_status BETWEEN 500 AND 599
             OR (http_status = 429 AND coalesce(regexp_full_match(retry_after, '[+-]?[0-9]+'), false)))
            AND attempt < 3 AS retry
  FROM fetch_log
)
SELECT task_id, attempt, retry,
       CAST(CASE WHEN NOT retry THEN 0
            WHEN http_status = 429 THEN CASE WHEN limit_type IN ('application', 'method')
                                             THEN greatest(CAST(retry_after AS BIGINT), 0) ELSE 0 END
            ELSE least(30, CAST(pow(2, attempt) AS BIGINT)) END AS BIGINT) AS wait_s,
       CASE WHEN http_status = 429 THEN limit_type END AS scope
FROM a
"""

VALIDATE_TASKS_SQL = f"""
WITH t AS (SELECT seq, {REGION_CASE} AS region, user_id, puuid FROM download_requests)
SELECT seq, list_filter([
         CASE WHEN region IS NULL THEN 'region' END,
         CASE WHEN NOT coalesce(regexp_full_match(user_id,
              '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}'), false)
              THEN 'user_id' END,
         CASE WHEN puuid IS NULL OR puuid = '' THEN 'puuid' END], lambda e: e IS NOT NULL) AS errors,
       region IS NOT NULL
         AND coalesce(regexp_full_match(user_id,
             '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}'), false)
         AND coalesce(puuid, '') <> '' AS valid
FROM t
"""

LATEST_STATUS_SQL = """
SELECT user_id, r.riot_id, r.server, r.puuid, r.status, r.ts, r.failure_reason, r.seq
FROM (SELECT user_id, arg_max(s, seq) AS r FROM (SELECT user_id, seq, s FROM status_log s) GROUP BY user_id)
"""

BACKLOG_CTE = f"""
WITH routed AS (SELECT seq, puuid, {REGION_CASE} AS region FROM download_requests),
players AS (SELECT DISTINCT puuid, region FROM routed WHERE puuid IS NOT NULL AND region IS NOT NULL),
hist AS (SELECT DISTINCT puuid, match_id, date_trunc('month', make_timestamp(started_s * 1000000)) AS m
         FROM match_history WHERE queue_id = 420 AND match_type = 'ranked'),
tasks AS (
  SELECT region, 'riotId' AS stage, seq FROM routed WHERE region IS NOT NULL
  UNION ALL
  SELECT p.region, 'matchIds', 0 FROM (SELECT DISTINCT puuid, m FROM hist) h JOIN players p USING (puuid)
  UNION ALL
  SELECT p.region, 'match', 0 FROM hist h JOIN players p USING (puuid), (VALUES (1), (2)) v(k)
)
"""

BACKLOG_DEPTH_SQL = BACKLOG_CTE + """
SELECT g.region || '-' || g.stage AS queue, count(t.stage) AS length
FROM (SELECT * FROM (VALUES ('europe'), ('americas'), ('asia'), ('sea')) r(region),
                    (VALUES ('riotId'), ('matchIds'), ('match')) s(stage)) g
LEFT JOIN tasks t ON t.region = g.region AND t.stage = g.stage
GROUP BY g.region, g.stage
"""

RANK_BACKLOG_SQL = f"""
SELECT region, CAST(rank AS INTEGER) AS rank, seq FROM (
  SELECT {REGION_CASE} AS region, seq,
         row_number() OVER (PARTITION BY {REGION_CASE} ORDER BY seq DESC) AS rank
  FROM download_requests
) WHERE region IS NOT NULL AND rank <= 10
"""

DOWNLOAD_PLAN_SQL = f"""
WITH req AS (
  SELECT *, {REGION_CASE} AS region, string_split(riot_id, '#') AS parts FROM download_requests
  WHERE server IN ('EUW1', 'EUN1', 'RU', 'TR1', 'NA1', 'BR1', 'LA1', 'LA2', 'KR', 'JP1',
                   'OC1', 'PH2', 'SG2', 'TH2', 'TW2', 'VN2')
    AND len(string_split(riot_id, '#')) = 2
),
acc AS (SELECT region, game_name, tag, min(puuid) AS found FROM accounts GROUP BY ALL),
players AS (
  SELECT DISTINCT r.user_id, coalesce(r.puuid, a.found) AS puuid
  FROM req r LEFT JOIN acc a
    ON r.puuid IS NULL AND a.region = r.region AND a.game_name = r.parts[1] AND a.tag = r.parts[2]
)
SELECT DISTINCT p.user_id, p.puuid, h.match_id, t AS data_type
FROM players p JOIN match_history h ON h.puuid = p.puuid, (VALUES ('POSTMATCH'), ('BYTIME')) v(t)
WHERE h.queue_id = 420 AND h.match_type = 'ranked'
  AND h.started_s BETWEEN 1719792000 AND 1738367999
  AND h.match_id NOT IN (SELECT match_id FROM match_catalog)
"""
