"""Reference SQL (DuckDB dialect) stating what the read-only catalog queries return."""

VALID_ID = ("coalesce(regexp_full_match(match_id, '(EUW1|EUN1|RU|TR1|NA1|BR1|LA1|LA2|KR|JP1|OC1|PH2|SG2|"
            "TH2|TW2|VN2)_[0-9]{10}'), false)")

VALIDATE_MATCH_IDS_SQL = f"SELECT cmd_seq, match_id, {VALID_ID} AS valid FROM catalog_commands"

MATCH_PLAYERS_SQL = f"""
WITH ids AS (SELECT DISTINCT match_id FROM catalog_commands WHERE action = 'lookup' AND match_id IS NOT NULL),
links AS (SELECT match_id, list(DISTINCT puuid ORDER BY puuid) AS puuids FROM match_history GROUP BY match_id)
SELECT i.match_id,
       CASE WHEN {VALID_ID.replace('match_id', 'i.match_id')} AND c.match_id IS NOT NULL
            THEN coalesce(l.puuids, []) END AS puuids,
       CASE WHEN NOT {VALID_ID.replace('match_id', 'i.match_id')} THEN 'invalid_id'
            WHEN c.match_id IS NOT NULL THEN 'ok' ELSE 'not_found' END AS outcome
FROM ids i LEFT JOIN match_catalog c ON c.match_id = i.match_id LEFT JOIN links l ON l.match_id = i.match_id
"""

PLAYER_MATCHES_SQL = """
SELECT DISTINCT h.puuid, h.match_id, c.status
FROM match_history h JOIN match_catalog c ON c.match_id = h.match_id
WHERE h.puuid IN (SELECT puuid FROM accounts)
"""
