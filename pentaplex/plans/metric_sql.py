"""Reference SQL (DuckDB dialect) stating what the metric-event queries return."""

EVENTS_CTE = """
WITH e AS (
  SELECT DISTINCT seq, player, position, champion, metric,
         strftime(CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m') AS month
  FROM metric_events WHERE metric IS NOT NULL AND NOT isnan(metric)
)
"""

MONTHLY_AVERAGE_SQL = EVENTS_CTE + """
SELECT concat_ws(':', coalesce(player, ''), coalesce(position, ''), coalesce(champion, ''), month) AS key,
       player, position, champion, month, sum(metric) AS total, count(*) AS n, sum(metric) / count(*) AS average
FROM e GROUP BY player, position, champion, month
"""

RUNNING_AVERAGE_SQL = EVENTS_CTE + """
SELECT seq, player, month,
       count(*) OVER w AS n, sum(metric) OVER w / count(*) OVER w AS average
FROM e WINDOW w AS (PARTITION BY player, position, champion, month ORDER BY seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SPLIT_CURRENT_MONTH_SQL = EVENTS_CTE + """
SELECT player, position, champion, month, sum(metric) / count(*) AS average,
       CASE WHEN month = '2024-12' THEN 'current' WHEN month < '2024-12' THEN 'past' ELSE 'future' END AS route
FROM e GROUP BY player, position, champion, month
"""
