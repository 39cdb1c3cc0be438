import pytest

from pentaplex.plans import acquisition_queries as aq
from pentaplex.plans import acquisition_sql
from tests.compare import assert_same, duck

CASES = [
    ("route_region", acquisition_sql.ROUTE_REGION_SQL),
    ("parse_handles", acquisition_sql.PARSE_HANDLES_SQL),
    ("resolve_accounts", acquisition_sql.RESOLVE_ACCOUNTS_SQL),
    ("request_status_events", acquisition_sql.REQUEST_STATUS_EVENTS_SQL),
    ("month_windows", acquisition_sql.MONTH_WINDOWS_SQL),
    ("plan_month_tasks", acquisition_sql.PLAN_MONTH_TASKS_SQL),
    ("list_matches", acquisition_sql.LIST_MATCHES_SQL),
    ("concat_pages", acquisition_sql.CONCAT_PAGES_SQL),
    ("plan_download_tasks", acquisition_sql.PLAN_DOWNLOAD_TASKS_SQL),
    ("skip_known_matches", acquisition_sql.SKIP_KNOWN_MATCHES_SQL),
    ("admit_requests", acquisition_sql.ADMIT_REQUESTS_SQL),
    ("attach_documents", acquisition_sql.ATTACH_DOCUMENTS_SQL),
    ("classify_attempts", acquisition_sql.CLASSIFY_ATTEMPTS_SQL),
    ("validate_tasks", acquisition_sql.VALIDATE_TASKS_SQL),
    ("latest_status", acquisition_sql.LATEST_STATUS_SQL),
    ("backlog_depth", acquisition_sql.BACKLOG_DEPTH_SQL),
    ("rank_backlog", acquisition_sql.RANK_BACKLOG_SQL),
    ("download_plan", acquisition_sql.DOWNLOAD_PLAN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(aq, name)(spark, data_dir), duck(data_dir), sql)


def test_download_plan_writes_one_status_event_per_request(spark, data_root, tmp_path):
    import duckdb

    data_dir = f"{data_root}/odd"
    aq.download_plan(spark, data_dir, str(tmp_path))
    events = spark.read.parquet(str(tmp_path / "status_events")).collect()
    n = duckdb.connect().execute(
        f"select count(*) from '{data_dir}/download_requests.parquet'").fetchone()[0]
    assert len(events) == n
    rejects = {r.seq for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejects
    assert all(e.status == "FAILED" and e.failure_reason == "NOT_FOUND" for e in events if e.seq in rejects)
