import pytest

from pentaplex.plans import metric_queries as mq
from pentaplex.plans import metric_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["monthly_average", "running_average", "split_current_month"])
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(metric_sql, name.upper() + "_SQL")
    assert_same(getattr(mq, name)(spark, data_dir), duck(data_dir), sql)


def test_running_average_splits_hot_groups(spark, data_root):
    from pentaplex.operators.metrics import running_average
    from pentaplex.sources.tables import read_table

    events = read_table(spark, f"{data_root}/sf0.01", "metric_events")
    whole = {r.seq: (r.n, round(r.average, 9)) for r in running_average(events).collect()}
    split = {r.seq: (r.n, round(r.average, 9)) for r in running_average(events, seq_span=3).collect()}
    assert whole == split
