"""The chunked pairing scan against a direct two-slot model, for every chunk width."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from pentaplex.operators.pairing import latest_pairs, pair_documents, unpaired_documents

P, B = "POSTMATCH", "BYTIME"


def two_slot_model(arrivals):
    """Pairs (pair_seq, summary_seq, timeline_seq) and the held (type, seq) of one match."""
    slots, pairs = {}, []
    for seq, kind in arrivals:
        slots[kind] = seq
        if len(slots) == 2:
            pairs.append((seq, slots[P], slots[B]))
            slots = {}
    return pairs, list(slots.items())


def all_orders(max_len):
    rows, want_pairs, want_held = [], set(), set()
    n = 0
    for length in range(1, max_len + 1):
        for kinds in itertools.product((P, B), repeat=length):
            n += 1
            mid, base = f"M{n}", n * 100
            arrivals = [(base + i, k) for i, k in enumerate(kinds)]
            rows += [(mid, s, k) for s, k in arrivals]
            pairs, held = two_slot_model(arrivals)
            want_pairs |= {(mid,) + p for p in pairs}
            want_held |= {(mid, k, s) for k, s in held}
    return rows, want_pairs, want_held


@pytest.mark.parametrize("span", [1, 2, 3, 5, 1 << 20])
def test_every_order_up_to_seven(spark, span):
    rows, want_pairs, want_held = all_orders(7)
    df = spark.createDataFrame(rows, "match_id string, seq bigint, data_type string")
    df = df.unionByName(df.filter(F.col("seq") % 3 == 0))  # copies sharing a seq count once
    assert {tuple(r) for r in pair_documents(df, span).collect()} == want_pairs
    assert {tuple(r) for r in unpaired_documents(df, span).collect()} == want_held


def test_one_hot_match_spread_over_chunks(spark):
    rng = random.Random(7)
    arrivals = [(i * 3 + rng.randint(0, 2), rng.choice((P, B))) for i in range(5000)]
    arrivals = sorted(dict(arrivals).items())
    rows = [("HOT", s, k) for s, k in arrivals] + [("COLD", 10 ** 6, P), ("COLD", 10 ** 6 + 1, B)]
    df = spark.createDataFrame(rows, "match_id string, seq bigint, data_type string")
    pairs, held = two_slot_model(arrivals)
    want = {("HOT",) + p for p in pairs} | {("COLD", 10 ** 6 + 1, 10 ** 6, 10 ** 6 + 1)}
    got = pair_documents(df, seq_span=97)
    assert {tuple(r) for r in got.collect()} == want
    latest = {r.match_id: r for r in latest_pairs(got).collect()}
    assert latest["HOT"].pairs == len(pairs) and latest["HOT"].pair_seq == pairs[-1][0]


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from pentaplex.plans import acquisition_queries as aq
    from pentaplex.plans import match_queries as mq
    from pentaplex.plans import metric_queries as mt

    data_dir = f"{data_root}/sf0.01"

    def snapshot():
        return (sorted(tuple(r) for r in mq.player_month_kda(spark, data_dir).collect()),
                sorted(tuple(r) for r in aq.month_windows(spark, data_dir).collect()),
                sorted(tuple(r) for r in aq.list_matches(spark, data_dir).collect()),
                sorted((r.key, r.n) for r in mt.monthly_average(spark, data_dir).collect()))

    utc = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
