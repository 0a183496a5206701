"""Market reports against their reference SQL, and the trade-validity rules."""

import pytest
from helpers import assert_same, duck, tables_dir

from rivulet.plans import market as m

CASES = [
    (m.price_report_job, m.PRICE_REPORT_SQL),
    (m.large_move_alerts_job, m.LARGE_MOVE_ALERTS_SQL),
    (m.trade_volume_tumbling_job, m.TRADE_VOLUME_TUMBLING_SQL),
    (m.trade_volume_sliding_job, m.TRADE_VOLUME_SLIDING_SQL),
    (m.trade_volume_sessions_job, m.TRADE_VOLUME_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_matches_reference_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_trade_validity(spark):
    # Made-up trades: one valid, then each kind of malformed date or time.
    rows = [
        ("X", "02/03/2026", "10:00:00", 1.0, 1),
        ("X", "2026-03-02", "10:00:00", 1.0, 1),
        ("X", "", "10:00:00", 1.0, 1),
        ("X", "31/02/2026", "10:00:00", 1.0, 1),
        ("X", "02/03/2026 ", "10:00:00", 1.0, 1),
        ("X", "02/03/2026", "24:00:00", 1.0, 1),
        ("X", "02/03/2026", "10:00:00", None, 1),
    ]
    df = spark.createDataFrame(rows, "symbol string, date string, time string, price double, volume int")
    valid, rejected = m.clean_trades(df)
    assert valid.count() == 1 and rejected.count() == 6


def test_exact_five_percent_does_not_alert(spark):
    # Made-up trades: a move of exactly 5%, a fall, an empty window and a previous high of 0.
    rows = [("S", "02/03/2026", "10:00:00", 100.0, 1), ("S", "02/03/2026", "10:05:00", 105.0, 1),
            ("S", "02/03/2026", "10:10:00", 99.0, 1), ("S", "02/03/2026", "10:20:00", 0.0, 1),
            ("S", "02/03/2026", "10:25:00", 50.0, 1)]
    df = spark.createDataFrame(rows, "symbol string, date string, time string, price double, volume int")
    got = [(r["prev_high"], r["high_price"]) for r in m.large_move_alerts(df).orderBy("window_start").collect()]
    assert got == [(105.0, 99.0), (99.0, 0.0)]
