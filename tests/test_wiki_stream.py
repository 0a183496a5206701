"""The whole wiki job and the use of lost cards give the same result in any order of landing."""

from helpers import assert_same, duck, spark_rows, tables_dir

from rivulet.plans import changes
from rivulet.sources.tables import read_table
from rivulet.streaming import lost_cards
from test_late_input import newest_first


def test_lost_card_use(spark, tmp_path):
    txns, reports = (read_table(spark, tables_dir("sf0.01"), name) for name in ("card_txns", "lost_cards"))
    want = None
    for turn in (1, -1):
        txn_inbox, report_inbox, out, ck = (str(tmp_path / f"{name}{turn}") for name in ("txns", "reports", "out", "ck"))
        for txn_piece, report_piece in zip(newest_first(txns, ["received_at", "line_no"], 2)[::turn], newest_first(reports, ["reported_at", "card_id"], 2)):
            txn_piece.write.mode("append").parquet(txn_inbox)
            report_piece.write.mode("append").parquet(report_inbox)
            lost_cards.start_lost_card_use(spark, txn_inbox, report_inbox, out, ck).awaitTermination()
        got = lost_cards.lost_card_alerts(spark.read.parquet(out))
        assert_same(got, duck(tables_dir("sf0.01")), lost_cards.LOST_CARD_USE_SQL)
        want = want or spark_rows(got)
        assert spark_rows(got) == want


def test_day_end_totals(spark):
    for name in ("odd", "sf0.01"):
        assert_same(changes.payment_day_end_totals_job(spark, tables_dir(name)), duck(tables_dir(name)), changes.PAYMENT_DAY_END_TOTALS_SQL)
