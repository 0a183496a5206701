"""Streams give the batch result when files land in the reverse of their rows' order,
and one value out of range costs no other row."""

import json
import os

import pytest
from helpers import assert_same, duck, spark_rows, tables_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.plans import cards, changes, market, text, trips
from rivulet.schemas import CARD_TXNS, TRADES
from rivulet.sources.files import declare_delimited_table
from rivulet.sources.tables import read_table
from rivulet.streaming import fraud, jobs, sales
from rivulet.streaming import market as market_stream


def newest_first(df, order, pieces=3):
    ranked = df.withColumn("_s", F.ntile(pieces).over(Window.orderBy(*order)))
    return [ranked.where(F.col("_s") == i).drop("_s") for i in range(pieces, 0, -1)]


def test_running_average(spark, tmp_path):
    txns = read_table(spark, tables_dir("odd"), "card_txns")
    inbox, table, ck = (str(tmp_path / name) for name in ("inbox", "table", "ck"))
    for piece in newest_first(txns, ["received_at", "line_no"]):
        piece.write.mode("append").parquet(inbox)
        jobs.start_running_average(spark, inbox, CARD_TXNS, table, ck).awaitTermination()
    got = jobs.read_keyed_table(spark, table, ["customer_id"]).select("customer_id", "txn_count", "amount_sum")
    want = cards.distinct_lines(txns, ["customer_id", "amount"]).groupBy("customer_id").agg(F.count("*"), F.sum("amount").cast("long"))
    assert spark_rows(got) == spark_rows(want)


def test_corrections_leave_their_old_totals(spark, tmp_path):
    """A correction that moves a sale to another day, category and currency; made up for the test."""
    first = {"transactionId": "a", "productId": "p", "productName": "n", "productCategory": "books", "productPrice": 2.5,
             "productQuantity": 2, "productBrand": "b", "currency": "USD", "customerId": "c",
             "transactionDate": "2026-03-02T10:00:00", "paymentMethod": "card", "totalAmount": 5.0}
    moved = first | {"productCategory": "toys", "currency": "GBP", "transactionDate": "2026-04-02T10:00:00"}
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    for offset, message in enumerate((first, moved)):
        rows = spark.createDataFrame([(0, offset, json.dumps(message))], "partition int, offset long, value string")
        rows = rows.selectExpr("*", f"timestamp_seconds(1772445600 + {offset}) AS timestamp", "'shop' AS topic", "'a' AS key")
        rows.write.mode("append").parquet(inbox)
        sales.start_sales_stream_from_files(spark, inbox, out, ck).awaitTermination()
    tables = {name: [tuple(map(str, row)) for row in table.collect()] for name, table in sales.sales_tables(spark, out).items()}
    assert tables == {"sales_per_category": [("2026-04-02", "toys", "GBP", "5.00")], "sales_per_day": [("2026-04-02", "GBP", "5.00", "1")],
                      "sales_per_month": [("2026", "4", "GBP", "5.00", "1")]}


def test_price_report(spark, tmp_path):
    trades = read_table(spark, tables_dir("odd"), "trades")
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    for piece in newest_first(trades, ["date", "time"]):
        piece.write.mode("append").parquet(inbox)
        market_stream.start_price_report(spark, inbox, out, ck).awaitTermination()
        market_stream.start_trade_rejects(spark, inbox, f"{out}/rejects", f"{ck}-rejects").awaitTermination()
    assert spark_rows(market_stream.read_price_report(spark, out)) == spark_rows(market.price_report(trades))
    assert spark_rows(spark.read.parquet(f"{out}/rejects")) == spark_rows(market.clean_trades(trades)[1])


def test_trip_stats_and_words(spark, tmp_path):
    logged = read_table(spark, tables_dir("odd"), "trips")
    docs = read_table(spark, tables_dir("odd"), "documents").where("text IS NOT NULL")
    inbox, texts, stats, words, ck = (str(tmp_path / name) for name in ("trips", "texts", "stats", "words", "ck"))
    for part, lines in zip(newest_first(logged, ["logged_at"], 2), newest_first(docs, ["doc_id"], 2)):
        part.write.mode("append").parquet(inbox)
        lines.select("text").write.mode("append").text(texts)
        jobs.start_trip_stats(spark, inbox, stats, f"{ck}-trips").awaitTermination()
        jobs.start_word_count(spark, texts, words, f"{ck}-words").awaitTermination()
    assert_same(jobs.read_keyed_table(spark, stats, ["statistic", "name"]), duck(tables_dir("odd")), trips.TRIP_STATS_SQL)
    assert spark_rows(jobs.read_keyed_table(spark, words, ["word"])) == spark_rows(text.word_count(docs))


def test_list_alerts(spark, tmp_path):
    txns, watched, lost = (read_table(spark, tables_dir("odd"), t) for t in ("card_txns", "watched_customers", "lost_cards"))
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    for piece in newest_first(txns, ["received_at", "line_no"], 2):
        piece.write.mode("append").parquet(inbox)
        for query in fraud.start_fraud_alerts(spark, inbox, watched, lost, out, ck):
            query.awaitTermination()
    got = fraud.parse_alert_lines(spark.read.text([f"{out}/watchlist", f"{out}/lost_card"]))
    want = cards.fraud_alerts(txns, watched, lost).where("rule IN ('watchlist', 'lost_card')")
    assert got.count() > 0 and spark_rows(got) == spark_rows(want.select(*fraud.ALERT_FIELDS))


def test_late_transactions_are_set_aside(spark, tmp_path):
    """The last transaction is made up for the test; it closes every window."""
    txns, watched, lost = (read_table(spark, tables_dir("odd"), t) for t in ("card_txns", "watched_customers", "lost_cards"))
    closer = spark.createDataFrame([("zz", -1)], "customer_id string, line_no long").withColumn("received_at", F.lit("2099-01-01").cast("timestamp"))
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    oldest, middle, newest = reversed(newest_first(txns, ["received_at", "line_no"]))
    for piece in (oldest, newest, middle, txns.limit(0).unionByName(closer, allowMissingColumns=True)):
        piece.write.mode("append").parquet(inbox)
        for query in fraud.start_fraud_alerts(spark, inbox, watched, lost, out, ck):
            query.awaitTermination()
    late = fraud.read_late_transactions(spark, out)
    on_time = txns.exceptAll(late)
    assert late.count() > 0 and late.exceptAll(txns).count() == 0
    got = fraud.parse_alert_lines(spark.read.text([f"{out}/velocity", f"{out}/city_change"]))
    want = cards.fraud_alerts(on_time, watched, lost).where("rule IN ('velocity', 'city_change')")
    assert got.count() > 0 and spark_rows(got) == spark_rows(want.select(*fraud.ALERT_FIELDS))


def test_a_burst_counts_while_its_window_is_open(spark, tmp_path):
    """The burst comes behind the watermark but before its window closes; made up for the test."""
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    lists = [spark.createDataFrame([], kind) for kind in ("customer_id string", "card_id string")]
    pieces = [[("other", 19)], [("other", 19)], [("burst", 8)] * 12, [("other", 10_000)], [("other", 10_000)]]
    for n, piece in enumerate(pieces):
        rows = [(customer, 100 * n + i, 1_772_445_600 + second) for i, (customer, second) in enumerate(piece)]
        txns = spark.createDataFrame(rows, "customer_id string, line_no long, s long").withColumn("received_at", F.timestamp_seconds("s")).drop("s")
        spark.createDataFrame([], CARD_TXNS).unionByName(txns, allowMissingColumns=True).write.mode("append").parquet(inbox)
        for query in fraud.start_fraud_alerts(spark, inbox, *lists, out, ck):
            query.awaitTermination()
    alerts = fraud.parse_alert_lines(spark.read.text(f"{out}/velocity")).collect()
    assert [(r.customer_id, r.txn_count) for r in alerts] == [("burst", 12)]


def test_late_trades_are_set_aside(spark, tmp_path):
    """The trades are made up for the test."""
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))
    pieces = [[("10:01:00", 100.0)], [("10:11:00", 110.0)], [("10:02:00", 500.0), ("10:12:00", 120.0)], [("11:00:00", 120.0)]]
    for piece in pieces:
        rows = [("A", "01/05/2026", time, price, 1) for time, price in piece]
        spark.createDataFrame(rows, TRADES).write.mode("append").parquet(inbox)
        market_stream.start_large_move_alerts(spark, inbox, out, ck).awaitTermination()
    assert [(r.time, r.price) for r in market_stream.read_late_trades(spark, out).collect()] == [("10:02:00", 500.0)]
    assert [(r.prev_high, r.high_price) for r in market_stream.read_large_move_alerts(spark, out).collect()] == [(100.0, 120.0)]
    assert [r.value.split(",")[3:5] for r in spark.read.text(f"{out}/lines").collect()] == [["100.0", "120.0"]]


def test_deleted_and_inserted_again(spark):
    rows = [(1, "c"), (2, "u"), (3, "d"), (4, "c"), (5, "u")]
    log = spark.createDataFrame([(lsn, op, key) for lsn, op in rows for key in ("a", "b") if key == "a" or lsn < 4],
                                "lsn long, op string, transaction_id string")
    assert sorted((r.transaction_id, r.lsn) for r in changes.since_last_insert(log).collect()) == [("a", 4), ("a", 5)]


def test_taken_table_names_are_left_alone(spark, tmp_path):
    spark.range(3).write.saveAsTable("rivulet_taken_name")
    try:
        with pytest.raises(Exception, match="ALREADY_EXISTS"):
            declare_delimited_table(spark, "rivulet_taken_name", str(tmp_path), CARD_TXNS)
        assert spark.table("rivulet_taken_name").count() == 3
    finally:
        spark.sql("DROP TABLE rivulet_taken_name")
