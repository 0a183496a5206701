"""Streaming jobs equal their batch forms when fed the same rows as landing files,
across stops and restarts."""

import os

from helpers import spark_rows, tables_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.plans import cards
from rivulet.schemas import CARD_TXNS, TRIPS
from rivulet.sources.tables import read_table
from rivulet.streaming import fraud, jobs


def _slices(df, order, pieces):
    ranked = df.withColumn("_s", F.ntile(pieces).over(Window.orderBy(*order)))
    return [ranked.where(F.col("_s") == i + 1).drop("_s") for i in range(pieces)]


def test_fraud_streams_equal_batch_alerts(spark, tmp_path):
    d = tables_dir("odd")
    txns = read_table(spark, d, "card_txns")
    watched = read_table(spark, d, "watched_customers")
    lost = read_table(spark, d, "lost_cards")
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    # A made-up transaction far in the future closes every open window at the end.
    closer = spark.createDataFrame(
        [("CLOSE", "2099-01-01 00:00:00", "x", "zz-closer", "zz", "0", 1, "2099-01-01 00:00:00", -1)],
        "txn_id string, ts string, city string, customer_id string, account string, card_id string, amount int, "
        "received_at string, line_no long",
    ).select(*[F.col(f.name).cast(f.dataType) for f in CARD_TXNS.fields])
    for piece in _slices(txns, ["received_at", "line_no"], 3) + [closer]:
        piece.write.mode("append").parquet(inbox)
        for q in fraud.start_fraud_alerts(spark, inbox, watched, lost, out, ck):
            q.awaitTermination()
    lines = spark.read.text([os.path.join(out, r) for r in ("watchlist", "lost_card", "velocity", "city_change")])
    got = fraud.parse_alert_lines(lines).where(F.col("customer_id") != "zz-closer")
    want = cards.fraud_alerts(txns, watched, lost)
    assert spark_rows(got) == spark_rows(want.select(*fraud.ALERT_FIELDS))
    assert got.count() > 0


def test_ingest_resumes_without_repeats(spark, tmp_path):
    trips = read_table(spark, tables_dir("odd"), "trips")
    inbox, sink, ck = str(tmp_path / "inbox"), str(tmp_path / "sink"), str(tmp_path / "ck")
    for piece in _slices(trips, ["logged_at", "cab_id"], 2):
        piece.write.mode("append").parquet(inbox)
        jobs.ingest_files(spark, inbox, sink, ck, TRIPS).awaitTermination()
    jobs.ingest_files(spark, inbox, sink, ck, TRIPS).awaitTermination()
    assert spark_rows(jobs.read_ingested(spark, sink, TRIPS)) == spark_rows(trips)


def test_keyed_sink_replay_changes_nothing(spark, tmp_path):
    # Made-up micro-batches of a two-key table; the second one is replayed.
    table = str(tmp_path / "table")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    jobs.write_keyed_batch(batch, 0, table)
    jobs.write_keyed_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1, table)
    before = spark_rows(jobs.read_keyed_table(spark, table, ["k"]))
    jobs.write_keyed_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1, table)
    assert spark_rows(jobs.read_keyed_table(spark, table, ["k"])) == before
    assert {r["k"]: r["v"] for r in jobs.read_keyed_table(spark, table, ["k"]).collect()} == {"a": 5, "b": 2}


def test_count_state_stream_equals_batch_chunks(spark, tmp_path):
    from rivulet.streaming import chunks

    txns = read_table(spark, tables_dir("odd"), "card_txns")
    inbox, sink, ck = str(tmp_path / "inbox"), str(tmp_path / "sink"), str(tmp_path / "ck")
    for piece in _slices(txns, ["received_at", "line_no"], 3):
        piece.write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(CARD_TXNS).parquet(inbox)
        (chunks.count_state(stream, 5).writeStream.format("parquet").option("checkpointLocation", ck)
         .trigger(availableNow=True).start(sink).awaitTermination())
    out = spark.read.parquet(sink)
    got_chunks = out.where("kind = 'chunk'").select("customer_id", "chunk_no", F.col("line_no").alias("last_line_no"),
                                                    "chunk_sum")
    assert spark_rows(got_chunks) == spark_rows(cards.chunk_sums(txns, 5))
    got_nth = out.where("kind = 'every_nth'").select("customer_id", "line_no", "position", "cumulative_sum")
    assert spark_rows(got_nth) == spark_rows(cards.every_nth_total(txns, 5))


def test_compacted_snapshot_reads_like_the_whole_table(spark, tmp_path):
    # Made-up micro-batches of a small keyed table.
    table, snap = str(tmp_path / "table"), str(tmp_path / "snapshot-1")
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), ("b", 4)]]
    for epoch, rows in enumerate(batches):
        jobs.write_keyed_batch(spark.createDataFrame(rows, "k string, v int"), epoch, table)
    jobs.compact_keyed_table(spark, table, ["k"], 1, snap)
    whole = spark_rows(jobs.read_keyed_table(spark, table, ["k"]))
    assert spark_rows(jobs.read_keyed_table(spark, table, ["k"], snap, 1)) == whole
    assert {r["k"]: r["v"] for r in jobs.read_keyed_table(spark, table, ["k"]).collect()} == {"a": 2, "b": 4, "c": 3}


def test_price_report_stream_equals_batch(spark, tmp_path):
    from rivulet.plans import market
    from rivulet.schemas import TRADES
    from rivulet.streaming import market as market_stream

    trades = read_table(spark, tables_dir("odd"), "trades")
    valid, _ = market.clean_trades(trades)
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    # A made-up trade far in the future closes every open window.
    closer = spark.createDataFrame([("ZZZ", "01/01/2099", "00:00:00", 1.0, 0)], TRADES)
    pieces = _slices(valid, ["trade_ts", "symbol", "price"], 3)
    for i, piece in enumerate(pieces):
        piece.drop("trade_ts").write.mode("append").parquet(inbox)
        if i == len(pieces) - 1:
            closer.write.mode("append").parquet(inbox)
        market_stream.start_price_report(spark, inbox, out, ck).awaitTermination()
    got = market_stream.read_price_report(spark, out).where(F.col("symbol") != "ZZZ")
    assert spark_rows(got) == spark_rows(market.price_report(trades))


def test_change_log_stream_equals_batch_rebuild(spark, tmp_path):
    from rivulet.plans import changes
    from rivulet.streaming import changes as change_stream

    feed = read_table(spark, tables_dir("odd"), "txn_changes")
    inbox, log, ck = str(tmp_path / "inbox"), str(tmp_path / "log"), str(tmp_path / "ck")
    for piece in _slices(feed, ["timestamp", "partition", "offset"], 3):
        piece.write.mode("append").parquet(inbox)
        change_stream.start_change_log(spark, inbox, log, ck).awaitTermination()
    got = change_stream.current_table(spark, log)
    want = changes.apply_changes(changes.decode_changes(feed))
    assert spark_rows(got) == spark_rows(want)


def test_large_move_stream_equals_batch(spark, tmp_path):
    from rivulet.plans import market
    from rivulet.schemas import TRADES
    from rivulet.streaming import market as market_stream

    trades = read_table(spark, tables_dir("sf0.01"), "trades")
    valid, _ = market.clean_trades(trades)
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    # A made-up trade far in the future closes every open window.
    closer = spark.createDataFrame([("ZZZ", "01/01/2099", "00:00:00", 1.0, 0)], TRADES)
    pieces = _slices(valid, ["trade_ts", "symbol", "price"], 3)
    for i, piece in enumerate(pieces):
        piece.drop("trade_ts").write.mode("append").parquet(inbox)
        if i == len(pieces) - 1:
            closer.write.mode("append").parquet(inbox)
        market_stream.start_large_move_alerts(spark, inbox, out, ck).awaitTermination()
    got = market_stream.read_large_move_alerts(spark, out)
    want = market.large_move_alerts(trades)
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(want)
