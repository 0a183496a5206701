"""Hand-built edge cases for the decisions the jobs make: boundaries, exact
thresholds, ties, repeated list entries, chunk sizes, change-feed corner cases
and the same month in two years. All rows here are made up for the tests."""

import json

from pyspark.sql import functions as F

from rivulet.plans import cards, changes
from rivulet.schemas import CARD_TXNS, TXN_CHANGES

BASE = "2026-03-02 10:00:00"


def _txns(spark, rows):
    """rows: (line_no, customer, city, card, amount, seconds after BASE of arrival)."""
    data = [(f"T{n}", BASE, city, cust, "acct", card, amount, None, n, secs) for n, cust, city, card, amount, secs in rows]
    df = spark.createDataFrame(
        data, "txn_id string, ts string, city string, customer_id string, account string, card_id string, "
              "amount int, received_at string, line_no long, secs double")
    df = df.withColumn("received_at", F.timestamp_seconds(F.unix_timestamp(F.lit(BASE)) + F.col("secs")))
    return df.withColumn("ts", F.col("received_at")).select(*[F.col(f.name).cast(f.dataType) for f in CARD_TXNS.fields])


def test_velocity_fires_on_eleven_not_ten(spark):
    rows = [(i, "ten", "X", "c1", 1, 0.5 * i) for i in range(10)]
    rows += [(100 + i, "eleven", "X", "c2", 1, 0.5 * i) for i in range(11)]
    rows += [(200, "eleven", "X", "c2", 1, 10.0)]  # next window
    alerts = cards.velocity_alerts(_txns(spark, rows)).collect()
    assert [(a["customer_id"], a["txn_count"], a["first_line_no"]) for a in alerts] == [("eleven", 11, 100)]


def test_city_changes_count_from_the_second_change(spark):
    cities = ["A", "a", "B", "A", "A"]
    rows = [(i, "cx", c, "c", 1, float(i)) for i, c in enumerate(cities)]
    rows += [(9, "cx", None, "c", 1, 5.0), (10, "cx", "", "c", 1, 6.0)]
    got = {r["line_no"]: r["change_count"] for r in cards.city_change_alerts(_txns(spark, rows)).collect()}
    # A, a, B, A, A give 0, 0, 1, 2, 2; null then empty text is one more change, then none.
    assert got == {3: 2, 4: 2, 9: 3, 10: 3}


def test_watchlist_repeats_and_repeated_deliveries_alert_once(spark):
    txns = _txns(spark, [(1, "w", "X", "c", 5, 0.0), (2, "n", "X", "c", 5, 1.0)])
    txns = txns.unionByName(txns)
    watched = spark.createDataFrame([("w", "a"), ("w", "b"), ("W", "c")], "customer_id string, account string")
    assert [r["line_no"] for r in cards.watchlist_alerts(txns, watched).collect()] == [1]


def test_sessions_join_rows_exactly_one_gap_apart(spark):
    rows = [(1, "s", "X", "c", 1, 0.0), (2, "s", "X", "c", 2, 1.0), (3, "s", "X", "c", 4, 2.000001),
            (4, "s", "X", "c", 8, 3.000001)]
    got = sorted((r["txn_count"], r["amount_sum"]) for r in cards.arrival_session_totals(_txns(spark, rows)).collect())
    assert got == [(2, 3), (2, 12)]


def test_chunks_of_n_minus_one_n_and_two_n_plus_one(spark):
    rows = []
    for cust, count in (("four", 4), ("five", 5), ("eleven", 11)):
        rows += [(len(rows) + 1000 + i, cust, "X", "c", i + 1, float(i)) for i in range(count)]
    txns = _txns(spark, rows)
    sums = sorted((r["customer_id"], r["chunk_no"], r["chunk_sum"]) for r in cards.chunk_sums(txns, 5).collect())
    assert sums == [("eleven", 1, 15), ("eleven", 2, 40), ("five", 1, 15)]
    nth = sorted((r["customer_id"], r["position"], r["cumulative_sum"]) for r in cards.every_nth_total(txns, 5).collect())
    assert nth == [("eleven", 5, 15), ("eleven", 10, 55), ("five", 5, 15)]


def _change(lsn, op, tid, before, after, offset, ts_ms=1772976895000):
    value = None if op is None else json.dumps({
        "before": before, "after": after, "op": op, "ts_ms": ts_ms,
        "source": {"lsn": lsn, "ts_ms": ts_ms}, "transaction": None})
    return (0, offset, json.dumps({"transaction_id": tid}), value, None)


def _image(tid, amount, **extra):
    return {"transaction_id": tid, "user_id": "u", "timestamp": 1772976893556286, "amount": amount, **extra}


def test_change_feed_corner_cases(spark):
    rows = [
        _change(1, "c", "t1", None, _image("t1", None), 0),
        _change(2, "u", "t1", _image("t1", None), _image("t1", "5.00"), 1),       # null to a value
        _change(3, "u", "t1", _image("t1", "5.00"), _image("t1", "5.00"), 2),     # unchanged amount
        _change(4, "u", "t1", _image("t1", "5.00"), _image("t1", None), 3),       # value to null
        _change(5, "c", "t2", None, _image("t2", "1.00"), 4),
        _change(6, "d", "t2", _image("t2", "1.00"), None, 5),
        _change(None, None, "t2", None, None, 6),                                  # tombstone
        _change(7, "c", "t2", None, _image("t2", "2.00"), 7),                      # insert after delete
        _change(8, "c", "t3", None, _image("t3", "3.00"), 8),
        _change(9, "d", "t3", _image("t3", "3.00"), None, 9),
        _change(9, "d", "t3", _image("t3", "3.00"), None, 10),                     # a replayed change
    ]
    feed = spark.createDataFrame(rows, TXN_CHANGES.simpleString().replace("struct<", "").rstrip(">"))
    decoded = changes.decode_changes(feed.withColumn("timestamp", F.current_timestamp()))
    table = {r["transaction_id"]: r["amount"] for r in changes.apply_changes(decoded).collect()}
    assert set(table) == {"t1", "t2"} and table["t1"] is None and str(table["t2"]) == "2.00"
    diffs = {r["lsn"]: r["amount_changed"] for r in changes.column_changes(decoded).collect()}
    assert diffs == {2: True, 3: False, 4: True}
    stamped = {r["lsn"]: r["modified_by"] for r in changes.stamp_updates(decoded).collect()}
    assert stamped == {1: None, 2: "postgres", 3: "postgres", 4: "postgres", 5: None, 6: None, 7: None, 8: None,
                       9: None}


def test_patterns_anchor_at_the_very_end(spark):
    from rivulet.functions.columns import digits_to_int
    from rivulet.plans import records, text

    # Made-up values whose only flaw is a line terminator at the end.
    df = spark.createDataFrame([("3\n",), ("3",)], "passengers string")
    assert [r[0] for r in df.select(digits_to_int(F.col("passengers"))).collect()] == [None, 3]
    docs = spark.createDataFrame([(1, "a  \r\nb  ")], "doc_id long, text string")
    assert {r["token"] for r in text.token_count(docs).collect()} == {"a", "", "\r", "b"}
    lines = spark.createDataFrame([(1, "k::\r")], "line_no long, text string")
    accepted, _ = records.parse_keyed_lines(lines)
    assert [(r["key"], r["value"]) for r in accepted.collect()] == [("k", "")]
