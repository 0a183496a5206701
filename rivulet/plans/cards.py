"""Card-transaction jobs: the fraud checker's four rules, arrival-time window
totals, event-time windows under a watermark, running per-customer values and
count-based chunks.

Every job first keeps one row per delivered line (``line_no``); whole-row
repeats of a delivery carry the same ``line_no``. Arrival order is
``(received_at, line_no)``, a total order.

Scale notes:
- The watchlist and lost-card list are tiny reference lists; they are joined
  with ``left_semi`` so repeated list entries cannot multiply alerts, and Spark
  broadcasts them when their measured size is under the broadcast threshold.
- Per-customer running values use :mod:`rivulet.operators.ordered`, which
  splits a hot customer over many balanced blocks.
- The unkeyed event-time watermark (largest event time seen so far) is a
  global prefix maximum, computed the same way with no key, so it never runs in
  a single task.
- Window aggregates (velocity, totals) group by (customer, window) with partial
  aggregation; a hot customer is spread over its many windows. City changes are
  ordered within (customer, window) too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import lower_or_empty
from rivulet.operators.ordered import Running, running_frame
from rivulet.operators.sessions import session_totals
from rivulet.session import use_utc
from rivulet.sources.files import scratch_folder
from rivulet.sources.tables import read_table
from rivulet.streaming.fraud import alert_lines

ARRIVAL = ["received_at", "line_no"]


ALERT = ["txn_id", "customer_id", "card_id", "amount", "received_at"]


def distinct_lines(txns: DataFrame, columns: list[str]) -> DataFrame:
    """``line_no`` and the given columns, one row per delivered line. Repeats of a line
    are whole-row copies, so only the columns a job needs are read and compared."""
    return txns.select("line_no", *columns).distinct()


def _alert_columns(df: DataFrame) -> DataFrame:
    return df.select("line_no", *ALERT)


# ---------------------------------------------------------------- list rules
# The ``*_rows`` forms take transactions already reduced to one row per line.

def _watchlist_rows(rows: DataFrame, watched: DataFrame) -> DataFrame:
    listed = watched.select("customer_id").where(F.col("customer_id").isNotNull())
    return _alert_columns(rows.join(listed, "customer_id", "left_semi"))


def _lost_card_rows(rows: DataFrame, lost: DataFrame) -> DataFrame:
    cards = lost.select("card_id").where(F.col("card_id").isNotNull())
    return _alert_columns(rows.join(cards, "card_id", "left_semi"))


def watchlist_alerts(txns: DataFrame, watched: DataFrame) -> DataFrame:
    """One alert per transaction by a customer on the watchlist (exact match)."""
    return _watchlist_rows(distinct_lines(txns, ALERT), watched)


def lost_card_alerts(txns: DataFrame, lost: DataFrame) -> DataFrame:
    """One alert per transaction made with a card reported lost; report dates are ignored."""
    return _lost_card_rows(distinct_lines(txns, ALERT), lost)


# ---------------------------------------------------------------- window rules

def _velocity_rows(rows: DataFrame, size: str, limit: int) -> DataFrame:
    first = F.min(F.struct("received_at", "line_no", "txn_id", "card_id", "amount")).alias("first")
    grouped = (
        rows.groupBy("customer_id", F.window("received_at", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("txn_count"), first)
        .where(F.col("txn_count") > limit)
    )
    return grouped.select(
        "customer_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "txn_count",
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.txn_id").alias("first_txn_id"),
        F.col("first.card_id").alias("first_card_id"),
        F.col("first.amount").alias("first_amount"),
        F.col("first.received_at").alias("first_received_at"),
    )


def velocity_alerts(txns: DataFrame, size: str = "10 seconds", limit: int = 10) -> DataFrame:
    """One alert per customer and tumbling arrival window holding more than ``limit`` transactions."""
    return _velocity_rows(distinct_lines(txns, ALERT), size, limit)


def _city_rows(rows: DataFrame, size: str, changes: int) -> DataFrame:
    rows = rows.withColumn("window_start", F.window("received_at", size).start)
    arrivals = Window.partitionBy("customer_id", "window_start").orderBy(*ARRIVAL)
    city = lower_or_empty(F.col("city"))
    changed = F.coalesce((city != F.lag(city).over(arrivals)).cast("long"), F.lit(0))
    counted = rows.withColumn("_changed", changed).withColumn("change_count", F.sum("_changed").over(arrivals))
    return counted.where(F.col("change_count") >= changes).select(
        "line_no", "customer_id", "window_start", "city", "change_count", "txn_id", "received_at"
    )


def city_change_alerts(txns: DataFrame, size: str = "10 seconds", changes: int = 2) -> DataFrame:
    """Flag every row from a customer's ``changes``-th city change within a tumbling
    arrival window onward. Cities compare case-insensitively; null is empty text.

    Rows are shuffled once, by customer and window: a group holds what one customer
    did within ``size``, however much history there is."""
    return _city_rows(distinct_lines(txns, ["customer_id", "received_at", "city", "txn_id"]), size, changes)


def fraud_alerts(txns: DataFrame, watched: DataFrame, lost: DataFrame) -> DataFrame:
    """The union, duplicates kept, of the four rules, tagged by ``rule``.

    Each rule reads the same rows, one per line."""
    null_ts = F.lit(None).cast("timestamp")
    null_long = F.lit(None).cast("long")
    rows = distinct_lines(txns, [*ALERT, "city"])

    def list_rule(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(name).alias("rule"), "line_no", "customer_id", "txn_id", "received_at",
            null_ts.alias("window_start"), null_long.alias("txn_count"), null_long.alias("change_count"),
        )

    velocity = _velocity_rows(rows, "10 seconds", 10).select(
        F.lit("velocity").alias("rule"), F.col("first_line_no").alias("line_no"), "customer_id",
        F.col("first_txn_id").alias("txn_id"), F.col("first_received_at").alias("received_at"),
        "window_start", "txn_count", null_long.alias("change_count"),
    )
    city = _city_rows(rows, "10 seconds", 2).select(
        F.lit("city_change").alias("rule"), "line_no", "customer_id", "txn_id", "received_at",
        "window_start", null_long.alias("txn_count"), "change_count",
    )
    return (
        list_rule("watchlist", _watchlist_rows(rows, watched))
        .unionByName(list_rule("lost_card", _lost_card_rows(rows, lost)))
        .unionByName(velocity)
        .unionByName(city)
    )


# ---------------------------------------------------------------- arrival-time totals

TOTALS = ["customer_id", "received_at", "amount"]


def _window_totals(rows: DataFrame, window: Column) -> DataFrame:
    return (
        rows.groupBy("customer_id", window.alias("w"))
        .agg(F.sum("amount").cast("long").alias("amount_sum"), F.count(F.lit(1)).alias("txn_count"))
        .select("customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "amount_sum", "txn_count")
    )


def arrival_tumbling_totals(txns: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Amount total and count per customer and tumbling window of arrival time."""
    return _window_totals(distinct_lines(txns, TOTALS), F.window("received_at", size))


def arrival_sliding_totals(txns: DataFrame, size: str = "3 seconds", slide: str = "1 second") -> DataFrame:
    """Amount total and count per customer and sliding window of arrival time."""
    return _window_totals(distinct_lines(txns, TOTALS), F.window("received_at", size, slide))


def arrival_session_totals(txns: DataFrame, gap_seconds: float = 1.0) -> DataFrame:
    """Amount total and count per customer arrival session."""
    rows = distinct_lines(txns, TOTALS)
    return session_totals(rows, ["customer_id"], "received_at", gap_seconds, {"amount_sum": F.col("amount"), "txn_count": F.lit(1)})


# ---------------------------------------------------------------- routing

def amount_parity_split(txns: DataFrame) -> DataFrame:
    """Side outputs in one frame: route 'all' keeps every row; 'even' carries the
    amount as text, 'odd' as an integer (negative odd amounts included)."""
    rows = distinct_lines(txns, ["amount"])
    even = F.col("amount") % 2 == 0
    odd = F.col("amount") % 2 != 0
    return (
        rows.select(F.lit("all").alias("route"), "line_no", F.lit(None).cast("int").alias("amount"),
                    F.lit(None).cast("string").alias("amount_text"))
        .unionByName(rows.where(even).select(F.lit("even").alias("route"), "line_no",
                                             F.lit(None).cast("int").alias("amount"),
                                             F.col("amount").cast("string").alias("amount_text")))
        .unionByName(rows.where(odd).select(F.lit("odd").alias("route"), "line_no", "amount",
                                            F.lit(None).cast("string").alias("amount_text")))
    )


def write_routes(routes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every route to its own folder (``route=<name>``) in one pass. An
    existing folder is an error unless the caller asks for another ``mode``."""
    routes.write.mode(mode).partitionBy("route").parquet(path)


# ---------------------------------------------------------------- event time and watermarks

def with_watermark_before(txns: DataFrame, delay_seconds: float) -> DataFrame:
    """Each row's watermark: the largest event time ``ts`` among rows that arrived
    before it, minus ``delay_seconds``; null for the first row."""
    rows = distinct_lines(txns, ["received_at", "ts", "customer_id", "amount"])
    marked = running_frame(rows, [], ARRIVAL, [Running("_seen", "max", F.col("ts"))], exclusive=True,
                           keep=["ts", "customer_id", "amount"])
    delay = F.expr(f"make_dt_interval(0, 0, 0, {delay_seconds})")
    return marked.withColumn("watermark", F.col("_seen") - delay).drop("_seen")


def late_rows(txns: DataFrame, size: str = "5 seconds", delay_seconds: float = 3.5,
              lateness_seconds: float = 2.0) -> DataFrame:
    """Rows too late for their event-time window: window end plus the allowed
    lateness is at or before the row's watermark."""
    marked = with_watermark_before(txns, delay_seconds).withColumn("_w", F.window("ts", size))
    allowed = F.expr(f"make_dt_interval(0, 0, 0, {lateness_seconds})")
    late = F.col("watermark").isNotNull() & ((F.col("_w.end") + allowed) <= F.col("watermark"))
    return marked.where(late).select("line_no", "customer_id", "ts", F.col("_w.start").alias("window_start"),
                                     "watermark")


def counted_event_windows(txns: DataFrame, size: str, delay_seconds: float) -> DataFrame:
    """Unkeyed amount totals per event-time window over rows that were not too late
    (window end after the row's watermark)."""
    marked = with_watermark_before(txns, delay_seconds).withColumn("_w", F.window("ts", size))
    kept = marked.where(F.col("watermark").isNull() | (F.col("_w.end") > F.col("watermark")))
    return (
        kept.groupBy("_w")
        .agg(F.sum("amount").cast("long").alias("amount_sum"), F.count(F.lit(1)).alias("txn_count"))
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                "amount_sum", "txn_count")
    )


# ---------------------------------------------------------------- running values per customer

CUSTOMER = ["customer_id"]


def running_amounts(txns: DataFrame, aggs: list[Running], keep: list[str] | None = None) -> DataFrame:
    """Running values per customer in arrival order; only ``amount`` and ``keep`` are
    carried besides the key and the order."""
    carried = ["amount", *(keep or [])]
    return running_frame(distinct_lines(txns, [*CUSTOMER, "received_at", *carried]), CUSTOMER, ARRIVAL, aggs, keep=carried)


def running_amount_sum(txns: DataFrame) -> DataFrame:
    out = running_amounts(txns, [Running("running_sum", "sum", F.col("amount").cast("long"))])
    return out.select("customer_id", "line_no", "running_sum")


def running_amount_min_max(txns: DataFrame) -> DataFrame:
    out = running_amounts(txns, [Running("running_min", "min", F.col("amount")),
                                 Running("running_max", "max", F.col("amount"))])
    return out.select("customer_id", "line_no", "running_min", "running_max")


def running_amount_min_max_by(txns: DataFrame) -> DataFrame:
    """Running whole row with the smallest and largest amount; the earliest row wins ties."""
    lowest = F.struct(F.col("amount").alias("k"), *ARRIVAL, "txn_id", "amount")
    highest = F.struct((-F.col("amount").cast("long")).alias("k"), *ARRIVAL, "txn_id", "amount")
    out = running_amounts(txns, [Running("_min", "min", lowest), Running("_max", "min", highest)], ["txn_id"])
    return out.select(
        "customer_id", "line_no",
        F.col("_min.line_no").alias("min_line_no"), F.col("_min.txn_id").alias("min_txn_id"),
        F.col("_min.amount").alias("min_amount"),
        F.col("_max.line_no").alias("max_line_no"), F.col("_max.txn_id").alias("max_txn_id"),
        F.col("_max.amount").alias("max_amount"),
    )


def running_amount_avg(txns: DataFrame) -> DataFrame:
    """Running sum, count and their ratio, carrying the first row's transaction id."""
    out = running_amounts(txns, [
        Running("running_count", "count", F.lit(1)),
        Running("running_sum", "sum", F.col("amount").cast("long")),
        Running("_first", "min", F.struct(*ARRIVAL, "txn_id")),
    ], ["txn_id"])
    return out.select(
        "customer_id", "line_no", F.col("running_count").cast("long").alias("running_count"), "running_sum",
        (F.col("running_sum").cast("double") / F.col("running_count").cast("double")).alias("running_avg"),
        F.col("_first.txn_id").alias("first_txn_id"),
    )


def _positions(txns: DataFrame) -> DataFrame:
    return running_amounts(txns, [
        Running("position", "count", F.lit(1)),
        Running("cumulative_sum", "sum", F.col("amount").cast("long")),
    ]).withColumn("position", F.col("position").cast("long"))


def every_nth_total(txns: DataFrame, n: int = 5) -> DataFrame:
    """On every ``n``-th row of a customer, its cumulative amount and count (never reset)."""
    return _positions(txns).where(F.col("position") % n == 0).select(
        "customer_id", "line_no", "position", "cumulative_sum"
    )


def _chunks(txns: DataFrame, n: int) -> DataFrame:
    """Rows grouped into consecutive chunks of ``n`` per customer; only full chunks stay.
    A chunk has at most ``n`` rows, so the grouping is never skewed."""
    pos = _positions(txns).withColumn("chunk_no", F.floor((F.col("position") - 1) / n).cast("long") + 1)
    return pos.groupBy("customer_id", "chunk_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct("position", "line_no")).getField("line_no").alias("last_line_no"),
        F.sum(F.col("amount").cast("long")).alias("chunk_sum"),
        F.min("amount").alias("chunk_min"),
        F.max("amount").alias("chunk_max"),
        F.sort_array(F.collect_list(F.struct("position", "amount"))).alias("_items"),
    ).where(F.col("_n") == n)


def chunk_sums(txns: DataFrame, n: int = 5) -> DataFrame:
    return _chunks(txns, n).select("customer_id", "chunk_no", "last_line_no", "chunk_sum")


def chunk_buffers(txns: DataFrame, n: int = 10) -> DataFrame:
    return _chunks(txns, n).select(
        "customer_id", "chunk_no", F.transform("_items", lambda x: x["amount"]).alias("amounts"), "chunk_sum"
    )


def chunk_min_max(txns: DataFrame, n: int = 10) -> DataFrame:
    return _chunks(txns, n).select("customer_id", "chunk_no", "last_line_no", "chunk_sum", "chunk_min", "chunk_max")


# ---------------------------------------------------------------- jobs over the tables

def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "card_txns")


def watchlist_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per transaction by a customer on the watchlist."""
    return watchlist_alerts(_txns(spark, tables_dir), read_table(spark, tables_dir, "watched_customers"))


def lost_card_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per transaction made with a card reported lost."""
    return lost_card_alerts(_txns(spark, tables_dir), read_table(spark, tables_dir, "lost_cards"))


def velocity_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than ten transactions in a 10-second arrival window."""
    return velocity_alerts(_txns(spark, tables_dir)).drop("first_received_at")


def city_change_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions from a customer's second city change in a 10-second arrival window on."""
    return city_change_alerts(_txns(spark, tables_dir)).select(
        "line_no", "customer_id", "window_start", "city", "change_count"
    )


def card_fraud_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four fraud rules as one alert table, duplicates kept."""
    return fraud_alerts(
        _txns(spark, tables_dir),
        read_table(spark, tables_dir, "watched_customers"),
        read_table(spark, tables_dir, "lost_cards"),
    )


def fraud_alert_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud alerts as the text lines the streaming checker writes."""
    return alert_lines(card_fraud_alerts_job(spark, tables_dir))


def arrival_tumbling_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount total and count per customer and 2-second arrival window."""
    return arrival_tumbling_totals(_txns(spark, tables_dir))


def arrival_sliding_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount total and count per customer over 3-second arrival windows every second."""
    return arrival_sliding_totals(_txns(spark, tables_dir))


def arrival_session_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount total and count per customer arrival session (1-second gap)."""
    return arrival_session_totals(_txns(spark, tables_dir))


def amount_parity_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions routed to all, even (as text) and odd (as integers), each route in its own folder."""
    routes, folder = amount_parity_split(_txns(spark, tables_dir)), scratch_folder(spark, "parity-routes")
    write_routes(routes, folder)
    return spark.read.schema(routes.schema).parquet(folder).select(routes.columns)


def late_card_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions too late for their 5-second event window (3.5 s watermark, 2 s lateness)."""
    return late_rows(_txns(spark, tables_dir))


def delayed_window_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts per 10-second event window, dropping rows behind a 3.5 s watermark."""
    return counted_event_windows(_txns(spark, tables_dir), "10 seconds", 3.5)


def ordered_time_window_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per 5-second event window when event time is taken as ordered."""
    return counted_event_windows(_txns(spark, tables_dir), "5 seconds", 0.0).select(
        "window_start", "window_end", "txn_count", "amount_sum"
    )


def running_amount_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's running amount total after every transaction."""
    return running_amount_sum(_txns(spark, tables_dir))


def running_amount_min_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's running smallest and largest amount."""
    return running_amount_min_max(_txns(spark, tables_dir))


def running_amount_min_max_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's running rows with the smallest and largest amount."""
    return running_amount_min_max_by(_txns(spark, tables_dir))


def running_amount_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's running average amount, keeping the first transaction id."""
    return running_amount_avg(_txns(spark, tables_dir))


def every_fifth_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On every fifth transaction of a customer, the cumulative amount and count."""
    return every_nth_total(_txns(spark, tables_dir), 5)


def chunk_sums_of_five_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of each customer's consecutive chunks of five transactions."""
    return chunk_sums(_txns(spark, tables_dir), 5)


def chunk_buffers_of_ten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's consecutive chunks of ten amounts with their sum."""
    return chunk_buffers(_txns(spark, tables_dir), 10)


def chunk_min_max_of_ten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, minimum and maximum of each customer's chunks of ten amounts."""
    return chunk_min_max(_txns(spark, tables_dir), 10)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what each job returns, over the tables registered as
# views under their own names (DuckDB dialect). The tests compare the jobs with them.

_DISTINCT_LINES = "t AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY line_no) = 1)"


def _bucket(col: str, seconds: int) -> str:
    return f"to_timestamp(epoch_us({col}) // {seconds * 1_000_000} * {seconds})"


WATCHLIST_ALERTS_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT line_no, txn_id, customer_id, card_id, amount, received_at FROM t
WHERE customer_id IN (SELECT customer_id FROM watched_customers)
"""

LOST_CARD_ALERTS_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT line_no, txn_id, customer_id, card_id, amount, received_at FROM t
WHERE card_id IN (SELECT card_id FROM lost_cards)
"""

_VELOCITY_DETAIL_SQL = f"""
WITH {_DISTINCT_LINES},
w AS (SELECT *, {_bucket('received_at', 10)} AS ws FROM t),
r AS (SELECT *, count(*) OVER (PARTITION BY customer_id, ws) AS n,
             row_number() OVER (PARTITION BY customer_id, ws ORDER BY received_at, line_no) AS rn FROM w)
SELECT customer_id, ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, n AS txn_count,
       line_no AS first_line_no, txn_id AS first_txn_id, card_id AS first_card_id, amount AS first_amount,
       received_at AS first_received_at
FROM r WHERE rn = 1 AND n > 10
"""

_CITY_CHANGE_DETAIL_SQL = f"""
WITH {_DISTINCT_LINES},
w AS (SELECT *, {_bucket('received_at', 10)} AS ws, lower(coalesce(city, '')) AS c FROM t),
f AS (SELECT *, lag(c) OVER (PARTITION BY customer_id, ws ORDER BY received_at, line_no) AS pc FROM w),
g AS (SELECT *, sum(CASE WHEN pc IS NOT NULL AND pc <> c THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id, ws ORDER BY received_at, line_no ROWS UNBOUNDED PRECEDING) AS cc
      FROM f)
SELECT line_no, customer_id, ws AS window_start, city, cc::BIGINT AS change_count, txn_id, received_at
FROM g WHERE cc >= 2
"""

VELOCITY_ALERTS_SQL = f"""
SELECT customer_id, window_start, window_end, txn_count, first_line_no, first_txn_id, first_card_id, first_amount
FROM ({_VELOCITY_DETAIL_SQL})
"""

CITY_CHANGE_ALERTS_SQL = f"""
SELECT line_no, customer_id, window_start, city, change_count FROM ({_CITY_CHANGE_DETAIL_SQL})
"""

CARD_FRAUD_ALERTS_SQL = f"""
WITH wl AS ({WATCHLIST_ALERTS_SQL}), lc AS ({LOST_CARD_ALERTS_SQL}),
ve AS ({_VELOCITY_DETAIL_SQL}), cc AS ({_CITY_CHANGE_DETAIL_SQL})
SELECT 'watchlist' AS rule, line_no, customer_id, txn_id, received_at, NULL::TIMESTAMPTZ AS window_start,
       NULL::BIGINT AS txn_count, NULL::BIGINT AS change_count FROM wl
UNION ALL SELECT 'lost_card', line_no, customer_id, txn_id, received_at, NULL, NULL, NULL FROM lc
UNION ALL SELECT 'velocity', first_line_no, customer_id, first_txn_id, first_received_at, window_start, txn_count, NULL
          FROM ve
UNION ALL SELECT 'city_change', line_no, customer_id, txn_id, received_at, window_start, NULL, change_count FROM cc
"""

ARRIVAL_TUMBLING_TOTALS_SQL = f"""
WITH {_DISTINCT_LINES}, w AS (SELECT *, {_bucket('received_at', 2)} AS ws FROM t)
SELECT customer_id, ws AS window_start, ws + INTERVAL 2 SECOND AS window_end,
       sum(amount)::BIGINT AS amount_sum, count(*) AS txn_count
FROM w GROUP BY customer_id, ws
"""

ARRIVAL_SLIDING_TOTALS_SQL = f"""
WITH {_DISTINCT_LINES}, w AS (SELECT *, epoch_us(received_at) // 1000000 + k AS s FROM t, range(-2, 1) r(k))
SELECT customer_id, to_timestamp(s) AS window_start, to_timestamp(s + 3) AS window_end,
       sum(amount)::BIGINT AS amount_sum, count(*) AS txn_count
FROM w GROUP BY customer_id, s
"""

ARRIVAL_SESSION_TOTALS_SQL = f"""
WITH {_DISTINCT_LINES},
g AS (SELECT *, lag(received_at) OVER (PARTITION BY customer_id ORDER BY received_at, line_no) AS p FROM t),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(received_at) - epoch_us(p) > 1000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY received_at, line_no ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT customer_id, min(received_at) AS session_start, max(received_at) + INTERVAL 1 SECOND AS session_end,
       sum(amount)::BIGINT AS amount_sum, count(*) AS txn_count
FROM s GROUP BY customer_id, sid
"""

AMOUNT_PARITY_SPLIT_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT 'all' AS route, line_no, NULL::INTEGER AS amount, NULL::VARCHAR AS amount_text FROM t
UNION ALL SELECT 'even', line_no, NULL, amount::VARCHAR FROM t WHERE amount % 2 = 0
UNION ALL SELECT 'odd', line_no, amount, NULL FROM t WHERE amount % 2 <> 0
"""


def _watermarked(window_seconds: int, delay_ms: int) -> str:
    return f"""
WITH {_DISTINCT_LINES},
m AS (SELECT *, max(ts) OVER (ORDER BY received_at, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL {delay_ms} MILLISECOND AS wm,
             {_bucket('ts', window_seconds)} AS ws FROM t)"""


LATE_CARD_ROWS_SQL = _watermarked(5, 3500) + """
SELECT line_no, customer_id, ts, ws AS window_start, wm AS watermark FROM m
WHERE ws + INTERVAL 7 SECOND <= wm
"""

DELAYED_WINDOW_AMOUNTS_SQL = _watermarked(10, 3500) + """
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, sum(amount)::BIGINT AS amount_sum,
       count(*) AS txn_count
FROM m WHERE wm IS NULL OR ws + INTERVAL 10 SECOND > wm GROUP BY ws
"""

ORDERED_TIME_WINDOW_COUNTS_SQL = _watermarked(5, 0) + """
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, count(*) AS txn_count,
       sum(amount)::BIGINT AS amount_sum
FROM m WHERE wm IS NULL OR ws + INTERVAL 5 SECOND > wm GROUP BY ws
"""

_BY_CUSTOMER = "OVER (PARTITION BY customer_id ORDER BY received_at, line_no ROWS UNBOUNDED PRECEDING)"

RUNNING_AMOUNT_SUM_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT customer_id, line_no, sum(amount) {_BY_CUSTOMER}::BIGINT AS running_sum FROM t
"""

RUNNING_AMOUNT_MIN_MAX_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT customer_id, line_no, min(amount) {_BY_CUSTOMER} AS running_min, max(amount) {_BY_CUSTOMER} AS running_max
FROM t
"""

RUNNING_AMOUNT_MIN_MAX_BY_SQL = f"""
WITH {_DISTINCT_LINES},
r AS (SELECT customer_id, line_no,
             min({{'k': amount, 'r': received_at, 'l': line_no, 't': txn_id, 'a': amount}}) {_BY_CUSTOMER} AS lo,
             min({{'k': -amount::BIGINT, 'r': received_at, 'l': line_no, 't': txn_id, 'a': amount}}) {_BY_CUSTOMER}
               AS hi
      FROM t)
SELECT customer_id, line_no, lo.l AS min_line_no, lo.t AS min_txn_id, lo.a AS min_amount,
       hi.l AS max_line_no, hi.t AS max_txn_id, hi.a AS max_amount FROM r
"""

RUNNING_AMOUNT_AVG_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT customer_id, line_no, count(*) {_BY_CUSTOMER} AS running_count, sum(amount) {_BY_CUSTOMER}::BIGINT AS running_sum,
       sum(amount) {_BY_CUSTOMER} / count(*) {_BY_CUSTOMER} AS running_avg,
       first_value(txn_id) {_BY_CUSTOMER} AS first_txn_id
FROM t
"""

_NUMBERED = f"""
WITH {_DISTINCT_LINES},
p AS (SELECT *, row_number() {_BY_CUSTOMER} AS pos, sum(amount) {_BY_CUSTOMER}::BIGINT AS cum FROM t)"""

EVERY_FIFTH_TOTAL_SQL = _NUMBERED + """
SELECT customer_id, line_no, pos AS position, cum AS cumulative_sum FROM p WHERE pos % 5 = 0
"""


def _chunk_sql(n: int, select: str) -> str:
    return _NUMBERED + f"""
, c AS (SELECT customer_id, (pos - 1) // {n} + 1 AS chunk_no, count(*) AS n, arg_max(line_no, pos) AS last_line_no,
               sum(amount)::BIGINT AS chunk_sum, min(amount) AS chunk_min, max(amount) AS chunk_max,
               list(amount ORDER BY pos) AS amounts
        FROM p GROUP BY ALL)
SELECT {select} FROM c WHERE n = {n}
"""


CHUNK_SUMS_OF_FIVE_SQL = _chunk_sql(5, "customer_id, chunk_no, last_line_no, chunk_sum")
CHUNK_BUFFERS_OF_TEN_SQL = _chunk_sql(10, "customer_id, chunk_no, amounts, chunk_sum")
CHUNK_MIN_MAX_OF_TEN_SQL = _chunk_sql(10, "customer_id, chunk_no, last_line_no, chunk_sum, chunk_min, chunk_max")
