"""Market-move reports over exchange trades: per-symbol minute reports with the
change of both highs from the previous active minute, large-move alerts over
5-minute windows, and unkeyed traded volume per tumbling, sliding and session
window.

A trade is valid when ``date`` is exactly ``dd/MM/yyyy`` naming a real day,
``time`` is exactly ``HH:mm:ss`` within the day, and price and volume are
present; its time is read as UTC. Invalid trades are set aside.

Scale notes: every report first aggregates trades into (symbol, window) rows
with partial aggregation, so a hot symbol costs one partial row per task and
window. The comparison with the previous window is an analytic window over
those aggregated rows, whose number per symbol is bounded by the time span
(minutes in the data), not by the number of trades. Unkeyed sessions are built from
totals per second, hour by hour, and stitched where hours meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import utc_timestamp_from_parts
from rivulet.operators.sessions import session_totals
from rivulet.session import use_utc
from rivulet.sources.files import write_lines
from rivulet.sources.tables import read_table

#: Size and slide of the unkeyed volume windows, and the seconds without trades that end a session.
TUMBLING, SLIDING, SESSION_GAP = ("5 seconds",), ("4 seconds", "2 seconds"), 1


def clean_trades(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid trades with ``trade_ts``, trades set aside)."""
    ts = utc_timestamp_from_parts(F.col("date"), F.col("time"))
    marked = trades.withColumn("trade_ts", ts)
    ok = F.col("trade_ts").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    return marked.where(ok), marked.where(~ok).drop("trade_ts")


def _pct_change(current: str, previous: str):
    prev = F.col(previous)
    change = (F.col(current) - prev) / prev * 100.0
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(change)


def window_summaries(trades: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per symbol and window: trade-time range, price range and volume range of valid trades."""
    valid, _ = clean_trades(trades)
    windows = valid.groupBy("symbol", F.window("trade_ts", size).alias("w")).agg(
        F.min("trade_ts").alias("first_trade_ts"), F.max("trade_ts").alias("last_trade_ts"),
        F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.max("volume").alias("high_volume"), F.min("volume").alias("low_volume"),
    )
    return windows.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *[c for c in windows.columns if c not in ("symbol", "w")])


def with_changes(summaries: DataFrame) -> DataFrame:
    """Add the percent change of both highs from the symbol's previous window with trades."""
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    with_prev = summaries.withColumn("_pp", F.lag("high_price").over(by_symbol)).withColumn(
        "_pv", F.lag(F.col("high_volume").cast("double")).over(by_symbol)
    )
    return with_prev.select(
        "symbol", "window_start", "window_end",
        "first_trade_ts", "last_trade_ts", "high_price", "low_price", "high_volume", "low_volume",
        _pct_change("high_price", "_pp").alias("price_change_pct"),
        _pct_change("high_volume", "_pv").alias("volume_change_pct"),
    )


def price_report(trades: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per symbol and window: trade-time range, price and volume range, and the
    percent change of both highs from the symbol's previous window with trades."""
    return with_changes(window_summaries(trades, size))


def large_move_alerts(trades: DataFrame, size: str = "5 minutes", pct: float = 5.0) -> DataFrame:
    """Windows whose high price moved by strictly more than ``pct`` percent from the
    symbol's previous window with trades; a symbol's first window never alerts."""
    valid, _ = clean_trades(trades)
    windows = valid.groupBy("symbol", F.window("trade_ts", size).alias("w")).agg(
        F.min(F.struct((-F.col("price")).alias("k"), F.col("trade_ts").alias("ts"))).alias("_top"),
    )
    windows = windows.select("symbol", "w", (-F.col("_top.k")).alias("high_price"),
                             F.col("_top.ts").alias("high_first_ts"))
    by_symbol = Window.partitionBy("symbol").orderBy("w.start")
    with_prev = windows.withColumn("prev_high", F.lag("high_price").over(by_symbol))
    change = (F.col("high_price") - F.col("prev_high")) / F.col("prev_high") * 100.0
    alerts = with_prev.where(F.col("prev_high").isNotNull() & (F.col("prev_high") > 0)).withColumn("change_pct", change)
    return alerts.where(F.abs("change_pct") > pct).select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "prev_high", "high_price", "change_pct", "high_first_ts",
    )


def volume_per_window(trades: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Unkeyed traded volume per tumbling (or sliding) window of trade time."""
    valid, _ = clean_trades(trades)
    window = F.window("trade_ts", size, slide) if slide else F.window("trade_ts", size)
    return valid.groupBy(window.alias("w")).agg(F.sum("volume").cast("long").alias("volume_sum")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "volume_sum"
    )


def second_totals(valid: DataFrame) -> DataFrame:
    """Volume and number of valid trades per second, the finest time a trade has."""
    return valid.groupBy("trade_ts").agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades"))


def window_volumes(seconds: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Volume and number of trades per tumbling (or sliding) window, from totals per second."""
    window = F.window("trade_ts", size, slide) if slide else F.window("trade_ts", size)
    return seconds.groupBy(window.alias("w")).agg(F.sum("volume").alias("volume_sum"), F.sum("trades").alias("trade_count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "volume_sum", "trade_count")


def session_volumes(seconds: DataFrame, gap_seconds: float = SESSION_GAP) -> DataFrame:
    """Volume and number of trades per activity session, from totals per second."""
    found = session_totals(seconds, [], "trade_ts", gap_seconds, {"volume_sum": F.col("volume"), "trade_count": F.col("trades")})
    return found.withColumnsRenamed({"session_start": "window_start", "session_end": "window_end"})


def volumes(seconds: DataFrame) -> DataFrame:
    """Tumbling, sliding and session volumes in one table, from totals per second."""
    parts = {"tumbling": window_volumes(seconds, *TUMBLING), "sliding": window_volumes(seconds, *SLIDING), "session": session_volumes(seconds)}
    return reduce(DataFrame.unionByName, [part.select(F.lit(kind).alias("kind"), "*") for kind, part in parts.items()])


def volume_sessions(trades: DataFrame, gap_seconds: float = SESSION_GAP) -> DataFrame:
    """Unkeyed traded volume per activity session: a new session starts after more
    than ``gap_seconds`` without trades of any symbol."""
    found = session_volumes(second_totals(clean_trades(trades)[0]), gap_seconds)
    return found.withColumnsRenamed({"window_start": "session_start", "window_end": "session_end"})


def write_report_lines(report: DataFrame, path: str) -> None:
    """Write a report as comma-separated UTF-8 text lines, one per row."""
    write_lines(report, path, report.columns, ",")


# ---------------------------------------------------------------- jobs over the tables

def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trades")


def trade_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades set aside for a malformed date or time or a missing price or volume."""
    return clean_trades(_trades(spark, tables_dir))[1]


def price_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute: trade range and change of both highs."""
    return price_report(_trades(spark, tables_dir))


def large_move_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose 5-minute high moved more than 5%."""
    return large_move_alerts(_trades(spark, tables_dir))


def trade_volume_tumbling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume per 5-second window."""
    return volume_per_window(_trades(spark, tables_dir), "5 seconds")


def trade_volume_sliding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume over 4-second windows every 2 seconds."""
    return volume_per_window(_trades(spark, tables_dir), "4 seconds", "2 seconds")


def trade_volume_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume per activity session (1-second gap)."""
    return volume_sessions(_trades(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_VALID_TRADES = r"""
v AS (SELECT symbol, price, volume,
             try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M:%S') AS t
      FROM trades
      WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND price IS NOT NULL AND volume IS NOT NULL),
g AS (SELECT symbol, price, volume, t AT TIME ZONE 'UTC' AS ts FROM v WHERE t IS NOT NULL)"""


def _bucket(seconds: int) -> str:
    return f"to_timestamp(epoch_us(ts) // {seconds * 1_000_000} * {seconds})"


PRICE_REPORT_SQL = f"""
WITH {_VALID_TRADES},
w AS (SELECT symbol, {_bucket(60)} AS ws, min(ts) AS first_trade_ts, max(ts) AS last_trade_ts,
             max(price) AS high_price, min(price) AS low_price, max(volume) AS high_volume, min(volume) AS low_volume
      FROM g GROUP BY ALL),
p AS (SELECT *, lag(high_price) OVER (PARTITION BY symbol ORDER BY ws) AS pp,
             lag(high_volume::DOUBLE) OVER (PARTITION BY symbol ORDER BY ws) AS pv FROM w)
SELECT symbol, ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, first_trade_ts, last_trade_ts,
       high_price, low_price, high_volume, low_volume,
       CASE WHEN pp IS NULL OR pp = 0 THEN 0.0 ELSE (high_price - pp) / pp * 100.0 END AS price_change_pct,
       CASE WHEN pv IS NULL OR pv = 0 THEN 0.0 ELSE (high_volume - pv) / pv * 100.0 END AS volume_change_pct
FROM p
"""

LARGE_MOVE_ALERTS_SQL = f"""
WITH {_VALID_TRADES},
w AS (SELECT symbol, {_bucket(300)} AS ws, max(price) AS high_price,
             min(ts) FILTER (WHERE price = hp) AS high_first_ts
      FROM (SELECT *, max(price) OVER (PARTITION BY symbol, {_bucket(300)}) AS hp FROM g) GROUP BY ALL),
p AS (SELECT *, lag(high_price) OVER (PARTITION BY symbol ORDER BY ws) AS prev_high FROM w)
SELECT symbol, ws AS window_start, ws + INTERVAL 300 SECOND AS window_end, prev_high, high_price,
       (high_price - prev_high) / prev_high * 100.0 AS change_pct, high_first_ts
FROM p WHERE prev_high IS NOT NULL AND prev_high > 0 AND abs((high_price - prev_high) / prev_high * 100.0) > 5
"""

TRADE_VOLUME_TUMBLING_SQL = f"""
WITH {_VALID_TRADES}
SELECT {_bucket(5)} AS window_start, {_bucket(5)} + INTERVAL 5 SECOND AS window_end, sum(volume)::BIGINT AS volume_sum
FROM g GROUP BY ALL
"""

TRADE_VOLUME_SLIDING_SQL = f"""
WITH {_VALID_TRADES}, s AS (SELECT volume, epoch_us(ts) // 2000000 * 2 - k AS st FROM g, (VALUES (0), (2)) r(k))
SELECT to_timestamp(st) AS window_start, to_timestamp(st + 4) AS window_end, sum(volume)::BIGINT AS volume_sum
FROM s GROUP BY st
"""

TRADE_VOLUME_SESSIONS_SQL = f"""
WITH {_VALID_TRADES},
o AS (SELECT ts, volume, lag(ts) OVER (ORDER BY ts) AS p FROM g),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(ts) - epoch_us(p) > 1000000 THEN 1 ELSE 0 END)
                OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT min(ts) AS session_start, max(ts) + INTERVAL 1 SECOND AS session_end, sum(volume)::BIGINT AS volume_sum,
       count(*) AS trade_count
FROM s GROUP BY sid
"""

TRADE_VOLUMES_SQL = f"""
WITH {_VALID_TRADES},
o AS (SELECT ts, volume, lag(ts) OVER (ORDER BY ts) AS p FROM g),
n AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(ts) - epoch_us(p) > 1000000 THEN 1 ELSE 0 END)
                OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT 'tumbling' AS kind, {_bucket(5)} AS window_start, {_bucket(5)} + INTERVAL 5 SECOND AS window_end,
       sum(volume)::BIGINT AS volume_sum, count(*) AS trade_count FROM g GROUP BY ALL
UNION ALL
SELECT 'sliding', to_timestamp(st), to_timestamp(st + 4), sum(volume)::BIGINT, count(*)
FROM (SELECT volume, epoch_us(ts) // 2000000 * 2 - k AS st FROM g, (VALUES (0), (2)) r(k)) GROUP BY st
UNION ALL
SELECT 'session', min(ts), max(ts) + INTERVAL 1 SECOND, sum(volume)::BIGINT, count(*) FROM n GROUP BY sid
"""
