"""The card-fraud checker as Structured Streaming queries.

Transactions arrive as files (or any streaming source with the card
transaction columns). Both reference lists are read once, before the first
transaction is checked, and joined as static tables. Each rule runs as its own
query and appends its alerts as UTF-8 text lines to rolling files under
``<out>/<rule>/``; together the four folders hold the union of the rules. Every
query keeps its progress and state in its own checkpoint folder, so a stop at
any point resumes without losing or repeating alerts.

- watchlist, lost_card: stateless stream-static semi joins.
- velocity: a windowed count per customer and 10-second arrival window,
  emitted when the watermark closes the window.
- city_change: a per-(customer, window) state of the last city and the number
  of changes so far, updated in arrival order; state is dropped when the
  watermark passes the window's end.

Repeated deliveries of a line carry the same arrival time, so duplicates are remembered
only while their window is open. The last two rules therefore read the transactions from
``<out>/checked``, where those whose window had closed before they came are marked as
late and give no alert of these rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from rivulet.schemas import CARD_TXNS
from rivulet.streaming.jobs import with_lateness

ALERT_FIELDS = ["rule", "line_no", "customer_id", "txn_id", "received_at", "window_start", "txn_count", "change_count"]

#: Arrival window of the velocity and city-change rules, in seconds.
WINDOW_SECONDS = 10

CHECKED = StructType([*CARD_TXNS.fields, StructField("closes_at", TimestampType()), StructField("late", BooleanType())])

_CITY_OUT = ("line_no long, customer_id string, window_start timestamp, city string, change_count long, "
             "txn_id string, received_at timestamp")
_CITY_STATE = "last_city string, changes long"


def alert_lines(alerts: DataFrame) -> DataFrame:
    """Alerts as one comma-separated text line each (empty text for null fields)."""
    def text(c: str):
        col = F.col(c)
        if c in ("received_at", "window_start"):
            col = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        return F.coalesce(col.cast("string"), F.lit(""))

    return alerts.select(F.concat_ws(",", *[text(c) for c in ALERT_FIELDS]).alias("value"))


def parse_alert_lines(lines: DataFrame) -> DataFrame:
    """Read alert lines back into typed columns."""
    parts = F.split("value", ",", -1)

    def field(i: int):
        return F.nullif(F.get(parts, i), F.lit(""))

    return lines.select(
        field(0).alias("rule"), field(1).cast("long").alias("line_no"), field(2).alias("customer_id"),
        field(3).alias("txn_id"), F.to_timestamp(field(4)).alias("received_at"),
        F.to_timestamp(field(5)).alias("window_start"), field(6).cast("long").alias("txn_count"),
        field(7).cast("long").alias("change_count"),
    )


def _city_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "line_no"])
    last, changes = state.get if state.exists else (None, 0)
    cities = rows["city"].fillna("").str.lower()
    previous = cities.shift(1)
    if last is not None:
        previous.iloc[0] = last
    changed = (previous.notna() & (previous != cities)).astype("int64")
    counts = changes + changed.cumsum()
    state.update((cities.iloc[-1], int(counts.iloc[-1])))
    window_end_ms = int(pd.Timestamp(rows["window_start"].iloc[0]).value // 1_000_000) + WINDOW_SECONDS * 1000
    state.setTimeoutTimestamp(window_end_ms)
    keep = counts >= 2
    out = rows.loc[keep, ["line_no", "customer_id", "window_start", "city", "txn_id", "received_at"]].copy()
    out["change_count"] = counts[keep].astype("int64")
    yield out[["line_no", "customer_id", "window_start", "city", "change_count", "txn_id", "received_at"]]


def _typed(df: DataFrame, rule: str) -> DataFrame:
    cols = {c: F.lit(None) for c in ALERT_FIELDS}
    cols["rule"] = F.lit(rule)
    for c in ALERT_FIELDS[1:]:
        if c in df.columns:
            cols[c] = F.col(c)
    types = {"line_no": "long", "txn_count": "long", "change_count": "long", "received_at": "timestamp",
             "window_start": "timestamp"}
    return df.select(*[(cols[c].cast(types[c]) if c in types else cols[c].cast("string")).alias(c)
                       for c in ALERT_FIELDS])


def with_closing_time(txns: DataFrame) -> DataFrame:
    """Add the end of each transaction's arrival window as ``closes_at``."""
    return txns.withColumn("closes_at", F.window("received_at", f"{WINDOW_SECONDS} seconds").end)


def fraud_alert_streams(txns: DataFrame, watched: DataFrame, lost: DataFrame,
                        delay_seconds: int = 10, on_time: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four rules over a streaming frame of card transactions.

    Velocity and city changes read ``on_time`` if given, with its ``closes_at``. They drop
    transactions whose window closed more than the delay ago."""
    # A window ends up to its length after its rows, so this watermark is never ahead of one on the arrival time.
    rows = (with_closing_time(txns) if on_time is None else on_time).withWatermark(
        "closes_at", f"{delay_seconds + WINDOW_SECONDS} seconds").dropDuplicates(["line_no", "closes_at"])
    window_start = F.timestamp_micros(F.unix_micros("closes_at") - WINDOW_SECONDS * 1_000_000)
    listed = watched.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    cards = lost.select("card_id").where(F.col("card_id").isNotNull()).distinct()
    # The list rules need no order: a transaction gives its alert however late it arrives.
    watch = txns.join(listed, "customer_id", "left_semi").dropDuplicates(["line_no"])
    lost_hits = txns.join(cards, "card_id", "left_semi").dropDuplicates(["line_no"])
    velocity = (
        rows.groupBy("customer_id", "closes_at")
        .agg(F.count(F.lit(1)).alias("txn_count"),
             F.min(F.struct("received_at", "line_no", "txn_id")).alias("first"))
        .where(F.col("txn_count") > 10)
        .select("customer_id", window_start.alias("window_start"), "txn_count",
                F.col("first.line_no").alias("line_no"), F.col("first.txn_id").alias("txn_id"),
                F.col("first.received_at").alias("received_at"))
    )
    city = (
        rows.withColumn("window_start", window_start)
        .groupBy("customer_id", "window_start")
        .applyInPandasWithState(_city_changes, _CITY_OUT, _CITY_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    return {
        "watchlist": _typed(watch, "watchlist"),
        "lost_card": _typed(lost_hits, "lost_card"),
        "velocity": _typed(velocity, "velocity"),
        "city_change": _typed(city, "city_change"),
    }


def start_fraud_alerts(
    spark: SparkSession, inbox: str, watched: DataFrame, lost: DataFrame, out_dir: str, checkpoint_root: str,
    delay_seconds: int = 10, files_per_batch: int | None = None, interval: str | None = None,
    refresh_lists: bool = False,
) -> list[StreamingQuery]:
    """Start the four rule queries over transaction files landing in ``inbox``.

    ``watched`` and ``lost`` are read (and cached) before any query starts. With
    ``refresh_lists`` they are not cached, so every micro-batch joins the lists
    as they are when it runs and later additions take effect.
    Without ``interval`` the queries read what is there and stop. One more query
    tells late transactions apart; :func:`read_late_transactions` gives them."""
    watched = watched.select("customer_id")
    lost = lost.select("card_id")
    if not refresh_lists:
        watched = watched.cache()
        lost = lost.cache()
        watched.count()
        lost.count()
    reader = spark.readStream.schema(CARD_TXNS).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    checked = f"{out_dir.rstrip('/')}/checked"
    marked = with_lateness(with_closing_time(reader.load(inbox)), "received_at", f"{delay_seconds} seconds", "closes_at")
    writer = marked.writeStream.format("parquet").option(
        "checkpointLocation", f"{checkpoint_root.rstrip('/')}/checked")
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    split = writer.start(checked)
    if not interval:
        split.awaitTermination()
    # Without a limit on files, each micro-batch reads whole micro-batches of the split.
    told = spark.readStream.schema(CHECKED).parquet(checked)
    streams = fraud_alert_streams(reader.load(inbox), watched, lost, delay_seconds, told.where("NOT late").drop("late"))
    queries = [split]
    for rule, alerts in streams.items():
        writer = (
            alert_lines(alerts).writeStream.format("text").outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{rule}")
        )
        writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
        queries.append(writer.start(f"{out_dir.rstrip('/')}/{rule}"))
    return queries


def read_late_transactions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The transactions that came too late for the velocity and city-change rules."""
    return spark.read.schema(CHECKED).parquet(f"{out_dir.rstrip('/')}/checked").where("late").drop("late", "closes_at")
