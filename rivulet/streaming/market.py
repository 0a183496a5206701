"""Market reports as streams: the minute price report with the change from each
symbol's previous window, and large-move alerts.

The price report takes trades however late they land. Large moves are checked when a
window closes; trades behind a closed window are set aside. Traded volumes are in
:mod:`rivulet.streaming.volumes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.market import clean_trades, window_summaries, with_changes
from rivulet.schemas import TRADES
from rivulet.streaming.jobs import read_keyed_table, with_lateness, write_keyed_batch
from rivulet.streaming.merged import EPOCH, MergedTable, latest_rows

REPORT_KEYS = ["symbol", "window_start"]
MOVE_FIELDS = ["symbol", "window_start", "window_end", "prev_high", "high_price", "change_pct", "high_first_ts"]


def start_price_report(spark: SparkSession, inbox: str, out_root: str, checkpoint: str, size: str = "1 minute",
                       interval: str | None = None) -> StreamingQuery:
    """Keep the ranges of every symbol and window current as trade files land in ``inbox``.

    A late trade updates its window, so the state keeps one row per symbol and window."""
    summaries = window_summaries(spark.readStream.schema(TRADES).parquet(inbox), size)
    writer = summaries.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: write_keyed_batch(batch, epoch_id, f"{out_root.rstrip('/')}/windows", REPORT_KEYS))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_price_report(spark: SparkSession, out_root: str) -> DataFrame:
    """The minute price report over everything that has landed so far."""
    return with_changes(read_keyed_table(spark, f"{out_root.rstrip('/')}/windows", REPORT_KEYS))


def start_trade_rejects(spark: SparkSession, inbox: str, sink: str, checkpoint: str,
                        interval: str | None = None) -> StreamingQuery:
    """Set aside the landing trades whose date, time, price or volume is invalid."""
    _, rejected = clean_trades(spark.readStream.schema(TRADES).parquet(inbox))
    writer = rejected.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start(sink)


def _alert_batch(batch: DataFrame, epoch_id: int, out_root: str, pct: float) -> None:
    spark = batch.sparkSession
    root = out_root.rstrip("/")
    rows = batch.withColumn("_old", F.lit(False))
    last = MergedTable(f"{root}/last", latest_rows(["symbol"]))
    previous = last.read(spark, epoch_id - 1)
    if previous is not None:
        rows = rows.unionByName(previous.drop(EPOCH).withColumn("_old", F.lit(True)), allowMissingColumns=True)
    with_prev = rows.withColumn("prev_high", F.lag("high_price").over(Window.partitionBy("symbol").orderBy("window_start")))
    current = with_prev.where(~F.col("_old")).persist()
    try:
        change = (F.col("high_price") - F.col("prev_high")) / F.col("prev_high") * 100.0
        alerts = current.where(F.col("prev_high").isNotNull() & (F.col("prev_high") > 0)).withColumn("change_pct", change)
        alerts = alerts.where(F.abs("change_pct") > pct).select(*MOVE_FIELDS)
        alerts.write.mode("overwrite").parquet(f"{root}/alerts/{EPOCH}={epoch_id}")
        alerts.select(F.concat_ws(",", *MOVE_FIELDS)).write.mode("overwrite").text(f"{root}/lines/{EPOCH}={epoch_id}")
        newest = current.groupBy("symbol").agg(F.max_by(F.struct("window_start", "high_price"), "window_start")
                                               .alias("_r"))
        last.add(newest.select("symbol", "_r.*"), epoch_id)
    finally:
        current.unpersist()


def start_large_move_alerts(spark: SparkSession, inbox: str, out_root: str, checkpoint: str,
                            size: str = "5 minutes", pct: float = 5.0, delay: str = "3500 milliseconds",
                            interval: str | None = None) -> StreamingQuery:
    """Large-move alerts as a stream: each 5-minute window is compared, once closed,
    with the symbol's previous window with trades. Alerts are written as text lines too,
    under ``lines``.

    Trades whose window had closed are set aside; :func:`read_late_trades` gives them.
    With ``interval`` the query that tells them apart runs on beside the returned one,
    among ``spark.streams.active``."""
    valid, _ = clean_trades(spark.readStream.schema(TRADES).parquet(inbox))
    checked = with_lateness(valid.withColumn("closes_at", F.window("trade_ts", size).end), "trade_ts", delay, "closes_at")
    folder = f"{out_root.rstrip('/')}/checked"
    writer = checked.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint.rstrip('/')}-checked")
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    split = writer.start(folder)
    if not interval:
        split.awaitTermination()
    on_time = spark.readStream.schema(checked.schema).parquet(folder).where("NOT late")
    windows = (
        on_time.withWatermark("trade_ts", delay)
        .groupBy("symbol", F.window("trade_ts", size).alias("w"))
        .agg(F.min(F.struct((-F.col("price")).alias("k"), F.col("trade_ts").alias("ts"))).alias("_top"))
        .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                (-F.col("_top.k")).alias("high_price"), F.col("_top.ts").alias("high_first_ts"))
    )
    writer = windows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: _alert_batch(batch, epoch_id, out_root, pct))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_large_move_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """Every alert raised so far."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/alerts").drop("epoch")


def read_late_trades(spark: SparkSession, out_root: str) -> DataFrame:
    """The trades that came after their window had closed for the large-move alerts."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/checked").where("late").drop("late", "closes_at")
