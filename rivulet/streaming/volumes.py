"""Traded volume as a stream that stays right however late trades land.

The stream stores volume and number of trades per second. Tumbling and sliding windows
and activity sessions are all sums over these seconds, so a late trade only adds to its
second: no window has to be kept open, and no state is shared by all trades. After each
micro-batch the totals that it changed are given out again. A late trade may join two
sessions; the joined one is then given out and the other withdrawn.

With ``keep_open`` windows close for good some time after the latest trade seen. Trades
that come later are set aside: totals, trades set aside and rejected trades together
account for every trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.market import SESSION_GAP, SLIDING, TUMBLING, clean_trades, second_totals, session_volumes, volumes, window_volumes
from rivulet.schemas import TRADES
from rivulet.streaming.merged import EPOCH, MergedTable, latest_rows

KEYS = ["kind", "window_start"]
#: No window that a trade changes reaches further from it, in microseconds.
REACH = 10_000_000


def _merged_seconds(rows: DataFrame) -> DataFrame:
    summed = rows.groupBy("trade_ts").agg(F.sum("volume").alias("volume"), F.sum("trades").alias("trades"), F.max(EPOCH).alias(EPOCH))
    return summed.select("trade_ts", "volume", "trades", EPOCH)


def stored_seconds(out_root: str) -> MergedTable:
    return MergedTable(f"{out_root.rstrip('/')}/seconds", _merged_seconds)


def given_totals(out_root: str) -> MergedTable:
    return MergedTable(f"{out_root.rstrip('/')}/totals", latest_rows(KEYS))


def _between(time: str, first: int, last: int) -> Column:
    return F.col(time).between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))


def _changed_totals(spark: SparkSession, out_root: str, epoch_id: int) -> DataFrame | None:
    """The totals that differ from those given out before; withdrawn sessions have none."""
    seconds = stored_seconds(out_root).read(spark, epoch_id)
    new = spark.read.parquet(f"{out_root.rstrip('/')}/seconds/{EPOCH}={epoch_id}").select("trade_ts")
    low, high = new.agg(F.unix_micros(F.min("trade_ts")), F.unix_micros(F.max("trade_ts"))).first()
    if low is None:
        return None
    near = seconds.where(_between("trade_ts", low - REACH, high + REACH))
    windows = None
    for kind, size in (("tumbling", TUMBLING), ("sliding", SLIDING)):
        touched = new.select(F.window("trade_ts", *size).start.alias("window_start")).distinct()
        part = window_volumes(near, *size).join(touched, "window_start", "left_semi").select(F.lit(kind).alias("kind"), "*")
        windows = part if windows is None else windows.unionByName(part)

    given = given_totals(out_root).read(spark, epoch_id - 1)
    if given is None:
        return windows.unionByName(session_volumes(near).select(F.lit("session").alias("kind"), "*"))
    # Sessions can change only where a new second touches them, so all others keep out of this.
    old = given.where("kind = 'session' AND trade_count IS NOT NULL").where(
        (F.col("window_end") >= F.timestamp_micros(F.lit(low)))
        & (F.col("window_start") <= F.timestamp_micros(F.lit(high + SESSION_GAP * 1_000_000)))).drop(EPOCH)
    first, last = old.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_end"))).first()
    within = _between("trade_ts", min(low, first or low), max(high, last or high))
    now = session_volumes(seconds.where(within)).select(F.lit("session").alias("kind"), "*")
    withdrawn = old.join(now, KEYS, "left_anti").select(*KEYS, "window_end", *[F.lit(None).cast("long").alias(c) for c in ("volume_sum", "trade_count")])
    changed = now.join(old, now.columns, "left_anti")
    return windows.unionByName(changed).unionByName(withdrawn)


def valid_until(keep_open: str) -> Column:
    """When the 5-second window of a trade closes for good."""
    second = F.window("trade_ts", *TUMBLING)
    return second.end + F.expr(f"INTERVAL {keep_open}")


def process_batch(batch: DataFrame, epoch_id: int, out_root: str, keep_open: str | None = None) -> None:
    """Add the trades of one micro-batch, and give out the totals that they change."""
    spark, root = batch.sparkSession, out_root.rstrip("/")
    valid, rejected = clean_trades(batch)
    rejected.write.mode("overwrite").parquet(f"{root}/rejects/{EPOCH}={epoch_id}")
    if keep_open:
        before = stored_seconds(root).read(spark, epoch_id - 1)
        newest = before.agg(F.unix_micros(F.max("trade_ts"))).first()[0] if before is not None else None
        closed = valid_until(keep_open) <= F.timestamp_micros(F.lit(newest).cast("long"))
        late = F.coalesce(closed, F.lit(False))
        valid.where(late).write.mode("overwrite").parquet(f"{root}/late/{EPOCH}={epoch_id}")
        valid = valid.where(~late)
    stored_seconds(root).add(second_totals(valid), epoch_id)
    changed = _changed_totals(spark, root, epoch_id)
    if changed is not None:
        given_totals(root).add(changed, epoch_id)


def start_trade_volumes(
    spark: SparkSession, inbox: str, out_root: str, checkpoint: str, keep_open: str | None = None, files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep all traded volumes current as trade files land in ``inbox``.

    ``keep_open``, such as ``10 minutes``, is how long after its end a 5-second window
    still takes trades; without it every trade counts."""
    reader = spark.readStream.schema(TRADES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(inbox).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: process_batch(batch, epoch_id, out_root, keep_open))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_volumes(spark: SparkSession, out_root: str) -> DataFrame:
    """All current totals, worked out from the stored seconds."""
    return volumes(stored_seconds(out_root).read(spark))


def read_given_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The totals as last given out, without withdrawn sessions."""
    return given_totals(out_root).read(spark).where("trade_count IS NOT NULL").drop(EPOCH)


def read_late_trades(spark: SparkSession, out_root: str) -> DataFrame:
    """The trades that came after their windows had closed for good."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/late").drop(EPOCH)
