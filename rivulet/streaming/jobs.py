"""Structured Streaming jobs: picking up files as they land, a running average
that survives stops, and a keyed table sink where a replayed micro-batch
changes nothing.

Every query keeps its progress and state under a checkpoint folder, so a
restart resumes from the last committed micro-batch; ``availableNow`` runs read
everything present and stop, which is how scheduled incremental jobs run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.plans.trips import trip_stats
from rivulet.schemas import TRIPS
from rivulet.streaming.merged import EPOCH, MergedTable, latest_rows


def ingest_files(
    spark: SparkSession, inbox: str, sink: str, checkpoint: str, schema: T.StructType, fmt: str = "parquet",
    files_per_batch: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Append every new file of ``inbox`` to the Parquet folder ``sink`` exactly once.
    With ``interval`` the folder is watched for new files at that interval.

    The file source remembers which files it has read, and the file sink commits
    each micro-batch in its metadata log, so a stop at any point neither loses
    nor repeats rows. The schema is declared, never inferred."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(inbox)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start(sink)


def read_ingested(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows committed to an ingest sink (the metadata log hides partial writes)."""
    return spark.read.schema(schema).parquet(sink)


def write_keyed_batch(batch: DataFrame, epoch_id: int, table_root: str, keys: list[str] | None = None) -> None:
    """Write one micro-batch of changed rows as the folder ``epoch=<id>``.

    The sink creates and names these folders itself. A replayed micro-batch has
    the same id and content and replaces the folder its own earlier attempt
    wrote (possibly partly), so replays change nothing. With ``keys`` the folders are
    merged now and then, which keeps the table cheap to read."""
    root = table_root.rstrip("/")
    if keys:
        MergedTable(root, latest_rows(keys)).add(batch, epoch_id)
    else:
        batch.write.mode("overwrite").parquet(f"{root}/{EPOCH}={epoch_id}")


def ensure_keyed_table(spark: SparkSession, table_root: str, schema: T.StructType | str) -> None:
    """Create the keyed table (an empty first version with the declared schema) if
    it does not exist yet, so readers find it before the first micro-batch."""
    try:
        spark.read.parquet(table_root)
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(
            f"{table_root.rstrip('/')}/{EPOCH}=-1"
        )


def read_keyed_table(
    spark: SparkSession, table_root: str, keys: list[str], snapshot: str | None = None, snapshot_epoch: int = -1
) -> DataFrame:
    """The current table: for every key, its row from the latest micro-batch.

    Of a table written with its keys this reads the merged folders.
    With a ``snapshot`` written by :func:`compact_keyed_table` up to
    ``snapshot_epoch``, only the micro-batch folders after it are read (the
    epoch filter prunes the older folders), so reads stay proportional to the
    snapshot plus the recent batches."""
    if snapshot is None:
        table = MergedTable(table_root.rstrip("/"), latest_rows(keys)).read(spark)
        if table is None:
            raise FileNotFoundError(f"{table_root} holds no micro-batch yet")
        return table.drop(EPOCH)
    recent = spark.read.parquet(table_root).where(F.col(EPOCH) > snapshot_epoch)
    return latest_rows(keys)(spark.read.parquet(snapshot).unionByName(recent)).drop(EPOCH)


def compact_keyed_table(
    spark: SparkSession, table_root: str, keys: list[str], upto_epoch: int, snapshot: str,
    previous_snapshot: str | None = None, previous_epoch: int = -1,
) -> None:
    """Write the table as of ``upto_epoch`` (one row per key, tagged with its epoch)
    to the new folder ``snapshot``, starting from an earlier snapshot if given.
    Micro-batch folders are left as they are."""
    rows = spark.read.parquet(table_root).where(F.col(EPOCH) <= upto_epoch)
    if previous_snapshot is not None:
        rows = rows.where(F.col(EPOCH) > previous_epoch).unionByName(spark.read.parquet(previous_snapshot))
    values = [c for c in rows.columns if c not in keys and c != EPOCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, EPOCH), EPOCH).alias("_row"))
    latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*values, EPOCH]]).write.mode(
        "errorifexists").parquet(snapshot)


def running_average(txns: DataFrame) -> DataFrame:
    """Per customer: transactions, amount total and average, each delivered line
    counted once, however late it arrives. The line numbers seen stay in the state."""
    distinct = txns.dropDuplicates(["line_no"])
    totals = distinct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("long").alias("amount_sum")
    )
    return totals.withColumn("amount_avg", F.col("amount_sum").cast("double") / F.col("txn_count").cast("double"))


def start_running_average(
    spark: SparkSession, inbox: str, schema: T.StructType, table_root: str, checkpoint: str,
    files_per_batch: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Run :func:`running_average` over transaction files landing in ``inbox``; every
    micro-batch upserts its changed customers into the keyed table at ``table_root``.

    With ``interval`` the query keeps running and checkpoints every interval;
    without it, it reads what is there and stops."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = running_average(reader.load(inbox))
    return start_keyed_totals(updates, ["customer_id"], table_root, checkpoint, interval)


def start_keyed_totals(totals: DataFrame, keys: list[str], table_root: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Upsert the rows of a streaming aggregate into a keyed table whenever they change.

    With ``interval`` the query looks for new input every interval; without it, it
    reads what is there and stops."""
    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch_id: write_keyed_batch(batch, epoch_id, table_root, keys))
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def start_word_count(spark: SparkSession, inbox: str, table_root: str, checkpoint: str, prefix: str = "N",
                     interval: str | None = None) -> StreamingQuery:
    """Count the lines that start with ``prefix`` in the text files landing in ``inbox``."""
    lines = spark.readStream.option("lineSep", "\n").text(inbox).where(F.col("value").startswith(prefix))
    counts = lines.groupBy(F.col("value").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    return start_keyed_totals(counts, ["word"], table_root, checkpoint, interval)


def start_trip_stats(spark: SparkSession, inbox: str, table_root: str, checkpoint: str,
                     interval: str | None = None) -> StreamingQuery:
    """Keep the trip statistics current as trip files land in ``inbox``."""
    stats = trip_stats(spark.readStream.schema(TRIPS).parquet(inbox))
    return start_keyed_totals(stats, ["statistic", "name"], table_root, checkpoint, interval)


def _told_late(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    watermark = state.getCurrentWatermarkMs() * 1000
    for rows in batches:
        at = pd.to_numeric(rows["at"])
        yield rows[["row"]].assign(late=at.notna() & (at <= watermark))


def with_lateness(rows: DataFrame, time: str, delay: str, closes: str | None = None) -> DataFrame:
    """A stream's rows with ``late``: whether the watermark of
    their micro-batch had reached their time, or the time in ``closes`` if given.

    Stateful queries with the same delay that read the rows not late, whole
    micro-batches at a time, drop none of them."""
    # Numbers and times travel as text, which keeps nulls and large values exact.
    moments = {f.name for f in rows.schema if isinstance(f.dataType, T.TimestampType)}
    texts = [(F.unix_micros(c) if c in moments else F.col(c)).cast("string").alias(c) for c in rows.columns]
    packed = rows.withWatermark(time, delay).select(
        time, F.unix_micros(closes or time).cast("string").alias("at"), F.to_json(F.struct(*texts)).alias("row"))
    told = packed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(64))).groupBy("part").applyInPandasWithState(
        _told_late, "row string, late boolean", "unused int", "append", GroupStateTimeout.NoTimeout)
    read = F.from_json("row", T.StructType([T.StructField(c, T.StringType()) for c in rows.columns]))
    told = told.select(read.alias("row"), "late")
    return told.select(*[
        (F.timestamp_micros(F.col("row")[f.name].cast("long")) if f.name in moments else F.col("row")[f.name].cast(f.dataType)).alias(f.name)
        for f in rows.schema], "late")
