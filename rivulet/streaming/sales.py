"""The sales-transaction stream: decode the topic, quarantine bad messages with
their position, and keep the transactions table and its search-index requests
current, one micro-batch at a time.

Replayed deliveries repeat whole rows (same position and broker time) and count
once, however late they come. Every micro-batch writes its outputs under
``epoch=<id>`` folders that a replay of the same micro-batch overwrites, so a
stop at any point and a resume from the checkpoint neither lose nor repeat
anything. The current table takes, per transaction id, the record with the
latest broker time, then partition, then offset, over all micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.shop import (
    POSITION, RECORD_COLUMNS, SALES_TABLES, TOTAL, category_totals, daily_totals, decode_sales_messages, monthly_totals,
    sales_parts, split_valid,
)
from rivulet.schemas import SHOP_FEED
from rivulet.session import build_session, use_utc
from rivulet.sources.topics import bulk_index_lines, read_topic
from rivulet.streaming.merged import EPOCH, MergedTable

INDEX = "transactions"


def _merged_transactions(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("transaction_id").agg(F.max("_r").alias("_r"), F.sum("messages").alias("messages"), F.max(EPOCH).alias(EPOCH))
    return merged.select("transaction_id", "_r", "messages", EPOCH)


def stored_transactions(out_root: str) -> MergedTable:
    """The record with the highest position per transaction id, and how many messages carried it."""
    return MergedTable(f"{out_root.rstrip('/')}/transactions", _merged_transactions)


def _merged_sales(rows: DataFrame) -> DataFrame:
    keys = ["transaction_date", "category", "currency"]
    merged = rows.groupBy(*keys).agg(
        F.sum("amount").cast(TOTAL).alias("amount"), F.sum("transactions").alias("transactions"), F.max(EPOCH).alias(EPOCH))
    return merged.select(*keys, "amount", "transactions", EPOCH)


def stored_sales(out_root: str) -> MergedTable:
    """What micro-batches added to and took from the sales per day, category and currency."""
    return MergedTable(f"{out_root.rstrip('/')}/sales", _merged_sales)


def write_changed_tables(spark: SparkSession, out_root: str, epoch_id: int, write_table: Callable) -> None:
    """Pass on the rows of the sales tables that a micro-batch changed, and the keys that it emptied."""
    before, now = (stored_sales(out_root).read(spark, last) for last in (epoch_id - 1, epoch_id))
    new_tables = _tables_of(now)
    old_tables = _tables_of(before) if before is not None else {}
    for name, keys in SALES_TABLES.items():
        new, old = new_tables[name], old_tables.get(name)
        if old is None:
            write_table(name, keys, new)
        else:
            write_table(name, keys, new.exceptAll(old), old.select(keys).exceptAll(new.select(keys)))


def process_batch(batch: DataFrame, epoch_id: int, out_root: str, write_table: Callable | None = None) -> None:
    """Quarantine, transactions, changes of the sales totals and index requests of one micro-batch.

    ``write_table`` also gets the changed rows of the transactions table and the sales tables."""
    root = out_root.rstrip("/")
    decoded = decode_sales_messages(batch.dropDuplicates(POSITION)).persist()
    try:
        valid, quarantine = split_valid(decoded)
        quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/epoch={epoch_id}")
        latest = valid.groupBy("transaction_id").agg(
            F.max(F.struct("timestamp", "partition", "offset", *RECORD_COLUMNS)).alias("_r"),
            F.count(F.lit(1)).alias("messages"),
        )
        stored_transactions(root).add(latest, epoch_id)
    finally:
        decoded.unpersist()
    # The records that this micro-batch touches, as they were before it and as they are now.
    # An older message may arrive after a newer one, which then stays.
    touched = batch.sparkSession.read.parquet(f"{root}/transactions/epoch={epoch_id}").select("transaction_id", F.col("_r").alias("new"))
    before = stored_transactions(root).read(batch.sparkSession, epoch_id - 1)
    if before is None:
        records = touched.select("transaction_id", F.lit(None).cast(touched.schema["new"].dataType).alias("before"), F.col("new").alias("now"))
    else:
        records = touched.join(before.select("transaction_id", F.col("_r").alias("before")), "transaction_id", "left").select(
            "transaction_id", "before", F.greatest("before", "new").alias("now"))
    records = records.persist()
    try:
        signed = records.select(F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r")),
                                                  F.struct(F.lit(1).alias("sign"), F.col("now").alias("r")))).alias("s"))
        moved = signed.where(F.col("s.r").isNotNull()).select("s.sign", "s.r.*")
        stored_sales(root).add(sales_parts(moved), epoch_id)
        docs = records.select(*[F.col(f"now.{c}").alias(c) for c in RECORD_COLUMNS])
        bulk_index_lines(docs, INDEX, "transaction_id").write.mode("overwrite").text(f"{root}/index/epoch={epoch_id}")
        if write_table:
            write_table(INDEX, ["transaction_id"], docs)
            write_changed_tables(batch.sparkSession, root, epoch_id, write_table)
    finally:
        records.unpersist()


def start_sales_stream(
    feed: DataFrame, out_root: str, checkpoint: str, interval: str | None = None, write_table: Callable | None = None,
) -> StreamingQuery:
    """Run :func:`process_batch` over a streaming frame of topic records.

    To keep database tables current too, pass :func:`rivulet.sources.topics.database_tables`
    as ``write_table``."""
    distinct = feed.dropDuplicates(POSITION)
    writer = distinct.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: process_batch(batch, epoch_id, out_root, write_table)
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def start_sales_stream_from_files(
    spark: SparkSession, inbox: str, out_root: str, checkpoint: str, files_per_batch: int | None = None, write_table: Callable | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(SHOP_FEED).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return start_sales_stream(reader.load(inbox), out_root, checkpoint, write_table=write_table)


def current_transactions(spark: SparkSession, out_root: str) -> DataFrame:
    """The current record per transaction id over all micro-batches, and ``version``,
    the number of valid messages that carried the id."""
    merged = stored_transactions(out_root).read(spark)
    return merged.select(*[F.col(f"_r.{c}").alias(c) for c in RECORD_COLUMNS], F.col("messages").alias("version"))


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/quarantine").drop("epoch")


def _tables_of(parts: DataFrame) -> dict[str, DataFrame]:
    parts = parts.where("transactions > 0")
    return dict(zip(SALES_TABLES, (category_totals(parts), daily_totals(parts), monthly_totals(parts))))


def sales_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The sales tables as of the last committed micro-batch.

    Every micro-batch left the amounts it added and took out per day, category and
    currency, so a correction also leaves the totals that held it before."""
    return _tables_of(stored_sales(out_root).read(spark))


def main(argv: list[str] | None = None) -> None:
    """The packaged sales stream: ``python -m rivulet.streaming.sales INBOX OUT CHECKPOINT``
    reads topic-record files landing in INBOX (or, with ``--servers`` and
    ``--topic``, the topic itself from the earliest offset) and keeps OUT current."""
    import argparse

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("inbox")
    parser.add_argument("out")
    parser.add_argument("checkpoint")
    parser.add_argument("--servers")
    parser.add_argument("--topic", default="shop_transactions")
    parser.add_argument("--interval", help="keep running, with a micro-batch every interval")
    args = parser.parse_args(argv)
    spark = build_session(app_name="sales-stream")
    use_utc(spark)
    if args.servers:
        feed = read_topic(spark, args.servers, args.topic, "earliest")
    else:
        feed = spark.readStream.schema(SHOP_FEED).parquet(args.inbox)
    start_sales_stream(feed, args.out, args.checkpoint, interval=args.interval).awaitTermination()


if __name__ == "__main__":
    main()
