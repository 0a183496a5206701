"""Wiki change events as a stream.

One job reads the feed once and feeds five outputs: valid events go to a topic keyed by
event id and into the search index, events per server are counted in 5-minute windows,
events without metadata are reported and malformed ones set aside. The counts can also
run alone.

Redelivered events (same event id) are published again but indexed and counted once,
however late they come. A repeated micro-batch replaces what its earlier attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.columns import epoch_instant
from rivulet.plans.wiki import route_changes, valid_changes
from rivulet.schemas import WIKI_FEED
from rivulet.sources.topics import bulk_index_lines, create_index_request
from rivulet.streaming.jobs import write_keyed_batch
from rivulet.streaming.merged import EPOCH, MergedTable, latest_rows

KEYS = ["server_name", "window_start"]
INDEX = "wikimedia"


def counted_events(valid: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Event id, server and event-time window of valid events that have a time."""
    rows = valid.select(
        "event_key",
        F.try_variant_get(F.col("_v"), "$.server_name", "string").alias("server_name"),
        epoch_instant(F.try_variant_get(F.col("_v"), "$.timestamp", "bigint")).alias("event_ts"),
    ).where(F.col("event_ts").isNotNull())
    return rows.withColumn("w", F.window("event_ts", size))


def window_count_updates(feed: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Streaming counts of distinct events per server and event-time window.

    Events count however late they arrive: the ids seen stay in the state."""
    distinct = counted_events(valid_changes(feed), size).dropDuplicates(["event_key"])
    counts = distinct.groupBy("server_name", "w").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.select("server_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "event_count")


def start_window_counts(
    spark: SparkSession, inbox: str, table_root: str, checkpoint: str, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Update-mode window counts over wiki-feed files landing in ``inbox``."""
    reader = spark.readStream.schema(WIKI_FEED).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = window_count_updates(reader.load(inbox))
    return (
        updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch_id: write_keyed_batch(batch, epoch_id, table_root, KEYS))
        .trigger(availableNow=True).start()
    )


def _earliest_deliveries(rows: DataFrame) -> DataFrame:
    first = rows.groupBy("event_key").agg(F.min(F.struct("received_at", "data")).alias("first"), F.max(EPOCH).alias(EPOCH))
    return first.select("event_key", "first.received_at", "first.data", EPOCH)


def stored_index(out_root: str) -> MergedTable:
    """What the search index holds: each event's earliest delivery."""
    return MergedTable(f"{out_root.rstrip('/')}/index", _earliest_deliveries)


def stored_events(out_root: str) -> MergedTable:
    """Different events per server and window."""
    return MergedTable(f"{out_root.rstrip('/')}/counted", latest_rows(["event_key", *KEYS]))


def _process_batch(batch: DataFrame, epoch_id: int, out_root: str, publish: Callable[[DataFrame], None] | None) -> None:
    root, spark = out_root.rstrip("/"), batch.sparkSession
    routed = route_changes(batch).persist()
    try:
        valid = routed.where("route = 'valid'")
        records = valid.select(F.col("event_key").alias("key"), F.col("data").alias("value"), "received_at")
        records.write.mode("overwrite").parquet(f"{root}/topic/{EPOCH}={epoch_id}")
        if publish:
            publish(records)
        for route in ("no_meta", "malformed"):
            rows = routed.where(F.col("route") == route).select("received_at", "data")
            rows.write.mode("overwrite").parquet(f"{root}/{route}/{EPOCH}={epoch_id}")

        index = stored_index(root)
        before = index.read(spark, epoch_id - 1)
        create = create_index_request(INDEX, [] if before is None else [INDEX])
        if create:
            spark.createDataFrame([(" ".join(create),)], "value string").write.mode("overwrite").text(f"{root}/requests/create")
        docs = _earliest_deliveries(valid.select("event_key", "received_at", "data", F.lit(epoch_id).alias(EPOCH))).drop(EPOCH)
        if before is not None:  # an earlier delivery of a known event changes its document, a later one doesn't
            known = before.select("event_key", F.struct("received_at", "data").alias("known"))
            docs = docs.join(known, "event_key", "left").where("known IS NULL OR struct(received_at, data) < known").drop("known")
        bulk_index_lines(docs, INDEX, "event_key").write.mode("overwrite").text(f"{root}/requests/{EPOCH}={epoch_id}")
        index.add(docs, epoch_id)
        events = counted_events(valid).select("event_key", "server_name", F.col("w.start").alias("window_start")).distinct()
        stored_events(root).add(events, epoch_id)
    finally:
        routed.unpersist()


def start_wiki_changes(
    spark: SparkSession, inbox: str, out_root: str, checkpoint: str, publish: Callable[[DataFrame], None] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the whole job over wiki-feed files landing in ``inbox``.

    ``publish`` gets the ``(key, value)`` records of each micro-batch, for example to pass
    them to :func:`rivulet.sources.topics.write_topic`; they are kept under ``topic`` in any
    case. The requests to the search index, with the one that creates it, are left as lines under ``requests``."""
    writer = spark.readStream.schema(WIKI_FEED).parquet(inbox).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: _process_batch(batch, epoch_id, out_root, publish))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_wiki_outputs(spark: SparkSession, out_root: str) -> DataFrame:
    """The content of all five outputs, named in ``output``; columns that one lacks are null."""
    root = out_root.rstrip("/")
    counts = stored_events(root).read(spark).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("event_count"))
    outputs = {
        "topic": spark.read.parquet(f"{root}/topic").select(F.col("key").alias("event_key"), "received_at", F.col("value").alias("data")),
        "index": stored_index(root).read(spark).drop(EPOCH),
        "no_meta": spark.read.parquet(f"{root}/no_meta").drop(EPOCH),
        "malformed": spark.read.parquet(f"{root}/malformed").drop(EPOCH),
        "counts": counts,
    }
    named = [rows.select(F.lit(name).alias("output"), "*") for name, rows in outputs.items()]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return whole.select("output", "event_key", "received_at", "data", "server_name", "window_start", "event_count")
