"""The payments change feed as a stream: every micro-batch appends, per key,
its last change (deletes included) to a change log; the table is read as the
change with the highest ``lsn`` per key over the whole log, without the keys
whose last change is a delete.

Deletes stay in the log as tombstones, so a replayed or late older insert can
never bring a deleted row back, and a replayed micro-batch rewrites its own
``epoch=<id>`` folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.changes import change_state, decode_changes, table_from_state
from rivulet.schemas import TXN_CHANGES
from rivulet.streaming.jobs import write_keyed_batch


def start_change_log(
    spark: SparkSession, inbox: str, log_root: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Decode change-feed files landing in ``inbox`` and append each micro-batch's
    last change per key to the log at ``log_root``."""
    feed = spark.readStream.schema(TXN_CHANGES).parquet(inbox)
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: write_keyed_batch(change_state(decode_changes(batch)), epoch_id, log_root)
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def current_table(spark: SparkSession, log_root: str) -> DataFrame:
    """The captured table as of the last committed micro-batch."""
    log = spark.read.parquet(log_root).drop("epoch")
    return table_from_state(change_state(log))
