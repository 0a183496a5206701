"""Users per website as a stream of visits, kept as daily summaries.

Summaries merge, so repeated, late and split deliveries of a visit change nothing, and
any span of days is answered without the visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.traffic import daily_user_sketches
from rivulet.schemas import WEB_VISITS
from rivulet.streaming.merged import EPOCH, MergedTable


def _merged(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("website", "day").agg(F.hll_union_agg("users").alias("users"), F.max(EPOCH).alias(EPOCH))
    return merged.select("website", "day", "users", EPOCH)


def start_site_users(spark: SparkSession, inbox: str, table_root: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep the summaries current as visit files land in ``inbox``."""
    table = MergedTable(table_root.rstrip("/"), _merged)
    writer = spark.readStream.schema(WEB_VISITS).parquet(inbox).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: table.add(daily_user_sketches(batch), epoch_id))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_site_users(spark: SparkSession, table_root: str) -> DataFrame:
    """One summary per website and day, for :func:`rivulet.plans.traffic.active_users`."""
    return MergedTable(table_root.rstrip("/"), _merged).read(spark).drop(EPOCH)
