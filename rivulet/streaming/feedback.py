"""Iteration on a stream: rows that aren't finished return to the input.

Each micro-batch takes every row one step on. Finished rows go to the output with the
number of steps they took, the others to the inbox, from where a later micro-batch reads
them together with new seeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.streaming.merged import EPOCH


def start_iteration(
    spark: SparkSession, inbox: str, schema: T.StructType, out_root: str, checkpoint: str, step: Callable[[DataFrame], DataFrame],
    done: Callable[[], Column], max_rounds: int, interval: str | None = None,
) -> StreamingQuery:
    """Run ``step`` on the seeds landing in ``inbox`` until ``done()`` holds for each.

    Rows still running after ``max_rounds`` end with ``finished`` false. A repeated
    micro-batch replaces what its earlier attempt wrote to output and inbox, so every seed
    ends once. Without ``interval`` the query takes what is in the inbox one step on and stops."""
    fed = T.StructType([*schema.fields, T.StructField("rounds", T.IntegerType())])

    def take_step(batch: DataFrame, epoch_id: int) -> None:
        stepped = step(batch).withColumn("rounds", F.coalesce("rounds", F.lit(0)) + 1).withColumn("finished", F.coalesce(done(), F.lit(False))).persist()
        try:
            ends = F.col("finished") | (F.col("rounds") >= max_rounds)
            stepped.where(ends).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{EPOCH}={epoch_id}")
            running = stepped.where(~ends).drop("finished")
            if not running.isEmpty():
                running.write.mode("overwrite").parquet(f"{inbox.rstrip('/')}/returned-{epoch_id}")
        finally:
            stepped.unpersist()

    seeds = spark.readStream.schema(fed).option("recursiveFileLookup", "true").parquet(inbox)
    writer = seeds.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take_step)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_finished(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(out_root).drop(EPOCH)
