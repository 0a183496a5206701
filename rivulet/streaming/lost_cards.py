"""Use of lost cards, while transactions and reports keep coming in.

Both are read as streams and joined on the card, on the condition that the report came
first. Each side is remembered, so it doesn't matter which of the two is read earlier,
and a report read late still finds the transactions that it concerns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.schemas import CARD_TXNS, LOST_CARDS

COPIED = ["txn_id", "customer_id", "card_id", "amount", "received_at"]


def uses_after_report(txns: DataFrame, reports: DataFrame) -> DataFrame:
    """Each transaction with each report of its card that came before it. For streams and tables."""
    lines = txns.dropDuplicates(["line_no"]).select("line_no", *COPIED)
    known = reports.select(F.col("card_id").alias("reported_card"), "reported_at")
    return lines.join(known, (F.col("card_id") == F.col("reported_card")) & (F.col("reported_at") <= F.col("received_at"))).drop("reported_card")


def start_lost_card_use(
    spark: SparkSession, txn_inbox: str, report_inbox: str, sink: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the uses of lost cards to ``sink`` as transaction and report files land."""
    found = uses_after_report(spark.readStream.schema(CARD_TXNS).parquet(txn_inbox), spark.readStream.schema(LOST_CARDS).parquet(report_inbox))
    writer = found.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start(sink)


def lost_card_alerts(found: DataFrame) -> DataFrame:
    """One alert per transaction, with the earliest report of its card."""
    return found.groupBy("line_no", *COPIED).agg(F.min("reported_at").alias("reported_at"))


LOST_CARD_USE_SQL = """
WITH t AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY line_no) = 1),
r AS (SELECT card_id, min(reported_at) AS reported_at FROM lost_cards GROUP BY card_id)
SELECT line_no, txn_id, customer_id, card_id, amount, received_at, reported_at FROM t JOIN r USING (card_id)
WHERE reported_at <= received_at
"""
