"""Topic-to-topic relay as a stream: every record is published again under one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.shop import relay_records
from rivulet.sources.topics import stream_to_topic


def start_relay(feed: DataFrame, checkpoint: str, out: str | None = None, servers: str | None = None, topic: str | None = None,
                interval: str | None = None) -> StreamingQuery:
    """Relay a stream of topic records to another topic, or to record files in ``out``.

    Replayed positions are relayed once."""
    records = relay_records(feed)
    if servers and topic:
        return stream_to_topic(records, servers, topic, checkpoint, interval)
    writer = records.select("key", "value").writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start(out)
