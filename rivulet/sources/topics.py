"""Topic records and external sinks.

Topic input and output use the row shape of Spark's Kafka source and sink
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``), so a
job written against these helpers runs unchanged on a live broker once the
Kafka connector is on the classpath, and on files of the same rows otherwise.

Also here: the bulk-index request lines of a search index (documents under an
id, so a replay overwrites, or without one, so a replay appends) and a JDBC
upsert that stages rows in parallel and merges them with one statement.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.schemas import TOPIC_RECORD


def topic_read_options(servers: str, topic: str, starting: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for one topic, from the earliest or latest offset."""
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}


def topic_write_options(servers: str, topic: str, acks: str = "all", linger_ms: int = 20,
                        batch_bytes: int = 32 * 1024, compression: str = "snappy") -> dict[str, str]:
    """Options of Spark's Kafka sink: acknowledged by all replicas, batched and compressed."""
    return {
        "kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": acks,
        "kafka.linger.ms": str(linger_ms), "kafka.batch.size": str(batch_bytes),
        "kafka.compression.type": compression,
    }


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a topic as a stream; key and value are decoded as UTF-8 text."""
    raw = spark.readStream.format("kafka").options(**topic_read_options(servers, topic, starting)).load()
    return as_text_records(raw)


def as_text_records(raw: DataFrame) -> DataFrame:
    """Topic rows with binary key and value as UTF-8 text, in the table layout."""
    return raw.select(
        "partition", "offset", "timestamp", "topic",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def read_topic_files(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Topic rows kept as Parquet files (the same columns as a topic read)."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(TOPIC_RECORD).parquet(path)


def keyed_records(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Rows as ``(key, value)`` records: the key column as text and the chosen columns
    as a JSON object with nulls written out."""
    cols = columns or [c for c in df.columns]
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def write_topic(records: DataFrame, servers: str, topic: str, **options) -> None:
    """Publish ``(key, value)`` records to a topic (batch)."""
    records.select("key", "value").write.format("kafka").options(**topic_write_options(servers, topic, **options)).save()


def stream_to_topic(records: DataFrame, servers: str, topic: str, checkpoint: str, interval: str | None = None,
                    **options) -> StreamingQuery:
    """Publish a stream of ``(key, value)`` records to a topic."""
    writer = (records.select("key", "value").writeStream.format("kafka")
              .options(**topic_write_options(servers, topic, **options)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Keep ``(key, value)`` records as Parquet files, for a downstream reader or a
    later publish."""
    records.select("key", "value").write.mode(mode).parquet(path)


def create_index_request(index: str, known: list[str]) -> tuple[str, str] | None:
    """Method and path that create the index, or nothing if it is among the known ones."""
    return None if index in known else ("PUT", f"/{index}")


def bulk_index_lines(docs: DataFrame, index: str, id_column: str | None = None) -> DataFrame:
    """Bulk-index request lines: an action line and a JSON source line per document.

    With ``id_column`` each document is indexed under its id, so a replay overwrites
    it; without, every row is appended as a new document."""
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns if c != id_column]))
    target = [F.lit(index).alias("_index")]
    if id_column:
        target.append(F.col(id_column).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*target).alias("index")))
    return docs.select(F.concat_ws("\n", action, body).alias("value"))


def bulk_index_raw(sources: DataFrame, index: str, source_column: str = "source") -> DataFrame:
    """Bulk lines for documents that already are JSON text, appended without an id."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index")).alias("index")))
    return sources.select(F.concat_ws("\n", action, F.col(source_column)).alias("value"))


SQL_TYPES = {"string": "VARCHAR(255)", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE PRECISION",
             "date": "DATE", "timestamp": "TIMESTAMP"}


def create_table_statement(table: str, schema: T.StructType, keys: list[str]) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with the schema's columns and a primary key."""
    columns = [f"{f.name} {SQL_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString().upper())}" for f in schema]
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns)}, PRIMARY KEY ({', '.join(keys)}))"


def upsert_statement(table: str, staging: str, keys: list[str], values: list[str]) -> str:
    """Insert the staged rows; rows whose key is there already get the new values."""
    columns = ", ".join([*keys, *values])
    new = ", ".join(f"{c} = EXCLUDED.{c}" for c in values)
    return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {new}"


def delete_statement(table: str, staging: str, keys: list[str]) -> str:
    """Delete the rows whose key is staged; null keys count as equal."""
    same = " AND ".join(f"s.{k} IS NOT DISTINCT FROM {table}.{k}" for k in keys)
    return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {same})"


def jdbc_upsert(
    df: DataFrame, url: str, table: str, keys: list[str], merge: Callable[[str, str, list[str], list[str]], None],
    properties: dict[str, str] | None = None, column_types: str | None = None,
) -> None:
    """Upsert ``df`` into a database table by ``keys``.

    The rows are written in parallel to a new staging table; ``merge`` is then called
    once with (table, staging table, key columns, other columns) and runs
    :func:`create_table_statement` and :func:`upsert_statement`, or the database's own
    forms of them, inside the database, so values replace old ones and a replayed batch
    changes nothing."""
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=properties or {})
    merge(table, staging, keys, [c for c in df.columns if c not in keys])


def database_tables(url: str, execute: Callable[[str], None], properties: dict[str, str] | None = None) -> Callable:
    """A writer that keeps database tables current: ``write(table, keys, changed, gone)``.

    It creates a table if it is absent, before the first rows, then upserts the changed
    rows and deletes those whose keys are gone. ``execute`` runs a statement inside the database."""
    known: set[str] = set()

    def write(table: str, keys: list[str], changed: DataFrame, gone: DataFrame | None = None) -> None:
        if table not in known:
            execute(create_table_statement(table, changed.schema, keys))
            known.add(table)

        def run(statement: str, staging: str) -> None:
            execute(statement)
            execute(f"DROP TABLE {staging}")

        jdbc_upsert(changed, url, table, keys, lambda t, staging, k, v: run(upsert_statement(t, staging, k, v), staging), properties)
        if gone is not None:
            jdbc_upsert(gone, url, table, keys, lambda t, staging, k, v: run(delete_statement(t, staging, k), staging), properties)

    return write
