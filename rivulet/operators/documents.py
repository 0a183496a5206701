"""A document store as DataFrames: documents are ``(doc_id, version, fields)``
where ``fields`` maps top-level field names to ``VARIANT`` values. Put replaces
a whole document, patch replaces or adds only the named top-level fields, and
get looks documents up by id with a per-request choice of fields.

Scale notes: puts and patches are aggregated per (document, field) with
partial ``max`` over ``(seq, value)``; a document's field list is bounded by
its schema, so regrouping the fields of a document never builds an unbounded
group. Requests join the store on ``doc_id`` like any equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BUCKET = "bucket"
#: Requests for up to so many ids are pushed to the files as a filter.
PUSHED_IDS = 100


def as_variant(c: Column) -> Column:
    """Any column value as a ``VARIANT`` (null stays a JSON null)."""
    return F.variant_get(F.to_variant_object(F.struct(c.alias("v"))), "$.v", "variant")


def field_entries(columns: list[str]) -> Column:
    """``array<struct<key, value>>`` of the named columns, values as variants."""
    return F.array(*[F.struct(F.lit(c).alias("key"), as_variant(F.col(c)).alias("value")) for c in columns])


def put_documents(puts: DataFrame) -> DataFrame:
    """Whole-document puts ``(doc_id, seq, fields)``: the latest put per id wins and
    ``version`` counts the puts."""
    latest = puts.groupBy("doc_id").agg(
        F.max_by("fields", "seq").alias("fields"), F.max("seq").alias("seq"), F.count(F.lit(1)).alias("version")
    )
    return latest.select("doc_id", "seq", "version", "fields")


def _by_key(a: Column, b: Column) -> Column:
    return F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)


def patch_documents(store: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates ``(doc_id, seq, fields)`` to stored documents
    ``(doc_id, seq, version, fields)``: per field the value with the highest
    ``seq`` wins; fields not named by any patch keep their stored value.

    Returns (patched documents with ``version`` raised by the patches applied,
    patches whose document does not exist)."""
    missing = patches.join(store.select("doc_id"), "doc_id", "left_anti")
    # Documents and patches are told apart by ``version``, which also counts up: one for each patch.
    rows = store.select("doc_id", "seq", "version", F.lit(True).alias("stored"), "fields").unionByName(
        patches.select("doc_id", "seq", F.lit(1).cast("long").alias("version"), F.lit(False).alias("stored"), "fields"))
    # A row without fields still counts.
    entries = rows.select("doc_id", "seq", "version", "stored", F.posexplode_outer("fields").alias("n", "f"))
    once = F.coalesce("n", F.lit(0)) == 0
    latest = entries.groupBy("doc_id", F.col("f.key").alias("key")).agg(
        F.max_by("f.value", "seq").alias("value"), F.sum(F.when(once, F.col("version"))).alias("version"), F.bool_or("stored").alias("stored"))
    named = F.when(F.col("key").isNotNull(), F.struct("key", "value"))
    out = latest.groupBy("doc_id").agg(
        F.sum("version").alias("version"), F.array_sort(F.collect_list(named), _by_key).alias("fields"), F.bool_or("stored").alias("stored"))
    return out.where("stored").select("doc_id", "version", "fields"), missing


def source_json(fields: Column) -> Column:
    """The document body as JSON text."""
    return F.to_json(F.map_from_entries(fields))


def write_documents(store: DataFrame, folder: str, buckets: int = 256) -> None:
    """Write stored documents to a new folder, laid out for gets by id.

    A document's bucket follows from its id. Within a bucket the ids are sorted and have
    a Bloom filter, so a get opens one file per bucket and skips most of its row groups."""
    placed = store.withColumn(BUCKET, document_bucket(F.col("doc_id"), buckets))
    writer = placed.repartition(buckets, BUCKET).sortWithinPartitions(BUCKET, "doc_id").write.partitionBy(BUCKET)
    writer.option("parquet.bloom.filter.enabled#doc_id", "true").parquet(folder)


def document_bucket(doc_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(buckets)).cast("int")


def requested_documents(store: DataFrame, requests: DataFrame, buckets: int = 256) -> DataFrame:
    """The part of a folder written by :func:`write_documents` that holds the requested ids.

    Only the buckets of the requests are read, and while there are few ids, only the row
    groups that may hold one."""
    ids = requests.select("doc_id").where(F.col("doc_id").isNotNull())
    wanted = [r[0] for r in ids.select(document_bucket(F.col("doc_id"), buckets)).distinct().collect()]
    part = store.where(F.col(BUCKET).isin(wanted))
    few = [r[0] for r in ids.limit(PUSHED_IDS + 1).collect()]
    return (part.where(F.col("doc_id").isin(few)) if len(few) <= PUSHED_IDS else part).drop(BUCKET)


def get_documents(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Get and multi-get: requests ``(request_id, doc_id, fields)`` where ``fields`` is
    an array of names to return, or null for the whole document. One row per
    request with ``found``, ``version`` and ``source`` (null when not found)."""
    docs = store.select(F.col("doc_id").alias("_doc"), "version", F.map_from_entries("fields").alias("_m"))
    joined = requests.join(docs, requests["doc_id"].eqNullSafe(docs["_doc"]), "left")
    wanted = F.map_filter("_m", lambda k, v: F.col("fields").isNull() | F.array_contains(F.col("fields"), k))
    return joined.select(
        "request_id", "doc_id", F.col("_doc").isNotNull().alias("found"), "version",
        F.when(F.col("_doc").isNotNull(), F.to_json(wanted)).alias("source"),
    )
