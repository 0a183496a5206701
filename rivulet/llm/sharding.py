"""Random sharding of a corpus by a two-pass external shuffle.

The first pass scatters the records into buckets of bounded size by a seeded hash.
The second shuffles each bucket with a seeded Fisher-Yates permutation. The buckets one
after another make the random order, and each shard is an equal stretch of it, so that
shard sizes differ by one record at most. A bucket touches one or two shards, which lets
its task write them at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.common import documents_table, fresh_name
from rivulet.session import ensure_checkpoint_dir

#: Records in a bucket on average; a bucket is sorted within one task.
BUCKET_RECORDS = 2_000
#: Neighbouring buckets that travel together, so that shards consist of few files.
GROUP_BUCKETS = 4


def scatter(records: DataFrame, buckets: int, seed: int, name: str) -> DataFrame:
    """Give each record a bucket that its columns and the seed decide."""
    return records.withColumn(name, F.pmod(F.xxhash64(F.lit(seed), *records.columns), F.lit(buckets)).cast("int"))


def with_shards(records: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id", bucket_records: int = BUCKET_RECORDS) -> DataFrame:
    """``records`` in random order, cut into numbered shards.

    Adds ``shard``, from 0, and ``slot``, the record's place in its shard, without
    gaps from 0. The same records, seed, shards and shuffle partitions give the same order.
    Records that are equal in every column share a bucket and may swap places. Input columns named ``shard`` or ``slot`` give way.
    """
    records = records.drop("shard", "slot")
    total = records.count()
    buckets = max(1, -(-total // bucket_records))
    bucket, group, place = (fresh_name(records, name) for name in ("bucket", "group", "place"))
    sizes = scatter(records, buckets, seed, bucket).groupBy(bucket).agg(F.count("*").cast("int").alias("size"))
    before = Window.orderBy(F.col(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    orders = (
        sizes.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .repartition(F.col(bucket))
        .sortWithinPartitions(bucket)  # the generator runs on from row to row, so their order must be fixed
        .select(bucket, "start", F.shuffle(F.sequence(F.lit(0), F.col("size") - 1), seed).alias("order"))
    )
    # The records are shuffled by group alone, so the orders meet them by group alone: any other key would shuffle the texts again.
    together = F.floor(F.col(bucket) / GROUP_BUCKETS).cast("int")
    by_bucket = F.map_from_entries(F.collect_list(F.struct(bucket, F.struct("start", "order"))))
    orders = orders.groupBy(together.alias(group)).agg(by_bucket.alias(f"{place}_of"))
    within = Window.partitionBy(group, bucket).orderBy(id_column, F.xxhash64(*records.columns))
    scattered = scatter(records, buckets, seed, bucket).withColumn(group, together).repartition(group)
    placed = scattered.withColumn(place, F.row_number().over(within) - 1).join(orders, group)
    own = F.col(f"{place}_of")[F.col(bucket)]
    position = own["start"] + F.get(own["order"], F.col(place))
    dealt = placed.withColumn(place, position).drop(group, bucket, f"{place}_of")
    # Shard k begins at the first position whose share of the whole reaches k.
    shard = F.expr(f"`{place}` * {shards}L div {max(total, 1)}L")
    return dealt.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col(place) - F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")).drop(place)


def write_shards(records: DataFrame, folder: str, shards: int, seed: int = 0, id_column: str = "doc_id") -> None:
    """Write each shard as a folder of Parquet files; every file is in shuffled order, by ``slot``."""
    out = with_shards(records, shards, seed, id_column)
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Write the documents as shards, and read back each one's place, text size and checksum."""
    folder = f"{ensure_checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    write_shards(documents_table(spark, tables_dir).select("doc_id", "text"), folder, shards)
    docs = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(folder)
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
