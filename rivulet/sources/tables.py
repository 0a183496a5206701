"""Reading the project's tables: one Parquet file (or folder) per table, always
with its declared schema so the scan can prune columns and push filters down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def ensure_parallel(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when its file splits are fewer.

    Row-local work that is heavy per row (parsing JSON, splitting long texts) runs
    in the scan's tasks; a table stored as one large row group would otherwise be
    parsed by one task. Large inputs already have many splits and pass through
    unchanged, so no extra shuffle is added where the scan is parallel."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
