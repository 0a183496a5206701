"""Helpers shared by the corpus operators: result columns and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't use yet, whatever the case."""
    used = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name.lower() in used:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct: Column, fields: list[str]) -> DataFrame:
    """Add the fields of a struct as columns; input columns of the same names give way to them."""
    held = fresh_name(df, "result")
    out = df.withColumn(held, struct)
    return out.withColumns({name: F.col(held)[name] for name in fields}).drop(held)


def slices(texts: pa.Array, max_bytes: int = 8_000_000) -> Iterator[pa.Array]:
    """Cut a column into runs of whole values of about ``max_bytes`` each, at least one value long."""
    sizes = pc.cumulative_sum(pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64())).to_numpy(zero_copy_only=False)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(sizes.searchsorted(before + max_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end


def by_slices(texts: pa.Array, function: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply ``function`` to a column slice by slice, so that temporary arrays stay small."""
    parts = [function(part) for part in slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
