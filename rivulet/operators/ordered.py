"""Running (prefix) aggregates over an ordered table, safe under key skew.

A streaming engine emits an updated value after every input row of a key; the
batch equivalent is a running window aggregate. A plain
``Window.partitionBy(key).orderBy(order)`` sends all rows of one key to one
task, so a key holding a third of the data would serialize a third of the job,
and an unkeyed prefix (a global watermark) would run in one task.

Instead the rows are range-partitioned on ``(keys, order)`` into *blocks* of
balanced size; a block is a contiguous stretch of the total order, so one hot
key spans many blocks. Each block computes its running values locally; only
keys that cross a block edge (at most two per block) need the totals of the
earlier blocks, and those come from a table with at most two rows per block,
which is broadcast with a size bound of ``2 × blocks``. The blocked table is
checkpointed to the reliable checkpoint folder so that recomputation after an
executor loss sees exactly the same blocks.

Supported running aggregates are the mergeable ones: ``sum``, ``count``,
``min`` and ``max``. ``min``/``max`` over a ``struct`` give first/last rows and
``min_by``/``max_by`` with any tie rule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir, shuffle_partitions

BLOCK = "_block"

# Session setting for the number of blocks; by default one block per shuffle
# partition, so blocks are as large as the shuffle partitions are sized to be.
BLOCKS_CONF = "spark.rivulet.ordered.blocks"

_AGG = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind``(``expr``)."""

    name: str
    kind: str
    expr: Column

    def __post_init__(self) -> None:
        if self.kind not in _AGG:
            raise ValueError(f"unsupported running aggregate {self.kind!r}")


def order_blocks(
    df: DataFrame, keys: list[str], order: list[str], blocks: int | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Range-partition ``df`` on ``keys + order`` into balanced blocks, tag each row
    with its block number and checkpoint the result.

    ``keys + order`` should be unique per row (a total order) so every block can be
    split evenly whatever the key skew. With ``keep`` only those columns (plus the
    keys and the order) are written to the checkpoint."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if keep is not None:
        wanted = list(dict.fromkeys([*keys, *order, *keep]))
        df = df.select(*wanted)
    n = blocks or int(spark.conf.get(BLOCKS_CONF, None) or shuffle_partitions(spark))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in keys + order])
    return ranged.withColumn(BLOCK, F.spark_partition_id()).checkpoint(eager=True)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def with_running(
    blocked: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Running],
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` to a table made by
    :func:`order_blocks`.

    With ``exclusive`` the value covers the rows strictly before the current one
    (null/0 for a key's first row); otherwise it includes the current row."""
    end = -1 if exclusive else Window.currentRow
    local_w = Window.partitionBy(BLOCK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = blocked
    for a in aggs:
        local = local.withColumn(f"_l_{a.name}", _AGG[a.kind](a.expr).over(local_w))

    # Keys that may continue from an earlier block: the first and last key of each block.
    if keys:
        key_struct = F.struct(*[F.col(k) for k in keys])
        edges = blocked.groupBy(BLOCK).agg(F.min(key_struct).alias("_first"), F.max(key_struct).alias("_last"))
        edge_keys = edges.select(F.explode(F.array("_first", "_last")).alias("_k")).select("_k.*").distinct()
        # At most two keys per block, so the broadcast is bounded by 2 x blocks rows.
        edge_rows = blocked.join(F.broadcast(edge_keys), _null_safe_on(blocked, edge_keys, keys), "left_semi")
    else:
        edge_rows = blocked
    segments = edge_rows.groupBy(BLOCK, *keys).agg(*[_AGG[a.kind](a.expr).alias(f"_s_{a.name}") for a in aggs])
    before_w = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        BLOCK, *keys,
        *[_merge_kind(a.kind)(F.col(f"_s_{a.name}")).over(before_w).alias(f"_o_{a.name}") for a in aggs],
    )
    # One offsets row per edge segment: at most 2 x blocks rows.
    joined = _join_null_safe(local, offsets, [BLOCK, *keys])
    for a in aggs:
        joined = joined.withColumn(a.name, _combine(a.kind, F.col(f"_l_{a.name}"), F.col(f"_o_{a.name}")))
    return joined.drop(*[f"_l_{a.name}" for a in aggs], *[f"_o_{a.name}" for a in aggs])


def _merge_kind(kind: str):
    # Partial counts are summed when merged.
    return F.sum if kind in ("sum", "count") else _AGG[kind]


def _combine(kind: str, local: Column, offset: Column) -> Column:
    if kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))
    if kind == "sum":
        return F.when(local.isNull() & offset.isNull(), None).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))
        )
    if kind == "min":
        return F.least(local, offset)
    return F.greatest(local, offset)


def _join_null_safe(local: DataFrame, offsets: DataFrame, cols: list[str]) -> DataFrame:
    renamed = offsets.select(*[F.col(c).alias(f"_j_{c}") for c in cols], *[c for c in offsets.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [local[c].eqNullSafe(renamed[f"_j_{c}"]) for c in cols])
    return local.join(F.broadcast(renamed), cond, "left").drop(*[f"_j_{c}" for c in cols])


def running_frame(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Running],
    exclusive: bool = False,
    blocks: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """:func:`order_blocks` followed by :func:`with_running`; the block column is dropped.
    ``keep`` names the other columns the caller needs (all columns when omitted)."""
    blocked = order_blocks(df, keys, order, blocks, keep)
    return with_running(blocked, keys, order, aggs, exclusive).drop(BLOCK)


def with_running_after_lag(
    blocked: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    step: Callable[[Column, Column], Column],
    kind: str,
    name: str,
) -> DataFrame:
    """Add ``name`` = running ``kind`` (``sum`` or ``max``) of ``step(previous, current)``
    per ``keys`` in ``order``, in one pass over a table made by :func:`order_blocks`.

    ``previous`` and ``current`` are structs of ``order + carry`` for the key's
    previous row (null for its first row) and for the row itself. A row's
    previous row is found with ``lag`` inside its block; for the first row of a
    block segment it comes from the block-edge table, which also carries the
    running value of all earlier segments of the key."""
    if kind not in ("sum", "max"):
        raise ValueError("kind must be 'sum' or 'max'")
    window = Window.partitionBy(BLOCK, *keys).orderBy(*order)
    agg = F.sum if kind == "sum" else F.max
    rows = blocked.withColumn("_cur", F.struct(*[F.col(c) for c in order + carry]))
    rows = rows.withColumn("_lprev", F.lag("_cur").over(window))

    if keys:
        key_struct = F.struct(*[F.col(k) for k in keys])
        edges = blocked.groupBy(BLOCK).agg(F.min(key_struct).alias("_first"), F.max(key_struct).alias("_last"))
        edge_keys = edges.select(F.explode(F.array("_first", "_last")).alias("_k")).select("_k.*").distinct()
        edge_rows = rows.join(F.broadcast(edge_keys), _null_safe_on(rows, edge_keys, keys), "left_semi")
    else:
        edge_rows = rows
    inner = agg(F.when(F.col("_lprev").isNotNull(), step(F.col("_lprev"), F.col("_cur"))))
    segments = edge_rows.groupBy(BLOCK, *keys).agg(
        F.min("_cur").alias("_sfirst"), F.max("_cur").alias("_slast"), inner.alias("_inner")
    )
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    first_value = step(F.col("_plast"), F.col("_sfirst"))
    if kind == "sum":
        total = F.coalesce(F.col("_inner"), F.lit(0)) + F.coalesce(first_value, F.lit(0))
    else:
        total = F.greatest(F.col("_inner"), first_value)
    offsets = (
        segments.withColumn("_plast", F.max("_slast").over(before))
        .withColumn("_total", total)
        .withColumn("_off", agg("_total").over(before))
        .select(BLOCK, *keys, "_plast", "_off")
    )
    # At most two segments per block, so the broadcast is bounded by 2 x blocks rows.
    joined = _join_null_safe(rows, offsets, [BLOCK, *keys])
    previous = F.when(F.col("_lprev").isNull(), F.col("_plast")).otherwise(F.col("_lprev"))
    joined = joined.withColumn("_v", step(previous, F.col("_cur")))
    local = agg("_v").over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = joined.withColumn("_local", local)
    if kind == "sum":
        value = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_off"), F.lit(0))
    else:
        value = F.greatest(F.col("_local"), F.col("_off"))
    return joined.withColumn(name, value).drop("_cur", "_lprev", "_plast", "_off", "_v", "_local")


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1, 2, 3 in ``order`` without moving them all into one task:
    the order values become helper columns, sorted ascending with nulls first, and
    an unkeyed running count over blocks numbers them. For a descending or
    nulls-last order pass a negated value or an ``isNull()`` flag first."""
    helpers = [f"_o{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(h) for c, h in zip(order, helpers)])
    counted = running_frame(keyed, [], helpers, [Running(name, "count", F.lit(1))])
    return counted.withColumn(name, F.col(name).cast("int")).drop(*helpers)
