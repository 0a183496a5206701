"""Gap-based sessions with totals, per key or across all rows.

A new session starts when a row comes more than the gap after the previous row
of its key; rows exactly one gap apart share a session.

Sessions are first built within each hour, so a hot key or an unkeyed stream of
rows is spread over its hours. Only the first and the last session of an hour can
go on in another one; these few are then joined where they touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
_FIRST, _LAST, _HOUR, _NUMBER = "_first", "_last", "_hour", "_number"


def _joined(parts: DataFrame, keys: list[str], gap: int, totals: list[str]) -> DataFrame:
    """Join the parts of sessions that lie no more than ``gap`` microseconds apart."""
    in_order = Window.partitionBy(*keys).orderBy(_FIRST)
    before = F.lag(_LAST).over(in_order)
    starts = before.isNull() | (F.unix_micros(_FIRST) - F.unix_micros(before) > gap)
    numbered = parts.withColumn(_NUMBER, starts.cast("long")).withColumn(_NUMBER, F.sum(_NUMBER).over(in_order))
    return numbered.groupBy(*keys, _NUMBER).agg(
        F.min(_FIRST).alias(_FIRST), F.max(_LAST).alias(_LAST), *[F.sum(name).alias(name) for name in totals]
    ).drop(_NUMBER)


def session_totals(rows: DataFrame, keys: list[str], time: str, gap_seconds: float, totals: dict[str, Column]) -> DataFrame:
    """One row per session: ``keys``, ``session_start``, ``session_end`` and the sum of each column in ``totals``.

    A session ends one gap after its last row."""
    gap, names = int(gap_seconds * 1_000_000), list(totals)
    hour = F.floor(F.unix_micros(time) / HOUR_MICROS).alias(_HOUR)
    # Rows of one instant become one before anything is sorted.
    instants = rows.groupBy(*keys, hour, F.col(time).alias(_FIRST)).agg(*[F.sum(c).alias(name) for name, c in totals.items()])
    within = _joined(instants.withColumn(_LAST, F.col(_FIRST)), [*keys, _HOUR], gap, names)
    of_hour = Window.partitionBy(*keys, _HOUR)
    marked = within.withColumn("_edge", (F.col(_FIRST) == F.min(_FIRST).over(of_hour)) | (F.col(_FIRST) == F.max(_FIRST).over(of_hour)))
    # At most two rows per key and hour.
    stitched = _joined(marked.where("_edge"), keys, gap, names)
    whole = marked.where("NOT _edge").select(stitched.columns).unionByName(stitched)
    end = F.timestamp_micros(F.unix_micros(_LAST) + gap)
    return whole.select(*keys, F.col(_FIRST).alias("session_start"), end.alias("session_end"), *names)
