"""Equi-joins on one key, with the fill text for a missing side, and joins run
under a caller-chosen strategy hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HINTS = ("broadcast", "shuffle_hash", "merge", "none")


def join_with_fill(
    left: DataFrame, right: DataFrame, on: str, how: str, fill: dict[str, str] | None = None
) -> DataFrame:
    """``left.join(right, on, how)`` with the key taken from whichever side exists and
    missing text columns replaced by fill texts (for example ``{"name": "NULL"}``).

    Left rows without a partner are added by an anti join: Spark can split a hot key
    of the right side in an inner or right join, but not in a left or full one."""
    if how in ("left", "full"):
        matched = join_with_fill(left, right, on, "inner" if how == "left" else "right", fill)
        alone = left.join(right.select(on).distinct(), on, "left_anti")
        out = matched.unionByName(alone, allowMissingColumns=True)
        return out.fillna(fill) if fill else out
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{on}") == F.col(f"r.{on}"), how)
    key = F.coalesce(F.col(f"l.{on}"), F.col(f"r.{on}")).alias(on)
    others = [F.col(f"l.{c}") for c in left.columns if c != on] + [F.col(f"r.{c}") for c in right.columns if c != on]
    out = joined.select(key, *others)
    for column, text in (fill or {}).items():
        out = out.withColumn(column, F.coalesce(F.col(column), F.lit(text)))
    return out


def join_hinted(
    left: DataFrame,
    right: DataFrame,
    on: str,
    strategy: str = "none",
    side: str = "left",
    how: str = "inner",
) -> DataFrame:
    """Join under a strategy hint on one side: ``broadcast`` (copy that side to every
    task), ``shuffle_hash`` (hash that side), ``merge`` (sort-merge) or ``none``.

    The hint changes speed only and is passed on as given: whoever asks for a
    broadcast answers for the size of that side."""
    if strategy not in HINTS:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {HINTS}")
    if side not in ("left", "right"):
        raise ValueError("side must be 'left' or 'right'")
    if strategy != "none":
        if side == "left":
            left = left.hint(strategy)
        else:
            right = right.hint(strategy)
    return left.join(right, on, how)
