"""Tables that grow by one folder per micro-batch and stay cheap to read.

Every micro-batch leaves a folder ``epoch=<number>``. After each eighth, the last
eight are merged into one; after eight of those, these are merged again, and so on.
A reader takes the largest finished folders that cover the history, a few per level.
So it reads about as much as the table holds, however many micro-batches there were,
and writes stay small: a row is written again once per level.

A merged folder counts once Spark has marked it as finished. If a stop leaves one half
written, readers use the smaller ones, and the repeated micro-batch merges them again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


class Part(NamedTuple):
    """A folder and the micro-batches that it covers."""

    first: int
    last: int
    path: str
    merged: bool


def latest_rows(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge to each key's row of the latest micro-batch."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), EPOCH).alias("_row"))
        return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])

    return merge


@dataclass(frozen=True)
class MergedTable:
    """A table under ``root``; ``merge`` makes one set of rows of several and keeps the columns.

    ``merge`` must not care whether rows were merged before. Rows carry the column
    ``epoch``, the number of their micro-batch."""

    root: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def add(self, rows: DataFrame, epoch_id: int) -> None:
        """Write the rows of a micro-batch, and merge what is due.

        A repeated micro-batch has the same number and replaces the folders of its earlier attempt."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{EPOCH}={epoch_id}")
        size = self.fan_in
        while (epoch_id + 1) % size == 0:
            first = epoch_id + 1 - size
            parts = [p for p in self.parts(rows.sparkSession, epoch_id, size) if p.first >= first]
            self.merge(_read(rows.sparkSession, self.root, parts)).write.mode("overwrite").parquet(f"{self.root}/_merged/{first}-{epoch_id}")
            size *= self.fan_in

    def parts(self, spark: SparkSession, last: int | None = None, below: int | None = None) -> list[Part]:
        """The folders to read for the table as of micro-batch ``last``, each covering fewer than ``below``."""
        chosen: list[Part] = []
        for part in sorted(self._folders(spark), key=lambda p: (p.first, -p.last)):
            fits = (last is None or part.last <= last) and (below is None or part.last - part.first + 1 < below)
            if fits and (not chosen or part.first > chosen[-1].last) and (not part.merged or _exists(spark, f"{part.path}/_SUCCESS")):
                chosen.append(part)
        return chosen

    def read(self, spark: SparkSession, last: int | None = None) -> DataFrame | None:
        """The merged rows as of micro-batch ``last``, by default the newest; None before the first one."""
        parts = self.parts(spark, last)
        return self.merge(_read(spark, self.root, parts)) if parts else None

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that no reader needs any more, nor the last micro-batch if it is repeated.

        Nothing here removes them."""
        folders = self._folders(spark)
        newest = max((p.last for p in folders), default=0)
        needed = {p.path for last in (newest, newest - 1) for p in self.parts(spark, last)}
        return sorted(p.path for p in folders if p.path not in needed and p.last < newest)

    def _folders(self, spark: SparkSession) -> list[Part]:
        single = [name.partition("=")[2] for name in _names(spark, self.root) if name.startswith(f"{EPOCH}=")]
        merged = [name for name in _names(spark, f"{self.root}/_merged") if name[0].isdigit()]
        return [Part(int(n), int(n), f"{self.root}/{EPOCH}={n}", False) for n in single] + [
            Part(*map(int, name.split("-")), f"{self.root}/_merged/{name}", True) for name in merged]


def _read(spark: SparkSession, root: str, parts: list[Part]) -> DataFrame:
    single, merged = ([p.path for p in parts if p.merged == kind] for kind in (False, True))
    frames = [spark.read.option("basePath", root).parquet(*single)] if single else []
    frames += [spark.read.parquet(*merged)] if merged else []
    return frames[0].unionByName(frames[1]) if len(frames) == 2 else frames[0]


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def _exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def _names(spark: SparkSession, path: str) -> list[str]:
    files, place = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []
