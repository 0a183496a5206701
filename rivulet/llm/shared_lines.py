"""Removal of lines that many documents share, such as menus, notices and licence lines.

Lines travel as hashes. They are range-partitioned and sorted by hash, document and
position, so that a line that stands in very many documents fills several partitions,
and each partition is read as a stream. What comes back for a document is a compressed
bitmap of the lines to keep; its text stays where it is until the bitmap is applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from rivulet.llm.common import documents_table, fresh_name
from rivulet.operators.ordered import BLOCK, order_blocks

BLANKS = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["hash", "more"]


def document_lines(text: Column) -> Column:
    """Lines of a text; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, id_column: str, text: str, min_chars: int) -> DataFrame:
    """Two hashes of each line's key, its position and its document, given by id and ``content``.

    The key is the line without white space at its ends, A-Z in lower case. Shorter keys
    than ``min_chars`` are left out.
    """
    keys = F.transform(document_lines(F.translate(F.col(text), CAPITALS, CAPITALS.lower())), lambda line: F.btrim(line, F.lit(BLANKS)))
    hashes = F.transform(keys, lambda k: F.when(F.length(k) >= min_chars, F.struct(F.xxhash64(k).alias("hash"), F.xxhash64(F.lit(1), k).alias("more"))))
    lines = docs.select(F.col(id_column).alias("id"), content_hash(id_column, text).alias("content"), F.posexplode(hashes).alias("position", "key"))
    return lines.where("key IS NOT NULL").select("key.*", "id", "content", "position")


def content_hash(id_column: str, text: str) -> Column:
    return F.xxhash64(id_column, text)


def edge_lines(blocked: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Number of documents and first block of the lines that stand first or last in a block.

    Only these can go on in another block; there are at most two for each.
    """
    key = F.struct(*KEY)
    edges = blocked.groupBy(BLOCK).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    edges = edges.select(F.explode(F.array("first", "last")).alias("key")).select("key.*").distinct()
    documents = blocked.join(F.broadcast(edges), KEY).groupBy(*KEY, "content").agg(F.min(BLOCK).alias("block"))
    counted = documents.groupBy(*KEY).agg(F.count("*").alias("documents"), F.min("block").alias("block"))
    return {(r["hash"], r["more"]): (r["documents"], r["block"]) for r in counted.collect()}


def changes(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def lines_to_drop(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool, edges: dict[tuple[int, int], tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Stream the sorted lines of a block and give those that go.

    A line whose documents are too few so far is held back until its last one has come.
    """
    held: list[pa.RecordBatch] = []
    going: tuple[int, int] | None = None  # the line that the last batch ended in, once it is known to be frequent
    for batch, more in followed(batches):
        rows = pa.concat_batches([*held, batch])
        held = []
        one, two = (rows[name].to_numpy() for name in KEY)
        new_line = changes(one) | changes(two)
        starts = np.flatnonzero(new_line)
        documents = np.add.reduceat((new_line | changes(rows["content"].to_numpy())).astype(np.int64), starts)
        first = new_line.copy()
        for run in {0, len(starts) - 1}:
            key = (int(one[starts[run]]), int(two[starts[run]]))
            everywhere, block = edges.get(key, (0, rows[BLOCK][0].as_py()))
            documents[run] = max(documents[run], everywhere, min_documents if key == going else 0)
            first[starts[run]] &= key != going and block == rows[BLOCK][0].as_py()
        frequent = documents >= min_documents
        going = (int(one[-1]), int(two[-1])) if frequent[-1] else None
        if more and not frequent[-1]:
            held = [rows.slice(starts[-1])]
        drop = np.repeat(frequent, np.diff(np.r_[starts, len(rows)]))
        if keep_first:
            drop &= ~first
        yield rows.select(["id", "content", "position"]).filter(pa.array(drop))


def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Each batch that has rows, and whether another one follows."""
    before = None
    for batch in batches:
        if len(batch):
            if before is not None:
                yield before, True
            before = batch
    if before is not None:
        yield before, False


@F.arrow_udf(BinaryType())
def keep_bitmap(dropped: pa.Array) -> pa.Array:
    """Compressed bitmap with a set bit for each line to keep; lines after its end stay too."""
    bitmaps = []
    for positions in dropped:
        gone = positions.values.to_numpy()
        keep = np.ones((int(gone.max()) // 8 + 1) * 8, bool)
        keep[gone] = False
        bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(bitmaps, pa.binary())


@F.arrow_udf(StringType())
def kept_text(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Lines whose bit is set, joined; null where there is no bitmap."""
    kept = []
    for text, bitmap in zip(texts, bitmaps):
        if not bitmap.is_valid:
            kept.append(None)
            continue
        lines, keep = text.as_py().split("\n"), np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
        kept.append("\n".join([line for i, line in enumerate(lines) if i >= len(keep) or keep[i]]))
    return pa.array(kept, pa.string())


def line_bitmaps(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bitmap of the lines to keep, and how many go, for each document that loses lines.

    A document is given by ``id`` and ``content``, the hash of its id and text.
    """
    blocked = order_blocks(hashed_lines(docs, id_column, text, min_chars), KEY, ["id", "content"], keep=["position"])
    edges = edge_lines(blocked)
    ordered = blocked.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in [*KEY, "id", "content", "position"]])
    kind = ordered.select("id", "content", "position").schema
    dropped = ordered.mapInArrow(lambda batches: lines_to_drop(batches, min_documents, keep_first, edges), kind)
    # Equal rows are one document, so their lines come several times.
    by_document = dropped.groupBy("id", "content").agg(F.collect_set("position").alias("lines"))
    return by_document.select("id", "content", keep_bitmap("lines").alias("keep"), F.size("lines").cast("long").alias("n_dropped"))


def without_shared_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the lines that stand in at least ``min_documents`` documents.

    Lines are compared without white space at their ends and without regard to the case
    of A-Z; those with fewer than ``min_chars`` characters always stay. With
    ``keep_first`` the first occurrence stays, that of the smallest id. Adds ``n_lines``,
    counted before, and ``n_dropped``; input columns of these names give way.

    Null texts stay null and count as one empty line. Rows that are equal in id and text
    count as one document and lose the same lines; rows without an id are told apart by text.
    """
    docs = docs.drop("n_lines", "n_dropped")
    content, held = fresh_name(docs, "content"), fresh_name(docs, "lines")
    found = line_bitmaps(docs, min_documents, min_chars, keep_first, id_column, text).select(F.struct("*").alias(held))
    same = F.col(content).eqNullSafe(F.col(held)["content"]) & F.col(id_column).eqNullSafe(F.col(held)["id"])
    joined = docs.withColumn(content, content_hash(id_column, text)).join(found, same, "left")
    keep = F.col(held)["keep"]
    return joined.withColumns(
        {
            "n_lines": F.size(document_lines(F.col(text))).cast("long"),
            "n_dropped": F.coalesce(F.col(held)["n_dropped"], F.lit(0)),
            text: F.coalesce(kept_text(F.when(keep.isNotNull(), F.coalesce(text, F.lit(""))), keep), F.col(text)),
        }
    ).drop(content, held)


def document_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines, dropped lines and digest of what is left of every document."""
    out = without_shared_lines(documents_table(spark, tables_dir).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
