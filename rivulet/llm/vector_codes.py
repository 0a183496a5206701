"""Compression of vectors to a few bytes by product codes, trained with ball k-means.

Each vector is cut into parts, and each part is replaced by the index of the nearest
entry of its codebook. The parts that share an entry form a ball around it. Only
entries within twice the ball's radius can be nearer to one of its parts, and of those
a part needs only the ones within twice its own distance: members are compared ring by
ring, from the core outwards. Parts in the core, and balls around which no entry has
moved, keep their entry without a comparison.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import fresh_name
from rivulet.session import ensure_checkpoint_dir

#: Vectors are coded as whole numbers, this many to one.
SCALE = 1024
#: Components count as at most this far from zero, so that distances stay exact.
LARGEST = 1 << 22
#: Vectors are assigned in batches of about this many.
BATCH_VECTORS = 1 << 15


class Codebook(NamedTuple):
    """Entries of one part, and which of them moved in the last round."""

    entries: np.ndarray
    moved: np.ndarray


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact for whole numbers up to ``LARGEST``, as all sums stay below 2^53."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


def nearest_entries(points: np.ndarray, held: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lowest on ties, and the squared distance to it.

    ``held`` is the entry that each point had before.
    """
    entries, moved = book
    gaps = squared_distances(entries, entries)
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)
    found, errors = held.copy(), ((points - entries[held]) ** 2).sum(axis=1)
    members = np.lexsort((errors, held))
    for ball in np.split(members, np.flatnonzero(np.diff(held[members])) + 1):
        if not len(ball):
            continue
        entry = held[ball[0]]
        # An entry can be as near as the present one only if it lies within twice the distance.
        reach = np.searchsorted(gaps[entry], 4 * errors[ball], side="right")
        if not moved[order[entry, : reach[-1]]].any():
            continue
        done = np.searchsorted(reach, 1, side="right")
        while done < len(ball):
            end = np.searchsorted(reach, 2 * reach[done], side="right")
            ring, candidates = ball[done:end], np.sort(order[entry, : reach[end - 1]])
            distances = squared_distances(points[ring], entries[candidates])
            best = distances.argmin(axis=1)
            found[ring], errors[ring] = candidates[best], distances[np.arange(len(ring)), best]
            done = end
    return found, errors


def cuts(size: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal in size if the number of parts divides it."""
    edges = [part * size // parts for part in range(parts + 1)]
    return [slice(*edge) for edge in zip(edges, edges[1:])]


def matrix(lists: pa.Array, width: int, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width).astype(kind)


def lists_of(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.from_numpy_dtype(values.dtype)))


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches to larger ones."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BATCH_VECTORS:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def assigned(coded: DataFrame, point: str, books: list[Codebook]) -> DataFrame:
    """``coded`` with new ``codes`` and ``error`` by the codebooks."""
    size = sum(book.entries.shape[1] for book in books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            points, codes = matrix(batch[point], size, np.float64), matrix(batch["codes"], len(books), np.int32)
            error = np.zeros(len(batch))
            for part, (cut, book) in enumerate(zip(cuts(size, len(books)), books)):
                codes[:, part], distances = nearest_entries(points[:, cut], codes[:, part], book)
                error += distances
            batch = batch.set_column(batch.schema.get_field_index("codes"), "codes", lists_of(codes))
            yield batch.set_column(batch.schema.get_field_index("error"), "error", pa.array(error.astype(np.int64)))

    return coded.mapInArrow(assign, coded.schema)


def moved_books(coded: DataFrame, point: str, books: list[Codebook]) -> list[Codebook]:
    """Codebooks whose entries are the floored means of the parts that have them; unused entries stay."""
    size, count = sum(book.entries.shape[1] for book in books), len(books[0].entries)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, used = np.zeros((count, size), np.int64), np.zeros((count, len(books)), np.int64)
        for batch in batches:
            points, codes = matrix(batch[point], size, np.int64), matrix(batch["codes"], len(books), np.int32)
            for part, cut in enumerate(cuts(size, len(books))):
                np.add.at(sums[:, cut], codes[:, part], points[:, cut])
                used[:, part] += np.bincount(codes[:, part], minlength=count)
        cells = np.concatenate([sums, used], axis=1).ravel()
        filled = np.flatnonzero(cells)
        yield pa.record_batch({"cell": filled, "total": cells[filled]})

    # One row per entry and component, however many vectors there are.
    totals = coded.select(point, "codes").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect()
    cells = np.zeros(count * (size + len(books)), np.int64)
    for cell, total in totals:
        cells[cell] = total
    sums, used = np.split(cells.reshape(count, -1), [size], axis=1)
    moved = []
    for part, (cut, book) in enumerate(zip(cuts(size, len(books)), books)):
        n = used[:, part, None]
        entries = np.where(n > 0, sums[:, cut] // np.maximum(n, 1), book.entries).astype(np.float64)
        moved.append(Codebook(entries, (entries != book.entries).any(axis=1)))
    return moved


def whole_numbers(vector: Column) -> Column:
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * SCALE))))
    return scaled.cast("array<int>")


def with_codes(
    vectors: DataFrame, vector: str = "embedding", id_column: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` without the vector column but with its ``codes`` and ``error``, and the codebooks.

    ``codes`` holds an entry's index for each part, ``error`` the sum of the squared
    distances to these entries. The codebooks start as the parts of the vectors with
    the smallest ids, fewer if there are fewer vectors.

    Vectors that are null, or hold null or non-finite components, are left out, and so
    are those whose length differs from that of the first vector. An empty table gives an
    empty result and no codebooks. Rows without an id come last; repeated rows all count.
    Input columns named ``codes`` or ``error`` give way. Components beyond 4096 count as 4096.
    """
    point = fresh_name(vectors, "point")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rest = [c for c in vectors.columns if c.lower() not in ("codes", "error", vector.lower())]
    points = vectors.where(F.col(vector).isNotNull() & finite).select(*rest, whole_numbers(F.col(vector)).alias(point))
    first = points.orderBy(F.col(id_column).asc_nulls_last(), point).select(point).limit(entries).collect()
    coded = points.withColumns({"codes": F.array_repeat(F.lit(0), parts), "error": F.lit(0).cast("long")})
    if not first:
        return coded.drop(point), []
    size = len(first[0][0])
    coded = coded.where(F.size(point) == size)
    start = np.array([row[0] for row in first if len(row[0]) == size], np.float64)
    books = [Codebook(start[:, cut], np.ones(len(start), bool)) for cut in cuts(size, parts)]
    spark, folder = vectors.sparkSession, f"{ensure_checkpoint_dir(vectors.sparkSession)}/codes-{uuid.uuid4().hex}"
    for number in range(rounds):
        assigned(coded, point, books).write.parquet(f"{folder}/{number}")
        coded = spark.read.schema(coded.schema).parquet(f"{folder}/{number}")
        books = moved_books(coded, point, books)
    return assigned(coded, point, books).drop(point), [book.entries.astype(np.int64) for book in books]


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, books = with_codes(vectors)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    ensure_checkpoint_dir(spark)
    coded = coded.checkpoint()  # read twice
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
