"""Drawing of documents that resemble a target corpus.

Texts are reduced to runs of one or two words, counted in hashed buckets. Buckets that
the target uses more than the corpus raise a document's weight, and documents are drawn
by weight plus seeded Gumbel noise: a draw without replacement in proportion to the
likelihood ratio.

Checksums are computed for many features together. Different features are grouped by
length into matrices of bytes, and all checksums of a matrix are updated column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import documents_table, slices
from rivulet.operators.ordered import Running, running_frame
from rivulet.session import ensure_checkpoint_dir

BUCKETS = 10_000
#: Gains and scores are whole numbers, this many to one.
SCALE = 1000
POLYNOMIAL = 0xEDB88320
#: Longer features are so few that each gets its checksum alone.
LONG_BYTES = 1 << 10

#: A-Z in lower case; bytes of words are digits, letters and all of other alphabets.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def remainders() -> np.ndarray:
    """What each byte leaves in a checksum."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


REMAINDERS = remainders()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of stretches of ``data``, each carried on from the checksum ``before`` it."""
    out = before.copy()
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        if length > LONG_BYTES:
            for i in group:
                out[i] = zlib.crc32(data[starts[i] : starts[i] + length], int(before[i]))
        elif length:
            columns = data[starts[group] + np.arange(length)[:, None]]
            state = ~before[group]
            for column in columns:
                state = REMAINDERS[(state ^ column) & 0xFF] ^ (state >> 8)
            out[group] = ~state
    return out


class Features(NamedTuple):
    """Bucket and text of each feature, and each text's number of words."""

    buckets: np.ndarray
    texts: np.ndarray
    words: np.ndarray


def features(texts: pa.Array, buckets: int = BUCKETS) -> Features:
    """Features of each text: its words and its pairs of neighbouring words, repeats included.

    A null text has none.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(t.as_buffer() for t in texts if t.is_valid), np.uint8)
    edges = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
    inside = np.r_[False, IN_WORD[data], False]
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    owner = np.searchsorted(edges, starts, side="right") - 1
    words = np.bincount(owner, minlength=len(texts))

    # Words without what lies between them, so that equal ones can be found.
    letters = LOWER[data[inside[1:-1]]]
    offsets = np.r_[0, np.cumsum(ends - starts)]
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    word = column.dictionary_encode().indices.to_numpy()
    count = int(word.max(initial=-1)) + 1
    where = np.zeros(count, np.int64)
    where[word[::-1]] = np.arange(len(word))[::-1]
    sizes = np.diff(offsets)[where]
    single = checksums(letters, offsets[:-1][where], sizes, np.zeros(count, np.uint32))

    together = np.flatnonzero(np.diff(owner) == 0)
    pairs, pair = np.unique(word[together].astype(np.int64) * count + word[together + 1], return_inverse=True)
    left, right = np.divmod(pairs, max(count, 1))
    blank = np.zeros(1, np.uint8) + 32
    spaced = checksums(blank, np.zeros(count, np.int64), np.ones(count, np.int64), single)
    double = checksums(letters, offsets[:-1][where][right], sizes[right], spaced[left])

    return Features(np.concatenate([(single % buckets)[word], (double % buckets)[pair]]), np.concatenate([owner, owner[together]]), words)


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch[0]):
                total += np.bincount(features(part, buckets).buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    # One row per bucket, however large the corpus is.
    for bucket, n in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the corpus, every bucket counted once more."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def text_weights(text: Column, gains: np.ndarray) -> Column:
    """Number of words and features of a text, and the floored mean of its features' gains."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts):
            found = features(part, len(gains))
            sizes = np.bincount(found.texts, minlength=len(part))
            sums = np.bincount(found.texts, gains[found.buckets], len(part)).astype(np.int64)  # whole numbers far below 2^53
            rows.append(np.stack([found.words, sizes, sums // np.maximum(sizes, 1)]))
        columns = np.concatenate(rows, axis=1) if rows else np.zeros((3, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """Noise that the seed and the id decide."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def ranked_documents(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Id, ``n_features``, ``weight``, ``score`` and ``rank`` of each document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn:
    those with the highest scores, on ties the smaller ids. They are ranked from 1; the
    others have no rank. Null and empty texts have weight 0. Rows without an id have no
    score and are never drawn; rows that share an id are drawn one by one. An empty target
    or corpus is no error: all buckets then count as equally frequent in it.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    ensure_checkpoint_dir(docs.sparkSession)
    weighed = docs.select(F.col(id_column).alias("id"), text_weights(F.col(text), gains).alias("of")).select("id", "of.*")
    open_to = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    scored = weighed.select("id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("id"), seed)).alias("score"), open_to.alias("open")).checkpoint()
    draws = scored.where("open").count() * percent // 100
    lined_up = scored.withColumns({"last": ~F.col("open"), "down": -F.col("score")})
    placed = running_frame(lined_up, [], ["last", "down", "id"], [Running("place", "count", F.lit(1))], keep=["n_features", "weight", "score"])
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.when(~F.col("last") & (F.col("place") <= draws), F.col("place")).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns; see :func:`ranked_documents`."""
    drawn = ranked_documents(docs, target, percent, id_column=id_column, **options).where("rank IS NOT NULL")
    return docs.join(drawn.select(id_column).distinct(), id_column, "left_semi").select(docs.columns)


def document_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to resemble the benchmark texts."""
    return ranked_documents(documents_table(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
