"""Near-duplicates by SimHash fingerprints, searched through anchor points.

Anchors are the words of a covering code: every 64-bit fingerprint lies within the
code's covering radius of one anchor, its home. A fingerprint is copied to every
anchor within that radius plus the threshold, which is where it meets the homes of
all fingerprints within the threshold of it. The code joins four perfect codes side
by side (two Golay codes of 23 bits, Hamming codes of 15 and 3 bits), so radius and
threshold are counted part by part.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh64_intdigest

from rivulet.llm.common import documents_table
from rivulet.llm.components import component_roots
from rivulet.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
GOLAY_POLYNOMIAL = 0b101011100011
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of the shingles' hashes have it.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle counts as one shingle, one without words
    has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    spans = map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxh64_intdigest, map(data.__getitem__, spans), repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[start : start + BLOCK].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def golay_columns() -> list[int]:
    """Remainder of each bit of a 23-bit word by the code's polynomial."""
    columns, value = [], 1
    for _ in range(23):
        columns.append(value)
        value <<= 1
        if value >> 11:
            value ^= GOLAY_POLYNOMIAL
    return columns


class CodePart:
    """A perfect code over a few bits, with the ways from a word to the anchors around it."""

    def __init__(self, shift: int, columns: list[int], radius: int) -> None:
        self.shift, self.bits = shift, len(columns)
        syndromes = 1 << max(columns).bit_length()
        self.syndrome = np.zeros(1 << self.bits, np.int16)
        for i, column in enumerate(columns):
            self.syndrome[1 << i : 2 << i] = self.syndrome[: 1 << i] ^ column
        near: list[list[list[int]]] = [[[] for _ in range(MAX_BITS + 1)] for _ in range(syndromes)]
        for weight in range(min(radius + MAX_BITS, self.bits) + 1):
            for places in combinations(range(self.bits), weight):
                pattern = sum(1 << p for p in places)
                near[self.syndrome[pattern]][max(0, weight - radius)].append(pattern)
        self.home = np.array([around[0][0] for around in near], np.uint64) << np.uint64(shift)
        #: For 1 and 2 bits beyond the radius: changes that lead from the home to other anchors, 0 where there are fewer.
        self.steps = [self._table([[(p ^ around[0][0]) << shift for p in around[extra]] for around in near]) for extra in range(1, MAX_BITS + 1)]

    @staticmethod
    def _table(rows: list[list[int]]) -> np.ndarray:
        table = np.zeros((len(rows), max(map(len, rows))), np.uint64)
        for row, values in zip(table, rows):
            row[: len(values)] = values
        return table

    def syndromes(self, prints: np.ndarray) -> np.ndarray:
        return self.syndrome[(prints >> np.uint64(self.shift)) & np.uint64((1 << self.bits) - 1)]


@cache
def covering_code() -> tuple[CodePart, ...]:
    golay = golay_columns()
    return (CodePart(0, golay, 3), CodePart(23, golay, 3), CodePart(46, list(range(1, 16)), 1), CodePart(61, [1, 2, 3], 1))


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of each fingerprint, its home first, and how many each has."""
    code = covering_code()
    syndromes = [part.syndromes(prints) for part in code]
    home = prints.copy()
    for part, s in zip(code, syndromes):
        home ^= part.home[s]
    one = [part.steps[0][s] for part, s in zip(code, syndromes)]
    changes = one + [part.steps[1][s] for part, s in zip(code, syndromes)]
    for a, b in combinations(one, 2):
        both = np.where((a[:, :, None] != 0) & (b[:, None, :] != 0), a[:, :, None] ^ b[:, None, :], np.uint64(0))
        changes.append(both.reshape(len(prints), -1))
    steps = np.concatenate([np.zeros((len(prints), 1), np.uint64), *changes], axis=1)
    used = steps != 0
    used[:, 0] = True
    return (home[:, None] ^ steps)[used], used.sum(axis=1)


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprint_texts(text)


@F.arrow_udf(ArrayType(LongType()))
def anchor_list(prints: pa.Array) -> pa.Array:
    flat, counts = anchors(prints.to_numpy(zero_copy_only=False).view(np.uint64))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(flat.view(np.int64)))


@F.arrow_udf(LongType())
def home_anchor(prints: pa.Array) -> pa.Array:
    values = prints.to_numpy(zero_copy_only=False).view(np.uint64).copy()
    for part in covering_code():
        values ^= part.home[part.syndromes(values)]
    return pa.array(values.view(np.int64))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of the distinct values of ``print`` that differ in up to two bits."""
    copies = prints.select(F.col("print").alias("a"), F.explode(anchor_list("print")).alias("anchor"))
    homes = prints.select(F.col("print").alias("b"), home_anchor("print").alias("anchor")).hint("shuffle_hash")
    return copies.join(homes, "anchor").where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, ``print`` and ``component_id`` of each document.

    Documents are linked if their fingerprints differ in up to two bits; the
    component is named for the smallest id that links lead to. Null and empty texts
    have fingerprint zero and are linked like others. Rows without an id get the
    component of the documents around them, null if those have no ids either, and
    lend no links beyond equal fingerprints.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text)).alias("print")).checkpoint()
    nodes = printed.groupBy("print").agg(F.min("id").alias("node"))
    named = nodes.where("node IS NOT NULL")
    first, second = named.select(F.col("print").alias("a"), F.col("node").alias("u")), named.select(F.col("print").alias("b"), F.col("node").alias("v"))
    links = close_pairs(named.select("print")).join(first, "a").join(second, "b").select("u", "v")
    roots = component_roots(links).select(F.col("u").alias("node"), F.col("v").alias("root"))
    named = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return printed.join(named, "print").select(F.col("id").alias(id_column), "print", "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Rows that share an id are one document and stay or go together. Rows without an
    id stay.
    """
    found = near_duplicates(docs, id_column, text)
    gone = found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(gone.hint("shuffle_hash"), id_column, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(documents_table(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
