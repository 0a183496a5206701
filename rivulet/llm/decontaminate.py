"""Benchmark passages in documents, found by the q-gram lemma.

A passage of m bytes that stands in a text with at most k edits shares m + 1 - q - kq
of its q-grams with it, all within k diagonals of each other. Shared q-grams are
counted in overlapping bands of diagonals; bands that reach the bound are verified
by alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import expand
from rivulet.llm.common import by_slices, documents_table, fresh_name

Q = 8
#: Share of a passage's bytes that may be edited.
EDIT_SHARE = 0.1
#: Passages are matched in blocks of about this many bytes, each with an index of its own.
BLOCK_BYTES = 4_000_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 22
BLANKS = bytes(32 if 9 <= b <= 13 else b for b in range(256))

MATCHES = "array<struct<item_id:long,start:long,end:long,edits:int>>"
MATCH_KIND = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))


class Match(NamedTuple):
    item_id: int
    start: int
    end: int
    edits: int


def normalized(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased and white space as blanks, all in their places."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(BLANKS)


def grams(data: np.ndarray) -> np.ndarray:
    """The q bytes from each position on, as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(data) - Q + 1,), "<u8", np.ascontiguousarray(data).data, strides=(1,))


def slots(codes: np.ndarray) -> np.ndarray:
    return (codes * SPREAD) >> np.uint64(64 - TABLE_BITS)


def banded_alignment(pattern: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits between the pattern and a part of the text, and where that part ends.

    Row i of the alignment covers text positions from i + first on. Positions outside
    the text match nothing.
    """
    left, right = max(0, -first), max(0, first + width + len(pattern) - len(text))
    region = np.r_[np.full(left, -1, np.int16), text[max(0, first) : max(0, first + width + len(pattern))].astype(np.int16), np.full(right, -1, np.int16)]
    steps = np.arange(width)
    costs = np.zeros(width + 1, np.int64)  # the last cell lies outside the band
    costs[-1] = len(pattern) + 1
    band, next_diagonal = costs[:-1], costs[1:]
    for i, byte in enumerate(pattern.tolist()):
        changed = np.minimum(band + (region[i : i + width] != byte), next_diagonal + 1)
        changed -= steps
        np.minimum.accumulate(changed, out=changed)
        np.add(changed, steps, out=band)
    best = int(band.argmin())
    return int(band[best]), first + best + len(pattern)


class PassageIndex:
    """q-grams of a block of passages and what each passage needs to be found."""

    def __init__(self, passages: list[tuple[int, str]]) -> None:
        texts = [(item, normalized(text)) for item, text in passages]
        self.items = [(item, np.frombuffer(text, np.uint8)) for item, text in texts if text.strip()]
        lengths = np.array([len(text) for _, text in self.items], np.int64)
        # Short passages get fewer edits, so that at least one q-gram must be shared.
        self.edits = np.maximum(0, np.minimum((lengths * EDIT_SHARE).astype(np.int64), (lengths - Q) // Q))
        self.needed = np.maximum(1, lengths + 1 - Q - self.edits * Q)
        self.short = [i for i, n in enumerate(lengths) if n < Q]
        codes = [grams(text) for _, text in self.items]
        flat = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes]) if codes else np.zeros(0, np.int64)
        order = np.argsort(flat, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.codes, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[slots(self.codes)] = True
        #: Bytes between documents in the coordinates that bands are counted in.
        self.gap = 4 * int(lengths.max(initial=1))

    def bands(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, passage and diagonals (from, to) of the bands that reach their bound.

        ``data`` holds documents one after another, beginning at ``starts``.
        """
        codes = grams(data)
        at = np.flatnonzero(self.known[slots(codes)]) if len(self.codes) else np.zeros(0, np.int64)
        if not len(at):
            return
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        exact = self.codes[found] == codes[at]
        at, found = at[exact], found[exact]
        entries = expand(self.first[found], self.count[found])
        passage = self.owner[entries]
        spread = at + np.searchsorted(starts, at, side="right") * self.gap
        diagonal = np.repeat(spread, self.count[found]) - self.place[entries]
        keys = (passage << 40) + diagonal // (self.edits[passage] + 1)
        keys, counts = np.unique(np.r_[keys, keys - 1], return_counts=True)
        passage = keys >> 40
        enough = counts >= self.needed[passage]
        keys, passage = keys[enough], passage[enough]
        step = self.edits[passage] + 1
        low = (keys - (passage << 40)) * step
        document = np.searchsorted(starts + (np.arange(len(starts)) + 1) * self.gap - self.gap // 2, low, side="right") - 1
        document = np.clip(document, 0, len(starts) - 1)
        low -= (document + 1) * self.gap + starts[document]
        yield from zip(document.tolist(), passage.tolist(), low.tolist(), (low + 2 * step).tolist())

    def matches(self, texts: list[bytes]) -> list[list[Match]]:
        """Passages in each normalized text: one match per passage and region, the best one."""
        sizes = np.array([len(t) + Q for t in texts], np.int64)
        data = np.frombuffer((b"\0" * Q).join(texts) + b"\0" * Q, np.uint8)
        out: list[dict[tuple[int, int], Match]] = [{} for _ in texts]
        for document, passage, low, high in self.bands(data, np.cumsum(sizes) - sizes):
            self._verify(out[document], texts[document], passage, low, high)
        for passage in self.short:
            pattern = self.items[passage][1].tobytes()
            for found, text in zip(out, texts):
                at = text.find(pattern)
                while at >= 0:
                    found[passage, at] = Match(self.items[passage][0], at, at + len(pattern), 0)
                    at = text.find(pattern, at + 1)
        return [sorted(found.values()) for found in out]

    def _verify(self, found: dict[tuple[int, int], Match], text: bytes, passage: int, low: int, high: int) -> None:
        item, pattern = self.items[passage]
        edits = int(self.edits[passage])
        exact = text.find(pattern.tobytes(), max(0, low), max(0, high + len(pattern)))
        if exact >= 0:
            found[passage, exact + len(pattern)] = Match(item, exact, exact + len(pattern), 0)
            return
        region = np.frombuffer(text, np.uint8)
        # Paths may leave the diagonals of the shared q-grams by the edits at either end.
        cost, end = banded_alignment(pattern, region, low - edits, high - low + 2 * edits)
        if cost > edits:
            return
        _, back = banded_alignment(pattern[::-1], region[:end][::-1], -edits, 2 * edits + 1)
        match = Match(item, max(0, end - back), min(end, len(text)), cost)
        near = [key for key, m in found.items() if key[0] == passage and m.start < match.end and match.start < m.end]
        if all(found[key].edits > cost for key in near):
            for key in near:
                del found[key]
            found[passage, end] = match


def passage_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's passages in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(item, text).where(F.col(text).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def matches_of(text: Column, passages: list[tuple[int, str]]) -> Column:
    """Matches of one block of passages in a text column."""
    held: list[PassageIndex] = []

    @F.arrow_udf(MATCHES)
    def match_texts(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(PassageIndex(passages))

        def match(part: pa.Array) -> pa.Array:
            found = held[0].matches([normalized(t) for t in part.to_pylist()])
            return pa.array([[m._asdict() for m in matches] for matches in found], MATCH_KIND)

        return by_slices(texts, match, MATCH_KIND)

    return match_texts(text)


def with_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", passage: str = "text") -> DataFrame:
    """``docs`` with ``matches``: the benchmark passages that stand in each text.

    Case of A-Z and kinds of white space don't count; up to a tenth of a passage's
    bytes may be edited. A match gives the item, its place in the text's UTF-8 bytes
    and the edits. Null and empty texts and passages match nothing. An input column
    named ``matches`` gives way.
    """
    found = fresh_name(docs, "found")
    out = docs.withColumn(found, F.array().cast(MATCHES))
    for block in passage_blocks(benchmark, item, passage):
        out = out.withColumn(found, F.concat(found, matches_of(F.col(text), block)))
    return out.withColumn("matches", F.col(found)).drop(found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; null texts hold none."""
    held = fresh_name(docs, "matched")
    matched = with_matches(docs.select(F.struct("*").alias(held), F.col(text).alias("text")), benchmark)
    return matched.where(F.size("matches") == 0).select(f"{held}.*")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and edits."""
    docs = documents_table(spark, tables_dir).select("doc_id", "text")
    found = with_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
