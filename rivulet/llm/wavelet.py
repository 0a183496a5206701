"""Token ids in wavelet matrices: compressed shards that answer queries in place.

A shard holds the ids of a run of documents as one plane of bits per binary digit,
highest first. Each plane orders the ids by the digits above it, so that ranks in the
planes lead to any token, to the number of times an id occurs, and to its places.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from rivulet.llm.bpe import expand
from rivulet.llm.common import documents_table, slices
from rivulet.session import ensure_checkpoint_dir

#: Ranks are stored once per this many bits.
RANK_BITS = 512
#: A shard is closed once it holds this many bytes of text.
SHARD_BYTES = 12_000_000
CACHED_CHUNKS = 800_000
JOINED_CHUNKS = 2_000
#: A blank next to other white space, where splitting at blanks would change the tokens.
WIDE_SPACE = r"[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}] | [\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]"

SHARD = "first_id long, doc_ids array<long>, lengths array<long>, n_tokens long, planes array<binary>, ranks array<binary>"


class WaveletMatrix:
    """Ids as bit planes with rank directories."""

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes]) -> None:
        self.size, self.planes, self.ranks = size, planes, ranks
        self.bits = [np.frombuffer(p, np.uint8) for p in planes]
        self.sums = [np.frombuffer(r, "<u4") for r in ranks]
        self.zeros = [size - self._ones(level, size) for level in range(len(planes))]

    @classmethod
    def of(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        """Build the planes of ids below 2 to the power of ``digits``."""
        planes, ranks = [], []
        for shift in range(digits - 1, -1, -1):
            ones = (ids >> shift & 1).astype(bool)
            packed = np.packbits(ones)
            per_block = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), RANK_BITS // 8), dtype=np.int64) if len(packed) else np.zeros(0, np.int64)
            planes.append(packed.tobytes())
            ranks.append(np.r_[0, np.cumsum(per_block)].astype("<u4").tobytes())
            ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])  # places are faster than masks
        return cls(len(ids), planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Set bits before a position of a plane."""
        block = end // RANK_BITS
        count = int(self.sums[level][block])
        first, last = block * RANK_BITS // 8, end // 8
        count += int(np.bitwise_count(self.bits[level][first:last]).sum(dtype=np.int64))
        return count + ((int(self.bits[level][last]) >> (8 - end % 8)).bit_count() if end % 8 else 0)

    def _bit(self, level: int, at: int) -> int:
        return int(self.bits[level][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = self._bit(level, at)
            ones = self._ones(level, at)
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` stand below the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            before, upto = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = zeros + before, zeros + upto
            else:
                start, end = start - before, end - upto
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id stands before a position, or at all."""
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, occurrence: int) -> int:
        """The position of an id's n-th occurrence, counted from 0."""
        start, end = self._range(value, self.size)
        if not 0 <= occurrence < end - start:
            raise IndexError(f"id {value} has {end - start} occurrences")
        at = start + occurrence
        for level in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[level]
            at = self._select(level, at - self.zeros[level] if one else at, one)
        return at

    def _select(self, level: int, n: int, one: bool) -> int:
        """The position of the n-th set or clear bit of a plane."""
        sums = self.sums[level].astype(np.int64)
        before = sums if one else np.arange(len(sums)) * RANK_BITS - sums
        block = int(np.searchsorted(before[:-1], n, side="right")) - 1
        first = block * RANK_BITS // 8
        bits = np.unpackbits(self.bits[level][first : first + RANK_BITS // 8])
        return block * RANK_BITS + int(np.flatnonzero(bits == one)[n - int(before[block])])

    def ids(self) -> np.ndarray:
        """All ids in order, put together from the last plane up."""
        values = np.zeros(self.size, np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.bits[level], count=self.size).astype(bool)
            placed = np.empty_like(values)
            placed[np.flatnonzero(~ones)] = values[: self.zeros[level]]
            placed[np.flatnonzero(ones)] = values[self.zeros[level] :] | np.uint32(1 << (len(self.planes) - 1 - level))
            values = placed
        return values


class ChunkEncoder:
    """The tokenizers library behind a cache of chunks that begin at single blanks."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.digits = (self.library.get_vocab_size() - 1).bit_length()
        blank = self.library.pre_tokenizer.pre_tokenize_str(" ")[0][0]
        self.begins_chunk = np.zeros(1 << self.digits, bool)
        self.begins_chunk[[i for token, i in self.library.get_vocab().items() if token.startswith(blank)]] = True
        #: Number of each known chunk. Its ids lie between its end and that of the chunk before.
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode chunks, each after a blank, and keep their ids.

        Chunks are encoded many at a time: a token that begins with a blank begins a chunk.
        """
        joined = [w for w in words if w and not w[-1].isspace()]
        found, sizes = [self.ids], []
        for start in range(0, len(joined), JOINED_CHUNKS):
            part = joined[start : start + JOINED_CHUNKS]
            ids = self._whole(["".join([f" {w}" for w in part])])[0]
            begins = np.flatnonzero(self.begins_chunk[ids])
            if len(begins) != len(part):
                raise ValueError("a token of this vocabulary runs over a blank")
            found.append(ids)
            sizes.append(np.diff(np.r_[begins, len(ids)]))
        self.known.update(zip(joined, range(len(self.known), len(self.known) + len(joined))))
        others = [w for w in words if w not in self.known]
        alone = self._whole([f" {w}" for w in others])
        self.known.update(zip(others, range(len(self.known), len(self.known) + len(others))))
        self.ids = np.concatenate([*found, *alone])
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.concatenate([*sizes, np.fromiter(map(len, alone), np.int64, len(alone))]))]

    def _forget(self, words: list[str], numbers: np.ndarray) -> None:
        """Keep only these known chunks."""
        sizes = np.diff(self.ends)[numbers]
        self.ids = self.ids[expand(self.ends[numbers], sizes)]
        self.ends = np.r_[0, np.cumsum(sizes)]
        self.known = dict(zip(words, range(len(words))))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Number of each chunk; new ones are encoded."""
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(self.known) > CACHED_CHUNKS:  # the words of this batch are likely to come again
            old = np.flatnonzero(numbers >= 0)
            self._forget([words[i] for i in old], numbers[old])
            numbers[old] = np.arange(len(old))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            self._learn([words[i] for i in new])
            numbers[new] = np.fromiter((self.known[words[i]] for i in new), np.int64, len(new))
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's number of ids; null texts have none."""
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)
        chunks = pc.split_pattern(pc.if_else(pa.array(wide), "", texts), " ")
        offsets = chunks.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        coded = chunks.flatten().dictionary_encode()
        numbers = self._numbers(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The first chunk of a text has no blank before it; texts with wide space are encoded whole.
        whole = self._whole(pc.if_else(pa.array(wide), texts, chunks.flatten().take(pa.array(offsets[:-1]))).to_pylist())
        at = numbers[coded.indices.to_numpy(zero_copy_only=False)]
        at[offsets[:-1]] = np.arange(len(whole)) + len(self.known)
        ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, whole), np.int64, len(whole)))]
        lengths = np.diff(ends)[at]
        ids = np.concatenate([self.ids, *whole])[expand(ends[at], lengths)]
        return ids, np.diff(np.r_[0, np.cumsum(lengths)][offsets])


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each with ``end_id`` after it, to a new folder in ascending order of ids.

    A row of the Parquet files is a shard. Documents without an id come first; rows
    that share an id follow one another.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in slices(batch.column(1), SHARD_BYTES):
                names = batch.column(0).slice(begin, len(texts)).to_pylist()
                begin += len(texts)
                ids, lengths = encoder(tokenizer).encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                matrix = WaveletMatrix.of(ids.astype(np.uint32 if encoder(tokenizer).digits > 16 else np.uint16), encoder(tokenizer).digits)
                row = {"first_id": names[0], "doc_ids": names, "lengths": (lengths + 1).tolist(), "n_tokens": len(ids), "planes": matrix.planes, "ranks": matrix.ranks}
                yield pa.RecordBatch.from_pylist([row], schema=SHARD_SCHEMA)

    ordered = docs.select(F.col(id_column).cast("long"), text).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(shards, SHARD).write.parquet(folder)


SHARD_SCHEMA = pa.schema([
    ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
])


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Start, length and checksum of each document's ids, read back from the shards."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"]).ids().astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(x, pa.int64()) for x in (row["doc_ids"], starts, row["lengths"], sums, [row["row"]] * len(sums))]
                yield pa.RecordBatch.from_arrays([pa.array([row["file"]] * len(sums)), *columns], names=["file", "doc_id", "within", "n_tokens", "ids_crc32", "row"])

    shards = spark.read.parquet(folder)
    # One small row per shard: all ids before it.
    earlier = Window.orderBy(F.asc_nulls_first("first_id"), "file", "row").rowsBetween(Window.unboundedPreceding, -1)
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    before = shards.select("first_id", "n_tokens", *place).select("file", "row", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    read = shards.select("*", *place).mapInArrow(digests, "file string, doc_id long, within long, n_tokens long, ids_crc32 long, row long")
    return read.join(before, ["file", "row"]).select("doc_id", (F.col("within") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of every document as wavelet matrices, and read them back."""
    folder = f"{ensure_checkpoint_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    write_token_shards(documents_table(spark, tables_dir), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_digests(spark, folder)
