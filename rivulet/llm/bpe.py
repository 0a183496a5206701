"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Texts are cut at white space, each distinct chunk of a batch is encoded once, and
all new chunks are merged together: their symbols lie in one flat array, and each
round finds the lowest-ranked pair of every word by binary search over the sorted
pair keys and merges it everywhere at once.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.common import by_slices, documents_table, with_fields

NO_RANK = np.iinfo(np.int64).max
CACHED_CHUNKS = 600_000
#: Chunks that Unicode normalization leaves as they are and that hold no special token.
PLAIN = regex.compile("[!-;=-~\u00a1-\u00ac\u00ae-\u024f]+")
Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others are numbered from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of all ranges, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class MergeTable:
    """Merges of a vocabulary, sorted by pair key for binary search."""

    def __init__(self, vocab: dict[str, int], merges: list) -> None:
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        suffix_free = [vocab[a + b] for a, b in pairs]
        self.size = max(vocab.values(), default=0) + 1
        self.merged = np.array(suffix_free, np.int64)
        keys = left * self.size + right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        # A merge may be applied to a whole word at once only if the token it makes
        # can't start an earlier merge, which would have to come first.
        first_use = np.full(self.size, NO_RANK)
        for side in (left, right):
            np.minimum.at(first_use, side, np.arange(len(pairs)))
        self.at_once = first_use[self.merged] > np.arange(len(pairs)) if pairs else np.zeros(0, bool)

    def pair_ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; NO_RANK where there is none."""
        ranks = np.full(len(symbols), NO_RANK)
        if len(symbols) > 1 and len(self.keys):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = (self.keys[at] == keys) & (words[:-1] == words[1:])
            ranks[:-1][found] = self.ranks[at[found]]
        return ranks

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words whose symbols lie one after another; returns their tokens and token counts."""
        words = np.repeat(np.arange(len(lengths)), lengths)
        done_symbols, done_words = [], []
        while len(symbols):
            ranks = self.pair_ranks(symbols, words)
            starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            sizes = np.diff(np.r_[starts, len(words)])
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            open_ = best != NO_RANK
            done_symbols.append(symbols[~open_])
            done_words.append(words[~open_])
            symbols, words, ranks, best = symbols[open_], words[open_], ranks[open_], best[open_]
            if not len(symbols):
                break
            at = np.flatnonzero(ranks == best)
            # In a run of overlapping pairs (aaaa) every second one merges, from the left.
            run_start = np.r_[True, np.diff(at) != 1]
            order = np.arange(len(at))
            in_run = order - np.maximum.accumulate(np.where(run_start, order, 0))
            first = np.r_[True, words[at[1:]] != words[at[:-1]]]
            at = at[np.where(self.at_once[best[at]], in_run % 2 == 0, first)]
            symbols[at] = self.merged[best[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, words = symbols[kept], words[kept]
        if not done_words:
            return symbols, np.zeros(len(lengths), np.int64)
        flat, owner = np.concatenate(done_symbols), np.concatenate(done_words)
        return flat[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))


class BpeCodec:
    """Encodes and decodes text columns with one tokenizer file.

    The file must hold a byte-level BPE model whose split pattern keeps no white
    space in its pieces; its own normalizer and splitter cut the chunks. Special
    tokens that stand in a text become their ids.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        model = spec["model"]
        vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.table = MergeTable(vocab, model["merges"])
        characters = byte_characters()
        self.byte = {c: b for b, c in enumerate(characters)}
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + self.suffix] for c in characters], np.int64)
        self.plain_split, self.lower = self._plain_rules(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(regex.search(r"\s", s) for s in self.special):
            raise ValueError("special tokens that hold white space are not supported")
        named = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        names = [named.get(i, "").encode() + b" " for i in range(max(named) + 1)]
        self.name_lengths = np.array([len(n) for n in names], np.int64)
        self.name_starts = np.cumsum(self.name_lengths) - self.name_lengths
        self.names = np.frombuffer(b"".join(names), np.uint8)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    @staticmethod
    def _plain_rules(spec: dict) -> tuple[regex.Pattern | None, bool]:
        """The split pattern, also matching single spaces, and whether letters are lower-cased.

        No pattern is given where the file's steps are others than the known ones.
        """
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        known = {"NFC", "Replace", "Lowercase"}.issuperset(s["type"] for s in steps)
        if not known or split.get("type") != "Split" or not split.get("invert"):
            return None, False
        return regex.compile(f"{split['pattern']['Regex']}| "), any(s["type"] == "Lowercase" for s in steps)

    def _split_plain(self, chunks: list[str]) -> Pieces:
        """Pieces of chunks that hold only ASCII and precomposed Latin letters, all in one pass."""
        text = " ".join(chunks)
        pieces = self.plain_split.findall(text.lower() if self.lower else text)
        data = np.frombuffer("\0".join(pieces).encode() + b"\0", np.uint8)
        ends = np.flatnonzero(data == 0)
        starts = np.r_[0, ends[:-1] + 1]
        gap = (data[starts] == 32) & (ends - starts == 1)
        inside = np.repeat(~gap, ends - starts + 1) & (data != 0)
        return data[inside], (ends - starts)[~gap], np.cumsum(gap)[~gap]

    def _split_any(self, chunk: str) -> list[tuple[bytes, int | None]]:
        """Pieces of any chunk by the file's own normalizer and splitter; special tokens with their ids."""
        pieces: list[tuple[bytes, int | None]] = []
        for part in self.special_split.split(chunk) if self.special_split else [chunk]:
            if part in self.special:
                pieces.append((b"!", self.special[part]))
            elif part:
                text = self.normalizer.normalize_str(part) if self.normalizer else part
                pieces += [(bytes(map(self.byte.__getitem__, p)), None) for p, _ in self.splitter.pre_tokenize_str(text)]
        return pieces

    def _encode_new(self, chunks: list[str]) -> None:
        """Put the ids of chunks into the cache, as little-endian 32-bit integers."""
        plain = [c for c in chunks if PLAIN.fullmatch(c)]
        if plain and self.plain_split:
            self._store(plain, *self._split_plain(plain))
        others = [c for c in chunks if c not in self.cache]
        found = [(owner, *piece) for owner, c in enumerate(others) for piece in self._split_any(c)]
        data = np.frombuffer(b"".join(piece for _, piece, _ in found), np.uint8)
        lengths = np.array([len(piece) for _, piece, _ in found], np.int64)
        special = {i: token for i, (_, _, token) in enumerate(found) if token is not None}
        self._store(others, data, lengths, np.array([owner for owner, _, _ in found], np.int64), special)

    def _store(self, chunks: list[str], data: np.ndarray, lengths: np.ndarray, owners: np.ndarray, special: dict[int, int] | None = None) -> None:
        """Merge the pieces of chunks, which follow one another, and keep each chunk's ids."""
        ends = np.cumsum(lengths)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        for piece, token in (special or {}).items():
            symbols[ends[piece] - 1] = token
        flat, counts = self.table.merge(symbols, lengths)
        per_chunk = np.bincount(owners, weights=counts, minlength=len(chunks)).astype(np.int64)
        ids, begin = flat.astype("<u4").tobytes(), 0
        for chunk, end in zip(chunks, (np.cumsum(per_chunk) * 4).tolist()):
            self.cache[chunk] = ids[begin:end]
            begin = end

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text; a null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        chunks = coded.dictionary.to_pylist()
        if len(self.cache) > CACHED_CHUNKS:  # the chunks of this batch are likely to come again
            self.cache = {c: self.cache[c] for c in chunks if c in self.cache}
        new = [c for c in chunks if c not in self.cache]
        if new:
            self._encode_new(new)
        found = [self.cache[c] for c in chunks]
        sizes = np.array([len(f) // 4 for f in found], np.int64)
        flat = np.frombuffer(b"".join(found), "<u4")
        at = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[at]
        ids = flat[expand((np.cumsum(sizes) - sizes)[at], lengths)] if len(at) else flat[:0]
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        ends = np.r_[0, np.cumsum(lengths)][offsets]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' names, joined by spaces, as the tokenizers library decodes without a decoder."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        lengths = self.name_lengths[flat]
        data = self.names[expand(self.name_starts[flat], lengths)] if len(flat) else self.names[:0]
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        ends = np.r_[0, np.cumsum(lengths)][offsets]
        text = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        return pc.utf8_slice_codeunits(text, 0, -1)


@lru_cache(maxsize=4)
def codec(path: str) -> BpeCodec:
    """One codec per file and Python worker."""
    return BpeCodec(path)


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids (array of int) of a text column; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return by_slices(texts, codec(tokenizer).encode, pa.list_(pa.int32()))

    return encode_texts(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """Text of a column of token ids, special tokens included; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        filled = pa.array([x or [] for x in ids.to_pylist()], pa.list_(pa.int32())) if ids.null_count else ids
        return pc.cast(codec(tokenizer).decode(filled), pa.string())

    return decode_ids(ids)


def with_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with the token ids of its text as ``ids`` and their number as ``n_tokens``.

    Null and empty texts have no ids. Input columns named ``ids`` or ``n_tokens`` give way.
    """
    out = docs.withColumn("ids", encoded(F.col(text), tokenizer))
    return out.withColumn("n_tokens", F.size("ids").cast("long"))


def token_digests(text: Column, tokenizer: str) -> Column:
    """Number of tokens, and SHA-256 of the ids and of the decoded text, in one pass over the text.

    Ids are hashed as little-endian unsigned 32-bit integers.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def digests(texts: pa.Array) -> pa.Array:
        ids = codec(tokenizer).encode(texts)
        offsets = ids.offsets.to_pylist()
        data = memoryview(ids.values.to_numpy().astype("<u4").tobytes())
        id_hashes = [hashlib.sha256(data[4 * a : 4 * b]).hexdigest() for a, b in zip(offsets, offsets[1:])]
        decoded_texts = codec(tokenizer).decode(ids)
        text_hashes = [hashlib.sha256(t.as_buffer()).hexdigest() for t in decoded_texts]
        return pa.StructArray.from_arrays([pa.array(np.diff(offsets), pa.int64()), pa.array(id_hashes), pa.array(text_hashes)], fields=list(kind))

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest_texts(texts: pa.Array) -> pa.Array:
        return by_slices(texts, digests, kind)

    return digest_texts(text)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the size and digests of both."""
    docs = documents_table(spark, tables_dir).select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    fields = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return with_fields(docs, token_digests(F.col("text"), path), fields).drop("text")
