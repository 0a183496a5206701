"""Removal of byte strings that repeat anywhere in a corpus, by suffix arrays.

Of equal documents only the first is looked at; the others repeat as a whole. Every
window of the minimum length is filed under the smallest hash of the short
grams in it, so equal windows share a key wherever they stand. Shortened keys are counted
first, and only text whose key occurs more than once is gathered. The texts of a key are sorted with one suffix
array, in which equal windows lie side by side; all but the first are removed. Keys
with too much text for that, as of a line that many documents hold, are divided: their
texts are cut into fewer neighbouring windows, which have a longer string in common, and
filed again under that string, until few different texts share a key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import documents_table
from rivulet.llm.suffix_array import suffix_array

#: Length in bytes from which a repeated string is removed.
WINDOW = 100
GRAM = 40
#: Texts of several keys are sorted together up to about this many bytes, which fit the processor's cache.
SORTED_BYTES = 8_000
#: Keys with more bytes of text than this are crowded: their texts don't meet in one task.
CROWDED_BYTES = 200_000
#: Texts of crowded keys are cut into pieces of this many windows, the smaller where a piece is crowded too.
STEPS = (16, 4, 1)
#: Stands for a missing id, before all others.
NO_ID = -(1 << 63)
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

#: Documents are handled in groups of about this many bytes.
GROUP_BYTES = 1_000_000
#: Bits of a shortened key within its bucket, and the most bits that name the bucket.
KEY_BITS, BUCKET_BITS = 31, 10

PARTS = "id long, print long, key long, start long, part binary, twice long, crowded boolean"
REPEATS = "id long, print long, start long, windows long"
REPEAT_FIELDS = ["id", "print", "start", "windows"]
PART_FIELDS = ["id", "print", "key", "start", "part", "twice", "crowded"]


def slide(values: np.ndarray, span: int, function: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``span`` neighbours."""
    done = 1
    while 2 * done <= span:
        values = function(values[:-done], values[done:])
        done *= 2
    return function(values[: len(values) - (span - done)], values[span - done :])


def gram_hashes(eight: np.ndarray, count: int) -> np.ndarray:
    """Hash of the gram at each of the first ``count`` positions, from the eight bytes that begin at each."""
    hashes = eight[:count] * MIX[0]
    for at in range(8, GRAM, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += eight[at : at + count]
        hashes *= MIX[1]
    return hashes ^ hashes >> np.uint64(32)


def surroundings(eight: np.ndarray, grams: np.ndarray, low: np.ndarray | int, high: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 30 bytes before and after each gram, random where these leave the text from ``low`` to ``high``.

    Equal windows have the gram at the same place, with 30 equal bytes at least on one side of it."""
    side = (WINDOW - GRAM) // 2
    found = []
    for start, inside in ((grams - side, grams - side >= low), (grams + GRAM, grams + GRAM + side <= high)):
        start = np.where(inside, start, 0)
        value = np.zeros(len(grams), np.uint64)
        for at in (*range(0, side - 8, 8), side - 8):
            value = (value ^ value >> np.uint64(29)) * MIX[1] + eight[start + at]
        found.append(np.where(inside, value, np.arange(len(grams), dtype=np.uint64) * MIX[0]))
    return found[0], found[1]


def window_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest gram hash.

    Returns each run's key, start and number of windows, and whether that gram may
    stand in it twice, as in text that repeats itself at once.
    """
    n, span = len(text) - WINDOW + 1, WINDOW - GRAM + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes = gram_hashes(eight, len(text) - GRAM + 1)
    lowest = slide(hashes, span, np.minimum)
    starts = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    # A gram is the smallest of some window if it equals the largest minimum around it.
    edge = np.zeros(span - 1, np.uint64)
    smallest = np.flatnonzero(hashes == slide(np.concatenate([edge, lowest, edge]), span, np.maximum))
    twin = (hashes[smallest[1:]] == hashes[smallest[:-1]]) & (np.diff(smallest) <= span)
    twins = np.flatnonzero(twin)
    if len(twins):  # those of a chain count only if two of them have equal surroundings
        chain = np.r_[0, np.cumsum(~twin)]
        alike = np.zeros(chain[-1] + 1, bool)
        for value in surroundings(eight, smallest, 0, len(text)):
            order = np.lexsort((value, chain))
            same = (value[order[1:]] == value[order[:-1]]) & (chain[order[1:]] == chain[order[:-1]])
            alike[chain[order[1:][same]]] = True
        twins = twins[alike[chain[twins]]]
    first = np.searchsorted(starts, np.maximum(smallest[twins] - span + 1, 0), side="right") - 1
    last = np.searchsorted(starts, smallest[twins + 1], side="right") - 1
    marks = np.bincount(first, minlength=len(starts) + 1) - np.bincount(last + 1, minlength=len(starts) + 1)
    return lowest[starts].view(np.int64), starts, np.diff(np.r_[starts, n]), (np.cumsum(marks[:-1]) > 0).astype(np.int64)


def repeated_windows(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the starts of windows that stand in an earlier text or earlier in it."""
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    order = suffix_array(joined)
    # A window that runs over the end of its text is none.
    room = ends[np.searchsorted(ends, order, side="right")] - order
    order = order[room >= WINDOW]
    eight = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    equal = np.ones(max(0, len(order) - 1), bool)
    for at in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        codes = eight[order + at]
        equal &= codes[1:] == codes[:-1]
    groups = np.flatnonzero(np.r_[True, ~equal])
    first = np.minimum.reduceat(order, groups)
    later = np.sort(order[order != np.repeat(first, np.diff(np.r_[groups, len(order)]))])
    owner = np.searchsorted(ends, later, side="right")
    for text in np.unique(owner):
        yield int(text), later[owner == text] - (ends[text] - len(texts[text]))


def text_surroundings(texts: pa.Array, keys: np.ndarray) -> tuple[list[bool], list[int], list[int]]:
    """Whether the gram that gave each text its key stands in it once, and its surroundings."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    data = b"".join([t.as_buffer() for t in texts]) + bytes(GRAM)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hits = np.flatnonzero(gram_hashes(eight, len(data) - GRAM).view(np.int64) == np.repeat(keys, sizes))
    owner = np.searchsorted(ends, hits, side="right")
    owner, first, times = np.unique(owner, return_index=True, return_counts=True)
    grams = np.zeros(len(sizes), np.int64) - GRAM  # outside any text where the key is another hash
    grams[owner] = hits[first]
    single = np.zeros(len(sizes), bool)
    single[owner] = times == 1
    before, after = surroundings(eight, grams, ends - sizes, ends)
    return single.tolist(), before.tolist(), after.tolist()


def may_repeat(rows: list[tuple]) -> list[tuple]:
    """The texts of a key that can share a window with another one or repeat themselves."""
    if any(row[5] for row in rows) or len(rows) > 1 and not all(row[-3] for row in rows):
        return rows
    sides = [Counter(row[at] for row in rows) for at in (-2, -1)]
    return [row for row in rows if sides[0][row[-2]] > 1 or sides[1][row[-1]] > 1]


def sorted_runs(rows: list[tuple]) -> list[tuple]:
    """Runs of windows that stand in an earlier one of these texts or earlier in the same."""
    found = []
    for text, starts in repeated_windows([row[4] for row in rows]) if rows else ():
        cuts = np.flatnonzero(np.r_[True, np.diff(starts) != 1])
        id_, print_, _, start, *_ = rows[text]
        found += [(id_, print_, start + int(starts[a]), int(b - a)) for a, b in zip(cuts, [*cuts[1:], len(starts)])]
    return found


def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows among texts that come in order of key, id, print and start.

    Equal texts of a key repeat as a whole. What is left of a key is sorted if texts in it
    are equal around their common gram, or if one may repeat itself. Different texts of crowded
    keys are only compared with themselves here: ``crowd_pieces`` brings them together.
    """
    pending: list[tuple] = []
    own: list[tuple] = []
    size, key, seen, place = 0, None, set(), None

    for batch in batches:
        copies = []
        places = [batch.column(c).to_numpy() for c in range(4)]
        given = np.r_[False, np.logical_and.reduce([c[1:] == c[:-1] for c in places])]
        # Equal texts have equal keys, so the first of them in the batch stands for all.
        codes = batch.column(4).dictionary_encode().indices.to_numpy()
        first = np.zeros(len(codes), bool)
        first[np.unique(codes, return_index=True)[1]] = True
        again = ~first & ~given
        windows = pc.binary_length(batch.column(4)).to_numpy().astype(np.int64) - WINDOW + 1
        whole = [pa.array(c[again]) for c in (*places[:2], places[3], windows)]
        yield pa.RecordBatch.from_arrays(whole, names=REPEAT_FIELDS)
        last_place = tuple(int(c[-1]) for c in places) if len(codes) else place
        once = batch.filter(pa.array(first))
        around = text_surroundings(once.column(4), places[2][first]) if len(once) else ([], [], [])
        for row in zip(*(column.to_pylist() for column in once.columns), *around):
            if row[2] != key:
                own = may_repeat(own)
                pending += own
                size += sum(len(r[4]) for r in own)
                own = []
                if size > SORTED_BYTES:
                    yield run_batch(sorted_runs(pending))
                    pending, size = [], 0
                key, seen = row[2], set()
            text = row[4]
            if row[:4] == place:  # the same document, given twice
                continue
            if text in seen:
                copies.append((row[0], row[1], row[3], len(text) - WINDOW + 1))
                continue
            seen.add(text)
            if not row[6]:
                own.append(row)
            elif row[5]:
                copies += sorted_runs([row])
        place = last_place
        yield run_batch(copies)
    pending += may_repeat(own)
    yield run_batch(sorted_runs(pending))


def run_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(REPEAT_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=REPEAT_FIELDS)


def keep_rest(text: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes that no repeated window covers, with the number of removed bytes and spans.

    A run is given by its start and its number of windows.
    """
    repeated = np.zeros(len(text), bool)
    for start, windows in runs:
        repeated[start : start + windows] = True
    count = np.r_[np.zeros(WINDOW, np.int64), np.cumsum(repeated)]
    gone = count[WINDOW:] > count[:-WINDOW]
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def group_count(named: DataFrame) -> int:
    size = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return 1 + size // GROUP_BYTES


def with_group(rows: DataFrame, groups: int) -> DataFrame:
    return rows.withColumn("group", F.pmod(F.xxhash64("id", "print"), F.lit(groups)).cast("int"))


def first_copies(named: DataFrame, groups: int) -> DataFrame:
    """``group``, ``id`` and ``print`` of the first document of each text."""
    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    firsts = named.groupBy(digest.alias("digest")).agg(F.min("id").alias("id"), F.min("print").alias("print"))
    return with_group(firsts.select("id", "print"), groups)


def first_documents(docs: pa.Table, firsts: pa.Table) -> dict[tuple[int, int], bytes]:
    """The texts of a group that no earlier document equals, by id and print."""
    first = set(zip(firsts["id"].to_pylist(), firsts["print"].to_pylist()))
    found = zip(docs["id"].to_pylist(), docs["print"].to_pylist(), docs["text"].to_pylist())
    return {(id_, print_): text for id_, print_, text in sorted(found) if (id_, print_) in first}


def group_runs(texts: dict[tuple[int, int], bytes], bucket_bits: int) -> tuple[np.ndarray, ...]:
    """Owner, key, start, number of windows, doubt and shortened key of all runs in a group."""
    found = [window_runs(text) for text in texts.values()]
    owner = np.repeat(np.arange(len(found)), [len(runs[0]) for runs in found])
    keys, starts, windows, twice = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else [()] * 4))
    return owner, keys, starts, windows, twice, keys.view(np.uint64) >> np.uint64(64 - KEY_BITS - bucket_bits)


def bucket_bits(groups: int) -> int:
    return min(BUCKET_BITS, (groups // 8).bit_length())


def by_bucket(group: int, short: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Four-byte numbers that go with ascending shortened keys, packed into one row for each bucket."""
    buckets, starts = np.unique(short >> np.uint64(KEY_BITS), return_index=True)
    cuts = list(zip(starts, [*starts[1:], len(short)]))
    # Bytes of equal rank side by side, which compresses well; keys are too random for that.
    packed = {name: [(c[a:b] if name == "keys" else c[a:b].view(np.uint8).reshape(-1, 4).T).tobytes() for a, b in cuts] for name, c in columns.items()}
    places = {"group": pa.array([group] * len(cuts), pa.int32()), "bucket": pa.array(buckets.astype(np.int32))}
    return pa.table(places | {name: pa.array(values, pa.binary()) for name, values in packed.items()})


def unpacked(filed: pa.Table, name: str) -> np.ndarray:
    rows = filed[name].to_pylist()
    if name == "keys":
        return np.concatenate([np.frombuffer(k, "<u4") for k in rows])
    return np.concatenate([np.frombuffer(s, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0] for s in rows])


def with_marks(filed: pa.Table, key: np.ndarray, shared: np.ndarray, crowded: np.ndarray) -> pa.Table:
    """Marks of the numbered keys, packed for each row of ``filed`` in the order of its keys."""
    counts = [len(k) // 4 for k in filed["keys"].to_pylist()]
    ends = np.cumsum(counts)
    marks = [[np.packbits(m[key[end - count : end]]).tobytes() for end, count in zip(ends, counts)] for m in (shared, crowded)]
    return pa.table({"group": filed["group"], "bucket": filed["bucket"], "shared": pa.array(marks[0], pa.binary()), "crowded": pa.array(marks[1], pa.binary())})


def read_marks(marks: pa.Table, short: np.ndarray) -> list[np.ndarray]:
    """Whether each of the ascending shortened keys of a group is shared, and whether it is crowded."""
    counts = np.bincount((short >> np.uint64(KEY_BITS)).astype(np.int64), minlength=1 << BUCKET_BITS)
    marks = marks.sort_by("bucket")
    flags = []
    for name in ("shared", "crowded"):
        found = [np.unpackbits(np.frombuffer(m, np.uint8), count=counts[b]) for b, m in zip(marks["bucket"].to_pylist(), marks[name].to_pylist())]
        flags.append(np.concatenate([np.zeros(0, np.uint8), *found]).astype(bool))
    return flags


def shared_keys(filed: pa.Table) -> pa.Table:
    """For each group's keys in a bucket, whether they occur elsewhere or again, and whether they are crowded."""
    packed = unpacked(filed, "keys")
    _, key, times = np.unique(packed >> 1, return_inverse=True, return_counts=True)
    shared = (times > 1) | (np.bincount(key, packed & 1) > 0)
    return with_marks(filed, key, shared, np.bincount(key, unpacked(filed, "sizes")) > CROWDED_BYTES)


def shared_parts(named: DataFrame, groups: int | None = None) -> DataFrame:
    """The parts of the texts that may repeat, each with the key under which it meets its like.

    Takes ``id``, ``print`` and ``text`` as bytes. Of equal texts only the first
    document's parts are given. The parts of a crowded key get one key for each different text.
    """
    groups = groups or group_count(named)
    bits = bucket_bits(groups)

    def file_keys(docs: pa.Table, firsts: pa.Table) -> pa.Table:
        *_, windows, twice, short = group_runs(first_documents(docs, firsts), bits)
        short, run, times = np.unique(short, return_inverse=True, return_counts=True)
        sizes = np.bincount(run, windows + WINDOW - 1, len(short)).clip(max=(1 << 32) - 1).astype("<u4")
        again = (times > 1) | (np.bincount(run, twice, len(short)) > 0)
        packed = ((short & np.uint64((1 << KEY_BITS) - 1)) << np.uint64(1) | again.astype(np.uint64)).astype("<u4")
        return by_bucket(docs["group"][0].as_py() if len(short) else 0, short, keys=packed, sizes=sizes)

    def cut_parts(docs: pa.Table, known: pa.Table) -> pa.Table:
        texts = first_documents(docs, known)
        owner, keys, starts, windows, twice, short = group_runs(texts, bits)
        short, run = np.unique(short, return_inverse=True)
        flags = [marks[run] for marks in read_marks(known.filter(pc.is_valid(known["bucket"])), short)]
        wanted = np.flatnonzero(flags[0])
        places, all_texts = list(texts), list(texts.values())
        ids, prints = (np.array([p[at] for p in places], np.int64)[owner[wanted]] for at in (0, 1))
        ends = starts + windows + WINDOW - 1
        parts = [all_texts[o][a:b] for o, a, b in zip(owner[wanted].tolist(), starts[wanted].tolist(), ends[wanted].tolist())]
        columns = [ids, prints, keys[wanted], starts[wanted], pa.array(parts, pa.binary()), twice[wanted], flags[1][wanted]]
        return pa.table([pa.array(c) for c in columns], names=PART_FIELDS)

    texts = with_group(named.select("id", "print", "text"), groups).groupBy("group")
    firsts = first_copies(named, groups)
    filed = texts.cogroup(firsts.groupBy("group")).applyInArrow(file_keys, "group int, bucket int, keys binary, sizes binary")
    marks = filed.groupBy("bucket").applyInArrow(shared_keys, "group int, bucket int, shared binary, crowded binary")
    known = firsts.unionByName(marks, allowMissingColumns=True)
    parts = texts.cogroup(known.groupBy("group")).applyInArrow(cut_parts, PARTS)
    return parts.withColumn("key", F.when(F.col("crowded"), F.xxhash64("part")).otherwise(F.col("key")))


def only_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch.column("crowded"))


def string_hashes(eight: np.ndarray, starts: np.ndarray, size: int, seeds: np.ndarray) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes at these starts."""
    value = seeds.astype(np.uint64)
    for at in (*range(0, size - 8, 8), size - 8):
        value = (value ^ value >> np.uint64(29)) * MIX[1] + eight[starts + at]
    value = (value ^ value >> np.uint64(32)) * MIX[0]
    return (value ^ value >> np.uint64(29)) * MIX[1]


def windows_by_gram(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows by the first place of the smallest gram in them: that place, and how far the last and the first window begin before it.

    Windows that stand earlier in the same text are left out.
    """
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes = gram_hashes(eight, len(text) - GRAM + 1)
    grams = np.flatnonzero(hashes == hashes.min())
    windows = np.arange(len(text) - WINDOW + 1)
    if len(grams) > 1:
        firsts: dict[bytes, int] = {}
        for at in range(len(windows)):
            firsts.setdefault(text[at : at + WINDOW], at)
        windows = np.array(list(firsts.values()))
    gram = grams[np.searchsorted(grams, windows)]
    cuts = np.flatnonzero(np.r_[True, (np.diff(windows) != 1) | (np.diff(gram) != 0)])
    return gram[cuts], gram[cuts] - windows[np.r_[cuts[1:], len(windows)] - 1], gram[cuts] - windows[cuts]


def cut_pieces(texts: list[bytes]) -> dict[str, np.ndarray]:
    """All pieces of the texts for each of ``STEPS``.

    A piece holds the windows that begin between two fixed distances before their gram, so
    equal windows lie in pieces with the same key, the hash of what these windows have in common.
    ``kind`` tells different pieces of a key apart; ``above`` is the larger piece that one is part of.
    """
    found = [windows_by_gram(text) for text in texts]
    owner = np.repeat(np.arange(len(found)), [len(runs[0]) for runs in found])
    gram, low, high = (np.concatenate(part) for part in zip(*found))
    sizes = np.array([len(t) for t in texts])
    gram_at = gram + (np.cumsum(sizes) - sizes)[owner]
    data = b"".join(texts)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    levels, before, larger, done = [], None, 0, 0
    for step in STEPS:
        counts = high // step - low // step + 1
        offset = np.cumsum(counts) - counts - low // step  # of a run's pieces among all of this step
        run = np.repeat(np.arange(len(counts)), counts)
        nearest = (np.arange(len(run)) - offset[run]) * step
        farthest = np.minimum(nearest + step - 1, high[run])
        last = np.maximum(nearest, low[run])
        key = string_hashes(eight, gram_at[run] - nearest, WINDOW + 1 - step, nearest * 64 + step)
        ends = [string_hashes(eight, gram_at[run] - far, WINDOW, far) for far in (farthest, last)]
        above = np.full(len(run), -1) if before is None else before[run] + nearest // larger
        levels.append((owner[run], gram[run] - farthest, farthest - last + 1, key, ends[0] * MIX[0] + ends[1], above, np.full(len(run), step)))
        before, larger, done = offset + done, step, done + len(run)
    return dict(zip(("owner", "start", "windows", "key", "kind", "above", "step"), map(np.concatenate, zip(*levels))))


def shared_pieces(filed: pa.Table) -> pa.Table:
    """For each group's pieces in a bucket, whether their key occurs elsewhere, and whether too many different pieces have it."""
    keys, key, times = np.unique(unpacked(filed, "keys"), return_inverse=True, return_counts=True)
    different = np.unique(key.astype(np.uint64) << np.uint64(32) | unpacked(filed, "kinds")) >> np.uint64(32)
    crowded = np.bincount(different.astype(np.int64), minlength=len(keys)) * 2 * WINDOW > CROWDED_BYTES
    return with_marks(filed, key, times > 1, crowded)


def crowd_pieces(parts: DataFrame, groups: int) -> DataFrame:
    """The different texts of crowded keys in pieces that may repeat, each with the key under which it meets its like.

    Pieces are as large as they can be without many different ones under a key.
    """
    shift = np.uint64(64 - KEY_BITS - bucket_bits(groups))

    def in_order(crowd: pa.Table) -> tuple[pa.Table, dict[str, np.ndarray], np.ndarray, np.ndarray]:
        crowd = crowd.sort_by([(name, "ascending") for name in ("id", "print", "start")])
        pieces = cut_pieces(crowd["part"].to_pylist())
        short = pieces["key"] >> shift
        order = np.argsort(short, kind="stable")
        return crowd, pieces, short[order], order

    def file_pieces(crowd: pa.Table) -> pa.Table:
        _, pieces, short, order = in_order(crowd)
        keys = (short & np.uint64((1 << KEY_BITS) - 1)).astype("<u4")
        return by_bucket(crowd["group"][0].as_py(), short, keys=keys, kinds=(pieces["kind"][order] >> np.uint64(32)).astype("<u4"))

    def choose_pieces(crowd: pa.Table, marks: pa.Table) -> pa.Table:
        crowd, pieces, short, order = in_order(crowd)
        shared, crowded = np.zeros((2, len(order)), bool)
        shared[order], crowded[order] = read_marks(marks, short)
        crowded &= pieces["step"] > STEPS[-1]
        above, reached = pieces["above"], np.ones(len(order), bool)
        for _ in STEPS[1:]:
            reached = (above < 0) | (reached & shared & crowded)[above]
        wanted = np.flatnonzero(reached & shared & ~crowded)
        owner, starts, windows = (pieces[name][wanted] for name in ("owner", "start", "windows"))
        ids, prints, places = (crowd[name].to_numpy()[owner] for name in ("id", "print", "start"))
        texts = crowd["part"].to_pylist()
        cut = [texts[o][a : a + n + WINDOW - 1] for o, a, n in zip(owner.tolist(), starts.tolist(), windows.tolist())]
        none = np.zeros(len(wanted), np.int64)
        columns = [ids, prints, pieces["key"][wanted].view(np.int64), places + starts, pa.array(cut, pa.binary()), none, none.astype(bool)]
        return pa.table([pa.array(c) for c in columns], names=PART_FIELDS)

    different = parts.mapInArrow(only_crowded, PARTS).groupBy("part").agg(F.min(F.struct("id", "print", "start")).alias("place"))
    crowd = with_group(different.select("place.*", "part"), groups).groupBy("group")
    filed = crowd.applyInArrow(file_pieces, "group int, bucket int, keys binary, kinds binary")
    marks = filed.groupBy("bucket").applyInArrow(shared_pieces, "group int, bucket int, shared binary, crowded binary")
    return crowd.cogroup(marks.groupBy("group")).applyInArrow(choose_pieces, PARTS)


def repeated_runs(named: DataFrame, groups: int | None = None) -> DataFrame:
    """Runs of windows that stand earlier, in the first document of each text."""
    groups = groups or group_count(named)
    parts = shared_parts(named, groups).repartition("key")
    order = ["key", "id", "print", "start"]
    repeats = parts.sortWithinPartitions(*order).mapInArrow(find_repeats, REPEATS)
    pieces = crowd_pieces(parts, groups).repartition("key").sortWithinPartitions(*order)
    return repeats.unionByName(pieces.mapInArrow(find_repeats, REPEATS))


def rest_of_group(docs: pa.Table, known: pa.Table) -> pa.Table:
    """What is left of each document in a group, given the first copies and the repeated runs."""
    is_run = pc.is_valid(known["start"])
    first = first_documents(docs, known.filter(pc.invert(is_run)))
    gone: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for id_, print_, *run in zip(*(known.filter(is_run)[name].to_pylist() for name in REPEAT_FIELDS)):
        gone.setdefault((id_, print_), []).append(tuple(run))
    found = []
    for id_, print_, text in zip(*(docs[name].to_pylist() for name in ("id", "print", "text"))):
        whole = [(0, len(text) - WINDOW + 1)] if len(text) >= WINDOW else []
        runs = gone.get((id_, print_), []) if (id_, print_) in first else whole
        found.append((id_, len(text), *keep_rest(text, runs)))
    ids, sizes, kept, removed, spans = zip(*found) if found else [()] * 5
    columns = [pa.array(c, pa.int64()) for c in (ids, sizes, removed, spans)]
    return pa.table([*columns, pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each document.

    A byte is removed if a string of 100 bytes covers it that also starts earlier: in
    a document with a smaller id, or before it in the same one. Null texts are empty.
    Rows without an id come first; rows equal in id and text are one document and get
    equal results. Ids are whole numbers. Other columns are left out.
    """
    named = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("text"))
    named = named.select("id", F.xxhash64("text").alias("print"), "text")
    groups = group_count(named)
    found = with_group(repeated_runs(named, groups), groups)
    known = first_copies(named, groups).unionByName(found, allowMissingColumns=True)
    # The same grouping of the texts as for their parts, so they are shuffled once.
    texts = with_group(named, groups).groupBy("group")
    out = texts.cogroup(known.groupBy("group")).applyInArrow(rest_of_group, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    own_id = F.when(F.col("id") != NO_ID, F.col("id")).cast(docs.schema[id_column].dataType).alias(id_column)
    return out.select(own_id, "n_bytes", "n_removed", "n_spans", "kept")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings takes from each document, with a digest of the rest."""
    out = without_repeats(documents_table(spark, tables_dir).select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
