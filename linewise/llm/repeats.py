"""Passages that an earlier document already has, found by a depth-limited radix sort.

Every suffix of every text is ordered by its first ``DEPTH`` bytes only; the
groups that are equal to that depth are exactly the repeated windows. The sort
runs from the most significant digit down:

1. The first digit decides which bucket, and so which task, a window goes to.
   It is the smallest 8-byte gram of the window by a fixed scrambled order, so
   neighbouring windows mostly share it and travel as one string of up to
   ``2 * DEPTH`` bytes instead of one string each.
2. Inside a bucket, strings are grouped by their gram together with half of
   what a window holds around it, once to its left and once to its right. A
   repeated window shares one of the two with its copy, so strings that share
   neither drop out whole.
3. The windows of the remaining strings are sorted by their own bytes, a few
   per pass. Windows that differ from all others drop out after the pass that
   shows it.

Hot text is kept from filling a bucket in two ways. Strings that repeat within
one slice of the input are settled before the shuffle: only the copy in the
document with the smallest id is sent on. And grams that would draw too many
strings are counted over all documents first and then chosen only where a
window has no other, so the many different surroundings of a common line are
dealt by their own text.

Texts are compared as UTF-8 bytes, and matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.corpus import read_table
from linewise.llm.wordbytes import slices

DEPTH = 50
GRAM = 8
#: A window reaches at least this far to the left or to the right of its gram.
REACH = (DEPTH - GRAM) // 2
SEGMENT = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)
RANGES = "doc_id long, start long, end long"
#: Grams are counted, and called hot, by the highest bits of their scrambled form.
CELL_BITS = 20
#: Text bytes per bucket; a task holds about 60 times as much while it sorts one.
BUCKET_BYTES = 2 << 20
#: Buckets that one task sorts, one after the other, as long as there are fewer than ``MOST_TASKS``.
BUCKETS_PER_TASK = 4
MOST_TASKS = 50_000


def grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position of ``data`` on, as integers."""
    return np.ndarray(max(0, len(data) - GRAM + 1), "<u8", np.ascontiguousarray(data), strides=(1,))


def strings(data: np.ndarray, borders: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, size, first digit and its place of the strings that hold all windows of the texts in ``data``.

    Each string covers a run of neighbouring windows with the same smallest
    gram, grams in ``hot`` cells coming last. Where grams tie, the leftmost
    counts, so that the choice depends on nothing but the window.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for begin in range(0, len(data) - DEPTH + 1, SEGMENT):
        part = data[begin : begin + SEGMENT + DEPTH - 1]
        mixed = grams(part) * SCRAMBLE
        mixed = (mixed ^ (mixed >> np.uint64(32))) * SCRAMBLE
        last = hot[mixed >> np.uint64(64 - CELL_BITS)].astype(np.uint64) << np.uint64(63)
        least = last | (mixed >> np.uint64(1) & ~PLACE) | np.arange(len(mixed), dtype=np.uint64)
        for step in (1, 2, 4, 8, 16, DEPTH - GRAM + 1 - 32):
            least = np.minimum(least[:-step], least[step:])
        place = (least & PLACE).astype(np.int64)
        whole = np.ones(len(place), bool)
        for b in borders[np.searchsorted(borders, begin, "right") : np.searchsorted(borders, begin + len(part))] - begin:
            whole[max(0, b - DEPTH + 1) : b] = False
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])])
        size = np.diff(np.r_[first, len(place)]) + DEPTH - 1
        kept = whole[first]
        chosen = place[first[kept]]
        found.append((first[kept] + begin, size[kept], mixed[chosen], chosen - first[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_here(data: np.ndarray, start: np.ndarray, size: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which strings equal one of a smaller document among these same strings."""
    at = grams(data)
    offsets = (0, 8, 16, 24, 32, 40, 42)
    digits = [at[start + k] for k in offsets] + [at[start + size - DEPTH + k] for k in offsets]
    mixed = size.astype(np.uint64)
    for digit in digits:
        mixed = (mixed ^ digit) * SCRAMBLE
        mixed ^= mixed >> np.uint64(29)
    order = np.lexsort((doc, mixed))
    same = size[order][1:] == size[order][:-1]
    for digit in digits:
        same &= digit[order][1:] == digit[order][:-1]
    first = np.maximum.accumulate(np.where(np.r_[False, same], 0, np.arange(len(order))))
    out = np.zeros(len(order), bool)
    out[order] = doc[order] > doc[order][first]
    return out


def join_ranges(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges that touch or overlap, given by document and start, as one."""
    if not len(doc):
        return doc, start, end
    opens = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])])
    return doc[opens], start[opens], end[np.r_[opens[1:], len(doc)] - 1]


def gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    ends = np.cumsum(size)
    return data[np.repeat(start - (ends - size), size) + np.arange(ends[-1])]


def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, text bytes and text borders of a few MB of documents at a time."""
    for batch in batches:
        begin = 0
        for texts in slices(batch.column(1), 8 << 20):
            ids = np.asarray(batch.column(0).slice(begin, len(texts)))
            begin += len(texts)
            data = np.frombuffer(b"".join(t.as_buffer() for t in texts if t.is_valid), np.uint8)
            yield ids, data, np.r_[0, np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)]


def hot_cells(docs: DataFrame, most: int) -> np.ndarray:
    """Cells whose grams draw more than ``most`` strings, counted over all documents.

    The answer changes how evenly buckets fill, never the result, so counts
    too small to matter stay out of the shuffle.
    """
    least = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for _, data, borders in read_slices(batches):
            digit = strings(data, borders, np.zeros(1 << CELL_BITS, bool))[2]
            total += np.bincount(digit >> np.uint64(64 - CELL_BITS), minlength=1 << CELL_BITS)
        seen = np.flatnonzero(total >= max(least, 8 * total.mean()))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    hot = np.zeros(1 << CELL_BITS, bool)
    hot[[r["cell"] for r in counts.where(F.col("n") > most).select("cell").collect()]] = True
    return hot


def planes(values: np.ndarray) -> np.ndarray:
    """The bytes of integers, all lowest bytes first, which packs far better than number by number."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)


def pack(*parts: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=3).compress(b"".join(p.tobytes() for p in parts))


def deal(docs: DataFrame, buckets: int, hot: np.ndarray) -> DataFrame:
    """All windows of ``docs`` by ``bucket``; ``settled`` rows hold ranges that need no comparing."""
    known_hot = docs.sparkSession.sparkContext.broadcast(hot)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, borders in read_slices(batches):
            start, size, digit, gram = strings(data, borders, known_hot.value)
            if not len(start):
                continue
            text = np.searchsorted(borders, start, "right") - 1
            doc, place = ids[text], start - borders[text]
            done, rows = repeated_here(data, start, size, doc), []
            if done.any():
                settled = join_ranges(doc[done], place[done], (place + size)[done])
                rows.append((int(ids[0]) % buckets, True, len(settled[0]), pack(*map(planes, settled))))
            start, size, gram, doc, place = (x[~done] for x in (start, size, gram, doc, place))
            bucket = digit[~done] * SCRAMBLE % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            limits = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0, True]) if len(order) else [0]
            for a, b in zip(limits, limits[1:]):
                own = order[a:b]
                numbers = (planes(x) for x in (np.diff(doc[own], prepend=0), place[own], size[own], gram[own]))
                rows.append((int(bucket[own[0]]), False, len(own), pack(*numbers, gather(data, start[own], size[own]))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "settled", "n", "packed"])

    return docs.select("doc_id", "text").mapInArrow(cut, "bucket long, settled boolean, n long, packed binary")


def shared(key: np.ndarray) -> np.ndarray:
    """Which entries of ``key`` stand there more than once."""
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), bool)
    out[order] = np.r_[False, same] | np.r_[same, False]
    return out


def may_repeat(data: np.ndarray, start: np.ndarray, size: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Which strings have another one's bytes on one side of their gram, as far as a window must reach."""
    at, out = grams(data), np.zeros(len(start), bool)
    for first, fits in ((start + gram - REACH, gram >= REACH), (start + gram, size - gram - GRAM >= REACH)):
        own = np.flatnonzero(fits)
        mixed = np.zeros(len(own), np.uint64)
        for k in (*range(0, REACH, GRAM), REACH):
            mixed = (mixed ^ at[first[own] + k]) * SCRAMBLE
            mixed ^= mixed >> np.uint64(29)
        out[own] |= shared(mixed)
    return out


def repeated_windows(data: np.ndarray, start: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Indices of the windows that also start in a smaller document, by radix passes over their bytes.

    ``start`` says where each window begins in ``data`` and ``doc`` whose it is.
    """
    left = np.arange(len(start))
    if not len(left):
        return left
    at = grams(np.r_[data, np.zeros(GRAM, np.uint8)])
    key, depth = at[start], GRAM
    while True:
        order = np.argsort(key)
        left, key = left[order], key[order]
        new = np.r_[True, key[1:] != key[:-1], True]
        several = ~(new[1:] & new[:-1])
        left, new = left[several], new[:-1][several]
        if depth >= DEPTH or not len(left):
            break
        group = np.cumsum(new).astype(np.uint64)
        take = min(DEPTH - depth, 5 if group[-1] < 1 << 24 else 3)
        key = group << np.uint64(8 * take) | at[start[left] + depth] & np.uint64((1 << 8 * take) - 1)
        depth += take
    if not len(left):
        return left
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(doc[left], first)
    return np.sort(left[doc[left] > np.repeat(least, np.diff(np.r_[first, len(left)]))])


def settle(bucket: pa.Table) -> pa.Table:
    """The ranges of one bucket that repeat text of smaller documents."""
    import zstandard

    parts, found = [], []
    for settled, n, packed in zip(*(bucket[c].to_pylist() for c in ("settled", "n", "packed"))):
        raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
        columns = 3 if settled else 4
        text = 8 * columns * n
        numbers = [np.ascontiguousarray(p.T).view("<i8").ravel() for p in raw[:text].reshape(columns, 8, n)]
        if settled:
            found.append(numbers)
        else:
            parts.append((np.cumsum(numbers[0]), *numbers[1:], raw[text:]))
    if parts:
        doc, place, size, gram, data = (np.concatenate(x) for x in zip(*parts))
        start = np.cumsum(size) - size
        kept = may_repeat(data, start, size, gram)
        doc, place, size, start = (x[kept] for x in (doc, place, size, start))
        windows = size - DEPTH + 1
        owner = np.repeat(np.arange(len(doc)), windows)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        hit = repeated_windows(data, np.repeat(start, windows) + inside, doc[owner])
        begin = place[owner[hit]] + inside[hit]
        found.append(join_ranges(doc[owner[hit]], begin, begin + DEPTH))
    return pa.table({n: np.concatenate(x) for n, x in zip(("doc_id", "start", "end"), zip(*found))})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges of each text that also stand in a document with a smaller id; they may overlap."""
    known = docs.where("doc_id IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hot = hot_cells(known, most=BUCKET_BYTES // 100)
    buckets = size // BUCKET_BYTES + 1
    tasks = min(buckets // BUCKETS_PER_TASK + 1, MOST_TASKS)
    return deal(known, buckets, hot).repartition(tasks, "bucket").groupBy("bucket").applyInArrow(settle, RANGES)


def squeezed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([pack(np.frombuffer(t.as_buffer(), np.uint8)) if t.is_valid else None for t in texts], pa.binary())


def cut_out(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """What is left of squeezed texts without the given ranges, and how much went in how many pieces."""
    import zstandard

    kind = pa.struct([("n_bytes", pa.int64()), ("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for texts, all_ranges in columns:
        rows = []
        for text, ranges in zip(texts, all_ranges):
            raw = zstandard.ZstdDecompressor().decompress(text.as_py()) if text.is_valid else b""
            kept, end, spans = [], 0, 0
            for r in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                if r[0] > end or not spans:
                    kept.append(raw[end : r[0]])
                    spans += 1
                end = max(end, r[1])
            left = b"".join([*kept, raw[end:]])
            rows.append({"n_bytes": len(raw), "kept": left, "n_removed": len(raw) - len(left), "n_spans": spans})
        yield pa.array(rows, kind)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (what is left of the text, as bytes), ``n_removed`` and ``n_spans``.

    NULL and empty texts stay empty. Texts without an id are neither cut nor
    compared with others; rows with the same id are taken for the same text.
    Texts travel to their ranges in compressed form.
    """
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    squeeze = F.arrow_udf(squeezed, "binary").asNondeterministic()
    cut = F.arrow_udf(cut_out, "struct<n_bytes:long,kept:binary,n_removed:long,n_spans:long>").asNondeterministic()
    joined = docs.select("doc_id", squeeze("text").alias("text")).join(ranges, "doc_id", "left")
    return joined.select("doc_id", cut("text", "ranges").alias("cut")).select("doc_id", "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many bytes repeat an earlier one, and a digest of the rest."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
