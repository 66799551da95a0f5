"""Benchmark passages in documents, found with a prefix-filtered join.

Every benchmark item is cut into windows of ten words, an item of fewer words
being one window. A document that contains a window contains all of its
shingles, so one shingle per window is enough to find all candidates: the
rarest, by counts over all documents. A document position that has this
shingle fixes where the window would begin; it is a candidate only if the
window fits into the document there, and counts once all of its words match.

The benchmark is handled in blocks of bounded size, each broadcast to one pass
over the documents. One block holds any usual benchmark suite.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.corpus import read_table
from linewise.llm.wordbytes import slices, words_of
from linewise.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FOUND = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"
FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


@dataclass
class Windows:
    """The distinct windows of a block of items.

    ``keys[n]`` holds the sorted hashes of all their shingles of ``n`` words;
    ``places[n]`` the window and offset behind each.
    """

    phrases: list[bytes]
    lengths: np.ndarray
    hashes: np.ndarray
    items: list[list[str]]
    keys: dict[int, np.ndarray]
    places: dict[int, np.ndarray]

    def rarest(self, counts: dict[int, np.ndarray]) -> Windows:
        """The same windows with only their rarest shingle as key."""
        keys, places = {}, {}
        for n, key in self.keys.items():
            window, offset = self.places[n].T
            order = np.lexsort((offset, counts[n], window))
            first = order[np.r_[True, np.diff(window[order]) > 0]]
            first = first[np.argsort(key[first], kind="stable")]
            keys[n], places[n] = key[first], self.places[n][first]
        return Windows(self.phrases, self.lengths, self.hashes, self.items, keys, places)


def cut_windows(items: list[tuple[str, str]]) -> Windows:
    """All windows of ``(item_id, text)`` pairs with all their shingles."""
    found: dict[bytes, tuple[int, int, set[str]]] = {}
    words = words_of(pa.array([text for _, text in items], pa.string()))
    borders = np.searchsorted(words.text, np.arange(len(items) + 1))
    for (item, _), begin, end in zip(items, borders, borders[1:]):
        n = min(WINDOW_WORDS, int(end - begin))
        for i in range(begin, end - n + 1) if n else ():
            found.setdefault(words.phrase(i, n), (i, n, set()))[2].add(item)
    first = np.array([i for i, _, _ in found.values()], np.int64)
    lengths = np.array([n for _, n, _ in found.values()], np.int64)
    hashes = np.zeros(len(found), np.uint64)
    keys: dict[int, list] = {}
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        hashes[same] = words.sequence_hash(first[same], int(n))
        shingle = min(int(n), SHINGLE_WORDS)
        for offset in range(n - shingle + 1):
            places = np.stack([same, np.full(len(same), offset)], axis=1)
            keys.setdefault(shingle, []).append((words.sequence_hash(first[same] + offset, shingle), places))
    sorted_keys, sorted_places = {}, {}
    for n, parts in keys.items():
        key, places = np.concatenate([k for k, _ in parts]), np.concatenate([p for _, p in parts])
        order = np.argsort(key, kind="stable")
        sorted_keys[n], sorted_places[n] = key[order], places[order]
    return Windows([*found], lengths, hashes, [sorted(ids) for _, _, ids in found.values()], sorted_keys, sorted_places)


def occurrences(key: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an index into ``shingles`` and one into the sorted ``key`` with equal hashes."""
    bits = np.zeros(1 << 20, bool)
    bits[key & np.uint64(0xFFFFF)] = True
    at = np.flatnonzero(bits[shingles & np.uint64(0xFFFFF)])
    low, high = np.searchsorted(key, shingles[at]), np.searchsorted(key, shingles[at], side="right")
    repeat = high - low
    return np.repeat(at, repeat), np.repeat(low - (np.cumsum(repeat) - repeat), repeat) + np.arange(repeat.sum())


def count_shingles(texts: pa.Array, windows: Windows) -> dict[int, np.ndarray]:
    """How often each key of ``windows`` occurs in ``texts``."""
    counts = {n: np.zeros(len(key), np.int64) for n, key in windows.keys.items()}
    for part in slices(texts):
        words = words_of(part)
        for n, key in windows.keys.items():
            if len(words.hash) >= n:
                counts[n] += np.bincount(occurrences(key, words.sequence_hash(slice(None), n))[1], minlength=len(key))
    return counts


def match_texts(texts: pa.Array, windows: Windows) -> Iterator[dict]:
    """Per text its number of words, the word ranges inside occurring windows, and their items."""
    words = words_of(texts)
    borders = np.searchsorted(words.text, np.arange(words.n_texts + 1))
    hits: dict[int, list[tuple[int, int, int]]] = {}
    for n, key in windows.keys.items():
        if len(words.hash) < n:
            continue
        at, k = occurrences(key, words.sequence_hash(slice(None), n))
        window, offset = windows.places[n][k].T
        text, begin = words.text[at], at - offset
        fits = (begin >= borders[text]) & (begin + windows.lengths[window] <= borders[text + 1])
        window, text, begin = window[fits], text[fits], begin[fits]
        for length in np.unique(windows.lengths[window]):
            same = np.flatnonzero(windows.lengths[window] == length)
            equal = words.sequence_hash(begin[same], int(length)) == windows.hashes[window[same]]
            for i in same[equal]:
                if words.phrase(int(begin[i]), int(length)) == windows.phrases[window[i]]:
                    hits.setdefault(int(text[i]), []).append((int(begin[i]), int(length), int(window[i])))
    for t in range(words.n_texts):
        own = hits.get(t, [])
        spans = merge((b - int(borders[t]), b - int(borders[t]) + n) for b, n, _ in own)
        items = sorted({item for _, _, w in own for item in windows.items[w]})
        yield {"n_words": int(borders[t + 1] - borders[t]), "spans": spans, "items": items}


def merge(ranges) -> list[dict]:
    """Sorted disjoint ranges that cover the same positions."""
    out: list[dict] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items as ``(item_id, text)``, in blocks of about ``block_bytes`` at most.

    NULL texts have no windows and are left out; a NULL id is written as an empty one.
    Copies of an item would all fall into one block, so each item is taken once.
    """
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    items = named.where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        if rows or not block:
            yield [(r["id"], r["text"]) for r in rows]


def shingle_counts(texts: DataFrame, windows: Windows) -> dict[int, np.ndarray]:
    """Occurrences of every shingle of ``windows`` in all ``texts``, summed up by Spark."""
    shared = texts.sparkSession.sparkContext.broadcast(windows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {n: np.zeros(len(key), np.int64) for n, key in shared.value.keys.items()}
        for batch in batches:
            for n, counts in count_shingles(batch.column(0), shared.value).items():
                total[n] += counts
        for n, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), n)), pa.array(seen), pa.array(counts[seen])], ["n", "k", "c"])

    rows = texts.select("text").mapInArrow(count, "n long, k long, c long").groupBy("n", "k").agg(F.sum("c").alias("c")).collect()
    total = {n: np.zeros(len(key), np.int64) for n, key in windows.keys.items()}
    for n, k, c in rows:
        total[n][k] = c
    return total


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """``row``, each row of ``docs`` as a struct, and ``found``: its words, hit ranges and items.

    Ranges count words and exclude their end. A NULL text has no words.
    """
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for number, items in enumerate(benchmark_blocks(benchmark, block_bytes)):
        windows = cut_windows(items)
        windows = windows.rarest(shingle_counts(docs, windows))
        found = materialize(found) if number else found
        found = found.select("row", _match(windows)(F.col("row.text"), F.col("found")).alias("found"))
    return found


def _match(windows: Windows):
    shared = SparkSession.active().sparkContext.broadcast(windows)

    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            rows = [row for part in slices(texts) for row in match_texts(part, shared.value)]
            if before.null_count < len(before):
                for row, old in zip(rows, before.to_pylist()):
                    row["spans"] = merge((s["start"], s["end"]) for s in row["spans"] + old["spans"])
                    row["items"] = sorted({*row["items"], *old["items"]})
            yield pa.array(rows, FOUND_ARROW)

    return F.arrow_udf(match, FOUND).asNondeterministic()


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no passage of the benchmark."""
    return find_passages(docs, benchmark).where(F.size("found.items") == 0).select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    hit: Column = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "row.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
