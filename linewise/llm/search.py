"""Ranked lexical search of a whole corpus for the texts of a benchmark.

The terms of the items are dealt to owners, rarest first, and the search is a
pipeline through them. A bundle carries the scores so far of all items for one
block of documents. At each stage it meets the postings of one owner for that
block, adds their integer contributions and goes on to the next. The last
stage leaves each item's best documents of the block, from which the best of
all are selected.

A bundle stays small without losing a result: as the remaining terms can add
only so much, a document that could no longer reach the best of its own block
is left out.

Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count
as a-z. Items that are equal in id and text are one item. NULL and empty texts
have no terms: such documents are not counted and such items find nothing.
Documents without an id are left out. Repeated documents count and are returned
each.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.corpus import read_table
from linewise.llm.wordbytes import plain_words
from linewise.session import shared_dir

#: Items searched in one pass over the documents, about; larger benchmarks take several passes.
ITEMS = 1000
#: Documents whose scores one bundle carries.
BLOCK_DOCS = 4096
OWNERS = 4
#: The number of the row that lists a block's documents and their lengths instead of a term's.
ALL_DOCS = -1
INDEX = "block long, term int, docs array<int>, counts array<int>, ids array<long>"
BUNDLE = "block long, ids array<long>, lengths array<int>, item array<int>, doc array<int>, score array<long>"
#: No contribution reaches this many times its term's weight.
MOST = 1_000_000


@dataclass
class Terms:
    """The terms of some items: their numbers, and who holds each how often."""

    numbers: dict[bytes, int]
    items: list[list[tuple[int, int]]]


def terms_of(texts: list[str]) -> Terms:
    counted = [Counter(plain_words(text)) for text in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    return Terms(numbers, [[(numbers[term], n) for term, n in counts.items()] for counts in counted])


def _ragged(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))


def _block_rows(block: int, ids: list, lengths: list[int], found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """The index of one block, from ``found`` triples of term, document position and occurrences."""
    term, doc, count = np.array(found, np.int64).reshape(-1, 3).T
    order = np.lexsort((doc, term))
    first = np.flatnonzero(np.diff(term[order], prepend=-1))
    n = len(ids)
    starts = np.r_[0, n, n + first[1:], n + len(order)] if len(first) else np.array([0, n])
    rows = len(starts) - 1
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(rows, block)),
            pa.array(np.r_[ALL_DOCS, term[order][first]], pa.int32()),
            _ragged(np.r_[np.arange(n), doc[order]], starts),
            _ragged(np.r_[lengths, count[order]], starts),
            pa.array([ids, *[None] * (rows - 1)], pa.list_(pa.int64())),
        ],
        ["block", "term", "docs", "counts", "ids"],
    )


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Postings of the numbered terms by block of documents, stored in the shared folder."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        known, block = set(numbers), TaskContext.get().partitionId() << 32
        ids, lengths, found = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = plain_words(text.as_py())
                if not words:
                    continue
                counts = Counter(words)
                found += [(numbers[term], len(ids), counts[term]) for term in known & counts.keys()]
                ids.append(doc_id)
                lengths.append(len(words))
                if len(ids) == BLOCK_DOCS:
                    yield _block_rows(block, ids, lengths, found)
                    ids, lengths, found, block = [], [], [], block + 1
        if ids:
            yield _block_rows(block, ids, lengths, found)

    folder = f"{shared_dir(docs.sparkSession)}/linewise-search/{uuid.uuid4().hex}"
    docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(index, INDEX).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class Stage:
    """What a stage of the pipeline needs to know beside the postings that it owns."""

    items: list[list[tuple[int, int]]]
    weight: np.ndarray
    n_docs: int
    n_words: int
    #: Per item, the most that the owners after this one can add.
    still: list[int]
    last: bool
    top: int


def best(score: np.ndarray, ids: np.ndarray, still: int, last: bool, top: int) -> np.ndarray:
    """Positions of the documents that can still be among the ``top``, or that are, after the last stage."""
    found = np.flatnonzero(score)
    if len(found) > top:
        least = np.partition(score[found], -top)[-top]
        found = found[score[found] + still >= least]
    return found[np.lexsort((ids[found], -score[found]))[:top]] if last else found


def lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column of lists, as integers."""
    whole = column.combine_chunks()
    whole = whole.combine_chunks() if isinstance(whole, pa.ChunkedArray) else whole
    return np.split(np.asarray(whole.values, np.int64), np.asarray(whole.offsets)[1:-1]) if len(whole) else []


def advance(stage: Stage, bundle: pa.Table, postings: pa.Table) -> pa.Table:
    """The one row of ``bundle`` with the contributions of ``postings`` added to its scores."""
    ids, lengths, item, doc, score = (lists(bundle[c])[0] for c in ("ids", "lengths", "item", "doc", "score"))
    m = 25 + 75 * lengths * stage.n_docs // stage.n_words
    gains = {}
    for term, docs, n in zip(postings["term"].to_pylist(), lists(postings["docs"]), lists(postings["counts"])):
        gains[term] = docs, stage.weight[term] * (1_000_000_000 * n // (1000 * n + 8 * m[docs]))
    limits = np.searchsorted(item, np.arange(len(stage.items) + 1))
    out = []
    for i, terms in enumerate(stage.items):
        total = np.zeros(len(ids), np.int64)
        own = slice(limits[i], limits[i + 1])
        total[doc[own]] = score[own]
        for term, repeats in terms:
            if term in gains:
                docs, gain = gains[term]
                total[docs] += repeats * gain
        kept = best(total, ids, stage.still[i], stage.last, stage.top)
        out.append((np.full(len(kept), i), kept, total[kept]))
    for name, values in zip(("item", "doc", "score"), zip(*out)):
        at = bundle.column_names.index(name)
        bundle = bundle.set_column(at, name, pa.array([np.concatenate(values)], bundle.schema.field(at).type))
    return bundle


def _owners(spark: SparkSession, weight: np.ndarray, df: np.ndarray) -> tuple[np.ndarray, DataFrame]:
    """The stage of each term: rare terms first, and about as many postings at each owner."""
    order = np.argsort(-weight, kind="stable")
    before = np.cumsum(df[order]) - df[order]
    owner = np.zeros(len(df), np.int64)
    owner[order] = np.minimum(OWNERS - 1, OWNERS * before // max(1, df.sum()))
    return owner, spark.createDataFrame([*enumerate(owner.tolist())], "term int, owner int")


def rank_items(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """``item`` (its place in ``texts``), ``rank``, ``doc_id`` and ``score`` of the best documents of each text."""
    spark = docs.sparkSession
    terms = terms_of(texts)
    index = index_documents(docs, terms.numbers)
    totals = index.groupBy("term").agg(
        F.sum(F.size("docs")).alias("docs"),
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda n, count: n + count)).alias("words"),
    )
    seen = {r["term"]: r for r in totals.collect()}
    n_docs, n_words = (seen[ALL_DOCS]["docs"], seen[ALL_DOCS]["words"]) if seen else (0, 1)
    df = np.array([seen[t]["docs"] if t in seen else 0 for t in range(len(terms.numbers))], np.int64)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    owner, owners = _owners(spark, weight, df) if len(df) else (df, spark.createDataFrame([], "term int, owner int"))
    postings = index.join(F.broadcast(owners), "term")

    none = [F.array().cast(kind).alias(name) for name, kind in (("item", "array<int>"), ("doc", "array<int>"), ("score", "array<long>"))]
    bundles = index.where(F.col("term") == ALL_DOCS).select("block", "ids", F.col("counts").alias("lengths"), *none)
    for number in range(OWNERS):
        still = [sum(n * int(weight[t]) * MOST for t, n in item if owner[t] > number) for item in terms.items]
        stage = Stage(terms.items, weight, n_docs, n_words, still, number == OWNERS - 1, top)
        owned = postings.where(F.col("owner") == number).select(F.col("block").alias("home"), "term", "docs", "counts")
        bundles = bundles.groupBy("block").cogroup(owned.groupBy("home")).applyInArrow(_advance(spark, stage), BUNDLE)
    scored = bundles.select("ids", F.inline(F.arrays_zip("item", "doc", "score"))).select("item", F.get("ids", "doc").alias("doc_id"), "score")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= top).select("item", "rank", "doc_id", "score")


def _advance(spark: SparkSession, stage: Stage):
    shared = spark.sparkContext.broadcast(stage)
    return lambda bundles, postings: advance(shared.value, bundles, postings)


def search(docs: DataFrame, items: DataFrame, top: int = 10, items_per_pass: int = ITEMS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``top`` documents of every item.

    Equal scores are ranked by ``doc_id``; documents that share no term with
    an item are never listed.
    """
    spark = docs.sparkSession
    queries = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    passes = queries.count() // items_per_pass + 1
    found = None
    for number in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        if not rows and found is not None:
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = rank_items(docs, [r["text"] for r in rows], top).join(F.broadcast(names), "item")
        ranked = ranked.select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
