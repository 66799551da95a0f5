"""Near-duplicates by SimHash fingerprints, found with BK-trees.

Equal fingerprints are merged first, so copies cost nothing further. The
distinct ones are dealt into shards: fingerprints that differ in at most
``RADIUS`` bits agree on all but ``RADIUS`` of eight bytes, so each is put
under every choice of the bytes that must agree. A shard's members differ in
two bytes only, which bounds it at 65,536 members whatever the corpus holds.

Each shard builds a BK-tree, whose children are keyed by their Hamming
distance to the parent, and a search follows only the edges within the radius.
The trees are built where their shard lies and not broadcast: together they
grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.components import component_roots
from linewise.llm.corpus import read_table
from linewise.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
PIECE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set when more than half of the shingle hashes have it. A text
    with fewer words than a shingle is one shingle; without words it is zero.
    """
    import xxhash

    words = text.encode().lower().split()
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    total, counts = len(words) - shingle_words + 1, np.zeros(64, np.int64)
    for start in range(0, total, PIECE):
        n = min(PIECE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(next(shingles)), SEED) for _ in range(n)), "<u8", n)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array(np.array([fingerprint(t.as_py() or "") for t in texts], np.uint64).view(np.int64))


class BKTree:
    """Distinct integers, searchable by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            at, children = open_nodes.pop()
            distance = (value ^ at).bit_count()
            if distance <= radius:
                found.append(at)
            for d in range(max(1, distance - radius), distance + radius + 1):
                if d in children:
                    open_nodes.append(children[d])
        return found


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Each member with the smallest one it is linked to, directly or through others."""
    parent = {m: m for m in members}

    def top(m: int) -> int:
        while parent[m] != m:
            parent[m] = m = parent[parent[m]]
        return m

    tree = BKTree()
    for m in sorted(parent):
        for near in tree.within(m & 0xFFFFFFFFFFFFFFFF, radius):
            a, b = top(m), top(near if near < 1 << 63 else near - (1 << 64))
            parent[max(a, b)] = min(a, b)
        tree.add(m & 0xFFFFFFFFFFFFFFFF)
    return [(m, top(m)) for m in parent if top(m) != m]


def _shard_links(shards: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    return pa.array([[{"a": a, "b": b} for a, b in shard_links(s, RADIUS)] for s in shards.to_pylist()], kind)


def links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within the radius of each other.

    Not every close pair is listed, but every close pair is connected.
    """
    masks = [sum(0xFF << 8 * i for i in range(8) if i not in free) for free in combinations(range(8), RADIUS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("same")) for i, m in enumerate(signed)])
    shards = distinct.select("fp", F.inline(keys)).groupBy("mask", "same").agg(F.collect_list("fp").alias("members"))
    connect = F.arrow_udf(_shard_links, "array<struct<a:long,b:long>>").asNondeterministic()
    found = shards.where(F.size("members") > 1).select(connect("members").alias("links"))
    return found.select(F.inline("links")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, its fingerprint ``fp`` and ``component_id``, the smallest id it is linked to.

    Documents are linked when their fingerprints differ in two bits at most,
    and belong together when a chain of links connects them. NULL and empty
    texts have fingerprint zero and are linked like any other.
    """
    fps = materialize(docs.select("doc_id", F.arrow_udf(_fingerprints, "long").asNondeterministic()("text").alias("fp")))
    distinct = materialize(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(links(distinct)).withColumnRenamed("node", "fp")
    members = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    components = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = members.join(components, "root").select("fp", "component_id")
    return fps.join(labels, "fp").select("doc_id", "fp", "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Equal rows are one document, of which one stays. Documents without an id
    cannot stand for a group and all stay.
    """
    known = docs.where("doc_id IS NOT NULL")
    kept = near_duplicates(known).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    first = docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return first.union(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
