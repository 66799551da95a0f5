from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linewise.llm import decontaminate
from tests.llm.conftest import ODD, prose, sha

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, prose(50, 30)), (2, prose(51, 12)), (10, "two words"), (3, prose(51, 12)), (4, None), (5, "..."), (6, "the")]
TEXTS = [
    *ODD,
    prose(60, 80) + ITEMS[0][1].upper() + prose(61, 5),
    " ".join(WORD.findall(ITEMS[0][1])[3:13]),
    " ".join(WORD.findall(ITEMS[0][1])[3:12]),
    f"{ITEMS[1][1]} {ITEMS[1][1]} Two,words",
    "two",
    "words two",
    *(prose(i, 60) for i in range(70, 80)),
]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    own, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        w = words(passage)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j : j + n] == w[i : i + n]:
                    hit |= set(range(j, j + n))
                    items.add(str(item))
    return len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)


def test_matches_a_plain_search(spark, documents, stored):
    folder = stored(documents=documents(TEXTS), benchmark=spark.createDataFrame(ITEMS, "item_id long, text string"))
    got = {r[0]: tuple(r[1:]) for r in decontaminate.contaminated_documents(spark, folder).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("block_bytes", [60, 1 << 20])
def test_blocks_do_not_change_the_result(spark, documents, block_bytes):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontaminate.find_passages(documents(TEXTS), benchmark, block_bytes).select("row.doc_id", "found.items")
    assert {r[0]: len(r[1]) for r in found.collect()} == {i: expected(t)[2] for i, t in enumerate(TEXTS)}


def test_copies_of_an_item_do_not_fill_a_block(spark):
    benchmark = spark.createDataFrame([(1, "ten words")] * 500 + [(2, "ten words"), (None, "other")], "item_id long, text string")
    blocks = list(decontaminate.benchmark_blocks(benchmark, 1000))
    assert [sorted(b) for b in blocks] == [[("", "other"), ("1", "ten words"), ("2", "ten words")]]


def test_dropping_contaminated_documents(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(TEXTS).withColumn("found", F.lit(1)).withColumn("items", F.lit("x"))
    kept = decontaminate.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if not expected(t)[4]}
    assert decontaminate.without_benchmark(docs, benchmark.where("false")).count() == len(TEXTS)
    assert decontaminate.without_benchmark(docs.where("false"), benchmark).count() == 0
