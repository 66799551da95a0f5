from __future__ import annotations

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from linewise.llm import filter_audit
from tests.llm.conftest import ODD, prose


def failures(docs: list[tuple]) -> list[set]:
    """The filters that each ``(id, text)`` fails."""
    out = []
    for doc_id, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = set()
        if len(words) < 100:
            failed.add("A")
        if 100 * len(set(words)) < 80 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
            failed.add("C")
        if re.search(r"[#$%&*|]", text):
            failed.add("D")
        if any((t or "") == text and i < doc_id for i, t in docs):
            failed.add("E")
        out.append(failed)
    return out


def audit(docs: list[tuple], good: set, toxic: set) -> set[tuple]:
    """Applies every order to ``(id, text, part)`` rows, document by document."""
    failed = failures([d[:2] for d in docs])
    out, removed_by = {}, {}
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], f) for d, f in zip(docs, failed) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in f for _, f in own) - len(gone),
                    sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                )
    return {(*key, *figures, removed_by[key[0], key[1][key[2] - 1]]) for key, figures in out.items()}


@pytest.fixture
def corpus(documents):
    texts = [*ODD, *[prose(i % 9, 60 + 20 * i) for i in range(20)], "", "word", prose(4, 140), prose(4, 140).upper(), "$ " * 200]
    parts = ["en", None, "", "fr"]
    docs = documents(texts).withColumn("lang", F.get(F.array(*map(F.lit, parts)), (F.col("doc_id") % 4).cast("int")))
    return docs, [(i, t, parts[i % 4]) for i, t in enumerate(texts)]


def test_equals_filtering_in_every_order(spark, corpus, stored):
    docs, rows = corpus
    # The last document has no label; two have several, of which some are missing.
    labels = [(i, i % 2, (i + 1) % 3) for i, _, _ in rows[:-1]] + [(1, 0, 1), (2, None, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(spark, stored(documents=docs, labels=labels))
    good = {r["doc_id"] for r in labels.where("quality = 1").collect()}
    toxic = {r["doc_id"] for r in labels.where("toxic = 1").collect()}
    assert {tuple(r) for r in got.collect()} == audit(rows, good, toxic)


def test_repeated_and_unnamed_rows(spark, documents):
    docs = documents([prose(1, 120)] * 3)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = docs.union(docs).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    last = filter_audit.audit_filters(rows.withColumn("n", F.lit(0)), labels).where("filter_order = 'EABCD' AND step = 1").first()
    # Both rows of the smallest id stay, and so do the rows without one.
    assert (last["kept"], last["removed"]) == (4, 4)


def test_no_documents(spark, documents):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents(["a"]).where("false"), labels).count() == 0
