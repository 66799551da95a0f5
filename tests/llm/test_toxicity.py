from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from linewise.llm import toxicity
from tests.llm.conftest import ODD, prose

# Made-up words that stand for insults.
INSULTS = ["zonkhead", "grubface", "murkling", "vilewort"]


def corpus(n: int) -> tuple[list, list]:
    """Texts, a seventh of them toxic, and labels of half of them, one in twenty wrong."""
    r = random.Random(7)
    texts, labels = [], []
    for i in range(n):
        words = prose(i, r.randint(20, 200)).split()
        toxic = i % 7 == 0
        for _ in range(r.randint(2, 5) if toxic else 0):
            words.insert(r.randrange(len(words)), r.choice(INSULTS).upper())
        texts.append(" ".join(words))
        if i % 2:
            labels.append((i, int(toxic != (r.random() < 0.05))))
    return texts, labels


def test_held_out_documents_are_told_apart(spark, documents, stored):
    texts, labels = corpus(1500)
    docs = documents([*texts, *ODD])
    folder = stored(documents=docs, labels=spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in toxicity.toxic_documents(spark, folder).collect()}
    assert len(got) == len(texts) + len(ODD)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    held = [i for i in range(len(texts)) if got[i]["held_out"]]
    caught = np.mean([got[i]["predicted"] for i in held if i % 7 == 0])
    flagged = np.mean([got[i]["predicted"] for i in held if i % 7])
    assert caught > 0.9 and flagged < 0.05
    assert got[len(texts)]["score"] == got[len(texts) + 1]["score"]


def test_labels_of_held_out_documents_are_not_used(spark, documents, stored, tmp_path):
    texts, labels = corpus(300)
    docs = documents(texts)
    turned = [(i, 1 - toxic if zlib.crc32(str(i).encode()) % 4 == 2 else toxic) for i, toxic in labels]
    scores = []
    for name, rows in (("a", labels), ("b", turned)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append({r["doc_id"]: round(r["score"], 9) for r in toxicity.toxic_documents(spark, f"{tmp_path}/{name}").collect()})
    assert scores[0] == scores[1]


def test_nothing_to_learn_from(spark, documents):
    docs = documents(["a b", None]).withColumn("toxic", F.lit("x")).withColumn("words", F.lit(1))
    for labels in ([], [(0, 0)], [(0, None)], [(None, 1)], [(0, 1), (0, 1)]):
        weights = toxicity.learn_weights(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), weights)).collect()]
        assert len(scores) == 2 and all(0 <= s <= 1 for s in scores)
    assert toxicity.learn_weights(docs.where("false"), spark.createDataFrame([(0, 1)], "doc_id long, toxic int")) == {}


def test_risk_is_corrected_for_unlabelled_toxic_texts():
    """With one telling word, its score is the share of toxic texts among those that have it."""
    r = np.random.default_rng(1)
    confirmed, unlabelled = 500, 5000
    truth = r.random(unlabelled) < 0.3
    has = np.r_[r.random(confirmed) < 0.8, np.where(truth, r.random(unlabelled) < 0.8, r.random(unlabelled) < 0.2)]
    toxic = np.arange(confirmed + unlabelled) < confirmed
    weights = toxicity.fit(np.flatnonzero(has), np.zeros(has.sum(), int), toxic, 1, 0.3)
    with_word, without = toxicity.sigmoid(np.array([weights.sum(), weights[-1]]))
    assert abs(with_word - 0.3 * 0.8 / (0.3 * 0.8 + 0.7 * 0.2)) < 0.08
    assert abs(without - 0.3 * 0.2 / (0.3 * 0.2 + 0.7 * 0.8)) < 0.08
