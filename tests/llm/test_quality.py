from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from linewise.llm import quality
from tests.llm.conftest import ODD, prose


def measured(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = list(zip(words, words[1:], words[2:]))
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


TEXTS = [*ODD, *(prose(i, 20 * i) for i in range(12)), "a b c " * 40, "same line\n" * 60, "x y z a x y z b y z a"]


def test_measures_match_a_plain_count(spark, documents, stored):
    got = {r[0]: tuple(r[1:7]) for r in quality.quality_verdicts(spark, stored(documents=documents(TEXTS))).collect()}
    assert got == {i: measured(t or "") for i, t in enumerate(TEXTS)}


def test_prose_stays_and_junk_goes(documents):
    good = " ".join(f"word{i} thing" for i in range(60)).replace("1", "a")
    junk = [good.replace(" ", " | "), good.upper(), good.replace(" ", "!! "), "one line of text here\n" * 40, "short", None, "1 22 333 " * 50]
    kept = quality.keep_good_texts(documents([good, *junk]))
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_order_changes_cost_and_not_the_verdict(documents):
    docs = documents(TEXTS).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("words", quality.words_of(F.col("text")))
    names = list(quality.RULES)
    verdicts = [
        {r[0]: r[1] for r in docs.select("doc_id", quality.rejects(F.col("text"), F.col("words"), quality.RULES, o)).collect()}
        for o in (names, names[::-1])
    ]
    assert verdicts[0] == verdicts[1]
    assert sorted(quality.order_rules(docs, quality.RULES)) == sorted(names)


def test_extra_columns_and_empty_tables(documents):
    docs = documents(TEXTS).withColumn("words", F.lit(1)).withColumn("row", F.lit(2))
    assert quality.keep_good_texts(docs).columns == docs.columns
    assert quality.keep_good_texts(docs.where("false")).count() == 0


def test_a_cheap_rule_runs_before_a_costly_one_that_rejects_as_much(documents):
    def cheap(text, words):
        return F.size(words) < 50

    def costly(text, words):
        return (quality.repeated_words(words) < 0) | (F.size(words) < 50)

    docs = documents([prose(i, 400 if i % 4 else 20) for i in range(400)])
    assert quality.order_rules(docs, {"costly": costly, "cheap": cheap}) == ["cheap", "costly"]
