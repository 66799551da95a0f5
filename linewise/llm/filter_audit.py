"""How five text filters interact: what each one removes, in every order of application.

Every document fails or passes each filter whatever the order, so the audit
needs the texts once only. They give, for each part of the corpus, a table of
counts with one axis of length two per filter. Any figure of any order is then
a contraction of that small table, which selects passed, failed or all
documents along each axis.

The filters, each named by the letter that ``filter_order`` uses:

- A: fewer than 100 words
- B: fewer than 80 % of the words are distinct
- C: more than 10 % of the characters are capitals A-Z
- D: holds one of ``#$%&*|``
- E: has the same text as a document with a smaller id

NULL texts count as empty. A document without an id never fails E and makes no
other document fail it; rows with the same id count each, but not as copies of
one another. A NULL part is named by the empty string. Where ``labels`` has
several rows for a document, one that says 1 is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.corpus import read_table

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: What to select along the axis of a filter, whose entries count passed and failed documents.
PASSED, FAILED, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in FIGURES)


def text_failures(text: str) -> int:
    """Which of the filters A to D a text fails, A being the lowest bit."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(f << i for i, f in enumerate(failed))


def _text_failures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([text_failures(t.as_py() or "") for t in texts], pa.int32())


def failure_counts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents by ``part`` and ``failed`` filters (bits, A the lowest): ``n``, and how many are good or toxic.

    Texts stay where they are read; a digest stands for them. Copies are
    added up before they meet, so a text that a third of the corpus repeats is
    a few rows when its smallest id is looked up.
    """
    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    measured = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.arrow_udf(_text_failures, "int").asNondeterministic()("text").alias("failed"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    kind = ("digest", "part", "failed", "good", "toxic")
    documents = measured.join(known, "doc_id", "left").fillna(False, ["good", "toxic"]).groupBy("doc_id", *kind).count()
    alike = documents.groupBy(*kind).agg(
        F.sum("count").alias("n"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("count")).otherwise(0)).alias("unnamed"),
        F.min("doc_id").alias("first_id"),
        F.min_by("count", "doc_id").alias("n_first"),
    )
    is_first = F.col("first_id") == F.min("first_id").over(Window.partitionBy("digest"))
    originals = alike.withColumn("original", F.col("unnamed") + F.when(is_first, F.col("n_first")).otherwise(0))
    both = F.array(
        F.struct(F.col("failed"), F.col("original").alias("n")),
        F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), (F.col("n") - F.col("original")).alias("n")),
    )
    return (
        originals.select("part", "good", "toxic", F.inline(both))
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])
    )


def select(counts: np.ndarray, chosen: dict[str, np.ndarray]) -> np.ndarray:
    """Documents with the ``chosen`` outcome of each named filter, and any outcome of the others."""
    return np.einsum("mabcde,a,b,c,d,e->m", counts, *[chosen.get(name, ALL) for name in FILTERS])


def audit_orders(counts: np.ndarray) -> Iterator[tuple]:
    """Order, step and ``FIGURES`` for all orders of the filters.

    ``counts`` has the measures (all, good and toxic documents) along its
    first axis and one axis for each filter.
    """
    steps, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        for i, name in enumerate(order):
            earlier = dict.fromkeys(order[:i], PASSED)
            kept = select(counts, earlier | {name: PASSED})[0]
            removed, good, toxic = select(counts, earlier | {name: FAILED})
            shapley[name] += removed
            redundant = select(counts, {name: FAILED})[0] - removed
            unique = select(counts, dict.fromkeys(FILTERS, PASSED) | {name: FAILED})[0]
            steps.append(("".join(order), i + 1, kept, removed, redundant, unique, good, toxic))
    for order, step, *figures in steps:
        yield order, step, *figures, shapley[order[step - 1]]


def _audit_part(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
    counts[:, rows["failed"].to_numpy()] = [rows[c].to_numpy() for c in ("n", "good", "toxic")]
    # The last axis of a reshaped array turns fastest and belongs to the lowest bit, A.
    tensor = counts.reshape(3, 2, 2, 2, 2, 2).transpose(0, 5, 4, 3, 2, 1)
    columns = zip(*audit_orders(tensor))
    names = ("filter_order", "step", *FIGURES)
    kinds = (pa.string(), pa.int32(), *[pa.int64()] * len(FIGURES))
    found = {name: pa.array(column, kind) for name, column, kind in zip(names, columns, kinds)}
    return pa.table({"part": pa.array([key[0].as_py()] * len(found["step"]), pa.string()), **found})


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row for each part, order of the filters and step, with the documents

    - ``kept`` after this step and ``removed`` by it;
    - ``redundant``: failing its filter, but removed before;
    - ``unique_fails``: failing its filter and no other;
    - ``good_lost`` and ``toxic_lost``: removed here and labelled good or toxic;
    - ``shapley``: removed by its filter, summed over all orders.

    Without documents there are no rows.
    """
    return failure_counts(docs, labels, part).groupBy("part").applyInArrow(_audit_part, AUDIT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
