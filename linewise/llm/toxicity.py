"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are confirmed as toxic, and a text without a confirmation may be
either. The classifiers therefore never see a clean example. They minimise the
non-negative positive-unlabelled risk: the loss over unlabelled texts taken as
clean, less the share of it that the toxic ones among them cause. That share is
known from the class prior and the confirmed texts. Where the difference falls
below zero the classifier has begun to learn the sample by heart, and the step
is taken back.

Several classifiers learn side by side, each from all confirmed texts and its
own part of the unlabelled ones; their average scores the corpus. A classifier
is a weight per word of a text, whatever the number of its occurrences, and
most weights are zero.

NULL and empty texts have no words and get the score that a text without known
words has. Without a confirmed text to learn from every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.corpus import read_table
from linewise.llm.wordbytes import plain_words

#: About so many confirmed toxic texts and unlabelled ones are learned from, spread over the corpus.
TOXIC_ROWS, UNLABELLED_ROWS = 4000, 16000
CLASSIFIERS = 4
#: Scores from here on are predicted toxic.
THRESHOLD = 0.3
#: Words in fewer confirmed texts, or in a smaller share of them, get no weight.
LEAST_TEXTS, LEAST_SHARE = 5, 0.005
STEPS, RATE = 400, 0.1
#: How far chance may carry a word's share among the confirmed texts before it earns a weight, in standard errors.
CHANCE = 0.3
WEIGHTS = "word binary, weight double"
#: Stands for the constant term; no text has an empty word.
CONSTANT = b""


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(text: np.ndarray, word: np.ndarray, toxic: np.ndarray, n_words: int, prior: float) -> np.ndarray:
    """Weights of ``n_words`` words and, last, the constant term.

    Text ``text[i]`` has the word ``word[i]``. ``toxic`` marks the confirmed
    texts; the others are unlabelled. Steps are scaled by feature as in
    AdaGrad, and small weights are cut to zero.
    """
    weights, squares = np.zeros(n_words + 1), np.full(n_words + 1, 1e-8)
    weights[-1] = np.log(prior / (1 - prior))
    n_confirmed, n_unlabelled = max(1, toxic.sum()), max(1, (~toxic).sum())
    confirmed, unlabelled = toxic / n_confirmed, ~toxic / n_unlabelled
    penalty = CHANCE * prior * np.sqrt(np.log(n_words + 2) / n_confirmed)
    for _ in range(STEPS):
        margin = np.bincount(text, weights[word], len(toxic)) + weights[-1]
        as_clean = np.logaddexp(0, margin)
        taken_as_clean = unlabelled - prior * confirmed
        slope = taken_as_clean * sigmoid(margin)
        if taken_as_clean @ as_clean < 0:
            slope = -slope
        else:
            slope += prior * confirmed * (sigmoid(margin) - 1)
        gradient = np.r_[np.bincount(word, slope[text], n_words), slope.sum()]
        squares += gradient**2
        rate = RATE / np.sqrt(squares)
        weights -= rate * gradient
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(0, np.abs(weights[:-1]) - rate[:-1] * penalty)
    return weights


def _learn(prior: float):
    def learn(rows: pa.Table) -> pa.Table:
        toxic = np.asarray(rows["toxic"].combine_chunks().cast(pa.int8()), bool)
        lists = pa.chunked_array(rows["words"]).combine_chunks()
        coded = lists.flatten().dictionary_encode()
        code = np.asarray(coded.indices, np.int64)
        text = np.repeat(np.arange(len(toxic)), np.asarray(lists.value_lengths(), np.int64))
        common = np.bincount(code[toxic[text]], minlength=len(coded.dictionary)) >= max(LEAST_TEXTS, LEAST_SHARE * toxic.sum())
        number = np.cumsum(common) - 1
        used = common[code]
        weights = fit(text[used], number[code[used]], toxic, int(common.sum()), prior)
        words = [*coded.dictionary.filter(pa.array(common)).to_pylist(), CONSTANT]
        kept = [(w, x) for w, x in zip(words, weights.tolist()) if x or w == CONSTANT]
        return pa.table({"word": pa.array([w for w, _ in kept], pa.binary()), "weight": [x for _, x in kept]})

    return learn


def _word_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([sorted(set(plain_words(t.as_py()))) for t in texts], pa.list_(pa.binary()))


def _spread(doc_id: Column, share: float) -> Column:
    """True for about ``share`` of the ids, chosen by a hash."""
    return F.pmod(F.xxhash64(doc_id, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))


def learn_weights(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    toxic_rows: int = TOXIC_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
) -> dict[bytes, float]:
    """Word weights learned from the texts of ``docs`` and the rows of ``labels`` with ``toxic`` = 1.

    ``prior`` is the share of toxic texts in the corpus; by default it is read
    from ``labels``. Texts are sampled by a hash of their id.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.count_if("toxic")).first()
    n_docs = docs.count()
    if not n_toxic or not n_docs:
        return {}
    prior = min(0.9, n_toxic / n_known) if prior is None else prior
    confirmed = known.where(F.col("toxic") & _spread(F.col("doc_id"), toxic_rows / n_toxic)).select("doc_id")
    words = F.arrow_udf(_word_sets, "array<binary>").asNondeterministic()("text").alias("words")
    every = F.explode(F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))).alias("classifier")
    # The ids of the sample are few whatever the size of the corpus.
    positive = docs.join(F.broadcast(confirmed), "doc_id", "left_semi").select(F.lit(True).alias("toxic"), words)
    own = F.pmod(F.xxhash64("doc_id"), F.lit(CLASSIFIERS)).cast("int").alias("classifier")
    unlabelled = docs.where(_spread(F.col("doc_id"), unlabelled_rows / n_docs)).select(F.lit(False).alias("toxic"), words, own)
    learned = positive.select("toxic", "words", every).union(unlabelled).groupBy("classifier").applyInArrow(_learn(prior), WEIGHTS)
    return {bytes(r["word"]): r["weight"] for r in learned.groupBy("word").agg((F.sum("weight") / CLASSIFIERS).alias("weight")).collect()}


def toxicity(text: Column, weights: dict[bytes, float]) -> Column:
    """The probability that a text is toxic."""
    if not weights:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value
        known = set(weights)
        for texts in batches:
            found = (known.intersection(plain_words(t.as_py())) for t in texts)
            yield pa.array(sigmoid(np.array([weights[CONSTANT] + sum(weights[w] for w in sorted(f)) for f in found], float)))

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, whose labels are kept for testing."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    learning = ~held_out(F.col("doc_id"))
    weights = learn_weights(docs.where(learning), read_table(spark, data_dir, "labels").where(learning))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
