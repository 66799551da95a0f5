"""Quality rules as a short-circuit cascade.

Every rule is a SQL expression that is true for a text to reject. Rules differ
widely in price (counting symbols against comparing all three-word windows)
and in how much they reject, so a bounded sample is measured first and the
rules run in the order of texts rejected per second spent; a text that one
rule rejects never reaches the next. The order changes the cost only: a text
is kept when no rule rejects it.

A NULL text counts as an empty one. Words are runs of characters other than
blank, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.corpus import let, read_table

Rule = Callable[[Column, Column], Column]

BLANKS = " \t\n\x0b\x0c\r"
BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK + "+"))


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def lines_of(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines_of(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside a three-word window that the text holds twice or more.

    Sorting the windows puts equal ones side by side; the start positions of
    those with an equal neighbour then give the covered words.
    """

    def windows(w: Column) -> Column:
        return F.transform(
            F.slice(w, F.lit(1), F.size(w) - 2),
            lambda first, i: F.struct(F.concat_ws(" ", first, F.get(w, i + 1), F.get(w, i + 2)).alias("w"), i.alias("i")),
        )

    def repeated_starts(s: Column) -> Column:
        found = F.filter(s, lambda x, k: (F.get(s, k - 1)["w"] == x["w"]) | (F.get(s, k + 1)["w"] == x["w"]))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct((acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n"), (i + 3).alias("end")),
            lambda acc: acc["n"],
        )

    counted = let(words, lambda w: covered(let(F.sort_array(windows(w)), repeated_starts)))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(counted).cast("long")


#: The two rules whose measures the verdict table reports for every text.
BASE_RULES: dict[str, Rule] = {
    "too_few_words": lambda text, words: F.size(words) < 50,
    "repeated_wording": lambda text, words: 100 * repeated_words(words) > 50 * F.size(words),
}

#: Further signs of text that is not prose, with the usual limits of web-corpus filters.
RULES: dict[str, Rule] = {
    "symbols": lambda text, words: 10 * symbols(text) > F.size(words),
    "word_length": lambda text, words: (word_chars(words) < 3 * F.size(words)) | (word_chars(words) > 12 * F.size(words)),
    "capitals": lambda text, words: 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > word_chars(words),
    "exclamations": lambda text, words: 2 * F.regexp_count(text, F.lit("[!?]")) > F.size(words),
    "repeated_lines": lambda text, words: 2 * duplicate_lines(text) > F.size(lines_of(text)),
    "words_without_letters": lambda text, words: 5 * F.size(F.filter(words, lambda w: ~w.rlike(r"\p{L}"))) > F.size(words),
}


def order_rules(docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejection per cost, both measured on the first ``sample_rows`` texts.

    One task reads just enough of the first partitions for the sample. Each
    rule then runs alone over the cached rows and is timed. What the same job
    takes with a rule that does nothing is not part of the rule's cost. The
    first run of a rule compiles it, so the faster of two counts.
    """
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text")).coalesce(1).limit(sample_rows)
    sample = sample.withColumn("words", words_of(F.col("text"))).persist()

    def seconds(reject: Column) -> float:
        runs = []
        for _ in range(2):
            began = time.perf_counter()
            sample.agg(F.count_if(reject)).first()
            runs.append(time.perf_counter() - began)
        return min(runs)

    try:
        columns = {name: rule(F.col("text"), F.col("words")) for name, rule in rules.items()}
        rejected = sample.agg(*[F.count_if(reject).alias(name) for name, reject in columns.items()]).first()
        idle = seconds(F.col("text").isNull() | F.col("words").isNull())
        cost = {name: max(seconds(reject) - idle, 1e-3) for name, reject in columns.items()}
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: (-rejected[name] / cost[name], cost[name]))


def rejects(text: Column, words: Column, rules: Mapping[str, Rule], order: list[str]) -> Column:
    """True when a rule rejects the text; later rules run only on what earlier ones passed."""
    cascade = F
    for name in order:
        cascade = cascade.when(rules[name](text, words), F.lit(True))
    return F.lit(False) if cascade is F else cascade.otherwise(F.lit(False))


def keep_good_texts(docs: DataFrame, rules: Mapping[str, Rule] | None = None, sample_rows: int = 2000) -> DataFrame:
    """The rows whose text no rule rejects, with all their columns."""
    rules = {**BASE_RULES, **RULES} if rules is None else rules
    order = order_rules(docs, rules, sample_rows)
    text = F.coalesce("text", F.lit(""))
    return docs.where(~let(words_of(text), lambda words: rejects(text, words, rules, order)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the measures behind the base rules, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    order = order_rules(docs, RULES)
    text, words = F.col("text"), F.col("words")
    measured = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "text", words_of(text).alias("words"))
        .select(
            "doc_id",
            "text",
            "words",
            F.size(words).cast("long").alias("n_words"),
            word_chars(words).alias("word_chars"),
            symbols(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(~rejects(text, words, RULES, order))
    return measured.withColumn("base_failed", base_failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )
