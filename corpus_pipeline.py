"""From raw documents to training tokens, stage by stage.

Each stage takes the documents its predecessor kept and returns the documents
that go on, with their columns; the last returns their tokens. Between stages
the documents are stored, so a failed run loses one stage at most, and no
stage repeats the work of an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import bpe, decontaminate, quality, secrets, simhash
from linewise.llm.corpus import read_table
from linewise.session import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that a quality rule rejects."""
    return quality.keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secret values inside the texts."""
    return secrets.without_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; ``text`` is what the token ids decode to."""
    vocabulary = bpe.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encoded_documents(docs, vocabulary)
    text = bpe.decode(F.col("ids"), vocabulary).cast("string")
    return encoded.select("doc_id", text.alias("text"), F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secret_masking),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``data_dir``."""
    folder = f"{shared_dir(spark)}/linewise-corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
