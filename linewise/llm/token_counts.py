"""Exact token counts, huge documents included, in bounded memory.

A text longer than one chunk is encoded as overlapping chunks. Inside each
overlap the token ends of both chunks are compared, and the chunks are spliced
at a boundary that both have and that is stable (see ``linewise.llm.bpe``):
tokens up to it come from the left chunk, those after it from the right one.
Where an overlap holds no such boundary it is widened; once it reaches the
start of the left chunk, the right chunk simply replaces the left one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.bpe import STABLE, Vocabulary, load, vocabulary_file
from linewise.llm.corpus import read_table


def token_ends(text: str, vocab: Vocabulary) -> np.ndarray:
    """Where each token of ``text`` ends, in bytes."""
    return np.cumsum(vocab.width[vocab.encode(text)])


def splice(text: str, start: int, left: np.ndarray, again: int, right: np.ndarray, end: int) -> tuple[int, int] | None:
    """Tokens left and right of the last common stable boundary in ``text[again:end]``.

    ``left`` and ``right`` are the token ends of the chunks that begin at
    ``start`` and ``again``. Gives how many tokens of each lie before it.
    """
    for found in reversed([*STABLE.finditer(text, again + 1, end)]):
        a = len(text[start : found.start()].encode())
        b = len(text[again : found.start()].encode())
        i, j = int(np.searchsorted(left, a)), int(np.searchsorted(right, b))
        if i < len(left) and j < len(right) and left[i] == a and right[j] == b:
            return i + 1, j + 1
    return None


def count_tokens(text: str, vocab: Vocabulary, chunk_chars: int, overlap_chars: int) -> int:
    """Number of tokens of ``text``, which is never encoded in pieces longer than needed."""
    if len(text) <= chunk_chars:
        return len(vocab.encode(text))
    start, end, counted = 0, chunk_chars, 0
    left = token_ends(text[:end], vocab)
    skipped = 0
    while end < len(text):
        overlap = overlap_chars
        while True:
            again = max(start, end - overlap)
            stop = min(len(text), again + max(chunk_chars, 2 * overlap))
            right = token_ends(text[again:stop], vocab)
            if again == start:
                cut = (skipped, skipped)
                break
            cut = splice(text, start, left, again, right, end)
            if cut and cut[0] >= skipped:
                break
            overlap *= 2
        counted += cut[0] - skipped
        start, end, left, skipped = again, stop, right, cut[1]
    return counted + len(left) - skipped


def token_counts(text: Column, vocabulary: bytes, chunk_chars: int = 1 << 15, overlap_chars: int = 256) -> Column:
    """Number of tokens of each text; a NULL text has none.

    Special tokens written out in a text count as one token, as the tokenizer's own default has it.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = load(shared.value)
        for texts in batches:
            yield pa.array([count_tokens(t.as_py() or "", vocab, chunk_chars, overlap_chars) for t in texts], pa.int64())

    return count.asNondeterministic()(text)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counts = token_counts(F.col("text"), vocabulary_file("byte_bpe_50k.json"))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counts.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
