"""Byte-level BPE of whole texts, encoded and decoded as trees.

Encoding is a monoid: texts join by concatenation, token sequences by a join
that repairs the seam. A long text is halved until the pieces are short; each
join re-encodes a window around the seam and widens it until both its edges
are stable boundaries, beyond which the tokens of the halves cannot change.
Memory above the text itself is one token array and one short piece.

A stable boundary lies between a character that is not white space and a
blank or line feed. No match of the split pattern runs across it: white space
can only open a match or fill it whole. What is left of it therefore encodes
alike whatever follows, and what is right of it alike whatever came before.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.corpus import read_table
from linewise.llm.wordbytes import slices

#: Split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that are decoded before they are handed on.
DECODED_ROWS = 500

STABLE = re.compile(r"(?<=\S)[ \n]")


class Vocabulary:
    """A tokenizer with the byte length of every token. Build it through ``load``."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.width = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.width[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


def unicode_bytes() -> dict[str, int]:
    """The byte behind each character of a JSON vocabulary: printable ones stand for
    themselves, the others for the code points from 256 on, in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


@functools.lru_cache(maxsize=4)
def load(content: bytes) -> Vocabulary:
    """The vocabulary in a ``tokenizer.json`` or a rank file, once per Python process."""
    if not content.lstrip().startswith(b"{"):
        return Vocabulary({base64.b64decode(t): int(i) for t, i in map(bytes.split, content.splitlines())}, {})
    spec, byte = json.loads(content), unicode_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    return Vocabulary({bytes(byte[c] for c in t): i for t, i in tokens.items()}, special)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names.

    The driver reads it and the content travels with the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def join(left: np.ndarray, right: np.ndarray, text: str, seam: int, vocab: Vocabulary) -> np.ndarray:
    """Tokens of ``text`` from those of its two parts, which meet at ``seam``."""
    reach = 32
    while True:
        start = max(0, seam - reach)
        before = [start + m.start() for m in STABLE.finditer(text[start:seam])]
        after = STABLE.search(text, seam, seam + reach)
        low = before[-1] if before else 0
        high = after.start() if after else len(text)
        if (before or start == 0) and (after or seam + reach >= len(text)):
            break
        reach *= 2
    cut_left = tokens_within(left[::-1], len(text[low:seam].encode()), vocab)
    cut_right = tokens_within(right, len(text[seam:high].encode()), vocab)
    return np.concatenate([left[: len(left) - cut_left], vocab.encode(text[low:high]), right[cut_right:]])


def tokens_within(tokens: np.ndarray, n_bytes: int, vocab: Vocabulary) -> int:
    """How many of the first tokens make up exactly ``n_bytes``."""
    return int(np.searchsorted(np.cumsum(vocab.width[tokens[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0


def encode_text(text: str, vocab: Vocabulary, piece_chars: int) -> np.ndarray:
    if len(text) <= piece_chars:
        return vocab.encode(text)
    seam = len(text) // 2
    left = encode_text(text[:seam], vocab, piece_chars)
    return join(left, encode_text(text[seam:], vocab, piece_chars), text, seam, vocab)


def decode_tokens(tokens: np.ndarray, vocab: Vocabulary, piece_tokens: int) -> bytes:
    if len(tokens) <= piece_tokens:
        return vocab.encoding.decode_bytes(tokens.tolist())
    half = len(tokens) // 2
    return decode_tokens(tokens[:half], vocab, piece_tokens) + decode_tokens(tokens[half:], vocab, piece_tokens)


def encode(text: Column, vocabulary: bytes, piece_chars: int = 1 << 15) -> Column:
    """Token ids of each text; a NULL text has none."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = load(shared.value)
        for texts in (part for batch in batches for part in slices(batch)):
            rows = [encode_text(t.as_py() or "", vocab, piece_chars) for t in texts]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint32), *rows]).astype(np.int32))

    return ids.asNondeterministic()(text)


def decode(ids: Column, vocabulary: bytes, piece_tokens: int = 1 << 14) -> Column:
    """The UTF-8 bytes behind each list of token ids; NULL gives no bytes."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = load(shared.value)
        for rows in (batch.slice(k, DECODED_ROWS) for batch in batches for k in range(0, len(batch), DECODED_ROWS)):
            tokens, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
            yield pa.array([decode_tokens(tokens[a:b], vocab, piece_tokens) for a, b in zip(ends, ends[1:])], pa.binary())

    return texts.asNondeterministic()(F.coalesce(ids, F.array().cast("array<int>")))


def encoded_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and the token ids of each text."""
    return docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and report digests of both."""
    vocabulary = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    encoded = encoded_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select("doc_id", "ids", decode(F.col("ids"), vocabulary).alias("bytes")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
