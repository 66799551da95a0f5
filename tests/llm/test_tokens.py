from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linewise.llm import bpe, token_counts
from tests.llm.conftest import ODD, prose, sha

TEXTS = [*ODD, prose(1, 300), prose(2, 9000), "no<|endoftext|>end " * 5, "  \n\n  a  \n", "don't we'll I'm" * 9]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.vocabulary_file("byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("piece", [3, 17, 200])
def test_tree_encoding_equals_encoding_the_whole(vocabulary, piece):
    vocab = bpe.load(vocabulary)
    for text in [t for t in TEXTS if t and len(t) < 10_000] + ["\n \n" * 50 + "a" * 99, " " * 300 + "b"]:
        ids = bpe.encode_text(text, vocab, piece)
        assert ids.tolist() == vocab.encoding.encode_ordinary(text)
        assert bpe.decode_tokens(ids, vocab, 2) == text.encode()


def test_round_trip_of_a_table(spark, documents, stored, vocabulary):
    vocab = bpe.load(vocabulary)
    got = {r[0]: tuple(r[1:]) for r in bpe.bpe_round_trip(spark, stored(documents=documents(TEXTS))).collect()}
    for i, text in enumerate(TEXTS):
        ids = vocab.encoding.encode_ordinary(text or "")
        assert got[i] == (len(ids), sha(",".join(map(str, ids))), sha(text or ""))


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 4), (100, 30), (5000, 64)])
def test_spliced_counts_equal_the_tokenizer(chunk, overlap):
    from tokenizers import Tokenizer

    vocab = bpe.load(bpe.vocabulary_file("byte_bpe_50k.json"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [t for t in TEXTS if t and len(t) < 60_000]:
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_tokens(text, vocab, chunk, overlap) == want


def test_counts_of_a_table(spark, documents, stored):
    rows = token_counts.document_token_counts(spark, stored(documents=documents(TEXTS))).collect()
    vocab = bpe.load(bpe.vocabulary_file("byte_bpe_50k.json"))
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        n = len(vocab.encode(text))
        assert tuple(r[1:]) == (len(text.encode()), n, n > 512)


def test_empty_table(spark, documents, stored, vocabulary):
    assert token_counts.document_token_counts(spark, stored(documents=documents([]))).count() == 0
    assert documents([]).select(bpe.encode(F.col("text"), vocabulary)).count() == 0
