"""Small corpora built by the tests, written where the jobs read their tables."""

from __future__ import annotations

import hashlib
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def prose(seed: int, n_words: int) -> str:
    """Made-up words with few syllables, so that short phrases recur by chance."""
    r = random.Random(seed)
    words = ["".join(r.choice(["an", "the", "ré", "on", "sch", "ing", "o"]) for _ in range(r.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + r.choice([" ", " ", " ", ", ", ".\n"]) for w in words)


#: Texts that break careless code: none, empty, blanks only, one word, one endless word, marks only.
ODD = [None, "", " \t\r\n\x0b\x0c ", "word", "x" * 70_000, "$$$ *** !!!", " é　漢字 🙂", "a\\b 'q' \"r\"\x00c"]


@pytest.fixture
def documents(spark):
    def build(texts):
        return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)

    return build


@pytest.fixture
def stored(tmp_path):
    """Write tables as ``name=DataFrame`` and give the folder."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
