from __future__ import annotations

import pytest

from linewise.llm import repeats
from tests.llm.conftest import ODD, prose, sha

SHARED = prose(5, 40)
TEXTS = [
    *ODD,
    SHARED + prose(6, 30),
    prose(7, 30) + SHARED + prose(8, 3) + SHARED,
    prose(9, 200),
    prose(9, 200),
    "y" + "x" * 49,
    "y" + "x" * 50,
    SHARED[:49],
    *(f"{prose(i, 20)}\n{SHARED[:80]}\n{prose(-i, 20)}" for i in range(20, 50)),
]


def expected(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        windows = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(raw), sum(gone), spans, sha(kept))
    return out


@pytest.mark.parametrize(("bucket_bytes", "partitions"), [(3 << 20, 1), (2000, 3)])
def test_matches_a_plain_search(spark, documents, stored, monkeypatch, bucket_bytes, partitions):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    folder = stored(documents=documents(TEXTS).repartition(partitions))
    got = {r[0]: tuple(r[1:]) for r in repeats.documents_without_repeats(spark, folder).collect()}
    assert got == expected(TEXTS)


def test_empty_table_and_missing_ids(spark, documents):
    assert repeats.without_repeats(documents([])).count() == 0
    docs = spark.createDataFrame([(None, SHARED), (1, SHARED), (None, SHARED)], "doc_id long, text string")
    assert {r["n_removed"] for r in repeats.without_repeats(docs).collect()} == {0}
