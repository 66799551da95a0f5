from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from linewise.llm import secrets
from tests.llm.conftest import ODD, prose, sha

# Every credential in this file is made up for the tests.
KEY = "AKIA" + "Z9Y8X7W6V5U4T3S2"
RANDOM = "q7Zr2Lm9Xv4Tb8Kc1Wd6Pf3H"


def found(text):
    return [(k, text[v:b]) for k, _, b, v in secrets.find_secrets(text)]


def test_known_shapes():
    assert found('Token : "abcdef-123456" x') == [("assign", "abcdef-123456")]
    assert found("token=short password=abcdefghijkl") == [("assign", "abcdefghijkl")]
    assert found(f"use {KEY}, AKIA123") == [("access", KEY)]
    assert found("id 0123456789abcdef and 0123456789abcde") == [("hex", "0123456789abcdef")]
    assert found("toKen = abcdefghijklmn") == []
    assert found("secret = " + "ab12" * 5) == [("assign", "ab12" * 5), ("hex", "ab12" * 5)]


def runs(text, alphabet, least):
    """Maximal runs of characters of ``alphabet``, found one character at a time."""
    start = None
    for i, c in enumerate(text + "\0"):
        if c in alphabet:
            start = i if start is None else start
        elif start is not None:
            if i - start >= least:
                yield start, i
            start = None


def assignments(text):
    """Assignments found by trying every place and every name, longest name first."""
    value, i = set(ascii_lowercase + ascii_uppercase + digits + "+/_.=-"), 0
    while i < len(text):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            at = i + len(name)
            if text[i:at].lower() != name:
                continue
            at += text[at : at + 1] in ("'", '"')
            while text[at : at + 1] == " ":
                at += 1
            if text[at : at + 1] not in ("=", ":"):
                continue
            at += 1
            while text[at : at + 1] == " ":
                at += 1
            at += text[at : at + 1] in ("'", '"')
            end = at
            while end < len(text) and text[end] in value:
                end += 1
            if end > at:
                if end - at >= 12:
                    yield i, end
                i = end - 1
                break
        i += 1


def test_known_shapes_equal_a_plain_search():
    r = random.Random(5)
    parts = ["password", "Secret", "api-key", "API_KEY", "apikey", "token", " ", " ", ":", "=", "'", '"', "é", ".", "AKIA", "AKI"]
    parts += ["0123456789", "abcdef", "XYZ", "A1B2C3D4E5F6G7", "deadbeef", "zz-top"]
    n = 0
    for _ in range(4000):
        text = "".join(r.choices(parts, k=r.randint(1, 14)))
        want = [("assign", *s) for s in assignments(text)] + [("hex", *s) for s in runs(text, digits + "abcdef", 16)]
        for a, b in runs(text, ascii_uppercase + digits, 5):
            key = text.find("AKIA", a, b)
            want += [("access", key, b)] if key >= 0 and b - key >= 18 else []
        n += len(want)
        assert sorted(s[:3] for s in secrets.find_secrets(text) if s[0] != "entropy") == sorted(want), text
    assert n > 500


def test_entropy_finds_random_strings_and_leaves_text_alone():
    assert found(f"see {RANDOM} here") == [("entropy", RANDOM)]
    harmless = [
        "123E4567-E89B-12D3-A456-426614174000",
        "sha256-" + RANDOM,
        "undsounterbrechungsfreiestromversorgung",
        "release-notes-and-changes-2024",
        "12345678901234567890",
        "aaaaaaaaaaaaaaaaaaaaaaaaaa1",
        "undsounterbrechungsfreiestromversorgung2024",
        "2024CUSTOMERSATISFACTIONREPORT",
    ]
    assert all(k != "entropy" for text in harmless for k, _ in found(text))
    assert all(found(prose(i, 400)) == [] for i in range(5))


@pytest.mark.parametrize("length", [20, 24, 32, 40, 64])
@pytest.mark.parametrize(
    "alphabet",
    [ascii_lowercase + digits, ascii_uppercase + digits, ascii_uppercase + "234567", ascii_lowercase + ascii_uppercase + digits],
    ids=["a-z0-9", "A-Z0-9", "A-Z2-7", "A-Za-z0-9"],
)
def test_random_keys_are_masked_whole(alphabet, length):
    r = random.Random(length)
    keys = ["".join(r.choices(alphabet, k=length)) for _ in range(2000)]
    masked = sum(secrets.redact(f"use {key} here") == "use [secret] here" for key in keys)
    assert masked >= 0.96 * len(keys)


def test_random_part_beside_a_known_shape_is_found():
    number, key = "4994226020900891347", RANDOM + RANDOM[::-1]
    assert found(f"use {number}-{key} here") == [("hex", number), ("entropy", f"-{key}")]
    assert found(f"use {KEY}/{key} here") == [("access", KEY), ("entropy", f"/{key}")]
    assert secrets.redact(f"use {key}/{KEY} and {number}-{key}.") == "use [secret] and [secret]."
    assert secrets.redact(f"my_token={key}") == "my_token=[secret]"


def test_incremental_entropy_equals_a_fresh_count():
    import math
    from collections import Counter

    run, limit = (RANDOM + "a" * 12 + RANDOM[::-1])[:70], 3.9
    hits = set()
    for i in range(len(run) - secrets.WINDOW + 1):
        counts = Counter(run[i : i + secrets.WINDOW]).values()
        if -sum(c / secrets.WINDOW * math.log2(c / secrets.WINDOW) for c in counts) >= limit - 1e-9:
            hits |= set(range(i, i + secrets.WINDOW))
    assert {i for a, b in secrets.entropy_spans(run, limit) for i in range(a, b)} == hits


def test_masking_keeps_the_rest(documents):
    texts = [f"api_key: '{RANDOM}' é {KEY}.", *ODD, "secret = " + "ab12" * 5 + "!"]
    got = {r["doc_id"]: r["text"] for r in secrets.without_secrets(documents(texts)).collect()}
    assert got[0] == "api_key: '[secret]' é [secret]."
    assert got[len(texts) - 1] == "secret = [secret]!"
    assert [got[i + 1] for i in range(len(ODD))] == ODD


def test_empty_table_and_clashing_columns(spark, documents, stored):
    assert secrets.document_secrets(spark, stored(documents=documents([]))).count() == 0
    extra = {name: F.lit("x") for name in ("spans", "value", "kind", "start", "words", "ids")}
    masked = secrets.without_secrets(documents([f"a {KEY}"]).withColumns(extra)).first().asDict()
    assert masked["text"] == "a [secret]" and {masked[name] for name in extra} == {"x"}


def test_table(spark, documents, stored):
    rows = secrets.document_secrets(spark, stored(documents=documents([f"é {KEY}", *ODD]))).collect()
    first = next(r for r in rows if r["doc_id"] == 0)
    assert tuple(first)[1:] == (0, 1, 0, sha(f"access:2:{2 + len(KEY)}"), f"access:2:{2 + len(KEY)}")
    assert all(tuple(r)[1:] == (0, 0, 0, sha(""), "") for r in rows if r["doc_id"])
