"""Secrets in texts: known shapes, and strings too random to be words.

Three patterns catch assignments to secret-sounding names, cloud access keys
and long hexadecimal strings. Beyond them, every long run of key-like
characters is scanned per character class with a sliding window whose Shannon
entropy is kept up to date from the counts of the character that enters and
the one that leaves. A smaller alphabet repeats characters more often, so each
class has its own limit. Windows above it are joined into spans.
An allow-list suppresses entropy findings that are known to be harmless; it
never suppresses the three patterns.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.corpus import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
SECRET_NAMES = ("password", "passwd", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Letters and digits that alternate, unlike a word with a number before or behind it.
WOVEN = re.compile(r"[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]")
#: Character classes with the least entropy in bits per character of a random-looking window.
#: Words without separators come near the limits of the three classes of letters and digits, so there both must alternate.
CLASSES = (
    (re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}(?![0-9A-Za-z])"), 3.0, False),
    (re.compile(r"[a-z0-9]{20,}"), 3.2, True),
    (re.compile(r"[A-Z0-9]{20,}"), 3.1, True),
    (re.compile(r"[A-Za-z0-9]{20,}"), 3.6, True),
    (RUN, 3.9, False),
)
#: Harmless random-looking strings: UUIDs, content digests, and names made of words and counters.
ALLOWED = re.compile(
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|(sha(1|256|512)|md5)[-=][A-Za-z0-9+/=]+|[A-Za-z]+([-_/=+][A-Za-z]+|[-_/=+][0-9]+)+"
)

SPANS = "array<struct<kind:string,start:int,end:int,value_start:int>>"
Span = tuple[str, int, int, int]

#: What a count adds to the sum of count * log2(count) over a window.
WEIGHT = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)]


def entropy_spans(run: str, limit: float) -> list[tuple[int, int]]:
    """Parts of ``run`` covered by windows whose entropy reaches ``limit``.

    The entropy of a window of n characters is log2(n) - sum(c * log2(c)) / n
    over its counts c, so each step changes two terms of the sum.
    """
    counts: dict[str, int] = {}
    weight, most, spans = 0.0, WINDOW * (math.log2(WINDOW) - limit) + 1e-9, []
    for i, c in enumerate(run):
        n = counts.get(c, 0)
        weight += WEIGHT[n + 1] - WEIGHT[n]
        counts[c] = n + 1
        if i >= WINDOW:
            n = counts[run[i - WINDOW]]
            weight += WEIGHT[n - 1] - WEIGHT[n]
            counts[run[i - WINDOW]] = n - 1
        if i >= WINDOW - 1 and weight <= most:
            start = i - WINDOW + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def mixed(s: str) -> bool:
    """Digits and letters together: words and plain numbers are not keys."""
    return not s.isalpha() and any(c.isdigit() for c in s) and any(c.isalpha() for c in s)


def random_spans(run: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """Disjoint parts of ``run`` that look random in any character class."""
    if not mixed(run) or allowed.fullmatch(run):
        return []
    spans: list[tuple[int, int]] = []
    for pattern, limit, woven in CLASSES:
        for m in pattern.finditer(run):
            if mixed(m[0]) and not allowed.fullmatch(m[0]):
                parts = [(a + m.start(), b + m.start()) for a, b in entropy_spans(m[0], limit)]
                spans += [(a, b) for a, b in parts if (WOVEN.search(run, a, b) if woven else mixed(run[a:b]))]
    joined: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
        else:
            joined.append((a, b))
    return joined


def outside(start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that none of the sorted ``known`` spans covers."""
    for a, b in known:
        if a < end and start < b:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def find_secrets(text: str, allowed: re.Pattern = ALLOWED) -> list[Span]:
    """``(kind, start, end, value_start)`` of each secret, by start, then kind.

    Positions count code points, ends are exclusive; the secret value of an
    assignment begins at ``value_start``.
    """
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in SECRET_NAMES):
        found += [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    if any(len(word) >= 16 for word in text.split()):
        found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
        known = sorted((a, b) for _, a, b, _ in found)
        for m in RUN.finditer(text):
            for a, b in random_spans(m[0], allowed):
                rest = outside(a + m.start(), b + m.start(), known)
                found += [("entropy", a, b, a) for a, b in rest if mixed(text[a:b])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mark: str = "[secret]") -> str:
    """``text`` with every secret value replaced by ``mark``; values that overlap or touch become one."""
    out, end = [], 0
    for _, _, stop, start in sorted(find_secrets(text), key=lambda s: (s[3], s[2])):
        if not out or start > end:
            out += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def _secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    fields = ("kind", "start", "end", "value_start")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())]))
    for texts in batches:
        yield pa.array([[dict(zip(fields, s)) for s in find_secrets(t.as_py() or "")] for t in texts], kind)


def _redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([None if t is None else redact(t) for t in texts.to_pylist()], pa.string())


def secret_spans(text: Column) -> Column:
    """The secrets in each text as an array of spans; a NULL text has none."""
    return F.arrow_udf(_secret_spans, SPANS).asNondeterministic()(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secret values in ``text`` masked; NULL texts stay NULL."""
    return docs.withColumn("text", F.arrow_udf(_redacted, "string").asNondeterministic()("text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each known shape, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("s"))

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("s", lambda x: x["kind"] != "entropy")
    return docs.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("s")).alias("spans"),
    )
