"""WARC archives: written in bulk, normalised to one gzip member per record, read back by offset.

Bulk writers compress a whole file as one gzip stream, which can only be read
from the start. The normaliser inflates such a stream once, in pieces, writes
every record as a gzip member of its own, and puts the offset and length of
each member into an index file beside the archive. Any record can then be read
alone.

Tasks write files under names of their own and report them; only reported
files count, so a task that is lost or runs twice leaves no record doubled.
Folders are opened through ``pyarrow.fs``, which reads local, HDFS, S3 and GCS
addresses.

Pages without an id keep their payload and come back without an id. Rows that
share the smallest id of equal payloads all keep theirs.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.corpus import read_table
from linewise.session import shared_dir

PIECE = 1 << 20
#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
RECORD = "page_id long, record_type string, refers_to long, digest string, declared_bytes long, payload binary"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its ``digest`` and ``refers_to``.

    Of pages with equal payloads that are not small, the one with the smallest
    id keeps its payload and the others refer to it. A NULL html is empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last")
        .select("digest", "first")
    )
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return rows.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the response with its payload, or a revisit with its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {urn(page_id)}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` (see ``mark_revisits``) below ``folder``, each file one gzip stream.

    Gives the ``path`` of each file. A file is closed once its records reach ``file_bytes``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out = None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out, stream = store.open_output_stream(path, compression=None), zlib.compressobj(6, zlib.DEFLATED, 31)
                data = record(*(x.as_py() for x in row))
                out.write(stream.compress(data))
                size += len(data)
                if size >= file_bytes:
                    out.write(stream.flush())
                    out.close()
                    out = None
                    yield paths([path])
        if out is not None:
            out.write(stream.flush())
            out.close()
            yield paths([path])

    return pages.mapInArrow(write, "path string")


def paths(found: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": pa.array(found, pa.string())})


def read_head(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The header fields of the next record, by lower-case name; None at the end."""
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    head = {"": line.decode().strip()}
    while (line := stream.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(":")
        head[name.strip().lower()] = value.strip()
    return head


def normalise_file(store: fs.FileSystem, source: str, target: str) -> None:
    """Rewrite ``source`` as ``target`` with a gzip member per record, and index it in ``target``.idx."""
    offset = 0
    with (
        store.open_input_stream(source, compression=None) as packed,
        store.open_output_stream(target, compression=None) as out,
        store.open_output_stream(f"{target}.idx") as index,
    ):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=packed), PIECE)
        while head := read_head(stream):
            member = zlib.compressobj(6, zlib.DEFLATED, 31)
            lines = [head.pop("")] + [f"{name}: {value}" for name, value in head.items()]
            parts = [member.compress("\r\n".join(lines).encode() + b"\r\n\r\n")]
            left, length = int(head["content-length"]), 0
            while left or parts:
                for part in parts:
                    out.write(part)
                    length += len(part)
                parts = []
                if left:
                    data = stream.read(min(left, PIECE))
                    if not data:
                        raise EOFError(f"{source} ends inside a record")
                    left -= len(data)
                    parts = [member.compress(data)]
            tail = member.compress(b"\r\n\r\n") + member.flush()
            out.write(tail)
            length += len(tail)
            index.write(json.dumps({"id": head["warc-record-id"], "offset": offset, "length": length}).encode() + b"\n")
            offset += length


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every file in ``archives`` into ``folder``; gives the ``path`` of each new archive."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        for batch in batches:
            for source in batch.column("path").to_pylist():
                target = f"{root}/{uuid.uuid4().hex}.warc.gz"
                normalise_file(store, source, target)
                yield paths([target])

    return archives.mapInArrow(normalise, "path string")


def parse_record(member: bytes) -> tuple:
    """The fields of ``RECORD`` from one gzip member."""
    stream = io.BytesIO(gzip.decompress(member))
    head = read_head(stream)
    block = stream.read(int(head["content-length"]))
    http, _, payload = block.partition(b"\r\n\r\n")
    declared = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))

    def number(name: str) -> int | None:
        value = head.get(name, "").strip("<>").rpartition(":")[2]
        return int(value) if value else None

    kind = head["warc-type"]
    digest = head["warc-payload-digest"].partition(":")[2]
    return number("warc-record-id"), kind, number("warc-refers-to"), digest, declared, payload if kind == "response" else None


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the normalised ``archives``, each read at the offset its index names."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            with store.open_input_file(path) as archive, store.open_input_stream(f"{path}.idx") as index:
                for line in io.BufferedReader(index, PIECE):
                    place = json.loads(line)
                    archive.seek(place["offset"])
                    rows.append(parse_record(archive.read(place["length"])))
                    size += len(rows[-1][-1] or b"")
                    if size > 4 * PIECE:
                        yield pack(rows)
                        rows, size = [], 0
            if rows:
                yield pack(rows)

    return archives.mapInArrow(read, RECORD)


def stored(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks behind ``files`` once and keep their report; one file per partition."""
    files.write.parquet(folder)
    report = files.sparkSession.read.parquet(folder)
    return report.repartition(max(1, report.count()))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and report what reading them back gives."""
    folder = f"{shared_dir(spark)}/linewise-warc/{uuid.uuid4().hex}"
    pages = mark_revisits(read_table(spark, data_dir, "pages"))
    bulk = stored(write_archives(pages, f"{folder}/bulk"), f"{folder}/bulk-files")
    archives = stored(normalise_archives(bulk, f"{folder}/archives"), f"{folder}/archive-files")
    return read_records(archives, f"{folder}/archives").select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "declared_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
