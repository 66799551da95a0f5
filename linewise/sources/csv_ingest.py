"""Readings delivered as headered CSV text.

Columns are bound by header name, not position, so files with reordered
columns load the same. Every field is read as text and parsed to its
declared type; text values are kept byte for byte (no trimming). A row
loads when its timestamp, machine and status parse; the rest are
quarantined with the reason.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.schema import READINGS_SCHEMA
from linewise.sources.conform import loaded_readings


# Value the parser reports for an unquoted empty field, which stands for NULL; a
# quoted empty field stays the empty string. A control character never occurs in a reading.
_EMPTY_FIELD = "\u0000"


def _header_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column names in the first line of each file; an empty file has none."""
    for batch in batches:
        headers = []
        for path in batch.column(0).to_pylist():
            store, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
            with store.open_input_stream(name, compression="detect") as file:
                line = io.TextIOWrapper(file, encoding="utf-8-sig").readline()
            headers.append(next(csv.reader([line]), []))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(headers, pa.list_(pa.string()))], ["path", "header"])


def files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """Every order of columns below ``path``, with its files.

    All headers are read in one job, a line from each file.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    headers = files.mapInArrow(_header_of, "path string, header array<string>").where(F.size("header") > 0)
    return [(r["header"], r["paths"]) for r in headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()]


def read_readings_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Parse CSV readings under ``path`` to the readings schema; unparseable values become NULL.

    An empty field is NULL, while a quoted empty field (``""``) is the empty
    string, so text round-trips exactly. Set ``multi_line`` for fields that
    hold line breaks; each file is then read by one task.
    """
    names = [f.name for f in READINGS_SCHEMA.fields]
    reader = (
        spark.read.option("header", True)
        .option("nullValue", _EMPTY_FIELD)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
    )
    parts = []
    for header, files in files_by_header(spark, path):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        parts.append(reader.schema(schema).csv(files).select(*names))
    raw = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ", ".join(f"{n} string" for n in names))
    cols = []
    for f in READINGS_SCHEMA.fields:
        t = f.dataType.simpleString()
        if t == "string":
            cols.append(F.col(f.name))
        else:
            cols.append(F.expr(f"try_cast(`{f.name}` AS {t})").alias(f.name))
    return raw.select(*cols)


def ingest_readings_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Loaded readings (NaN as NULL) and quarantined rows from CSV files under ``path``."""
    from linewise.sources.conform import quarantine_readings

    typed = read_readings_csv(spark, path)
    return loaded_readings(typed), quarantine_readings(typed)
