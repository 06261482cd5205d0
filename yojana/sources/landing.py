"""Catalog files dropped in a landing folder: choosing them, parsing them, quarantining bad records.

The landing folder is given as a table with one row per file (path and whole text). The task
that reads a file only cuts it into pieces that end at record ends (quoted fields hold line
breaks, so a cut is placed after a line feed outside them); the pieces are spread over tasks and parsed in parallel, and record numbers are restored from
per-piece counts. ``read_csv`` covers the other shape, CSV files in a folder, with Spark's reader.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql import Window

from yojana.operators.joins import join_small
from yojana.session import scratch_path, table_path
from yojana.sources.tables import materialize, read_table, save_table, snapshot_table

# Columns of a catalog CSV, in header order.
CATALOG_CSV_COLUMNS = ["scheme_name", "slug", "details", "benefits", "eligibility", "application", "documents",
                       "level", "schemeCategory", "tags"]
PREFERRED_MARK = "updated"
_BOM = "﻿"
_BATCH_RECORDS = 4096


_LONE_CR = re.compile(r"\r(?!\n)")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header; quoted fields may hold commas, doubled quotes and line breaks.

    Multi-line parsing reads each file whole in one task; many files still read in parallel.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("mode", "PERMISSIVE"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _any_case(word: str) -> str:
    """A glob matching ``word`` in any letter case."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


def read_csv_dir(spark: SparkSession, path: str, prefer: str = PREFERRED_MARK) -> DataFrame:
    """Read the ``.csv`` files of a folder (any case), only those whose name contains ``prefer``
    (any case) if any does."""
    base = path.rstrip("/")
    marked = f"*{_any_case(prefer)}*{_any_case('.csv')}"
    preferred = (spark.read.format("binaryFile").option("pathGlobFilter", marked)
                 .load(base).select("path").limit(1).count())
    pattern = marked if preferred else f"*{_any_case('.csv')}"
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("pathGlobFilter", pattern).csv(base))


def with_choice(files: DataFrame, prefer: str = PREFERRED_MARK) -> DataFrame:
    """Add ``is_csv`` and ``chosen``; fails when no file is a CSV.

    A file is a CSV when its path ends in ``.csv`` in any case. If some CSV's file name (after the
    last '/') contains ``prefer`` in any case, exactly those are chosen, otherwise every CSV.
    """
    name = F.lower(F.substring_index("path", "/", -1))
    marked = files.withColumn("is_csv", F.lower("path").endswith(".csv")).withColumn(
        "_marked", F.col("is_csv") & name.contains(prefer.lower()))
    # Two scalars decide the rule for every row; they are computed once, not joined back.
    stats = marked.agg(F.count_if("is_csv").alias("n_csv"), F.count_if("_marked").alias("n_marked")).first()
    if not stats["n_csv"]:
        raise FileNotFoundError("no CSV file in the landing folder")
    chosen = F.col("_marked") if stats["n_marked"] else F.col("is_csv")
    return marked.withColumn("chosen", chosen).drop("_marked")


def select_catalog_files(files: DataFrame, prefer: str = PREFERRED_MARK) -> DataFrame:
    return with_choice(files, prefer).select("file_id", "path", "is_csv", "chosen")


#: A quoted field: its quote follows a comma, a line feed or the start of the text; quotes inside are doubled.
_QUOTED = re.compile(r'(?:\A\ufeff?|(?<=[,\n]))"[^"]*(?:""[^"]*)*(?:"|\Z)')


def split_at_records(text: str, chunk_chars: int) -> list[str]:
    """Cut CSV text into pieces of about ``chunk_chars`` characters, each ending at a record end.

    A line feed ends a record unless it stands in a quoted field. A quote elsewhere in a field, as in
    ``5" pipe``, is text and opens nothing. ``text`` starts with a record.
    """
    pieces, start, outside = [], 0, 0
    for quoted in chain(_QUOTED.finditer(text), [None]):
        until = quoted.start() if quoted else len(text)
        while (end := text.find("\n", max(outside, start + chunk_chars), until) + 1) > 0:
            pieces.append(text[start:end])
            start = end
        outside = quoted.end() if quoted else until
    return [*pieces, text[start:]] if start < len(text) else pieces


def _field_order(header: list[str], columns: list[str]) -> list[int]:
    width = len(columns)
    if len(header) == width and all(c in header for c in columns):
        return [header.index(c) for c in columns]
    return list(range(width))


def _csv_rows(text: str) -> Iterator[list[str]]:
    """Records of a CSV text with fields of any length.

    Only LF and CRLF end a record. The parser would also end one at a lone CR, so such characters are
    replaced by one that the text lacks, and put back.
    """
    csv.field_size_limit(sys.maxsize)
    if not _LONE_CR.search(text):
        yield from csv.reader(io.StringIO(text, newline=""), strict=False)
        return
    mark = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)
    for record in csv.reader(io.StringIO(_LONE_CR.sub(mark, text), newline=""), strict=False):
        yield [field.replace(mark, "\r") for field in record]


def parse_csv_records(text: str, order: list[int], width: int) -> Iterator[tuple[int, int, list | None]]:
    """Yield ``(local_no, n_fields, fields)`` for each record of a header-less piece of CSV text.

    RFC 4180: quoted fields may hold commas, doubled quotes and line breaks; LF or CRLF line ends;
    a final line end adds no record; empty fields and "" both become null. Fields of a record with
    ``width`` fields are returned in ``order``; other records return ``None`` fields.
    """
    reader = _csv_rows(text)
    for local_no, record in enumerate(reader, 1):
        if not record:
            record = [""]
        if len(record) != width:
            yield local_no, len(record), None
            continue
        yield local_no, width, [record[i] if record[i] != "" else None for i in order]


def parse_csv_text(text: str, columns: list[str] = CATALOG_CSV_COLUMNS) -> Iterator[tuple[int, int, list | None]]:
    """Yield ``(record_no, n_fields, fields)`` for each data record of one whole CSV text.

    The first record is the header (a leading byte-order mark is ignored); fields of well-formed
    records come in ``columns`` order, matched by header name when the header names them all.
    """
    if text.startswith(_BOM):
        text = text[1:]
    reader = _csv_rows(text)
    header = next(reader, None)
    if header is None:
        return
    rest = text[_header_end(text):]
    yield from parse_csv_records(rest, _field_order(header, columns), len(columns))


def _header_end(text: str) -> int:
    """Offset just past the header record (a line feed outside quotes)."""
    pos, quotes = -1, 0
    while True:
        nxt = text.find("\n", pos + 1)
        if nxt == -1:
            return len(text)
        quotes += text.count('"', pos + 1, nxt)
        pos = nxt
        if quotes % 2 == 0:
            return pos + 1


DEFAULT_CHUNK_CHARS = 8_000_000

_CHUNK_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("chunk_no", T.IntegerType(), False),
    T.StructField("order", T.ArrayType(T.IntegerType()), False),
    T.StructField("text", T.StringType(), False),
])
_CHUNK_ARROW = pa.schema([("file_id", pa.int64(), False), ("chunk_no", pa.int32(), False),
                          ("order", pa.list_(pa.int32()), False), ("text", pa.string(), False)])
_PIECE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("chunk_no", T.IntegerType(), False),
    T.StructField("local_no", T.LongType(), False),
    T.StructField("n_fields", T.IntegerType(), False),
    T.StructField("fields", T.ArrayType(T.StringType()), True),
])
_PIECE_ARROW = pa.schema([("file_id", pa.int64(), False), ("chunk_no", pa.int32(), False),
                          ("local_no", pa.int64(), False), ("n_fields", pa.int32(), False),
                          ("fields", pa.list_(pa.string()))])


def parse_catalog_files(files: DataFrame, columns: list[str] = CATALOG_CSV_COLUMNS,
                        chunk_chars: int = DEFAULT_CHUNK_CHARS) -> DataFrame:
    """One row per data record of each file: ``file_id, record_no, n_fields, fields``.

    A file is read by one task, which only cuts it into pieces of about ``chunk_chars`` that end at
    record ends; the pieces are spread over tasks and parsed in parallel, so a very large file is
    not parsed by one task. Record numbers are restored from per-piece record counts (a prefix
    sum over a narrow table with one row per piece).
    """
    width = len(columns)

    def cut(batches):
        for batch in batches:
            for file_id, text in zip(batch.column("file_id").to_pylist(), batch.column("content").to_pylist()):
                if not text:
                    continue
                if text.startswith(_BOM):
                    text = text[1:]
                end = _header_end(text)
                header = next(_csv_rows(text[:end]), [])
                order = _field_order(header, columns)
                for chunk_no, piece in enumerate(split_at_records(text[end:], chunk_chars)):
                    yield pa.RecordBatch.from_pydict(
                        {"file_id": [file_id], "chunk_no": [chunk_no], "order": [order], "text": [piece]},
                        schema=_CHUNK_ARROW)

    def parse(batches):
        for batch in batches:
            cols = [batch.column(c).to_pylist() for c in ("file_id", "chunk_no", "order", "text")]
            for file_id, chunk_no, order, text in zip(*cols):
                out = {"file_id": [], "chunk_no": [], "local_no": [], "n_fields": [], "fields": []}
                for local_no, n_fields, fields in parse_csv_records(text, order, width):
                    for key, value in (("file_id", file_id), ("chunk_no", chunk_no), ("local_no", local_no),
                                       ("n_fields", n_fields), ("fields", fields)):
                        out[key].append(value)
                    if len(out["file_id"]) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pydict(out, schema=_PIECE_ARROW)
                        out = {k: [] for k in out}
                if out["file_id"]:
                    yield pa.RecordBatch.from_pydict(out, schema=_PIECE_ARROW)

    chunks = materialize(files.select("file_id", "content").mapInArrow(cut, _CHUNK_SCHEMA), "landing-chunks")
    pieces = materialize(chunks.repartition("file_id", "chunk_no").mapInArrow(parse, _PIECE_SCHEMA),
                         "landing-records")
    counts = pieces.groupBy("file_id", "chunk_no").agg(F.max("local_no").alias("n"))
    earlier = Window.partitionBy("file_id").orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_id", "chunk_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    numbered = join_small(pieces, offsets, ["file_id", "chunk_no"], "inner")
    return numbered.select("file_id", (F.col("offset") + F.col("local_no")).alias("record_no"), "n_fields", "fields")


def catalog_records(records: DataFrame, columns: list[str] = CATALOG_CSV_COLUMNS) -> DataFrame:
    """Well-formed records as raw catalog rows."""
    good = records.where(F.col("n_fields") == len(columns))
    return good.select("file_id", "record_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])


def rejected_records(records: DataFrame, width: int = len(CATALOG_CSV_COLUMNS)) -> DataFrame:
    """Malformed records: ``file_id, record_no, n_fields``."""
    return records.where(F.col("n_fields") != width).select("file_id", "record_no", "n_fields")


def ingest_catalog(files: DataFrame, raw_target: str, snapshot_target: str, quarantine_target: str,
                   refresh: bool = False, prefer: str = PREFERRED_MARK,
                   chunk_chars: int = DEFAULT_CHUNK_CHARS) -> dict:
    """Parse the chosen landing files into the raw table, quarantine bad records, keep a snapshot.

    The raw table is overwritten with this run's rows; the snapshot is created from it only when
    absent (or replaced when ``refresh``); malformed records go to the quarantine table. Returns
    the three tables and the row counts after load.
    """
    spark = files.sparkSession
    chosen = with_choice(files, prefer).where("chosen")
    parsed_target = scratch_path(spark, "parsed-records")
    save_table(parse_catalog_files(chosen, chunk_chars=chunk_chars), parsed_target)  # parsed once
    records = spark.read.parquet(parsed_target)
    save_table(catalog_records(records), raw_target)
    save_table(rejected_records(records), quarantine_target)
    raw = spark.read.parquet(raw_target)
    snapshot = snapshot_table(raw, snapshot_target, refresh=refresh)
    quarantine = spark.read.parquet(quarantine_target)
    counts = {"raw": raw.count(), "snapshot": snapshot.count(), "quarantine": quarantine.count()}
    return {"raw": raw, "snapshot": snapshot, "quarantine": quarantine, "counts": counts}


# --- jobs ----------------------------------------------------------------------------------------

def select_catalog_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_catalog_files(read_table(spark, data_dir, "catalog_files"))


def catalog_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen = with_choice(read_table(spark, data_dir, "catalog_files")).where("chosen")
    return rejected_records(parse_catalog_files(chosen))


def ingest_catalog_files(spark: SparkSession, data_dir: str, raw_target: str | None = None,
                         snapshot_target: str | None = None, quarantine_target: str | None = None,
                         refresh: bool = False) -> DataFrame:
    out = ingest_catalog(read_table(spark, data_dir, "catalog_files"),
                         raw_target or table_path(spark, "raw-catalog"),
                         snapshot_target or table_path(spark, "catalog-snapshot"),
                         quarantine_target or table_path(spark, "catalog-quarantine"), refresh)
    return out["raw"]


def snapshot_catalog(spark: SparkSession, data_dir: str, snapshot_target: str | None = None,
                     refresh: bool = False) -> DataFrame:
    """The catalog snapshot after this run's load (created on first load, replaced on refresh)."""
    out = ingest_catalog(read_table(spark, data_dir, "catalog_files"),
                         table_path(spark, "raw-catalog"),
                         snapshot_target or table_path(spark, "catalog-snapshot"),
                         table_path(spark, "catalog-quarantine"), refresh)
    return out["snapshot"]


# --- DuckDB SQL stating the same results independently; the tests compare the jobs with it -------

SELECT_CATALOG_FILES_SQL = """
WITH f AS (
  SELECT file_id, path, lower(path) LIKE '%.csv' AS is_csv,
         lower(regexp_extract(path, '[^/]*$')) LIKE '%updated%' AS marked
  FROM catalog_files),
rule AS (SELECT coalesce(bool_or(is_csv AND marked), false) AS any_marked FROM f)
SELECT file_id, path, is_csv, is_csv AND (NOT any_marked OR marked) AS chosen FROM f, rule
"""
