"""Landing-folder ingest: file choice against SQL, parsing against an exact round trip."""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, run_sql, to_frame
from yojana.sources import landing as L
from yojana.session import scratch_path

COLS = L.CATALOG_CSV_COLUMNS


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_select_catalog_files(spark, data_dir):
    assert_same_rows(L.select_catalog_files_job(spark, data_dir), run_sql(data_dir, L.SELECT_CATALOG_FILES_SQL))


def _python_parse(data_dir):
    """Brute force: every chosen file parsed with the csv module, record by record."""
    con = duckdb.connect()
    files = con.sql(f"SELECT file_id, path, content FROM read_parquet('{data_dir}/catalog_files.parquet')").fetchall()
    csvs = [f for f in files if f[1].lower().endswith(".csv")]
    marked = [f for f in csvs if "updated" in f[1].rsplit("/", 1)[-1].lower()]
    good, bad = [], []
    for file_id, _, content in (marked or csvs):
        text = content.lstrip("﻿")
        recs = list(csv.reader(io.StringIO(text, newline="")))
        for no, r in enumerate(recs[1:], 1):
            if len(r) == 10:
                good.append((file_id, no, *[v if v != "" else None for v in r]))
            else:
                bad.append((file_id, no, len(r)))
    return good, bad


def test_ingest_matches_python_parse(spark, data_dir):
    good, bad = _python_parse(data_dir)
    got = to_frame(L.ingest_catalog_files(spark, data_dir))
    assert sorted(map(tuple, got[["file_id", "record_no", *COLS]].itertuples(index=False, name=None)),
                  key=str) == sorted(good, key=str)
    rej = to_frame(L.catalog_file_rejects(spark, data_dir))
    assert sorted(map(tuple, rej.itertuples(index=False, name=None))) == sorted(bad)


@pytest.mark.parametrize("chunk_chars", [1, 700, 5000])
def test_files_cut_into_pieces_parse_the_same(spark, data_dir, chunk_chars):
    """Pieces far smaller than a file (even one record each) give the same records and numbers."""
    good, bad = _python_parse(data_dir)
    chosen = L.with_choice(spark.read.parquet(f"{data_dir}/catalog_files.parquet")).where("chosen")
    got = to_frame(L.parse_catalog_files(chosen, chunk_chars=chunk_chars))
    ok = got[got.n_fields == 10]
    rows = sorted(((f, n, *fields) for f, n, fields in zip(ok.file_id, ok.record_no, ok.fields)), key=str)
    assert rows == sorted(good, key=str)
    rej = got[got.n_fields != 10]
    assert sorted(zip(rej.file_id, rej.record_no, rej.n_fields)) == sorted(bad)


def _csv_text(rows, line_end="\n", bom=False, final_newline=True):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=line_end)
    w.writerow(COLS)
    for r in rows:
        w.writerow(r)
    text = buf.getvalue()
    if not final_newline:
        text = text[: -len(line_end)]
    return ("﻿" if bom else "") + text


# Made-up catalog rows for the round trip, with awkward text on purpose.
ODD_ROWS = [
    ["Scheme A", "scheme-a", 'Line one\nline "two", with comma', "₹6,000 per year", "Any farmer", "Apply\r\nonline",
     "Aadhaar, ration card", "Central", "Agriculture", "a,b"],
    ["योजना बी", "scheme-b", "", "Rs. 500 per month 🙂", " ", "", "", " State", "  health & wellness", ""],
    ["Scheme A", "scheme-a", 'Line one\nline "two", with comma', "₹6,000 per year", "Any farmer", "Apply\r\nonline",
     "Aadhaar, ration card", "Central", "Agriculture", "a,b"],
]


@pytest.mark.parametrize("line_end, bom, final_newline", [("\n", False, True), ("\r\n", True, False)])
def test_round_trip_and_quarantine(spark, line_end, bom, final_newline):
    # A short record (7 fields) sits between the first and second rows: it goes to quarantine but
    # keeps its record number, so the rows after it are numbered 3 and 4.
    head = _csv_text(ODD_ROWS[:1], line_end, bom, True)
    short = ",".join(["x"] * 7) + line_end
    tail = _csv_text(ODD_ROWS[1:], line_end, False, final_newline).split(line_end, 1)[1]
    files = spark.createDataFrame([(7, "landing/x/Updated_1.CSV", head + short + tail),
                                   (8, "landing/x/other.csv", "ignored"), (9, "landing/x/notes.txt", "n")],
                                  "file_id long, path string, content string")
    base = scratch_path(spark, "landing-test")
    out = L.ingest_catalog(files, base + "/raw", base + "/snap", base + "/quarantine")
    raw = to_frame(out["raw"]).sort_values("record_no")
    assert raw.record_no.tolist() == [1, 3, 4]
    expected = [[v if v != "" else None for v in r] for r in ODD_ROWS]
    assert [list(r) for r in raw[COLS].itertuples(index=False, name=None)] == expected
    assert to_frame(out["quarantine"]).values.tolist() == [[7, 2, 7]]


def test_snapshot_created_once_unless_refreshed(spark):
    base = scratch_path(spark, "snapshot-test")

    def load(n, refresh=False):
        text = _csv_text([[f"S{i}", f"s-{i}", "d", "b", "e", "a", "doc", "State", "Health", "t"] for i in range(n)])
        files = spark.createDataFrame([(1, "landing/updated.csv", text)], "file_id long, path string, content string")
        return L.ingest_catalog(files, base + "/raw", base + "/snap", base + "/q", refresh=refresh)

    first = load(3)
    assert first["counts"] == {"raw": 3, "snapshot": 3, "quarantine": 0}
    second = load(9)
    assert second["counts"]["raw"] == 9 and second["counts"]["snapshot"] == 3
    third = load(9, refresh=True)
    assert third["counts"]["snapshot"] == 9


def test_no_csv_is_an_error(spark):
    files = spark.createDataFrame([(1, "landing/readme.txt", "x")], "file_id long, path string, content string")
    with pytest.raises(FileNotFoundError):
        L.select_catalog_files(files)


def test_tables_folder_keeps_the_first_snapshot(spark, sf001, tmp_path):
    """With a tables folder set, a second load replaces the raw table and leaves the snapshot alone."""
    from yojana.sources.landing import ingest_catalog_files
    from yojana.sources.tables import save_table

    other = tmp_path / "later"
    files = spark.read.parquet(f"{sf001}/catalog_files.parquet")
    text = "scheme_name,slug,details,benefits,eligibility,application,documents,level,schemeCategory,tags\na,b,c,d,e,f,g,h,i,j\n"
    save_table(files.limit(1).selectExpr("file_id", "'new_updated.csv' AS path", "modified_at", "size_bytes").withColumn("content", F.lit(text)),
               str(other / "catalog_files.parquet"))
    spark.conf.set("spark.yojana.tables.dir", str(tmp_path / "tables"))
    try:
        first = ingest_catalog_files(spark, sf001).count()
        assert ingest_catalog_files(spark, str(other)).count() == 1
        assert spark.read.parquet(str(tmp_path / "tables" / "catalog-snapshot")).count() == first > 1
    finally:
        spark.conf.unset("spark.yojana.tables.dir")


def test_cuts_do_not_depend_on_stray_quotes():
    """Made-up records with quotes that open no field, line ends inside fields, and text after a closing quote."""
    text = ('a,5" pipe\n"x\n""y""\n",2\n3"",4\r\n"","q"z"\nb\rc,"d\n"\n\n"1"",\n2",3\n\r"e,f\n"open\nend')
    whole = list(L._csv_rows(text))
    for size in range(len(text) + 1):
        pieces = L.split_at_records(text, size)
        assert "".join(pieces) == text
        assert [r for p in pieces for r in L._csv_rows(p)] == whole
    assert len(L.split_at_records(text, 0)) == 9
