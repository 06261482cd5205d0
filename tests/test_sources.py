"""Reading CSV folders with Spark's reader, table writes, snapshots and previews."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from yojana.functions.vectors import cosine
from yojana.operators.knn import top_k_rows
from yojana.operators.vectors import import_json_vectors
from yojana.session import scratch_path
from yojana.sources.landing import read_csv, read_csv_dir
from yojana.sources.tables import load_table, preview, save_table, snapshot_table

COLS = ["scheme_name", "slug", "eligibility", "benefits"]
# Made-up catalog rows with awkward text: line breaks, doubled quotes, commas and empty fields.
ROWS = [["A", "a", 'Line one\nline "two", with comma', "₹6,000"],
        ["योजना", "b", "", "Rs. 500 per month"],
        ["C", "c", "x", None]]


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_csv(folder: str, name: str, rows, quote_empty=False):
    os.makedirs(_local(folder), exist_ok=True)
    with open(os.path.join(_local(folder), name), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL if quote_empty else csv.QUOTE_MINIMAL)
        w.writerow(COLS)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_read_csv_multiline_round_trip(spark):
    folder = scratch_path(spark, "csv")
    _write_csv(folder, "schemes.csv", ROWS)
    _write_csv(folder, "more.csv", ROWS[:1], quote_empty=True)
    got = read_csv(spark, folder, ", ".join(f"{c} string" for c in COLS)).collect()
    assert len(got) == 4
    first = [r for r in got if r["slug"] == "a"]
    assert all(r["eligibility"] == ROWS[0][2] for r in first)
    blank = [r for r in got if r["slug"] == "b"][0]
    assert blank["eligibility"] is None and blank["scheme_name"] == "योजना"


def test_read_csv_dir_prefers_updated(spark):
    folder = scratch_path(spark, "csvdir")
    _write_csv(folder, "export_1.csv", ROWS)
    _write_csv(folder, "Schemes_UPDATED_2.csv", ROWS[:1])
    assert read_csv_dir(spark, folder).count() == 1
    other = scratch_path(spark, "csvdir2")
    _write_csv(other, "export_1.csv", ROWS)
    assert read_csv_dir(spark, other).count() == 3


def test_save_snapshot_and_load(spark):
    base = scratch_path(spark, "tables")
    three = spark.range(3).withColumn("v", F.col("id") * 2)
    nine = spark.range(9).withColumn("v", F.col("id") * 2)
    save_table(three, base + "/raw")
    snapshot_table(load_table(spark, base + "/raw"), base + "/snap")
    save_table(nine, base + "/raw")
    assert load_table(spark, base + "/raw").count() == 9
    assert snapshot_table(load_table(spark, base + "/raw"), base + "/snap").count() == 3
    assert snapshot_table(load_table(spark, base + "/raw"), base + "/snap", refresh=True).count() == 9
    with pytest.raises(FileNotFoundError, match="build_vector_index"):
        load_table(spark, base + "/missing", produced_by="build_vector_index")


def test_preview_shortens_cells(spark):
    df = spark.createDataFrame([(2, "x" * 80), (1, "short")], "id long, t string")
    got = preview(df, n=1, width=10).collect()
    assert [(r["id"], r["t"]) for r in got] == [("1", "short")]
    assert len(preview(df, ["t"], n=5, width=10, order_by=["id"]).collect()[1]["t"]) == 10


def test_strict_json_import_rejects_malformed(spark):
    ok = spark.createDataFrame([("[1, 0]",)], "embedding_json string")
    assert import_json_vectors(ok, dim=2).first()["embedding"] == [1.0, 0.0]
    bad = spark.createDataFrame([("[1,x",)], "embedding_json string")
    with pytest.raises(Exception, match="malformed vector"):
        import_json_vectors(bad, dim=2).collect()


def test_cosine_expression_equals_kernel(spark):
    vecs = [(1, [1.0, 0.0, 2.0]), (2, [0.5, -1.0, 0.25]), (3, [0.0, 0.0, 0.0]), (4, [3.0, 4.0, 1e-3])]
    index = spark.createDataFrame(vecs, "scheme_id long, embedding array<double>")
    q = spark.createDataFrame([(0, [0.3, 0.7, -0.2])], "query_id long, embedding array<double>")
    kernel = {r["scheme_id"]: r["score"] for r in top_k_rows(q, index, 4).collect()}
    expr = index.select("scheme_id", cosine(F.array(*[F.lit(x) for x in [0.3, 0.7, -0.2]]), "embedding").alias("s"))
    assert {r["scheme_id"]: r["s"] for r in expr.collect()} == kernel
