"""The corpus jobs and the pipeline over whole tables: empty ones, and ones with odd and repeated rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from yojana.llm import queries
from yojana.sources.tables import read_table

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
          "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string"}
# Columns that a table may have besides its own, named like those that the operators add.
CLASHES = ["size", "row", "own", "guess", "item_id", "copies", "copy", "cut", "target", "set_id", "component_id", "statistics", "host", "t1"]
PER_DOCUMENT = [queries.score_quality, queries.mix_sources, queries.identify_languages, queries.scan_documents,
                queries.group_near_duplicates, queries.remove_repeated_passages, queries.write_tokens,
                queries.group_by_fingerprint, queries.align_tokens]
ENGLISH = "the water of this river was high when they came over with their three small boats in winter".split()
GERMAN = "das wasser der schule war nicht kalt und wir gingen durch eine enge strasse zum alten markt".split()


def prose(words: list[str], n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "en"]) for _ in range(n))


ITEM = prose(ENGLISH, 40, 999)


def rows() -> dict[str, list]:
    """Made-up tables. Documents 0-39 are clean; 40-43 copy 0-3; 44 holds the test item; 45-50 have little text."""
    docs = [prose(GERMAN if i % 2 else ENGLISH, 120, i) for i in range(40)]
    docs += [*docs[:4], prose(ENGLISH, 60, 70) + " " + ITEM + " " + prose(ENGLISH, 60, 71), None, "", " \n", "12 !", "\0", "x" * 30_000]
    documents = [(i, t, None if i % 9 == 0 else ("de" if i % 2 else "en"), None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(docs)]
    urls = [None, "", "://", "http://", "a://b?c", "http://x.org/1", "http://x.org/1"]
    return {"documents": [*documents, documents[5], documents[5]], "labels": [(i, i % 2, None) for i in range(30)] + [(3, 1, None), (99, None, 1)],
            "benchmark": [(1, ITEM), (1, ITEM), (2, None), (3, "")], "pages": [(i, u, None) for i, u in enumerate(urls)]}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    made = {name: str(tmp_path_factory.mktemp(name)) for name in ("empty", "odd")}
    for table, own in rows().items():
        for name, folder in made.items():
            df = spark.createDataFrame(own if name == "odd" else [], TABLES[table])
            extra = {c: df[df.columns[0]].cast("string") for c in CLASHES if c not in df.columns}
            df.withColumns(extra).write.parquet(f"{folder}/{table}.parquet")
    return made


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_one_row_per_document(spark, folders, job):
    assert job(spark, folders["empty"]).count() == 0
    got = job(spark, folders["odd"]).select("doc_id").collect()
    assert sorted(r[0] for r in got) == sorted(r[0] for r in rows()["documents"])


def test_urls_and_leaks(spark, folders):
    assert queries.filter_urls(spark, folders["empty"]).count() == queries.find_leaks(spark, folders["empty"]).count() == 0
    assert queries.filter_urls(spark, folders["odd"]).count() == len(rows()["pages"])
    assert {(r["doc_id"], r["item_id"]) for r in queries.find_leaks(spark, folders["odd"]).collect()} == {(44, 1)}


def test_pipeline_stages_drop_only_what_they_should(spark, folders):
    docs, kept = read_table(spark, folders["odd"], "documents"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, folders["odd"])
        assert after.columns == docs.columns
        kept.append({r[0] for r in after.select("doc_id").collect()})
        docs = after
    assert kept[0] >= set(range(45)) and not kept[0] & {45, 46, 47, 48, 49}
    assert kept[0] - kept[1] == {40, 41, 42, 43} and kept[1] - kept[2] == {44}
    assert docs.count() == len(kept[2])


def test_pipeline_drops_texts_in_no_known_language(spark):
    rng = random.Random(3)
    known = [(i, prose(GERMAN if i % 2 else ENGLISH, 120, i), "de" if i % 2 else "en") for i in range(40)]
    known += [(40, "kalt", None), (41, "the old boats came over the river", None)]
    # Made-up gibberish, short and long, and texts in scripts that no labelled document has.
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/",
                 "абвгдежзийклмнопрстуфхцчшщыэюя", "कखगघचछजझटठडढणतथदधनपफबभमयरलवशषसह", "水火山石田土木金日月人口手足目耳"]
    unknown = ["".join(rng.choice(a + "  ") for _ in range(n)) for a in alphabets for n in (200, 2_000, 50_000)]
    docs = spark.createDataFrame([*known, *[(100 + i, t, None) for i, t in enumerate(unknown)]], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id").collect()
    assert {r[0] for r in kept} == {k[0] for k in known}


def test_pipeline_runs(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0
    placed = corpus_pipeline.run(spark, folders["odd"]).orderBy("start").collect()
    assert [r["start"] for r in placed[1:]] == [r["start"] + r["n_tokens"] for r in placed[:-1]]
    assert not {r["doc_id"] for r in placed} & {40, 41, 42, 43, 44, 45, 46, 47, 48, 49}
