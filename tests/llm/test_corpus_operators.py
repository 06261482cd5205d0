"""Each corpus operator against a brute-force version on small, partly odd, rows made up for the tests."""

from __future__ import annotations

import os
import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from yojana.llm import (decontamination, fingerprints, jaccard_join, language, mixture, quality, repeats, secrets,
                        token_files, urls)

WORDS = "ab cd ef gh ij kl mn op qr st uv wx yz Éa ñb 12 x".split()
SCHEMA = "doc_id long, text string, lang string, source string, size string, target int"


def sentences(n: int, seed: int, words=WORDS) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    base = [sentences(60, i) for i in range(12)]
    near = [b.replace(b.split()[30], "changed", 1) for b in base[:8]]
    return [*base, *near, base[0], base[0], None, "", " \t\n", "one", "one", "ONE", "two words", "x" * 50_000 + " end", sentences(20_000, 5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx" if i % 2 else "yy", None if i % 7 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)], SCHEMA)


def shingles(text: str | None) -> frozenset:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_fingerprints_estimate_and_merge(docs, texts):
    marked = docs.select("doc_id", F.lit(1).alias("all"), fingerprints.fingerprint("text").alias("fingerprint"))
    rows = {r["doc_id"]: fingerprints.decode(r["fingerprint"]) for r in marked.collect()}
    for a in range(0, len(texts), 3):
        for b in range(0, len(texts), 4):
            one, two = shingles(texts[a]), shingles(texts[b])
            if len(one | two) < fingerprints.SKETCH_SIZE:
                true = len(one & two) / len(one | two) if one and two else float(one == two)
                assert fingerprints.resemblance(rows[a], rows[b]) == pytest.approx(true)
    merged = fingerprints.merge_fingerprints(marked, "all").collect()
    every = len(frozenset().union(*map(shingles, texts)))
    assert len(merged) == 1 and abs(fingerprints.distinct_count(fingerprints.decode(merged[0]["fingerprint"])) / every - 1) < 0.25


@pytest.mark.parametrize("group_shingles", [jaccard_join.GROUP_SHINGLES, 100])
def test_jaccard_groups_equal_brute_force(docs, texts, group_shingles):
    sets = [shingles(t) for t in texts]
    want = list(range(len(texts)))
    for _ in range(4):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicate_groups(docs, group_shingles=group_shingles).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_frequent_shingles_do_not_lose_links(spark):
    line = sentences(40, 1)
    rows = [(i, line + " " + sentences(6, i + 100)) for i in range(60)]
    sets = [shingles(t) for _, t in rows]
    linked = {(i, j) for i in range(60) for j in range(60) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == got[j] for i, j in linked) and len(linked) > 60


@pytest.mark.parametrize("size", [8, 31])
def test_repeats_equal_brute_force(docs, texts, size):
    rng = random.Random(size)
    rows = [(i, "".join(rng.choices("ab é", k=rng.randint(0, 70)))) for i in range(80)] + [(90, "a" * 60), (91, None), (92, "")]
    seen = Counter(t[p:p + size] for t in [(t or "").encode() for _, t in rows] for p in range(len(t) - size + 1))
    got = {r[0]: (r[1], r[2]) for r in repeats.remove_repeats(docs.sparkSession.createDataFrame(rows, "doc_id long, text string"), size).collect()}
    for i, text in rows:
        data = (text or "").encode()
        gone = {q for p in range(len(data) - size + 1) if seen[data[p:p + size]] > 1 for q in range(p, p + size)}
        assert got.get(i, (data, 0)) == (bytes(b for q, b in enumerate(data) if q not in gone), len(gone))


def test_mixture_meets_targets(docs):
    sized = docs.drop("size").withColumn("size", mixture.word_count(F.col("text")))
    weights = docs.sparkSession.createDataFrame([("s0", 5.0), ("s1", 1.0), (None, 0.0)], "source string, weight double")
    taken = mixture.take(sized, mixture.plan_mixture(sized, weights)).toPandas()
    taken["words"] = taken["copies"] * taken["size"] + taken["part_words"]
    for _, own in taken.groupby("source", dropna=False):
        assert abs(own["words"].sum() - own["target"].fillna(0).iloc[0]) <= len(own)
        assert own["target"].fillna(0).iloc[0] <= 3 * own["size"].sum() + 1e-6
    copies = mixture.repeat_documents(mixture.take(sized, mixture.plan_mixture(sized, weights)))
    assert copies.agg(F.sum(mixture.word_count(F.col("text")))).first()[0] == taken["words"].sum()


@pytest.mark.parametrize("cells", [1, 4, mixture.SAMPLE_CELLS])
def test_mixture_keeps_documents_whole(spark, monkeypatch, cells):
    monkeypatch.setattr(mixture, "SAMPLE_CELLS", cells)
    rows = [(i, sentences(20 + i % 30, i), "ab"[i % 2]) for i in range(600)] + [(900, sentences(5000, 900), None)]
    sized = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", mixture.word_count(F.col("text")))
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 1.0)], "source string, weight double")
    taken = mixture.take(sized, mixture.round_to_documents(mixture.plan_mixture(sized, weights), sized)).toPandas()
    taken["words"] = taken["copies"] * taken["size"] + taken["part_words"]
    for _, own in taken.groupby("source", dropna=False):
        assert abs(own["words"].sum() - own["target"].iloc[0]) <= mixture.MAX_MISS * own["target"].iloc[0] + 1
    assert set(taken[taken["part_words"] > 0]["doc_id"]) == {900}


def test_language_products_equal_explicit_vectors(docs, spark):
    two = {"aa": sentences(400, 1, ["the", "and", "thing"]), "bb": sentences(400, 2, ["öde", "zwei", "und"])}
    learnt = language.learn_prototypes(spark.createDataFrame([(t, k) for k, t in two.items()], "text string, lang string"))
    for text in ["the thing", "zwei und"]:
        counts = np.bincount(next(language.trigrams(pa.array([text])))[0], minlength=language.LETTERS**3)
        explicit = {k: language.bundle(counts) @ v for k, v in learnt.items()}
        lang, score = spark.createDataFrame([(text,)], "t string").select(language.identify(learnt)("t").alias("g")).select("g.*").first()
        assert lang == max(explicit, key=explicit.get)
        assert score == pytest.approx(explicit[lang] / np.sqrt(language.DIMENSIONS * (counts**2).sum()), abs=1e-3)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "t string")
    assert {r[0] for r in odd.select(language.identify(learnt)("t")["lang"]).collect()} == {"und"}
    assert language.learn_prototypes(docs.limit(0)) == {}


def test_quality_separates_held_out_texts(spark):
    rows = [(i, sentences(40, i) if i % 3 else sentences(40, i).upper().replace(" ", "!! ")) for i in range(600)]
    stats = spark.createDataFrame(rows, "id long, text string").select("id", quality.text_statistics("text").alias("statistics"))
    model = quality.fit(stats.where("id < 400").select("statistics", (F.col("id") % 3 > 0).cast("int").alias("label"), (F.col("id") % 4 == 0).alias("calibrates")))
    scored = stats.where("id >= 400").select("id", quality.quality_score(model)("statistics").alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["id"] % 3 > 0) for r in scored]) > 0.98
    assert quality.fit(stats.limit(0).select("statistics", F.lit(1).alias("label"), F.lit(True).alias("calibrates"))).points[1][0] == 0.5


def test_leaks_are_found_and_clean_texts_left(spark):
    items = [(i, sentences(20, 900 + i), sentences(8, 950 + i)) for i in range(50)] + [(60, "ab", "cd"), (61, None, None)]
    rows = [(i, sentences(200, i) + (" " + items[i][1].upper() + " " + items[i][2] if i % 5 == 0 else "") + " " + sentences(90, i + 300)) for i in range(50)]
    found = decontamination.find_items(spark.createDataFrame([*rows, (70, None), (71, "")], "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(0, 50, 5)}


def test_short_answers_and_short_items_are_found(spark):
    question = "Which city on the Seine is the capital of France?"
    items = [(1, question, "Paris"), (2, question, "New York"), (3, "Largest planet?", "Jupiter"), (4, "Who?", "Ada Lovelace"), (5, "C++", None),
             (6, "Capital", "the river with the longest name in all of Wales"), (7, "Largest planet?", "Jupiter"), (8, " ", "")]
    fill = sentences(300, 1)
    rows = [(1, f"{fill} {question} “Paris”. {fill}"), (2, f"{fill} {question} New, York old York New {fill}"), (3, f"{question} (new york)"),
            (4, f"{fill} largest planet? JUPITER! {fill}"), (5, "Jupiter is the largest planet"), (6, "who? Ada"), (7, "Lovelace"), (8, "I like C++."), (9, "I like C."),
            (10, f"Capital: the river with the longest name in all of Wales {fill}"), (11, f"the river with the longest name in all of Wales {fill}"), (12, None), (13, "")]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 2), (3, 2), (4, 3), (4, 7), (8, 5), (10, 6)]


@pytest.mark.parametrize("limit", [("ITEMS_PER_INDEX", 15), ("BYTES_PER_INDEX", 4000)])
def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch, limit):
    items = [(i, sentences(12 + i % 9, 900 + i), sentences(3 + i % 5, 950 + i)) for i in range(60)]
    # Each passage holds the first words of an item, from half of them to all, so that many score near the threshold.
    rows = [(i, " ".join([sentences(80, i), *[" ".join(part.split()[:round(len(part.split()) * (0.5 + i % 6 / 10))]) for part in items[i][1:]]])) for i in range(60)]
    docs = spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")
    asked = spark.createDataFrame([*items, (70, "Who?", "Ada Lovelace"), (71, None, None)], "item_id long, question string, answer string")
    whole = {(r[0], r[1]): r[2] for r in decontamination.find_items(docs, asked).collect()}
    monkeypatch.setattr(decontamination, *limit)
    built = list(decontamination.item_indexes(asked))
    assert len(built) > 1 and all(b"yojana" not in pickle.dumps(vars(b)) for b in built)
    assert {(r[0], r[1]): r[2] for r in decontamination.find_items(docs, asked).collect()} == pytest.approx(whole)
    assert 10 < len(whole) < 60


def test_secrets(spark):
    # Made-up credentials.
    opaque = "Zk3Qw9Xv7Lp2Rt8Yn4Bm6"
    rows = [f"é Password: 'hunter22' AKIA{'Z9' * 8} {'0af' * 8} {opaque}", "secret=ab", "thethingandtheotherthing", "123e4567-e89b-12d3-a456-426614174000", None, ""]
    found = spark.createDataFrame([(t,) for t in rows], "t string").select(secrets.scan_secrets()("t").alias("s")).collect()
    assert [[x["kind"] for x in r["s"]] for r in found] == [["assign", "access", "hex", "random"], [], [], [], [], []]
    assert rows[0][found[0]["s"][3]["start"]:found[0]["s"][3]["end"]] == opaque


def test_url_rules_and_templates(spark):
    rows = [("http://A.example.org/es/1?x", "block"), ("https://www.x.org/", "allow"), ("http://b.com#/de/", "allow"), (None, "allow"), ("no scheme", "allow")]
    rows += [(f"http://shop.net/promo/{i}", "block") for i in range(60)] + [(f"http://shop.net/promo{i}", "allow") for i in range(3)]
    pages = spark.createDataFrame([(u, v, "clash") for u, v in rows], "url string, want string, t1 string")
    judged = urls.judge_urls(pages, ["org/"], ["example.org/es/", "shop.net/promo/1", "shop.net/promo/2", "shop.net/promo/3"]).collect()
    assert len(judged) == len(rows) and [r for r in judged if r["verdict"] != r["want"]] == []


def test_deep_and_shallow_url_branches_get_equal_verdicts(spark, monkeypatch):
    def verdicts(start: str, others: list[str]) -> list[str]:
        rows = [(f"http://shop.net{start}/{branch}/{i}",) for branch in ("good", "spam") for i in range(100)] + [(u,) for u in others]
        block, allow = [f"shop.net{start}/spam/{i}" for i in (1, 2, 3, 4)], [f"shop.net{start}/good/{i}" for i in (1, 2, 3, 4)]
        judged = urls.judge_urls(spark.createDataFrame(rows, "url string"), allow, block).where("host = 'shop.net'")
        return [r[0] for r in judged.orderBy(F.length("url"), "url").select("verdict").collect()]

    shallow = verdicts("", [])
    assert sorted(set(shallow)) == ["allow", "block"] and shallow.count("block") == 100
    assert verdicts("/a/b/c", ["http://x.org/" + "y/" * 3000]) == shallow
    monkeypatch.setattr(urls, "MAX_LEVELS", 3)
    assert verdicts("/a", [f"http://x.org/1/2/3/4/5/{i}" for i in range(9)]) == shallow


def test_token_files_round_trip(docs, spark, texts, tmp_path):
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 257, 3000):
        ids = rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 63, n).astype(np.uint64)
        assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    assert [(r["start"], r["n_tokens"]) for r in got] == list(zip(np.cumsum([0, *lengths[:-1]]).tolist(), lengths))
