"""Quality rules and the whole corpus pipeline. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm.labelled_rows import held_out
from shoplens.llm.quality_rules import fit_rules, holds, learned_quality, tree_rules, with_quality

WORDS = ["".join(random.Random(k).choices("aeioulnrst", k=3 + k % 7)) for k in range(900)]


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(" ".join(draw.choices(WORDS, k=12)).capitalize() + "." for _ in range(n // 12))


def junk(seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(["$$$", "CLICK", "!!!", "http://x", "777"]) for _ in range(60))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(k, prose(k) if k % 3 else junk(k), int(k % 3 > 0)) for k in range(400)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int")


def test_held_out_texts_are_judged_right(labelled):
    ensemble = learned_quality(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality"))
    scored = with_quality(labelled.where(held_out(F.col("doc_id"), 5, 0)), ensemble).collect()
    assert len(scored) > 40 and all((r.score >= 0.3) == bool(r.doc.quality) and 0 <= r.score <= 1 for r in scored)


def test_odd_texts_and_labels_have_a_score(spark, labelled):
    rows = labelled.select("text", F.col("quality").cast("double").alias("label"))
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("word " * 50_000, "x")], "text string, score string")
    for train in (rows, rows.where("label = 1"), rows.limit(0)):
        assert all(0 <= r.score <= 1 for r in with_quality(odd, fit_rules(train)).collect())


def test_rules_hold_where_their_comparisons_do(spark):
    description = """Forest
  Tree 0
    If (feature 0 <= 1.5)
     If (feature 1 > 2.0)
      Predict: 1.0
     Else (feature 1 <= 2.0)
      Predict: 0.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    rules = tree_rules(description)
    assert {((0, False, 1.5), (1, True, 2.0)), ((0, False, 1.5), (1, False, 2.0)), ((0, True, 1.5),)} <= rules
    points = spark.createDataFrame([([a, b],) for a in (1.0, 1.5, 2.0) for b in (1.0, 2.0, 3.0)], "stats array<double>")
    for rule in rules:
        for row in points.select("stats", holds(rule, F.col("stats")).alias("met")).collect():
            assert row.met == all((row.stats[at] > bound) == above for at, above, bound in rule)


def test_the_pipeline_drops_what_each_stage_is_for(spark, tmp_path):
    """Good texts, junk, copies of one text, a passage of 60 words in two texts, and a text with a benchmark item."""
    item, shared = prose(7001, 36), prose(7002, 60)
    texts = {k: prose(k) for k in range(240)} | {k: junk(k) for k in range(300, 380)} | {k: prose(0) for k in range(400, 410)}
    texts |= {500: f"{prose(501)} {shared} {prose(502)}", 510: f"{prose(511)} {shared} {prose(512)}", 520: f"{prose(521)} {item} {prose(522)}", 530: None}
    for name, rows, schema in [
        ("documents", [(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        ("labels", [(k, int(k < 300), 0) for k in texts if k < 380], "doc_id bigint, quality int, toxic int"),
        ("benchmark", [(1, item)], "item_id bigint, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        path = str(tmp_path / name.replace(" ", "-"))
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good = set(range(240)) | {500, 510, 520}
    assert good | set(range(400, 410)) <= kept["quality"].keys() and not kept["quality"].keys() & set(range(300, 380))
    assert good <= kept["near duplicates"].keys() and not kept["near duplicates"].keys() & set(range(400, 410))
    middle = " ".join(shared.split()[20:40])
    assert sum(middle in (text or "") for text in kept["repeated passages"].values()) == 1 and good <= kept["repeated passages"].keys()
    assert not any(item in text for text in kept["benchmark passages"].values()) and good <= kept["benchmark passages"].keys()
    assert kept["source mix"] and kept["source mix"].keys() <= kept["benchmark passages"].keys() and "copies" in docs.columns
