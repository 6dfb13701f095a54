"""Quality rules learnt from labelled texts."""

import random

from pyspark.sql import functions as F

from orderlake.llm import rule_ensemble


def made_up_texts(count: int) -> list[tuple[int, str, int]]:
    """Invented prose, and junk of three kinds: symbols, shouting, one word over and over."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("aeilnorst", k=draw.randint(2, 9)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(draw.randint(20, 200))]
        junk = {0: lambda: [w + "###" for w in words], 1: lambda: [w.upper() + "!!" for w in words], 2: lambda: words[:1] * 80}
        kind = i % 12
        rows.append((i, " ".join(junk.get(kind, lambda: words)()), int(kind > 2)))
    return rows


def test_rules_tell_junk_in_held_out_texts(spark):
    rows = made_up_texts(600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumns({"score": F.lit("old"), "label": F.lit(1)})
    labels = spark.createDataFrame([(i, good) for i, _, good in rows] + [(9999, 1), (3, None)], "doc_id long, quality int").where("doc_id <> 3 OR quality IS NULL")
    found = {r.doc_id: r for r in rule_ensemble.quality_scores(docs, labels).collect()}
    kept_back = [(found[i].predicted, good) for i, _, good in rows if found[i].held_out]
    assert len(found) == 600 and 150 < len(kept_back) < 250
    assert sum(a == b for a, b in kept_back) >= 0.98 * len(kept_back)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.label == 1 for r in found.values())


def test_odd_texts_and_missing_labels(spark):
    # Made-up rows: null, empty and blank texts, a null id, a repeated row.
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (None, "some text"), (4, "more text"), (4, "more text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = rule_ensemble.quality_scores(docs, labels).collect()
    assert len(rows) == 6 and {r.score for r in rows} == {0.5}
    only_good = spark.createDataFrame([(i, 1) for i in range(1, 5)], "doc_id long, quality int")
    assert {r.predicted for r in rule_ensemble.quality_scores(docs, only_good).collect()} == {1}
    assert rule_ensemble.quality_scores(docs.limit(0), only_good).count() == 0


def test_paths_of_a_tree_become_conditions():
    tree = """Tree of depth 2
  If (feature 0 <= 0.5)
   If (feature 1 <= 2.0)
    Predict: 0.0
   Else (feature 1 > 2.0)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0
"""
    low, high = "stats.a <= 0.5D", "stats.a > 0.5D"
    assert rule_ensemble.tree_rules(tree, ["a", "b"]) == {low, high, f"{low} AND stats.b <= 2.0D", f"{low} AND stats.b > 2.0D"}
