"""Quality scores of texts by a sparse ensemble of rules over their statistics.

Shallow trees are grown on the statistics of labelled texts. Every path from a root to a
node is a rule, a conjunction of limits such as "symbols per word over 0.4 and upper case
under a tenth". A logistic model with a lasso penalty keeps the few rules that
matter, and those become one column expression: scoring a text takes no model, only
its statistics.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .words import split_words

# Trees and their depth, and the strength of the lasso penalty.
TREES, DEPTH, PENALTY = 24, 3, 0.001


class Rules(NamedTuple):
    """Conditions as SQL over the statistics, with their weights, and the score of a text that meets none."""

    weights: dict[str, float]
    bias: float


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """Statistics of a text, given with its words; all are 0 for a text without words."""
    n = F.greatest(F.size(words), F.lit(1))
    matches = lambda pattern: F.regexp_count(text, F.lit(pattern))
    characters = F.length(F.array_join(words, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line) != "")
    found = {
        "words": F.log1p(F.size(words)),
        "word_length": characters / n,
        "symbols": matches(r"[#*$%&|<>{}\[\]\\^~=_@+]") / n,
        "shouts": matches("[!?]") / n,
        "stops": matches(r"[.,;:]") / n,
        "digits": matches("[0-9]") / n,
        "upper": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))) / F.greatest(characters, F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "same_as_next": F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1))) / n,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
        "line_words": F.size(words) / F.greatest(F.size(lines), F.lit(1)),
    }
    return {name: value.cast("double") for name, value in found.items()}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Replace `text` by `stats`, a structure of the statistics of the whole text; null counts as empty."""
    rows = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_words", split_words(F.col("text")))
    stats = F.struct(*(value.alias(name) for name, value in statistics(F.col("text"), F.col("_words")).items()))
    return rows.withColumn("stats", stats).drop("text", "_words")


def tree_rules(tree: str, names: list[str]) -> set[str]:
    """Every path from the root to a node of a printed tree, as an SQL condition."""
    path, rules = [], set()
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent, feature, sign, limit = found.groups()
            # The path holds the conditions of the lines above that are indented less.
            path = [step for step in path if step[0] < len(indent)] + [(len(indent), f"stats.{names[int(feature)]} {sign} {limit}D")]
            rules.add(" AND ".join(sorted({condition for _, condition in path})))
    return rules


def learn(labelled: DataFrame, names: list[str], trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> Rules:
    """Rules and weights from rows with `stats` and `label`, 1 for good texts and 0 for bad ones.

    Without examples of both kinds there is nothing to tell apart, and all texts get the
    chance 1, 0 or, without any example, one half.
    """
    kinds = sorted(r.label for r in labelled.select("label").distinct().collect())
    if kinds != [0.0, 1.0]:
        return Rules({}, {(1.0,): 30.0, (0.0,): -30.0}.get(tuple(kinds), 0.0))
    vector = array_to_vector(F.array(*(F.col(f"stats.{name}") for name in names)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=3, seed=7)
    grown = forest.fit(labelled.select("label", vector.alias("features")))
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in grown.trees)))
    held = array_to_vector(F.array(*(F.expr(rule).cast("double") for rule in rules)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, tol=1e-4)
    model = lasso.fit(labelled.select("label", held.alias("features")))
    return Rules({rule: float(w) for rule, w in zip(rules, model.coefficients.toArray(), strict=True) if w}, float(model.intercept))


def score(rules: Rules) -> Column:
    """The chance that a text is good, from its `stats`."""
    terms = [F.when(F.expr(rule), F.lit(weight)).otherwise(0.0) for rule, weight in rules.weights.items()]
    return 1 / (1 + F.exp(-sum(terms, F.lit(rules.bias))))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace `text` by `held_out`, `score`, the chance of good quality, and `predicted`, 1 from 0.5 on.

    Learns from `labels` (`doc_id`, `quality`) outside the held-out third, of which
    null labels and labels without a document are left out. Null and empty texts are scored like
    any text, by their statistics. Repeated rows stay, and columns of these names are
    replaced. An empty table gives an empty result.
    """
    rows = docs.drop("stats", "held_out", "score", "predicted")
    measured = stored(with_statistics(rows), "text-statistics")
    names = measured.schema["stats"].dataType.names
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col("quality").cast("double").alias("label"))
    rules = learn(stored(measured.select("doc_id", "stats").join(known, "doc_id").select("stats", "label"), "labelled-statistics"), names)
    scored = measured.withColumns({"held_out": held_out(F.col("doc_id")), "score": score(rules)}).drop("stats")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
