"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only toxic examples are confirmed; all other texts may be toxic or not. The classifiers
minimise the non-negative positive-unlabelled risk: the loss of the unlabelled texts
as if they were clean, less the part that the toxic ones among them are expected to
cause, which is never allowed below zero. The text model is linear in the distinct words
of a text, each described by itself and its beginnings, so that it also knows inflected
and compound forms.
"""

from __future__ import annotations

from array import array
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .words import ENDS, PerWord, kept_by_worker

BITS = 18
CLASSIFIERS = 3


def features(word: bytes) -> list[int]:
    """Places of a word's features: the word, and its first 3 to 6 bytes."""
    word = word.strip(ENDS)
    parts = [word + b" ", *(word[:n] for n in range(3, min(len(word), 6) + 1))]
    return [crc32(part) & ((1 << BITS) - 1) for part in parts] if word else []


def fit(texts: list[bytes], toxic: np.ndarray, prior: float, rounds: int = 12, batch: int = 256, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights of one linear classifier, the bias last, by non-negative PU learning with AdaGrad."""
    places = kept_by_worker("word features", lambda: PerWord(lambda word: np.array(features(word), np.int64).tobytes()))
    rows = [np.frombuffer(b"".join(map(places.__getitem__, sorted(set(text.lower().split())))), np.int64) for text in texts]
    scale = _evidence(rows, toxic)
    rows = [row[scale[row] != 0] for row in rows]
    weights, seen = np.zeros((1 << BITS) + 1), np.full((1 << BITS) + 1, 1e-8)
    weights[-1] = np.log(prior / (1 - prior))
    random = np.random.default_rng(11)
    for _ in range(rounds):
        for some in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
            at, own = np.concatenate([rows[i] for i in some]), np.repeat(np.arange(len(some)), [len(rows[i]) for i in some])
            score = np.bincount(own, weights[at] * scale[at], len(some)) + weights[-1]
            chance, sure = 1 / (1 + np.exp(-np.clip(score, -30, 30))), toxic[some]
            if not 0 < sure.sum() < len(some):
                continue
            of_toxic, of_rest = sure * prior / sure.sum(), ~sure / (~sure).sum()
            as_clean = np.logaddexp(0, score)
            if as_clean @ of_rest - as_clean @ of_toxic >= 0:
                step = of_toxic * (chance - 1) + (of_rest - of_toxic) * chance
            else:  # the estimate of the clean texts' loss is negative: they are fitted too closely
                step = (of_toxic - of_rest) * chance
            slope = np.bincount(at, step[own] * scale[at], len(weights))
            slope[-1] = step.sum()
            slope += decay * weights
            seen += slope**2
            weights -= rate * slope / np.sqrt(seen)
    return weights * np.append(scale, 1)


def _evidence(rows: list[np.ndarray], toxic: np.ndarray, least: float = 3.0) -> np.ndarray:
    """Log ratio of each feature's shares of toxic and other texts; 0 below `least` standard errors."""
    texts = lambda kind: np.bincount(np.concatenate([np.unique(r) for r, t in zip(rows, toxic, strict=True) if t == kind] or [rows[0][:0]]), minlength=1 << BITS)
    sure, rest, n, m = texts(True), texts(False), toxic.sum(), (~toxic).sum()
    p, q, both = (sure + 0.5) / (n + 1), (rest + 0.5) / (m + 1), (sure + rest + 1) / (n + m + 2)
    errors = (p - q) / np.sqrt(both * (1 - both) * (1 / max(n, 1) + 1 / max(m, 1)))
    return np.where((np.abs(errors) > least) & (sure + rest >= 3), np.log(p / q), 0.0)


def border(sums: np.ndarray, toxic: np.ndarray, prior: float) -> float:
    """The sum of weights from which on a text is best taken for toxic.

    Wrong are the toxic texts below it, and the texts above it that are not toxic: the
    unlabelled ones there, less the part that toxic ones have in them.
    """
    found = np.append(np.unique(sums), sums.max() + 1)
    above = lambda some: 1 - np.searchsorted(np.sort(some), found) / len(some)
    best = int(np.argmin(above(sums[~toxic]) - 2 * prior * above(sums[toxic])))
    return float(found[max(best - 1, 0)] + found[best]) / 2


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_unlabelled: int = 9000) -> np.ndarray | None:
    """Fit the classifiers side by side on parts of a sample and return their mean weights.

    The mean is more cautious than each classifier, so its bias is set anew: a score of 0.5
    stands at the border that errs least on the sample.

    Labels (`doc_id`, `toxic`) are used outside the held-out fifth only: the toxic ones
    as examples, and the share of toxic ones as the class prior. The samples
    learnt from are bounded: the `most_toxic` toxic and `most_unlabelled` other ids of the least
    hashes. The prior counts all labels. None without a toxic example.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return None
    prior = min(max(prior, 0.001), 0.5)
    pick = lambda ids, most: ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    toxic = pick(known.where("toxic = 1"), most_toxic).withColumn("sure", F.lit(True))
    others = pick(docs.where(~held_out(F.col("doc_id"))), most_unlabelled).withColumn("sure", F.lit(False))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(F.broadcast(toxic.union(others)), "doc_id")
    sample = stored(sample, "toxicity-sample")
    # Each classifier learns from all toxic texts and a part of the others.
    own = F.array(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CLASSIFIERS)).cast("int"))
    every = F.array(*map(F.lit, range(CLASSIFIERS)))
    parts = sample.select("text", "sure", F.explode(F.when(F.col("sure"), every).otherwise(own)).alias("part"))

    def run(group):
        weights = fit(group.column("text").to_pylist(), group.column("sure").to_numpy(), prior)
        return pa.table({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    found = [np.frombuffer(row.weights, np.float32) for row in parts.groupBy("part").applyInArrow(run, "weights binary").collect()]
    if not found:
        return None
    weights = np.mean(found, axis=0)
    judged = sample.select("sure", _sum_of_weights(sample, weights).alias("sum")).toPandas()  # two numbers for each text of the sample
    sums, sure = judged["sum"].to_numpy(), judged["sure"].to_numpy(bool)
    if 0 < sure.sum() < len(sure):
        weights[-1] -= border(sums, sure, prior)
    return weights


def _sum_of_weights(docs: DataFrame, weights: np.ndarray) -> Column:
    """The bias and the weights of all distinct words of `text`."""
    data = weights.astype(np.float32).tobytes()
    sent, name = docs.sparkSession.sparkContext.broadcast(data), f"word weights {crc32(data)}"

    @F.arrow_udf("double")
    def total(texts: pa.Array) -> pa.Array:
        weight = array("f", sent.value)
        of_word = kept_by_worker(name, lambda: PerWord(lambda word: sum(weight[i] for i in features(word))))
        sums = [sum(map(of_word.__getitem__, sorted(set(text.lower().split())))) for text in texts.to_pylist()]
        return pa.array(np.array(sums, float) + weight[-1])

    return total(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))


def score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Add `score`, the chance that the whole `text` is toxic, and `predicted`, 1 from 0.5 on.

    Null and empty texts get the score of a text without words. Without weights, all
    scores are 0. Columns of these names are replaced.
    """
    if weights is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    bounded = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), _sum_of_weights(docs, weights)))
    scored = docs.withColumn("score", 1 / (1 + F.exp(-bounded)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
