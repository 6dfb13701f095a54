"""Quality rules for documents, with limits that depend on how far their host is trusted.

Every document is counted (words, symbols, repeated lines, repeated word windows) and
tested by fixed rules. The failures are added up by host. The share of failing
documents of a host is drawn towards the shares of the other hosts by a beta prior
fitted to all of them, so a host with few documents is not judged by chance. Documents
of a host whose share lies far above what the prior expects have to keep tighter limits; no document is rejected
for its host alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, stored
from .words import split_words

# Rules that reject a document wherever it comes from.
MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
# Limits that a distrusted host tightens: symbols per word, repeated lines per line.
MAX_SYMBOLS = 0.3
MAX_REPEATED_LINES = 0.5
TIGHTER = 0.2
# A host is distrusted if its share of failures is so many standard deviations of the prior above its mean.
MAX_DEVIATIONS = 1.5
# The prior is fitted to hosts with so many documents; the shares of smaller ones are mostly chance.
MIN_DOCUMENTS = 20


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of each whole `text`; null, empty and blank texts count 0 everywhere.

    `n_words`; `word_chars`, characters in words; `n_symbols`, characters of
    `#*$%&|<>`; `n_lines`, lines with a word, and `n_dup_lines`, those equal to an
    earlier one; `n_repeat_words`, words inside windows of three words that occur more
    than once in the text. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({"_words": split_words(F.col("text")), "_lines": lines})
    counted = counted.withColumns({"n_words": F.size("_words").cast("long"), "_windows": _windows(F.col("_words"))})
    repeats = F.size(F.array_distinct(F.transform("_windows", lambda w: w["hash"]))) < F.size("_windows")
    counted = counted.withColumn("_sorted", F.when(repeats, F.sort_array("_windows")))
    return counted.withColumns(
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(_covered(F.col("_sorted")), F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_windows", "_sorted")


def _windows(words: Column) -> Column:
    """Hash and place of every run of three words."""
    window = lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("at"))
    some = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    return F.when(F.size(words) >= 3, some).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))


def _covered(windows: Column) -> Column:
    """Number of words inside windows that have an equal neighbour in the sorted list."""
    same = lambda w, i: F.coalesce(F.get(windows, i - 1)["hash"] == w["hash"], F.lit(False)) | F.coalesce(
        F.get(windows, i + 1)["hash"] == w["hash"], F.lit(False)
    )
    at = F.filter(windows, same)
    return F.size(F.array_distinct(F.flatten(F.transform(at, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))


def host_verdicts(rows: DataFrame, host: str = "source", failed: str = "failed") -> DataFrame:
    """Per host: `documents`, `failures`, the shrunk `failure_rate` and `distrusted`.

    The prior is fitted to the larger hosts' own rates by their mean and variance, and also sets the
    rate from which a host is distrusted. Where the rates do not differ, every host gets the
    mean and none is distrusted. Null is a host of its own.
    """
    hosts = rows.groupBy(host).agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col(failed)).alias("failures"))
    hosts = stored(hosts, "quality-hosts")
    rate = F.col("failures") / F.col("documents")
    mean, spread = hosts.where(F.col("documents") >= MIN_DOCUMENTS).agg(F.coalesce(F.avg(rate), F.lit(0.0)), F.coalesce(F.var_samp(rate), F.lit(0.0))).first()
    if spread:
        weight = max(mean * (1 - mean) / spread - 1, 0.0)
        shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    else:
        shrunk = F.lit(mean)  # also where no host is large enough to judge by
    limit = mean + MAX_DEVIATIONS * spread**0.5
    return hosts.withColumn("failure_rate", shrunk).withColumn("distrusted", F.col("failure_rate") > F.lit(limit) if spread else F.lit(False))


def judge(docs: DataFrame, host: str = "source", keep_text: bool = True) -> DataFrame:
    """Add the counts of `with_counts`, `base_failed`, `distrusted` and `kept` to each row.

    `base_failed` marks texts with under 50 words or with more than half of their words
    in repeated windows; empty texts are among them. A document is kept if it passes
    these and has few symbols and repeated lines, the more so if its host is distrusted.
    `keep_text=False` leaves the text out of the result and of the table written on the way.
    Repeated rows are judged as often as they occur. Columns of these names are
    replaced. An empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words"))
    over = lambda strict: (F.col("n_symbols") > MAX_SYMBOLS * strict * F.col("n_words")) | (
        F.col("n_dup_lines") > MAX_REPEATED_LINES * strict * F.col("n_lines")
    )
    counted = with_counts(docs).withColumn("base_failed", failed)
    counted = counted if keep_text else counted.drop("text")
    counted = materialize(counted.withColumn("_failed", F.col("base_failed") | over(1.0)))
    hosts = host_verdicts(counted, host, "_failed").select(F.col(host).alias("_host"), F.col("distrusted").alias("_distrusted"))
    judged = counted.join(hosts, F.col(host).eqNullSafe(F.col("_host")), "left").withColumn("distrusted", F.col("_distrusted"))
    rejected = F.col("_failed") | (F.col("distrusted") & over(TIGHTER))
    return judged.withColumn("kept", ~rejected).drop("_failed", "_host", "_distrusted")
