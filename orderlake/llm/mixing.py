"""Mixing sources to target weights by a low-discrepancy schedule.

The words of each source, its documents in shuffled order, are cut into blocks of
equal size. A golden-ratio sequence of points, mapped through the cumulative targets,
names the source of every slot of the mix, so that any stretch of the mix has the
sources in nearly the wanted proportion. The k-th slot of a source takes its k-th block;
sources with a target above their size start over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, stored
from .words import split_words

# Points are multiples of the golden ratio in units of 2^-30: every value once in 2^30 steps.
CYCLE, GOLDEN = 1 << 30, 663608941
# Documents of a source are shuffled in so many parts, and slots ranked in runs of so
# many, to order sources of any size without one task per source.
SHUFFLE_PARTS, RUN = 1024, 1 << 16


def word_count(text: str = "text"):
    return F.size(split_words(F.col(text))).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources in code point order, null last, repeating the given ones."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    return sizes.select("source").distinct().select("source", F.array(*map(F.lit, weights))[place].alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Per source: `source_id`, `source_size` and `target`, the words it gives to the mix.

    The targets add up to `share` times all sizes, in proportion to the weights. None is
    over `repeats` times its source's size; what it would have had over that goes to the
    others by weight. Sources are few against documents, so one task orders them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    rows = totals.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    most, everything = repeats * F.col("source_size"), Window.partitionBy()
    full = most / F.col("weight")
    before = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("full", full).withColumns(
        {
            "source_id": F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long"),
            "rest": share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0)),
            "open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
        }
    )
    # Sources fill up in the order of `full`; the first that does not sets the level for all later ones.
    level = F.min(F.when(F.col("rest") / F.col("open") <= F.col("full"), F.struct("full", (F.col("rest") / F.col("open")).alias("level")))).over(everything)["level"]
    target = F.least(most.cast("double"), F.coalesce(level * F.col("weight"), most.cast("double")))
    return rows.withColumn("target", target).select("source", "source_id", "source_size", "target")


def schedule(sources: DataFrame, block_words: int = 1024) -> DataFrame:
    """The slots of the mix in order: `slot`, `source_id`, `block`, and `words` taken from its front.

    `words` is a whole block but for the last block of a source and its last slot, so
    that a source's slots add up to its target exactly, in whole words.
    """
    size, target = F.col("source_size"), F.floor("target").cast("long")
    blocks = F.ceil(size / block_words).cast("long")
    passes = F.floor(target / size).cast("long")
    slots = passes * blocks + F.ceil((target - passes * size) / block_words).cast("long")
    rows = sources.where("source_size > 0").withColumns({"words_due": target, "blocks": blocks, "slots": slots})
    upto = F.sum("slots").over(Window.orderBy("source_id"))
    rows = rows.withColumns({"total": F.sum("slots").over(Window.partitionBy()), "high": upto})
    rows = stored(rows.withColumn("low", F.col("high") - F.col("slots")), "mix-sources")
    total, count = rows.agg(F.coalesce(F.max("total"), F.lit(0)), F.count(F.lit(1))).first()

    # Points and sources meet in cells of equal width, so that each point is compared with few sources.
    cells = max(1024, count)
    cell = lambda at: F.floor(at / F.lit(max(total, 1)) * cells).cast("long")
    ranges = rows.where("slots > 0").withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    point = F.col("id") % CYCLE * GOLDEN % CYCLE / F.lit(float(CYCLE)) * total
    points = rows.sparkSession.range(total).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", cell(F.col("point")))
    found = points.join(ranges.select("cell", "source_id", "low", "high"), "cell").where("point >= low and point < high")
    found = stored(found.select("slot", "source_id", F.floor(F.col("slot") / RUN).alias("run")), "mix-slots")

    runs = found.groupBy("source_id", "run").agg(F.count(F.lit(1)).alias("found"))
    earlier = Window.partitionBy("source_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("earlier", F.coalesce(F.sum("found").over(earlier), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("source_id", "run").orderBy("slot"))
    ranked = found.withColumn("rank", rank).join(runs, ["source_id", "run"])
    ranked = ranked.select("slot", "source_id", (F.col("rank") + F.col("earlier")).alias("rank"))
    # A source may get a few points too many or too few: the surplus is dropped, the lack added at the end.
    counts = runs.groupBy("source_id").agg(F.sum("found").alias("found"))
    lack = rows.join(counts, "source_id", "left").withColumn("found", F.coalesce("found", F.lit(0))).where("found < slots")
    lack = lack.select(F.lit(total).alias("slot"), "source_id", F.explode(F.sequence(F.col("found") + 1, F.col("slots"))).alias("rank"))

    chosen = ranked.union(lack).join(rows.select("source_id", "source_size", "words_due", "blocks", "slots"), "source_id").where("rank <= slots")
    turn = F.floor((F.col("rank") - 1) / F.col("blocks"))
    chosen = chosen.withColumn("block", ((F.col("rank") - 1) % F.col("blocks")).cast("long"))
    first = F.col("block") * block_words
    words = F.least(F.lit(block_words), size - first, F.col("words_due") - turn * size - first)
    return chosen.select("slot", "source_id", "block", words.cast("long").alias("words"))


def taken_words(sizes: DataFrame, targets: DataFrame, block_words: int = 1024) -> DataFrame:
    """Per row of `sizes` (`row`, `key`, `source`, `size`): how many of its words the mix takes, repeats counted.

    A source's rows are shuffled by a hash of their key and size, however they are stored.
    Rows without words are left out.
    """
    keys = targets.select(F.col("source").alias("_source"), "source_id")
    rows = sizes.where("size > 0").join(keys, F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.select("row", "key", "source_id", "size", F.xxhash64("key", "size").alias("place")).withColumn("part", F.pmod("place", F.lit(SHUFFLE_PARTS)))
    parts = rows.groupBy("source_id", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_id", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = F.sum("size").over(Window.partitionBy("source_id", "part").orderBy("place", "key", "size", "row"))
    rows = rows.withColumn("upto", within).join(parts, ["source_id", "part"]).withColumn("end", F.col("upto") + F.col("earlier"))
    rows = rows.withColumn("begin", F.col("end") - F.col("size"))
    block = lambda at: F.floor(at / block_words).cast("long")
    pieces = rows.withColumn("block", F.explode(F.sequence(block(F.col("begin")), block(F.col("end") - 1))))
    slots = schedule(targets, block_words).select("source_id", "block", "words")
    met = pieces.join(slots, ["source_id", "block"])
    first = F.col("block") * block_words
    part = F.least(F.col("end"), first + F.col("words")) - F.greatest(F.col("begin"), first)
    return met.groupBy("row").agg(F.sum(F.greatest(part, F.lit(0))).alias("taken"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, repeats: int = 2, block_words: int = 1024, key: str = "doc_id") -> DataFrame:
    """Add `source_size`, `target` and `taken` to documents given with their `size` in words.

    `weights` go to the sources in code point order, null last, and repeat. Sources reach
    their targets to the word. No document is taken more than `repeats` times in full;
    those without words are taken 0 times. Null sources form one source. Repeated rows
    count as documents of their own. The result depends on the documents' keys, sizes and
    sources alone, not on how they are stored or on the number of tasks. An empty table gives an
    empty result.
    """
    names = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    rows = materialize(docs.select(*names, F.monotonically_increasing_id().alias("_row")))
    sizes = rows.select(F.col("_row").alias("row"), F.col(key).alias("key"), "source", "size")
    targets = stored(source_targets(sizes, cyclic_weights(sizes, weights), share, repeats), "mix-targets")
    taken = taken_words(sizes, targets, block_words).withColumnRenamed("row", "_row")
    wide = targets.select(F.col("source").alias("_source"), "source_size", "target")
    found = rows.join(wide, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "_row", "left")
    return found.select(*names, "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
