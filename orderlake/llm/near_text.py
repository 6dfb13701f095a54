"""Near-duplicate texts by an LSH forest.

Every text is a set of word shingles. Each tree of the forest orders the sets by a
signature of its own, a list of minimum hashes; the more alike two sets are, the longer
the prefix that they have in common, so neighbours in the order are the candidates.
Crowded regions of a tree are thereby told apart by long prefixes and sparse ones by
short prefixes. Where more sets share a prefix than are neighbours, those that the
neighbours did not bring together are all compared, by their whole signatures first.
Candidates are confirmed on the full sets. Equal sets are one member of the forest, however many texts
have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stored
from .words import PerWord, kept_by_worker, mix

TREES, LEVELS = 24, 8
# Candidates share at least LEAST levels of a tree (8 bytes), and are among the next
# NEIGHBOURS in its order.
LEAST, NEIGHBOURS = 4, 3
# Sets of a crowded region compared at once, and shingles that they hold together.
BLOCK, ROOM = 2048, 1 << 22
FACTORS = (np.random.default_rng(7).integers(1, 1 << 31, TREES * LEVELS) * 2 + 1).astype(np.uint32)


def _word_hashes() -> PerWord:
    import xxhash

    return kept_by_worker("word hashes", lambda: PerWord(lambda word: xxhash.xxh3_64_digest(word)))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words, A to Z in lower case.

    A text with fewer words is one run; a text without words has none.
    """
    found = text.lower().split()
    hashes = np.frombuffer(b"".join(map(_word_hashes().__getitem__, found)), np.uint64)
    size = min(words, len(hashes))
    runs = np.zeros(len(hashes) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(mix(runs))


def signature(found: np.ndarray) -> bytes:
    """Minimum hashes of a set, 16 bits each: TREES lists of LEVELS."""
    least, low = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32), found.astype(np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (low[start : start + 2048, None] * FACTORS).min(axis=0), out=least)
    return least.astype(np.uint16).tobytes()


def _describe(words: int):
    kind = pa.struct([("size", pa.int64()), ("set", pa.binary()), ("signature", pa.binary())])

    @F.arrow_udf("size long, set binary, signature binary")
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            found = shingles(text or b"", words)
            name = np.array([np.bitwise_xor.reduce(found), mix(found).sum(dtype=np.uint64)], np.uint64).tobytes()
            rows.append((len(found), name, signature(found)) if len(found) else (0, None, None))
        return pa.array([dict(zip(("size", "set", "signature"), row, strict=True)) for row in rows], kind)

    return describe


def _alike(words: int, percent: int):
    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found, last, known = [], None, None
        for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
            if b != last:
                last, known = b, shingles(b, words)
            other = shingles(a, words)
            both = len(np.intersect1d(other, known, assume_unique=True))
            found.append(100 * both >= percent * (len(other) + len(known) - both))
        return pa.array(found, pa.bool_())

    return alike


def _neighbours(batches: Iterator) -> Iterator:
    """Pairs of near rows in the order given, the rows at both ends for the next step, and crowded regions.

    Rows are `tree`, `levels` and `member`; pairs fill `a` and `b`, ends the other columns.
    A region with more rows than are paired fills `tree` and `levels`, its first LEAST ones.
    """
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("tree", pa.int8()), ("levels", pa.binary()), ("member", pa.int64())])
    none = lambda n, t: pa.nulls(n, t)

    def ends(rows: pa.Table) -> pa.RecordBatch:
        n = len(rows)
        columns = [none(n, pa.int64()), none(n, pa.int64()), *(rows.column(c).combine_chunks() for c in ("tree", "levels", "member"))]
        return pa.RecordBatch.from_arrays(columns, schema=kind)

    last, begun = None, False
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch]).select(["tree", "levels", "member"])
        if not begun:
            yield ends(rows.slice(0, NEIGHBOURS + 1))
            begun = True
        rows = pa.concat_tables([last, rows]).combine_chunks() if last else rows
        held = len(last) if last else 0
        levels = np.frombuffer(b"".join(rows.column("levels").to_pylist()), np.uint64).reshape(len(rows), -1)[:, 0]
        tree, member = rows.column("tree").to_numpy(), rows.column("member").to_numpy()
        for gap in range(1, NEIGHBOURS + 2):
            near = np.flatnonzero((levels[gap:] == levels[:-gap]) & (tree[gap:] == tree[:-gap]))
            near = near[near + gap >= held]
            if gap > NEIGHBOURS:
                near = near[np.flatnonzero(np.append(True, (levels[near[1:]] != levels[near[:-1]]) | (tree[near[1:]] != tree[near[:-1]]))[: len(near)])]
                region = [pa.array(tree[near], pa.int8()), pa.array([x.tobytes() for x in levels[near]], pa.binary())]
                yield pa.RecordBatch.from_arrays([none(len(near), pa.int64()), none(len(near), pa.int64()), *region, none(len(near), pa.int64())], schema=kind)
                break
            a, b = member[near], member[near + gap]
            pairs = [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), none(len(near), pa.int8()), none(len(near), pa.binary()), none(len(near), pa.int64())]
            yield pa.RecordBatch.from_arrays(pairs, schema=kind)
        last = rows.slice(max(0, len(rows) - NEIGHBOURS - 1))
    if begun:
        yield ends(last)


def _branches(members: DataFrame, *names: str) -> DataFrame:
    """Every member in every tree: `names`, `tree` and `levels`."""
    branch = [F.struct(F.lit(t).cast("byte").alias("tree"), F.substring("signature", 2 * LEVELS * t + 1, 2 * LEVELS).alias("levels")) for t in range(TREES)]
    return members.select(*names, F.inline(F.array(*branch)))


def candidates(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs `a` < `b` of members (`member`, `signature`) that are neighbours in some tree.

    Also the regions (`tree`, `start`) that hold more members than are paired.
    """
    order, kind = ["tree", "levels", "member"], "a long, b long, tree byte, levels binary, member long"
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = _branches(members, "member").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = stored(ordered.select(*order).mapInArrow(_neighbours, kind), "near-candidates")
    # Where one part of the order ends and the next begins: a few rows for each part.
    seams = found.where("member is not null").select(*order).distinct().coalesce(1).sortWithinPartitions(*order)
    found = found.union(seams.mapInArrow(_neighbours, kind))
    regions = found.where("a is null and member is null").select("tree", F.col("levels").alias("start"))
    return found.where("a < b").select("a", "b").distinct(), regions.distinct()


def _link_groups(words: int, percent: int):
    """Links between the groups of one block, as many as join all groups that have any.

    Sets whose signatures agree in less than `percent` of the places by over four standard
    errors are not compared in full.
    """
    share, places = percent / 100, TREES * LEVELS
    least = places * share - 4 * (places * share * (1 - share)) ** 0.5

    def run(block: pa.Table) -> pa.Table:
        group, member, other, whole = (block.column(c).to_numpy() for c in ("group", "member", "other", "is_main"))
        texts, tree, found = block.column("text"), block.column("tree")[0].as_py(), []
        signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint16).reshape(len(block), TREES, LEVELS)
        by_place, right = signatures.reshape(len(block), -1).T.copy(), np.flatnonzero(other)
        known = lru_cache(maxsize=None)(lambda i: shingles(texts[i].as_py(), words))
        for rows in np.array_split(np.flatnonzero(~other), len(block) // 128 + 1):
            equal = np.zeros((len(rows), len(right)), np.uint8)
            for place in by_place:
                equal += place[rows, None] == place[right]
            i, j = np.nonzero((equal >= least) & (group[rows, None] != group[right]) & (whole[rows, None] | (member[rows, None] < member[right])))
            i, j = rows[i], right[j]
            # Pairs that share a region of an earlier tree are compared there.
            met = (signatures[i, :tree, :LEAST] == signatures[j, :tree, :LEAST]).all(axis=2).any(axis=1)
            for x, y in zip(i[~met].tolist(), j[~met].tolist(), strict=True):
                if group[x] != group[y]:
                    both = len(np.intersect1d(known(x), known(y), assume_unique=True))
                    if 100 * both >= percent * (len(known(x)) + len(known(y)) - both):
                        found.append((member[x], member[y]))
                        group = np.where(group == group[y], group[x], group)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def crowd_links(members: DataFrame, regions: DataFrame, words: int, percent: int) -> DataFrame:
    """Links `a`, `b` between members of different groups that share a crowded region.

    `members` has `member`, `size`, `signature`, `text` and `group`. In each region, the
    members outside its largest group are compared with all, block by block; a region of
    one group costs nothing. Links that join no further groups are left out.
    """
    region = ["tree", "start"]
    rows = _branches(members, "member", "size", "group").withColumn("start", F.substring("levels", 1, 2 * LEAST)).drop("levels")
    rows = stored(rows.join(regions, region), "near-regions")
    sizes = rows.groupBy(*region, "group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("held")).groupBy(*region)
    sizes = sizes.agg(F.sum("n").alias("n"), F.sum("held").alias("held"), F.max(F.struct("n", "group", "held")).alias("main")).where("main.n < n")
    blocks = lambda n, held: F.greatest(F.ceil(n / BLOCK), F.ceil(held / ROOM))
    rest = blocks(F.col("n") - F.col("main.n"), F.col("held") - F.col("main.held"))
    sizes = sizes.select(*region, F.col("main.group").alias("main"), blocks(F.col("n"), F.col("held")).alias("lefts"), rest.alias("rights"))
    own = lambda n: F.pmod(F.xxhash64("member"), n)
    place = lambda left, right, other: F.struct(left.alias("left"), right.alias("right"), F.lit(other).alias("other"))
    every = lambda n, at: F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), at)
    is_main = F.col("group") == F.col("main")
    places = F.concat(
        every("rights", lambda right: place(own(F.col("lefts")), right, False)),
        F.when(is_main, F.array()).otherwise(every("lefts", lambda left: place(left, own(F.col("rights")), True))),
    )
    rows = rows.join(sizes, region).select("member", "group", is_main.alias("is_main"), *region, F.inline(places))
    rows = rows.join(members.select("member", "signature", "text"), "member")
    block = [*region, "left", "right"]
    # A given number of parts: adaptive execution would join small rows with much work into one task.
    rows = rows.repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), *block)
    return rows.groupBy(*block).applyInArrow(_link_groups(words, percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, keep_text: bool = True) -> DataFrame:
    """Group documents whose shingle sets have `percent` of their union in common, directly or over others.

    Adds `n_shingles`; `component_id`, the least doc_id of the group; and `chosen`, true
    for one row of each group. Columns of these names are replaced. Null, empty and
    blank texts have no shingles and stay alone. Repeated rows fall into one group. A null
    doc_id is never the least; a group without any other has a null component_id.
    `keep_text=False` leaves the text out of the result.
    """
    names = [c for c in docs.columns if c not in ("n_shingles", "component_id", "chosen")]
    rows = docs.select(*names, F.monotonically_increasing_id().alias("_row"), _describe(words)(F.col("text").cast("binary")).alias("_found"))
    rows = stored(rows.select(*names, "_row", "_found.size", "_found.set", "_found.signature").toDF(*names, "_row", "_size", "_set", "_signature"), "near-texts")
    sets = rows.where("_size > 0").groupBy("_set").agg(F.min(F.struct("_row", "_signature", "_size")).alias("one"))
    sets = stored(sets.select("_set", F.col("one._row").alias("member"), F.col("one._signature").alias("signature"), F.col("one._size").alias("size")), "near-sets")

    text = lambda side: rows.select(F.col("_row").alias(side), F.col("text").cast("binary").alias(f"{side}_text"))
    confirmed = lambda pairs: pairs.join(text("a"), "a").join(text("b"), "b").where(_alike(words, percent)(F.col("a_text"), F.col("b_text"))).select("a", "b")
    grouped = lambda column, groups: sets.join(groups.withColumnRenamed("node", column), column, "left").withColumn("group", F.coalesce("component", column)).drop("component")
    pairs, regions = candidates(sets.select("member", "signature"))
    sets = stored(grouped("member", connected_components(confirmed(pairs))), "near-sets")
    links = crowd_links(sets.join(text("member").withColumnRenamed("member_text", "text"), "member"), regions, words, percent)
    of = lambda side: sets.select(F.col("member").alias(side), F.col("group").alias(f"{side}_group"))
    sets = grouped("group", connected_components(links.join(of("a"), "a").join(of("b"), "b").select("a_group", "b_group")))
    member = sets.select("_set", F.col("group").alias("_group"))
    placed = rows.select("_row", "doc_id", "_size", "_set").join(member, "_set", "left").withColumn("_group", F.coalesce("_group", "_row"))
    placed = stored(placed.drop("_set"), "near-groups")
    heads = placed.groupBy("_group").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_head")
    )
    placed = placed.join(heads, "_group").select("_row", F.col("_size").alias("n_shingles"), "component_id", (F.col("_row") == F.col("_head")).alias("chosen"))
    names = names if keep_text else [c for c in names if c != "text"]
    return rows.select(*names, "_row").join(placed, "_row").drop("_row")
