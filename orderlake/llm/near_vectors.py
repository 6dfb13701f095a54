"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference vectors (pivots) in order. Near vectors
have near the same description. Inverted lists name the vectors of each pair of pivots, so
vectors that share at least two pivots meet in a list, where their cosine is computed in
full. Vectors of each length have pivots, and so lists, of their own. Long lists are
compared block by block, and results are counts and group labels per vector, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stored

# The pivots are a sample of 2 * sqrt(vectors), MAX_PIVOTS at most, so that lists stay short.
MAX_PIVOTS, NEAREST = 4096, 6
# A list's key holds the numbers of two pivots, each below this.
PIVOT_NUMBERS = 1 << 31
# Vectors of a list compared at once.
BLOCK = 4096


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Unit vectors of the sample, without those close to an earlier one."""
    most = min(MAX_PIVOTS, max(32, 2 * isqrt(count)))
    rows = vectors.orderBy(F.xxhash64("member"), "member").limit(most).select("vector").collect()
    found = _unit(np.array([row.vector for row in rows], np.float64))
    near = np.triu(found @ found.T > 0.8, 1)
    keep = np.ones(len(found), bool)
    for i in range(len(found)):
        if keep[i]:
            keep &= ~near[i]
    return found[keep]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def describe(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add `pivots`, the numbers of the NEAREST pivots of the vector's length from near to far.

    The pivots of all lengths are numbered through. A length without pivots gets no numbers.
    """
    firsts = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist(), strict=False))
    sent = vectors.sparkSession.sparkContext.broadcast((pivots, firsts))

    @F.arrow_udf("array<int>")
    def nearest(column: pa.Array) -> pa.Array:
        (pivots, firsts), sizes = sent.value, column.value_lengths().to_numpy()
        found: list[list[int]] = [[]] * len(column)
        for size in set(sizes.tolist()) & pivots.keys():
            rows = np.flatnonzero(sizes == size)
            near = np.argsort(-(_unit(_matrix(column.take(pa.array(rows)))) @ pivots[size].T), axis=1)[:, :NEAREST]
            for row, numbers in zip(rows.tolist(), (near + firsts[size]).tolist(), strict=True):
                found[row] = numbers
        return pa.array(found, pa.list_(pa.int32()))

    return vectors.withColumn("pivots", nearest("vector"))


def _lists(pivots):
    """Keys of the lists that a description belongs to: its pairs of pivots, or its only pivot."""
    number = lambda i: F.get(pivots, F.lit(i)).cast("long")
    at = lambda i, j: F.greatest(number(i), number(j)) + F.least(number(i), number(j)) * F.lit(PIVOT_NUMBERS)
    pairs = F.filter(F.array(*(F.when(F.size(pivots) > j, at(i, j)) for i, j in combinations(range(NEAREST), 2))), lambda key: key.isNotNull())
    return F.when(F.size(pivots) == 1, F.array(at(0, 0))).otherwise(pairs)


def _groups(batches: Iterator) -> Iterator[pa.Table]:
    """Rows with the same `key`, `left` and `right`, which follow each other in the batches."""
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        names = np.stack([table.column(c).to_numpy() for c in ("key", "left", "right")])
        edges = [0, *(np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1), len(table)]
        if held and any(held[-1].column(c)[0].as_py() != n for c, n in zip(("key", "left", "right"), names[:, 0], strict=True)):
            yield pa.concat_tables(held).combine_chunks()
            held = []
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            held.append(table.slice(begin, end - begin))
            if end < len(table):
                yield pa.concat_tables(held).combine_chunks()
                held = []
    if held:
        yield pa.concat_tables(held).combine_chunks()


def _first_meeting(key: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether this list is the first that two descriptions share, so that each pair counts once."""
    low, high = divmod(key, PIVOT_NUMBERS)
    kinds_a, at_a = np.unique(np.sort(a, axis=1), axis=0, return_inverse=True)
    kinds_b, at_b = np.unique(np.sort(b, axis=1), axis=0, return_inverse=True)
    earlier = np.zeros((len(kinds_a), len(kinds_b)), bool)
    for column in kinds_a.T:
        sooner = (column < high) & (column != low)
        for other in kinds_b.T:
            earlier |= sooner[:, None] & (column[:, None] == other)
    return ~earlier[at_a.ravel()][:, at_b.ravel()]


def _compare(least: float):
    kind = pa.schema([("member", pa.int64()), ("links", pa.int64()), ("label", pa.int64())])

    def run(batches: Iterator) -> Iterator:
        for group in _groups(batches):
            if len(group) < 2:
                continue
            left, right, block = (group.column(c).to_numpy() for c in ("left", "right", "block"))
            member, weight = group.column("member").to_numpy(), group.column("copies").to_numpy()
            vectors, pivots = _unit(_matrix(group.column("vector").combine_chunks())), _matrix(group.column("pivots").combine_chunks()).astype(np.int64)
            rows, same = np.flatnonzero(block == left[0]), left[0] == right[0]
            others = rows if same else np.flatnonzero(block == right[0])
            near = vectors[rows] @ vectors[others].T >= least
            if same:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            once = near & _first_meeting(int(group.column("key")[0].as_py()), pivots[rows], pivots[others])
            links, label = np.zeros(len(group), np.int64), member.copy()
            links[rows] += once @ weight[others]
            if not same:
                links[others] += weight[rows] @ once
            a, b = np.nonzero(near)
            while True:
                before = label.copy()
                np.minimum.at(label, rows[a], label[others[b]])
                np.minimum.at(label, others[b], label[rows[a]])
                if (before == label).all():
                    break
            found = np.flatnonzero((links > 0) | (label != member))
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (member, links, label)], schema=kind)

    return run


def near_vectors(rows: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors (`vec_id`, `embedding`) with a cosine of at least `least`.

    Returns one row per row: `vec_id`; `n_links`, other vectors linked directly;
    `component_id`, the least vec_id reachable over links; and `kept`, whether that is its
    own. Only vectors of one length are linked. Null, empty and zero vectors and those with
    null or non-finite parts have no links. Equal vectors are compared once and counted
    as often as they occur. Repeated rows count as vectors of their own.
    """
    vector = F.col("embedding").cast("array<double>")
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stored(rows.select("vec_id", F.monotonically_increasing_id().alias("row"), F.when(fits, vector).alias("vector")), "vectors")
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("row").alias("member"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "vector-classes")
    lengths = {row.n: row["count"] for row in classes.groupBy(F.size("vector").alias("n")).count().where("count > 1").collect()}
    if lengths:
        found = _links(classes, lengths, least)
        groups = connected_components(found.select("member", "label")).withColumnRenamed("node", "member")
        counts = found.groupBy("member").agg(F.sum("links").alias("links"))
        classes = classes.join(groups, "member", "left").join(counts, "member", "left")
    else:
        classes = classes.withColumns({"component": F.lit(None).cast("long"), "links": F.lit(0)})
    classes = classes.select("vector", F.coalesce("component", "member").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = rows.join(classes, "vector", "left").select("vec_id", F.coalesce("group", "row").alias("group"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    placed = stored(placed, "vector-groups")
    heads = placed.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return placed.join(heads, "group").select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _links(classes: DataFrame, lengths: dict[int, int], least: float) -> DataFrame:
    """Partial link counts and labels of the classes, from every list that they are in.

    `lengths` has the number of classes by length of their vectors.
    """
    pivots = {size: choose_pivots(classes.where(F.size("vector") == size), count) for size, count in lengths.items()}
    described = stored(describe(classes, pivots), "vector-pivots")
    keys = described.select("member", F.explode(_lists(F.col("pivots"))).alias("key"))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = keys.join(sizes.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")), "key").join(described, "member")
    listed = listed.withColumn("block", F.pmod(F.xxhash64("member"), "blocks"))
    listed = listed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    listed = listed.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    task = ["key", "left", "right"]
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = listed.select(*task, "block", "member", "copies", "vector", "pivots").repartition(parts, *task).sortWithinPartitions(*task)
    return stored(listed.mapInArrow(_compare(least), "member long, links long, label long"), "vector-links")
