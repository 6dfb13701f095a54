"""Connected components of a graph given as links, at any size.

Links and labels stay in distributed tables. Every round lets each node point to
its neighbour of least rank (ranks are random and new in each round) and merges
each node into the one it points to, so groups of any shape, long chains included,
shrink by a constant share per round: a chain of n nodes takes about log n rounds.
The loop ends when no link is left; there is no limit on the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: `node`, and `component`, the least node reachable.

    `links` has two columns of one orderable type; the order and repetition of links
    do not matter. A link of a node with itself names the node and joins nothing.
    Links with a null end are ignored. No links give an empty result.
    """
    left, right = links.columns
    first = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    first = stored(first.distinct(), "links")
    live, steps = first.where("a <> b"), []
    while not live.isEmpty():
        rank = lambda c, salt=len(steps): F.struct(F.xxhash64(c, F.lit(salt)).alias("rank"), c.alias("node"))
        ways = live.select("a", "b").union(live.select("b", "a"))
        step = ways.groupBy("a").agg(F.min(rank(F.col("b"))).alias("best"))
        step = step.select(F.col("a").alias("node"), F.least(F.col("best"), rank(F.col("a")))["node"].alias("into"))
        step = stored(step, "steps")
        steps.append(step)
        live = live.join(step.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
        live = live.join(step.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
        live = stored(live.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    labels = first.select(F.col("a").alias("node")).union(first.select("b")).distinct().withColumn("root", F.col("node"))
    for step in steps:
        labels = labels.join(step.select(F.col("node").alias("root"), "into"), "root", "left")
        labels = labels.select("node", F.coalesce("into", "root").alias("root"))
    labels = stored(labels, "labels")
    least = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(least, "root").select("node", "component")
