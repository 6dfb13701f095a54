"""Fixity audit of web archives by hash trees.

Each record of an archive file is hashed. Hashes of ordered ranges of offsets are hashed
again, range by range, up to one root for the file. Replicas with equal roots are equal;
below unequal roots only the branches that differ are followed, down to the records that
were changed or lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# Bytes of the ranges of offsets on each level above the records; the last holds any file.
RANGES = (1 << 18, 1 << 22, 1 << 26, 1 << 62)
# Files that take the pages without an id.
SPARE_FILES = 1024


def to_records(pages: DataFrame, pages_per_file: int = 5000) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) as WARC response records: `file`, `offset`, `record`.

    Null urls and texts are written as empty ones. Pages without an id are dealt to
    `SPARE_FILES` files by their content. The records are moved once, into the order of the files, and
    stored once. A file may span several tasks, so none holds all its pages.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    rows = pages.select("page_id", record.alias("record"))
    rows = rows.withColumns({"row": F.monotonically_increasing_id(), "hash": F.xxhash64("record"), "size": F.octet_length("record").cast("long")})
    rows = rows.withColumn("file", F.coalesce(F.floor(F.col("page_id") / pages_per_file), -1 - F.pmod("hash", F.lit(SPARE_FILES))).cast("long"))
    order = ["file", "page_id", "hash", "row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.select("file", "record", "size", F.spark_partition_id().alias("part"), _bytes_before("size").alias("start")), "archive")
    # One row for each file and part; the parts of a file follow each other.
    pieces = rows.groupBy("file", "part").agg(F.min("start").alias("first"), F.sum("size").alias("bytes"))
    earlier = F.sum("bytes").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("file", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(F.broadcast(pieces), ["file", "part"]).select("file", (F.col("start") + F.col("shift")).alias("offset"), "record")


def _bytes_before(size: str) -> Column:
    """Sum of the sizes of all earlier rows of a partition."""

    @F.arrow_udf("long")
    def before(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for sizes in batches:
            ends = total + np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
            yield pa.array(np.concatenate([[total], ends])[:-1], pa.int64())
            total = int(ends[-1]) if len(ends) else total

    return before.asNondeterministic()(F.col(size))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees of all files, records first: `file`, `at` (number of the range) and `hash`.

    The record level has the offset as `at`. Records at one offset are hashed together.
    """
    rows = records.select("file", F.col("offset").alias("at"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))
    levels, below = [stored(_hashed(rows, F.col("at")), "fixity")], 1
    for size in RANGES:
        levels.append(stored(_hashed(levels[-1], F.floor(F.col("at") / (size // below)).cast("long")), "fixity"))
        below = size
    return levels


def _hashed(rows: DataFrame, at) -> DataFrame:
    """One hash for all rows of a range, in order."""
    parts = F.sort_array(F.collect_list(F.struct("at", "hash")))
    text = F.array_join(F.transform(parts, lambda x: F.concat_ws(" ", x["at"].cast("string"), x["hash"])), "\n")
    return rows.groupBy("file", at.alias("range")).agg(F.sha2(text, 256).alias("hash")).withColumnRenamed("range", "at")


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two sets of archive files: `file`, `offset`, `status`.

    Both have `file`, `offset` and `record`. The status is `changed`, `missing` (not in the
    replica) or `added` (only there). Equal sets, and two empty ones, give an empty
    result. A null record counts as an empty one; rows without file or offset are ignored.
    """
    placed = "file is not null and offset is not null"
    left, right = hash_tree(original.where(placed)), hash_tree(replica.where(placed))
    branches, above = None, None
    for level in range(len(RANGES), -1, -1):
        sides = []
        for side, name in ((left[level], "hash"), (right[level], "other")):
            side = side.select("file", "at", F.col("hash").alias(name))
            if branches is not None:
                size = above // (RANGES[level - 1] if level else 1)
                side = side.withColumn("up", F.floor(F.col("at") / size).cast("long")).join(branches, ["file", "up"], "left_semi").drop("up")
            sides.append(side)
        unequal = sides[0].join(sides[1], ["file", "at"], "full").where("not hash <=> other")
        branches, above = unequal.select("file", F.col("at").alias("up")), RANGES[level - 1] if level else 1
    status = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return unequal.select("file", F.col("at").alias("offset"), status.alias("status"))
