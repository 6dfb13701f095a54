"""Surrogate keys that last from run to run.

The keys given so far are kept in append-only Parquet folders, one per surrogate key and
run. A later run looks its natural keys up there and numbers only those that are new.
Keys have the form of `warehouse.hashed_keys`, a hash bucket and a number within it, and new
numbers continue after the largest of their bucket. So no key is given twice, and no step
has to order all rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.warehouse import KEY_BUCKETS, hashed_keys
from ..session import list_names

NUMBER_MASK = (1 << 32) - 1


class KeyBook:
    """The surrogate keys given by all runs that share a folder.

    `run` names the current run. When it is done anew after a stop, its own entries are
    ignored and replaced, which gives the same keys again.
    """

    def __init__(self, spark: SparkSession, folder: str, run: str):
        self.spark, self.folder, self.run = spark, folder, re.sub(r"\W+", "-", run)

    def known(self, natural: T.StructType, key_col: str) -> DataFrame | None:
        """Natural and surrogate keys given by earlier runs; None before the first has ended."""
        schema = T.StructType([*natural.fields, T.StructField(key_col, T.LongType())])
        path = f"{self.folder}/{key_col}"
        runs = [f"{path}/{name}" for name in list_names(self.spark, path) if name != self.run]
        return self.spark.read.schema(schema).parquet(*runs) if runs else None

    def number(self, rows: DataFrame, natural: Sequence[str], key_col: str) -> DataFrame:
        """Add `key_col` to a table that holds one row per non-null natural key.

        Rows and known keys meet in the bucket of their natural key, so each is shuffled once.
        """
        natural = list(natural)
        known = self.known(rows.select(*natural).schema, key_col)
        if known is None:
            return hashed_keys(rows, natural, key_col)
        both = rows.withColumn("_row", F.lit(True)).unionByName(known.withColumn("_row", F.lit(False)), allowMissingColumns=True)
        both = both.withColumn("_bucket", F.pmod(F.xxhash64(*natural), F.lit(KEY_BUCKETS)).cast("bigint")).repartition("_bucket")
        both = both.withColumn("_known", F.max(key_col).over(Window.partitionBy("_bucket", *natural)))
        both = both.withColumn("_taken", F.max(_number(key_col)).over(Window.partitionBy("_bucket"))).where("_row")
        new = F.count_if(F.col("_known").isNull()).over(Window.partitionBy("_bucket").orderBy(*natural).rowsBetween(Window.unboundedPreceding, 0))
        fresh = F.shiftleft("_bucket", 32) + F.coalesce("_taken", F.lit(0)) + new
        return both.withColumn(key_col, F.coalesce("_known", fresh)).select(*rows.columns, key_col)

    def remember(self, table: DataFrame, natural: Sequence[str], key_col: str) -> None:
        """Keep the keys of a stored table that no earlier run has given: those above the largest known of their bucket."""
        fresh = table.select(*natural, key_col)
        known = self.known(fresh.drop(key_col).schema, key_col)
        if known is not None:
            # At most KEY_BUCKETS rows.
            taken = known.groupBy(F.shiftright(key_col, 32).alias("_bucket")).agg(F.max(_number(key_col)).alias("_taken"))
            fresh = fresh.withColumn("_bucket", F.shiftright(key_col, 32)).join(F.broadcast(taken), "_bucket", "left")
            fresh = fresh.where(_number(key_col) > F.coalesce("_taken", F.lit(0))).drop("_bucket", "_taken")
        fresh.write.mode("overwrite").parquet(f"{self.folder}/{key_col}/{self.run}")


def _number(key_col: str) -> Column:
    """The number of a surrogate key within its bucket."""
    return F.col(key_col).bitwiseAND(F.lit(NUMBER_MASK))
