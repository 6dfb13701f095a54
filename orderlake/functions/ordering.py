"""Pick one row per key by an explicit order, as a map-side-combinable aggregate.

"First landed" and "latest version" are defined by loaded_at and then by the other
columns, with NULL as the smallest value. Spark orders structs field by field with
NULL first, so `min(struct(...))` / `max(struct(...))` over a group picks exactly
that row. Unlike `row_number()` over a window, the aggregate combines partially
before the shuffle, so a key holding a third of all rows is reduced on every
mapper instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = order + rest
    picked = df.groupBy(*keys).agg(agg(F.struct(*[F.col(c) for c in fields])).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in fields]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """One row per key: the smallest by `order`, then by the remaining columns in
    table order, NULL first."""
    return _pick(df, keys, order, F.min)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """One row per key: the greatest by `order`, then by the remaining columns in
    table order, NULL counting as the smallest value."""
    return _pick(df, keys, order, F.max)


def split_by_keys(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose key the batch does not carry, and stored rows whose key it does.

    The distinct batch keys are the small side of both joins: when they fit the
    broadcast threshold, adaptive execution broadcasts them and the stored table is
    only scanned and filtered, never shuffled.
    """
    names = [f"_touched_{i}" for i in range(len(keys))]
    touched = batch.select(*[F.col(k).alias(n) for k, n in zip(keys, names)]).distinct()
    cond = None
    for k, n in zip(keys, names):
        c = stored[k].eqNullSafe(touched[n])
        cond = c if cond is None else cond & c
    return stored.join(touched, cond, "left_anti"), stored.join(touched, cond, "left_semi")


# Bits of the filter below; it takes 2 MB, however many keys it stands for.
FILTER_BITS = 1 << 24


def split_by_key(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose `key` is not in `wanted`, and rows whose key is.

    A small bitmap of the wanted keys' hashes goes to every task and sorts out most other rows where
    they are read. Only what it lets through is shuffled and compared exactly, so a few keys
    are found in a large table without moving the table. `wanted` is read several times.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_range"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_range"), "left")
    marked = marked.select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("_maybe"))
    maybe, keys = marked.where("_maybe").drop("_maybe"), wanted.select(key).distinct()
    return marked.where("not _maybe").drop("_maybe").unionByName(maybe.join(keys, key, "left_anti")), maybe.join(keys, key, "left_semi")
