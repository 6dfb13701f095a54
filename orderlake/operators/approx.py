"""Approximate aggregates and sampling for very large order volumes.

Distinct counts use DataSketches HLL (`hll_sketch_agg`), quantiles use
Greenwald-Khanna summaries (`percentile_approx`); both merge partial states
map-side, so memory per task stays bounded whatever the key skew, and so does the
frequent-items sketch behind the heavy hitters.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import date_of_key


def daily_unique_persons(orders: DataFrame, dim_customers: DataFrame, lg_k: int = 16) -> DataFrame:
    """Exact orders and approximate distinct persons per purchase day.

    DataSketches HLL keeps exact hash coupons while a day is small and switches to
    2^lg_k registers when it grows (relative error about 1.04 / sqrt(2^lg_k), 0.4%
    at the default), so both quiet and busy days stay well within 5%. Per-day
    sketches merge with `hll_union_agg` for weekly or monthly rollups.
    """
    rows = orders.filter(F.col("order_date_key").isNotNull()).join(dim_customers.select("customer_key", "customer_unique_id"), "customer_key")
    return rows.groupBy(date_of_key("order_date_key").alias("report_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k)).cast("double").alias("unique_persons"),
    )


def seller_delivery_quantiles(items: DataFrame, orders: DataFrame, dim_sellers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per seller; an order
    counts once per seller. Rank error is at most n / accuracy."""
    delivered = orders.filter((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull()).select("order_id", "delivery_days")
    pairs = items.select("seller_key", "order_id").distinct().join(delivered, "order_id")
    pairs = pairs.join(dim_sellers.select("seller_key", "seller_id"), "seller_key")
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    agg = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"), q.alias("_q"))
    return agg.select("seller_id", "n_orders", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Values of `column` that hold at least `support` of its non-null rows, with estimated counts.

    Counts come from a frequent-items sketch, which merges on every mapper and keeps a
    bounded number of values. Estimates are within `error` x N of the truth, so no value
    with a share below `support - 2 * error` is reported.
    """
    tracked, most = math.ceil(4 / error), math.ceil(1 / (support - 2 * error))
    sketch = F.expr(f"approx_top_k({column}, {most}, {tracked})")
    found = df.where(F.col(column).isNotNull()).agg(F.count(F.lit(1)).alias("_rows"), sketch.alias("_top"))
    found = found.select("_rows", F.inline("_top").alias("_item", "_count"))
    return found.where(F.col("_count") >= (support - error) * F.col("_rows")).select(F.col("_item").alias(column), F.col("_count").cast("double").alias("est_lines"))


def stratified_sample(df: DataFrame, key: str, fraction: float | Mapping[str, float], seed: int, stratum: str = "order_status") -> DataFrame:
    """Bernoulli sample with a per-stratum fraction, decided by a seeded hash of `key`.

    The choice depends only on the key and seed, not on partitioning or row order,
    so the same seed and input always give the same sample.
    """
    scale = 1_000_000
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale))
    if isinstance(fraction, Mapping):
        p = F.lit(0.0)
        for s, f in fraction.items():
            p = F.when(F.col(stratum) == s, F.lit(f)).otherwise(p)
    else:
        p = F.lit(float(fraction))
    return df.filter(u < p * scale)
