"""Star schema: calendar, customer/product/seller dimensions and the two facts.

Dimension and fact keys come from `hashed_keys`: a hash bucket and a rank inside
it, reproducible with one shuffle. Where keys must be dense and follow the natural
key order (`dense_keys`, used for numbering new accounts after existing ones), the
keys are range-partitioned and sorted, numbered within each partition, frozen with
a reliable checkpoint (range boundaries are sampled, so they must not be
recomputed), and shifted by the running row count of the partitions before; that
equals `row_number() OVER (ORDER BY natural key)` without a single-partition
window. The offsets table has one row per partition, so broadcasting it is
bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import first_per_key, latest_per_key
from ..functions.parsing import date_key, weekday_monday0
from ..session import materialize
from .cleaning import normalize_columns, normalize_location


def dense_keys(df: DataFrame, order_cols: Sequence[str], key_col: str, offset: int = 0, partitions: int | None = None) -> DataFrame:
    """Number the rows of `df` 1..n (plus `offset`) in ascending `order_cols`.

    `df` must already hold one row per `order_cols` tuple. The result does not
    depend on the partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ranged = materialize(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    keyed = ranged.join(F.broadcast(offsets), "_pid").withColumn(key_col, (F.lit(offset) + F.col("_base") + local + 1).cast("bigint"))
    return keyed.drop("_pid", "_mid", "_base")


KEY_BUCKETS = 4096


def hashed_keys(df: DataFrame, order_cols: Sequence[str], key_col: str, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Distinct, positive and reproducible keys without any global step.

    Each row (one per `order_cols` tuple) goes to a bucket by a hash of its natural
    key and is ranked inside the bucket; the key is bucket x 2^32 + rank. Both
    parts are pure functions of the data, so a recomputed partition (after a lost
    executor) or a rerun on the same input yields the same keys, with one shuffle
    and no checkpoint. Buckets are balanced by the hash, since natural keys are
    distinct.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))
    ranked = df.withColumn("_b", bucket).withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(*order_cols)))
    key = F.shiftleft(F.col("_b").cast("bigint"), 32) + F.col("_r")
    return ranked.withColumn(key_col, key.cast("bigint")).drop("_b", "_r")


def assign_surrogate_keys(natural: DataFrame, key: str, key_col: str, existing: DataFrame | None = None, dense: bool = True) -> DataFrame:
    """Stable keys for the distinct non-null values of `key`.

    Values already in `existing` (columns `key`, `key_col`) keep their key; new
    values continue after the largest existing key in ascending `key` order. With
    `dense=False` and no existing keys, keys come from `hashed_keys` instead of a
    1..n numbering.
    """
    values = natural.select(key).filter(F.col(key).isNotNull()).distinct()
    if existing is None:
        return dense_keys(values, [key], key_col) if dense else hashed_keys(values, [key], key_col)
    existing = existing.select(key, key_col)
    fresh = values.join(existing.select(key), key, "left_anti")
    top = existing.agg(F.max(key_col)).first()[0] or 0
    return existing.unionByName(dense_keys(fresh, [key], key_col, offset=int(top)))


# Natural key columns and surrogate key of each table that has one.
SURROGATE_KEYS = {
    "dim_customers": (["customer_id"], "customer_key"),
    "dim_products": (["product_id"], "product_key"),
    "dim_sellers": (["seller_id"], "seller_key"),
    "fact_orders": (["order_id"], "order_key"),
    "fact_order_items": (["order_id", "order_item_id"], "item_key"),
}

# Adds a surrogate key column to a table with one row per natural key.
Numbering = Callable[[DataFrame, Sequence[str], str], DataFrame]


def dim_date(orders_clean: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from the earliest to the latest purchase or delivery date."""
    days = orders_clean.select(
        F.explode(F.array(F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date"))).alias("d")
    )
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    return calendar(span.select(F.explode(F.sequence("lo", "hi")).alias("full_date")), holidays)


def calendar(dates: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Calendar attributes of a column `full_date`; `holidays` holds dates flagged as holidays."""
    d = F.col("full_date")
    out = dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        weekday_monday0(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (weekday_monday0(d) >= 5).alias("is_weekend"),
    )
    if holidays is None:
        return out.withColumn("is_holiday", F.lit(False))
    flags = holidays.select(F.col("full_date").alias("_h")).distinct().withColumn("_is", F.lit(True))
    return out.join(flags, out.full_date == flags._h, "left").select(*out.columns, F.coalesce("_is", F.lit(False)).alias("is_holiday"))


def dim_customers(customers_clean: DataFrame, run_ts: str, number: Numbering = hashed_keys) -> DataFrame:
    return number(customers_clean, *SURROGATE_KEYS["dim_customers"]).select(
        "customer_key",
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.lit(run_ts).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def product_attributes(products_clean: DataFrame) -> DataFrame:
    return products_clean.select(
        "product_id",
        F.col("product_category_name").alias("category_name"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_volume_cm3").alias("volume_cm3"),
        F.col("product_photos_qty").alias("photos_qty"),
    )


def dim_products(products_clean: DataFrame, run_ts: str, number: Numbering = hashed_keys) -> DataFrame:
    products = products_clean.filter(F.col("product_id").isNotNull())
    return number(product_attributes(products), *SURROGATE_KEYS["dim_products"]).select(
        "product_key",
        "product_id",
        "category_name",
        "weight_g",
        "volume_cm3",
        "photos_qty",
        F.lit(run_ts).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def clean_sellers_dim(sellers_raw: DataFrame) -> DataFrame:
    """Sellers with an id, normalised like customers, first landed row per seller."""
    df = normalize_columns(sellers_raw).filter(F.col("seller_id").isNotNull())
    df = df.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", F.col("loaded_at").cast("timestamp_ntz"))
    return first_per_key(normalize_location(df, "seller"), ["seller_id"])


def dim_sellers(sellers_raw: DataFrame, number: Numbering = hashed_keys) -> DataFrame:
    sellers = clean_sellers_dim(sellers_raw)
    return number(sellers, *SURROGATE_KEYS["dim_sellers"]).select(
        "seller_key",
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def latest_items(items_clean: DataFrame) -> DataFrame:
    """Latest version of each order line (re-sent lines replace earlier ones)."""
    return latest_per_key(items_clean, ["order_id", "order_item_id"])


ORDER_STATE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "loaded_at",
]


def latest_orders(orders_clean: DataFrame) -> DataFrame:
    """Latest version of each order, as cleaned."""
    return latest_per_key(orders_clean, ["order_id"])


FACT_ITEM_COLUMNS = ["item_key", "order_id", "order_item_id", "product_key", "seller_key", "price", "freight_value", "total_value"]
FACT_ORDER_COLUMNS = [
    "order_key",
    "order_id",
    "customer_key",
    "order_date_key",
    "delivery_date_key",
    "order_status",
    "total_items",
    "total_revenue",
    "total_freight",
    "total_order_value",
    "delivery_days",
    "is_delivered_on_time",
]


def order_item_lines(items_clean: DataFrame, dim_products: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Latest order lines with product and seller keys, natural keys kept alongside."""
    lines = latest_items(items_clean.drop("freight_ratio")).select(  # the ratio follows from the other columns
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", F.col("total_item_value").alias("total_value")
    )
    prods = dim_products.select("product_id", "product_key")
    sells = dim_sellers.select("seller_id", "seller_key")
    return lines.join(prods, "product_id", "left").join(sells, "seller_id", "left")


def fact_order_items(items_clean: DataFrame, dim_products: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """One row per latest order line, with product and seller keys and money."""
    lines = order_item_lines(items_clean, dim_products, dim_sellers)
    return hashed_keys(lines, ["order_id", "order_item_id"], "item_key").select(*FACT_ITEM_COLUMNS)


def order_facts(orders_clean: DataFrame, item_lines: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Latest order versions with item totals, customer key and delivery measures.

    Keeps the natural and timestamp columns next to the fact columns, for reports
    that need them; `fact_orders` selects the declared columns.
    """
    orders = latest_orders(orders_clean)
    totals = item_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("freight_value").cast("decimal(18,2)").alias("total_freight"),
    )
    custs = dim_customers.select("customer_id", "customer_key")
    joined = orders.join(totals, "order_id", "left").join(custs, "customer_id", "left")
    bought = F.to_date("order_purchase_timestamp")
    delivered = F.to_date("order_delivered_customer_date")
    promised = F.to_date("order_estimated_delivery_date")
    return joined.select(
        "*",
        date_key(bought).alias("order_date_key"),
        date_key(delivered).alias("delivery_date_key"),
        F.datediff(delivered, bought).cast("int").alias("delivery_days"),
        (delivered <= promised).alias("is_delivered_on_time"),
    ).withColumns(
        {
            "total_items": F.coalesce("total_items", F.lit(0)).cast("bigint"),
            "total_order_value": (F.col("total_revenue") + F.col("total_freight")).cast("decimal(18,2)"),
        }
    )


def fact_orders(orders_clean: DataFrame, item_lines: DataFrame, dim_customers: DataFrame, number: Numbering = hashed_keys) -> DataFrame:
    facts = order_facts(orders_clean.select(*ORDER_STATE_COLUMNS), item_lines, dim_customers)
    return number(facts, *SURROGATE_KEYS["fact_orders"]).select(*FACT_ORDER_COLUMNS)


@dataclass
class Star:
    """The cleaned datasets and the star schema built from them, computed lazily.

    `orders` and `items` are the enriched facts (natural keys kept); the declared
    fact tables with their own surrogate keys are `fact_orders()` and
    `fact_order_items()`.
    """

    orders_clean: DataFrame
    items_clean: DataFrame
    customers_clean: DataFrame
    products_clean: DataFrame
    sellers_raw: DataFrame
    run_ts: str = "2022-01-01 00:00:00"
    number: Numbering = hashed_keys
    _cache: dict = field(default_factory=dict)

    def use(self, name: str, df: DataFrame) -> None:
        """Use a stored table (for example one just written) for `name` from now on."""
        self._cache[name] = df

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.orders_clean))

    @property
    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: dim_customers(self.customers_clean, self.run_ts, self.number))

    @property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: dim_products(self.products_clean, self.run_ts, self.number))

    @property
    def dim_sellers(self) -> DataFrame:
        return self._get("dim_sellers", lambda: dim_sellers(self.sellers_raw, self.number))

    @property
    def items(self) -> DataFrame:
        return self._get("items", lambda: order_item_lines(self.items_clean, self.dim_products, self.dim_sellers))

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: order_facts(self.orders_clean, self.items, self.dim_customers))

    def fact_order_items(self) -> DataFrame:
        return self._get("fact_order_items", lambda: self.number(self.items, *SURROGATE_KEYS["fact_order_items"]).select(*FACT_ITEM_COLUMNS))

    def fact_orders(self) -> DataFrame:
        return self._get("fact_orders", lambda: self.number(self.orders, *SURROGATE_KEYS["fact_orders"]).select(*FACT_ORDER_COLUMNS))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_sellers": self.dim_sellers,
            "fact_orders": self.fact_orders(),
            "fact_order_items": self.fact_order_items(),
        }
