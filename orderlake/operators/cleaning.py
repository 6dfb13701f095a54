"""Cleaners for the landed datasets.

Each cleaner is a lazy DataFrame -> DataFrame function: scan, parse, filter and
(where a dataset needs one row per key) a map-side-combined pick of the first
landed row. `with_row_stats` attaches input/output row counts as Spark
observations, so statistics cost no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.ordering import first_per_key
from ..functions.parsing import (
    normalize_text,
    parse_decimal,
    parse_int,
    parse_money_or_zero,
    parse_timestamp,
    weekday_monday0,
    zero_pad,
)

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
PRODUCT_COUNTS = ["product_name_lenght", "product_description_lenght", "product_photos_qty"]
PRODUCT_SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names, so headers bind by name."""
    names = [c.strip().lower() for c in df.columns]
    return df if names == df.columns else df.toDF(*names)


def clean_orders(df: DataFrame) -> DataFrame:
    """Parse the five order timestamps, drop rows without order or customer id,
    normalise the status and add purchase-time parts. No deduplication."""
    df = normalize_columns(df)
    purchase = parse_timestamp("order_purchase_timestamp")
    return df.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id",
        "customer_id",
        normalize_text("order_status").alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        F.year(purchase).cast("int").alias("order_year"),
        F.month(purchase).cast("int").alias("order_month"),
        weekday_monday0(purchase).cast("int").alias("order_day_of_week"),
        F.hour(purchase).cast("int").alias("order_hour"),
    )


def clean_order_items(df: DataFrame) -> DataFrame:
    """Parse money (bad text as 0), add the line total and freight ratio, drop
    lines without order or product id and lines with a negative price."""
    df = normalize_columns(df)
    price = parse_money_or_zero("price")
    freight = parse_money_or_zero("freight_value")
    total = (price + freight).cast("decimal(18,2)")
    kept = df.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & (price >= 0))
    return kept.select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").cast("string").alias("shipping_limit_date"),
        price.alias("price"),
        freight.alias("freight_value"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        total.alias("total_item_value"),
        F.bround(F.try_divide(freight, total), 4).cast("double").alias("freight_ratio"),
    )


def location_columns(prefix: str) -> list:
    """Zip prefix zero-padded to 5, city and state lower-cased and stripped."""
    return [
        zero_pad(f"{prefix}_zip_code_prefix").alias(f"{prefix}_zip_code_prefix"),
        normalize_text(f"{prefix}_city").alias(f"{prefix}_city"),
        normalize_text(f"{prefix}_state").alias(f"{prefix}_state"),
    ]


def normalize_location(df: DataFrame, prefix: str) -> DataFrame:
    """Lower-case and strip city and state; zero-pad the zip prefix to 5."""
    return df.withColumns(
        {
            f"{prefix}_zip_code_prefix": zero_pad(f"{prefix}_zip_code_prefix"),
            f"{prefix}_city": normalize_text(f"{prefix}_city"),
            f"{prefix}_state": normalize_text(f"{prefix}_state"),
        }
    )


def clean_customers(df: DataFrame) -> DataFrame:
    """Normalise location, drop incomplete rows and keep the first landed row per
    account (ties broken by the other columns, NULL first)."""
    df = normalize_columns(df)
    df = df.filter(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()).select(
        "customer_id",
        "customer_unique_id",
        *location_columns("customer"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )
    return first_per_key(df, ["customer_id"])


def parse_product_row(df: DataFrame) -> DataFrame:
    """Per-row product parsing shared by the cleaner and the product history.

    A volume too large for its column is NULL.
    """
    df = normalize_columns(df)
    sizes = {c: parse_decimal(c, 2, 12) for c in PRODUCT_SIZES}
    volume = sizes["product_length_cm"] * sizes["product_height_cm"] * sizes["product_width_cm"]
    return df.select(
        "product_id",
        normalize_text(F.coalesce(F.col("product_category_name"), F.lit("unknown"))).alias("product_category_name"),
        *[parse_int(c).alias(c) for c in PRODUCT_COUNTS],
        *[v.alias(k) for k, v in sizes.items()],
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        F.round(volume, 2).try_cast("decimal(24,2)").alias("product_volume_cm3"),
    )


def clean_products(df: DataFrame) -> DataFrame:
    """Parse the numeric texts (bad text is NULL), fill and normalise categories,
    add the volume and keep the first landed row per product id (NULL is one id)."""
    return first_per_key(parse_product_row(df), ["product_id"])


# Dataset name -> cleaner used by `transform_all`.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "orders": clean_orders,
    "order_items": clean_order_items,
    "customers": clean_customers,
    "products": clean_products,
}


@dataclass
class RowStats:
    """Row counts of one cleaning step, filled in by the first action on its output."""

    dataset: str
    observed_in: Observation
    observed_out: Observation

    def get(self) -> dict:
        n_in = int(self.observed_in.get["rows"])
        n_out = int(self.observed_out.get["rows"])
        return {"dataset": self.dataset, "input_rows": n_in, "output_rows": n_out, "dropped_rows": n_in - n_out}


def with_row_stats(df: DataFrame, cleaner: Callable[[DataFrame], DataFrame], dataset: str) -> tuple[DataFrame, RowStats]:
    """Run `cleaner` with observations counting the rows that go in and come out."""
    obs_in, obs_out = Observation(f"{dataset}_in"), Observation(f"{dataset}_out")
    out = cleaner(df.observe(obs_in, F.count(F.lit(1)).alias("rows")))
    out = out.observe(obs_out, F.count(F.lit(1)).alias("rows"))
    return out, RowStats(dataset, obs_in, obs_out)


def clean_dataset(name: str, df: DataFrame) -> DataFrame:
    """Clean one dataset by name; others (sellers, payments) pass through with
    normalised column names."""
    return CLEANERS.get(name, normalize_columns)(df)
