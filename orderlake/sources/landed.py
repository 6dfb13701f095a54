"""The six landed datasets, as Parquet tables in one folder.

Every value that arrives as CSV text stays text; only line numbers, sequence
numbers, instalments and the landing time (`loaded_at`) are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed table name -> dataset name used by the cleaners, staging and reports.
DATASET_OF_TABLE = {
    "purchase_orders": "orders",
    "order_lines": "order_items",
    "customers": "customers",
    "products": "products",
    "sellers": "sellers",
    "order_payments": "order_payments",
}
TABLE_OF_DATASET = {v: k for k, v in DATASET_OF_TABLE.items()}
RAW_TABLES = list(DATASET_OF_TABLE)

# Declared key of every landed table.
TABLE_KEYS = {
    "purchase_orders": ["order_id"],
    "order_lines": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
}


# Declared columns of every landed table; text stays text, only counters and the
# landing time are typed. Reading with the declared schema binds columns by name and
# skips footer-based schema inference.
RAW_SCHEMAS = {
    "purchase_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string, loaded_at timestamp_ntz",
    "order_lines": "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, "
    "price string, freight_value string, loaded_at timestamp_ntz",
    "order_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, "
    "payment_value string, loaded_at timestamp_ntz",
    "customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
    "customer_state string, loaded_at timestamp_ntz",
    "products": "product_id string, product_category_name string, product_name_lenght string, product_description_lenght string, "
    "product_photos_qty string, product_weight_g string, product_length_cm string, product_height_cm string, "
    "product_width_cm string, loaded_at timestamp_ntz",
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, loaded_at timestamp_ntz",
}


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landed table from `data_dir/<table>.parquet` (a file or a folder)."""
    reader = spark.read.schema(RAW_SCHEMAS[table]) if table in RAW_SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, data_dir, t) for t in RAW_TABLES}


def landed_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows whose loaded_at is before `cutoff` (a date or timestamp literal)."""
    from pyspark.sql import functions as F

    return df.filter(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))


def landed_from(df: DataFrame, cutoff: str) -> DataFrame:
    from pyspark.sql import functions as F

    return df.filter(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz"))
