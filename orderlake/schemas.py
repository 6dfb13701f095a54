"""Declared staging tables and conformance of cleaned data to them.

A `TableSpec` lists the declared columns in order with their types, keys and defaults.
`typed_rows` casts by column name and keeps every value that does not fit beside its row;
`conform` splits that into the conformed rows and the rows with such values. Absent columns
get their default, and undeclared columns are dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions.parsing import parse_decimal, parse_int, parse_timestamp


@dataclass(frozen=True)
class TableSpec:
    """`string(n)` is text of at most n characters."""

    name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)


RUN_TS_DEFAULT = "run_ts"


def _table(name: str, keys: str, columns: str) -> TableSpec:
    """A table from `column type` pairs separated by semicolons, the landing time last."""
    pairs = tuple(tuple(pair.split()) for pair in f"{columns}; loaded_at timestamp_ntz".split(";"))
    return TableSpec(name, pairs, tuple(keys.split()), {"loaded_at": RUN_TS_DEFAULT})


STAGING = {
    spec.name: spec
    for spec in (
        _table(
            "orders",
            "order_id",
            "order_id string(50); customer_id string(50); order_status string(20); order_purchase_timestamp timestamp_ntz; "
            "order_approved_at timestamp_ntz; order_delivered_carrier_date timestamp_ntz; "
            "order_delivered_customer_date timestamp_ntz; order_estimated_delivery_date timestamp_ntz",
        ),
        _table(
            "order_items",
            "order_id order_item_id",
            "order_id string(50); order_item_id int; product_id string(50); seller_id string(50); shipping_limit_date timestamp_ntz; "
            "price decimal(10,2); freight_value decimal(10,2)",
        ),
        _table(
            "customers",
            "customer_id",
            "customer_id string(50); customer_unique_id string(50); customer_zip_code_prefix string(10); customer_city string(100); customer_state string(5)",
        ),
        _table(
            "products",
            "product_id",
            "product_id string(50); product_category_name string(100); product_name_lenght int; product_description_lenght int; product_photos_qty int; "
            "product_weight_g decimal(10,2); product_length_cm decimal(10,2); product_height_cm decimal(10,2); product_width_cm decimal(10,2)",
        ),
        _table("sellers", "seller_id", "seller_id string(50); seller_zip_code_prefix string(10); seller_city string(100); seller_state string(5)"),
        _table(
            "order_payments",
            "order_id payment_sequential",
            "order_id string(50); payment_sequential int; payment_type string(30); payment_installments int; payment_value decimal(10,2)",
        ),
    )
}


def _fitted(col: Column, source: T.DataType, target: str) -> Column:
    """The value as `target`, null where it does not fit; text is read by the parse rules."""
    text = isinstance(source, T.StringType)
    if limit := re.fullmatch(r"string\((\d+)\)", target):
        return F.when(F.length(col.cast("string")) <= int(limit[1]), col.cast("string"))
    if text and target == "timestamp_ntz":
        return parse_timestamp(col)
    if text and target == "int":
        return parse_int(col)
    if text and (decimal := re.fullmatch(r"decimal\((\d+),(\d+)\)", target)):
        return parse_decimal(col, int(decimal[2]), int(decimal[1]))
    return col.try_cast(target)


def _declared(df: DataFrame, spec: TableSpec, run_ts: str) -> tuple[list[Column], list[Column]]:
    """The declared columns of `spec`, and per column a description of its value where that does not fit."""
    types = {f.name: f.dataType for f in df.schema.fields}
    key = F.to_json(F.struct(*(F.col(k) for k in spec.keys)))
    columns, misfits = [], []
    for name, target in spec.columns:
        if name in types:
            value = _fitted(F.col(name), types[name], target)
            misfit = F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"), key.alias("row_key"))
            misfits.append(F.when(F.col(name).isNotNull() & value.isNull(), misfit))
        else:
            default = spec.defaults.get(name)
            value = F.lit(run_ts if default == RUN_TS_DEFAULT else default).cast(re.sub(r"string\(.*", "string", target))
        columns.append(value.alias(name))
    return columns, misfits


def typed_rows(df: DataFrame, spec: TableSpec, run_ts: str) -> DataFrame:
    """`df` in the declared columns and types, with `misfits`: column, value and row key of each value that does not fit.

    A misfit becomes null and its row stays. The row key is the key as it landed, as JSON.
    """
    columns, misfits = _declared(df, spec, run_ts)
    return df.select(*columns, F.array_compact(F.array(*misfits)).alias("misfits"))


def conform(df: DataFrame, spec: TableSpec, run_ts: str) -> tuple[DataFrame, DataFrame]:
    """Cast `df` to the declared columns of `spec`.

    Returns the conformed rows and the rows (with their original values) holding
    a value that does not fit its declared type.
    """
    columns, misfits = _declared(df, spec, run_ts)
    return df.select(*columns), df.where(F.coalesce(*misfits).isNotNull())
