"""Data-quality checks and feed reports.

Checks return small DataFrames (one row per check) built from single fused
aggregations, so each table is scanned once per report. Duplicate and foreign-key
checks treat NULL as equal to NULL, as the pandas-style checks they replace did.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import (
    is_decimal_text,
    month_start,
    parse_decimal,
    parse_int,
    parse_money,
    parse_timestamp,
    pct,
)
from ..sources.landed import TABLE_KEYS
from .cleaning import ORDER_TIMESTAMPS, PRODUCT_COUNTS, PRODUCT_SIZES


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(wide: DataFrame, names: Sequence[str], fixed: Sequence[str], value_col: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("bigint").alias(value_col)) for n in names])
    return wide.select(*fixed, F.inline(pairs))


def check_nulls(df: DataFrame, table_name: str, columns: Sequence[str] | None = None, threshold_pct: float = 5.0) -> DataFrame:
    """Null share of each requested column. A missing column fails with a NULL share."""
    columns = list(columns if columns is not None else df.columns)
    present = [c for c in columns if c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    exprs = {c: (F.col(f"`{c}`") if c in present else F.lit(None)) for c in columns}
    wide = wide.select("_rows", *[v.cast("bigint").alias(k) for k, v in exprs.items()])
    out = _unpivot_counts(wide, columns, ["_rows"], "null_rows")
    raw_pct = F.try_divide(F.col("null_rows").cast("double") * 100.0, F.col("_rows").cast("double"))
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "null_rows",
        F.bround(raw_pct, 2).alias("null_pct"),
        F.coalesce(raw_pct <= F.lit(threshold_pct), F.lit(False)).alias("passed"),
    )


def check_duplicates(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key tuple; NULL equals NULL, text compared exactly."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("dups"))
    dups = F.coalesce(F.col("dups"), F.lit(0)).cast("bigint")
    return agg.select(
        F.lit(table_name).alias("table_name"),
        dups.alias("duplicate_count"),
        pct(dups, F.col("rows")).alias("duplicate_pct"),
        (dups == 0).alias("passed"),
    )


def orphan_flags(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with `_orphan` = no parent row carries the key (NULL matches NULL)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    joined = child.join(parents, child[child_key].eqNullSafe(parents["_pk"]), "left")
    return joined.withColumn("_orphan", F.col("_hit").isNull()).drop("_pk", "_hit")


def check_referential_integrity(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, reference: str) -> DataFrame:
    """Child rows whose key appears in no parent row.

    Child rows are counted per key first, so that a frequent key is one row in the join.
    """
    flagged = orphan_flags(child.groupBy(child_key).agg(F.count(F.lit(1)).alias("_n")), child_key, parent, parent_key)
    rows = lambda of: F.coalesce(F.sum(of), F.lit(0))
    agg = flagged.agg(rows(F.col("_n")).alias("rows"), rows(F.when(F.col("_orphan"), F.col("_n"))).alias("orphans"))
    return agg.select(
        F.lit(reference).alias("reference"),
        F.col("orphans").cast("bigint").alias("orphan_count"),
        pct(F.col("orphans"), F.col("rows")).alias("orphan_pct"),
        (F.col("orphans") == 0).alias("passed"),
    )


def check_value_range(df: DataFrame, table_name: str, column_name: str, value, min_val=None, max_val=None) -> DataFrame:
    """Values below `min_val` or above `max_val` (inclusive bounds); NULLs never violate."""
    v = value.cast("double")
    bad = F.lit(False)
    if min_val is not None:
        bad = bad | (v < F.lit(min_val))
    if max_val is not None:
        bad = bad | (v > F.lit(max_val))
    agg = df.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("violations"), F.min(v).alias("min_value"), F.max(v).alias("max_value"))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
        "min_value",
        "max_value",
        (F.col("violations") == 0).alias("passed"),
    )


# ---------------------------------------------------------------- raw-table reports

# References between the landed tables: (child table, child column, parent table, parent column).
REFERENCES = [
    ("order_lines", "order_id", "purchase_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("purchase_orders", "customer_id", "customers", "customer_id"),
    ("order_payments", "order_id", "purchase_orders", "order_id"),
]


def null_report(tables: Mapping[str, DataFrame], threshold_pct: float = 5.0) -> DataFrame:
    return union_all([check_nulls(df, name, None, threshold_pct) for name, df in tables.items()])


def duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([check_duplicates(tables[t], t, keys) for t, keys in TABLE_KEYS.items() if t in tables])


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            check_referential_integrity(tables[c], cc, tables[p], pc, f"{c}.{cc}")
            for c, cc, p, pc in REFERENCES
            if c in tables and p in tables
        ]
    )


def range_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    lines, pays = tables["order_lines"], tables["order_payments"]
    return union_all(
        [
            check_value_range(lines, "order_lines", "price", parse_money("price"), 0),
            check_value_range(lines, "order_lines", "freight_value", parse_money("freight_value"), 0),
            check_value_range(pays, "order_payments", "payment_value", parse_money("payment_value"), 0),
            check_value_range(pays, "order_payments", "payment_installments", F.col("payment_installments"), 1),
        ]
    )


# Declared text lengths of the staging tables.
MAX_LENGTHS = {
    "purchase_orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "order_lines": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 30},
    "customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
        "customer_state": 5,
    },
    "products": {"product_id": 50, "product_category_name": 100},
    "sellers": {"seller_id": 50, "seller_zip_code_prefix": 10, "seller_city": 100, "seller_state": 5},
}
NOT_NULL = {"purchase_orders": ["customer_id"], "order_lines": ["product_id"]}
# Columns stored as decimal(10,2).
PRECISION_COLUMNS = {"order_lines": ["price", "freight_value"], "order_payments": ["payment_value"], "products": PRODUCT_SIZES}
DECIMAL_10_2_LIMIT = 100_000_000


def table_constraints(df: DataFrame, table: str) -> DataFrame:
    """Violations of the staging constraints of one landed table, one fused pass."""
    keys = TABLE_KEYS[table]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[])
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    pk = per_key.agg(F.sum(F.when(any_null, F.col("_n")).otherwise(F.col("_n") - 1)).alias("v"))
    pk = pk.select(
        F.lit(table).alias("table_name"), F.lit(keys[0]).alias("column_name"), F.lit("primary_key").alias("rule"), F.coalesce("v", F.lit(0)).cast("bigint").alias("violations")
    )
    checks = []
    for c in NOT_NULL.get(table, []):
        checks.append((c, "not_null", F.col(c).isNull()))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        checks.append((c, "max_length", F.length(c) > n))
    for c in PRECISION_COLUMNS.get(table, []):
        # Numbers with too many digits for the widest decimal are over the limit too.
        over = F.coalesce(F.abs(parse_decimal(c, 2, 36)) >= DECIMAL_10_2_LIMIT, F.lit(True))
        checks.append((c, "precision", is_decimal_text(c) & over))
    names = [f"_c{i}" for i in range(len(checks))]
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(n) for n, (_, _, cond) in zip(names, checks)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(n).cast("bigint").alias("violations"))
            for n, (c, rule, _) in zip(names, checks)
        ]
    )
    rest = wide.select(F.lit(table).alias("table_name"), F.inline(rows))
    return pk.unionByName(rest)


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([table_constraints(tables[t], t) for t in TABLE_KEYS if t in tables])


# ---------------------------------------------------------------- suite on cleaned data


def _suite_rows(dataset: str, agg: DataFrame, checks: Sequence[tuple[str, str, str]]) -> DataFrame:
    """checks: (check_name, failing column, kind) with kind 'null' or 'zero'."""
    rows = []
    for name, col, kind in checks:
        raw_pct = F.try_divide(F.col(col).cast("double") * 100.0, F.col("_rows").cast("double"))
        passed = F.coalesce(raw_pct <= F.lit(5.0), F.lit(False)) if kind == "null" else (F.col(col) == 0)
        rows.append(
            F.struct(
                F.lit(name).alias("check_name"),
                F.col(col).cast("bigint").alias("failing_rows"),
                F.bround(raw_pct, 2).alias("failing_pct"),
                F.col("_rows").cast("bigint").alias("total_rows"),
                passed.alias("passed"),
            )
        )
    return agg.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*rows)))


def quality_suite(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The seven standard checks on cleaned orders and order items.

    Orders: one shuffle by order_id gives row count, null counts and duplicates.
    Items: one left join to the distinct order ids gives all four item checks.
    """
    per_order = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id").isNull()).alias("nc"))
    o = per_order.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("n"))), F.lit(0)).alias("null_order_id"),
        F.coalesce(F.sum("nc"), F.lit(0)).alias("null_customer_id"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_order_id"),
    )
    order_rows = _suite_rows(
        "orders",
        o,
        [("null_order_id", "null_order_id", "null"), ("null_customer_id", "null_customer_id", "null"), ("duplicate_order_id", "duplicate_order_id", "zero")],
    )
    flagged = orphan_flags(items.select("order_id", "product_id", "price"), "order_id", orders, "order_id")
    i = flagged.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("price") < 0).alias("price_non_negative"),
        F.count_if("_orphan").alias("order_items_fk_orders"),
    )
    item_rows = _suite_rows(
        "order_items",
        i,
        [
            ("null_order_id", "null_order_id", "null"),
            ("null_product_id", "null_product_id", "null"),
            ("price_non_negative", "price_non_negative", "zero"),
            ("order_items_fk_orders", "order_items_fk_orders", "zero"),
        ],
    )
    return order_rows.unionByName(item_rows)


def quality_summary(suite: DataFrame) -> DataFrame:
    """Per dataset: all checks passed, number failed, and its row count."""
    return suite.groupBy("dataset").agg(
        F.bool_and("passed").alias("passed"),
        F.count_if(~F.col("passed")).cast("bigint").alias("failed_checks"),
        F.max("total_rows").cast("bigint").alias("total_rows"),
    )


# ---------------------------------------------------------------- quarantine and feed reports

MONEY_COLUMNS = {"order_lines": ["price", "freight_value"], "order_payments": ["payment_value"]}


def quarantine_reason(df: DataFrame, table: str, order_ids: DataFrame | None = None) -> DataFrame:
    """Tag each landed row with the first failing reason, NULL when valid.

    Order: null_key, bad_timestamp, bad_number, negative_amount, orphan.
    """
    first = df.columns[0]
    null_key = F.col(first).isNull()
    if table == "order_lines":
        null_key = null_key | F.col("product_id").isNull()
    if table == "purchase_orders":
        null_key = null_key | F.col("customer_id").isNull()
    cases = [(null_key, "null_key")]
    if table == "purchase_orders":
        bad_ts = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & parse_timestamp(c).isNull() for c in ORDER_TIMESTAMPS])
        cases.append((bad_ts, "bad_timestamp"))
    money = MONEY_COLUMNS.get(table, [])
    if money:
        cases.append((reduce(lambda a, b: a | b, [F.col(c).isNotNull() & ~is_decimal_text(c) for c in money]), "bad_number"))
        cases.append((reduce(lambda a, b: a | b, [F.coalesce(parse_money(c) < 0, F.lit(False)) for c in money]), "negative_amount"))
    out = df
    if table in ("order_lines", "order_payments") and order_ids is not None:
        out = orphan_flags(df, "order_id", order_ids, "order_id")
        cases.append((F.col("_orphan"), "orphan"))
    reason = None
    for cond, name in reversed(cases):
        reason = F.when(cond, F.lit(name)).otherwise(reason if reason is not None else F.lit(None).cast("string"))
    out = out.withColumn("reason", reason)
    return out.drop("_orphan") if "_orphan" in out.columns else out


TIMESTAMP_TEXT_COLUMNS = {"purchase_orders": ORDER_TIMESTAMPS, "order_lines": ["shipping_limit_date"]}
NUMBER_TEXT_COLUMNS = {
    "order_lines": {"price": "money", "freight_value": "money"},
    "order_payments": {"payment_value": "money"},
    "products": {**{c: "int" for c in PRODUCT_COUNTS}, **{c: "size" for c in PRODUCT_SIZES}},
}


def parsed_text_columns(table: str) -> dict:
    """Column -> parse expression for every landed text column that jobs parse."""
    out = {c: parse_timestamp(c) for c in TIMESTAMP_TEXT_COLUMNS.get(table, [])}
    for c, kind in NUMBER_TEXT_COLUMNS.get(table, {}).items():
        out[c] = {"money": parse_money, "int": parse_int, "size": lambda x: parse_decimal(x, 2, 12)}[kind](c)
    return out


def unparseable_values(df: DataFrame, table: str, samples: int = 5) -> DataFrame:
    """Per parsed column: non-null values, values failing to parse and a few examples."""
    parsed = parsed_text_columns(table)
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), (F.col(c).isNotNull() & p.isNull()).alias("bad")) for c, p in parsed.items()]
    )
    long = df.select(F.inline(cells))
    counts = long.groupBy("column_name").agg(
        F.count("value").alias("non_null_rows"), F.count_if("bad").alias("bad_rows")
    )
    # The least distinct texts, ranked within hash buckets first, so a column with
    # millions of distinct bad texts never sorts them in one task.
    bad = long.filter("bad").select("column_name", "value").distinct().withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(64)))
    within = F.row_number().over(Window.partitionBy("column_name", "_b").orderBy("value"))
    ranked = bad.withColumn("_r", within).filter(F.col("_r") <= samples).withColumn("_r", F.row_number().over(Window.partitionBy("column_name").orderBy("value")))
    examples = ranked.filter(F.col("_r") <= samples).groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("sample_values"))
    out = counts.join(examples, "column_name", "left")
    return out.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("non_null_rows").cast("bigint"),
        F.col("bad_rows").cast("bigint"),
        pct(F.col("bad_rows"), F.col("non_null_rows")).alias("bad_pct"),
        F.coalesce("sample_values", F.array().cast("array<string>")).alias("sample_values"),
    )


def bad_value_flag(table: str):
    parsed = parsed_text_columns(table)
    if not parsed:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() & p.isNull() for c, p in parsed.items()])


def landing_day_quality(df: DataFrame, table: str) -> DataFrame:
    """Per landing day: rows, rows without key, exact repeats and rows with unparseable text.

    Exact repeats are found by grouping on every column; map-side combining keeps a
    hot group of copies from landing in one task whole.
    """
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    groups = groups.select(
        F.to_date("loaded_at").alias("landing_date"),
        "_n",
        F.col(first).isNull().alias("_null_key"),
        bad_value_flag(table).alias("_bad"),
    )
    return groups.groupBy("landing_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_n"))), F.lit(0)).cast("bigint").alias("bad_value_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def late_arrival_report(orders_raw: DataFrame) -> DataFrame:
    """Landing lag of raw order rows after their purchase, bucketed per purchase month."""
    purchase = parse_timestamp("order_purchase_timestamp")
    df = orders_raw.select(purchase.alias("p"), F.col("loaded_at").cast("timestamp_ntz").alias("l"))
    lag = F.floor(F.timestamp_diff("SECOND", F.col("p"), F.col("l")) / 86400)
    bucket = (
        F.when(F.col("p").isNull(), "unknown")
        .when(lag <= 1, "0-1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 90, "31-90")
        .otherwise("over_90")
    )
    return df.groupBy(month_start("p").alias("purchase_month"), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
