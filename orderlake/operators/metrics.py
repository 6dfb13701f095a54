"""Reporting metrics over the star schema.

Each metric aggregates the facts first and joins small results last: the calendar
left-joins daily aggregates (never the other way round), cohort sizes come from a
window over at most one row per customer and month, and distinct counts stay at
one per aggregate so Spark plans them without an Expand. Join strategies are left
to adaptive execution, which broadcasts the calendar or a dimension only when its
measured size is under the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import date_of_key, round_mean

DAILY_COLUMNS = [
    "report_date",
    "total_orders",
    "delivered_orders",
    "cancelled_orders",
    "gross_revenue",
    "total_freight",
    "net_revenue",
    "avg_order_value",
    "unique_customers",
]


def daily_aggregates(orders: DataFrame) -> DataFrame:
    """Per order_date_key: counts, money sums and distinct customers."""
    net = F.when(F.col("total_revenue").isNotNull() & F.col("total_freight").isNotNull(), F.col("total_revenue") - F.col("total_freight"))
    return (
        orders.filter(F.col("order_date_key").isNotNull())
        .groupBy("order_date_key")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
            F.count_if(F.col("order_status") == "canceled").alias("cancelled_orders"),
            F.sum("total_revenue").alias("gross_revenue"),
            F.sum("total_freight").alias("total_freight"),
            F.sum(net).alias("net_revenue"),
            F.sum("total_order_value").alias("_value_sum"),
            F.count("total_order_value").alias("_value_n"),
            F.count_distinct("customer_key").alias("unique_customers"),
        )
    )


def daily_revenue_days(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Daily revenue rows for the calendar rows in `days`, empty days included."""
    agg = daily_aggregates(orders)
    joined = days.select("date_key", "full_date").join(agg, days.date_key == agg.order_date_key, "left")

    def money(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(14,2)")

    def count(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return joined.select(
        F.col("full_date").alias("report_date"),
        count("total_orders").alias("total_orders"),
        count("delivered_orders").alias("delivered_orders"),
        count("cancelled_orders").alias("cancelled_orders"),
        money("gross_revenue").alias("gross_revenue"),
        money("total_freight").alias("total_freight"),
        money("net_revenue").alias("net_revenue"),
        round_mean(F.col("_value_sum"), F.coalesce(F.col("_value_n"), F.lit(0)), 2).cast("decimal(14,2)").alias("avg_order_value"),
        count("unique_customers").alias("unique_customers"),
    )


def daily_revenue(orders: DataFrame, dim_date: DataFrame, as_of: str, lookback_days: int = 90, run_ts: str | None = None) -> DataFrame:
    """Every calendar day on or after `as_of - lookback_days` (no upper bound)."""
    start = F.date_sub(F.lit(as_of).cast("date"), lookback_days)
    days = dim_date.filter(F.col("full_date") >= start)
    out = daily_revenue_days(orders, days)
    return out.withColumn("updated_at", F.lit(run_ts).cast("timestamp_ntz"))


def daily_revenue_full_history(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    return daily_revenue_days(orders, dim_date)


def delivered_item_rows(items: DataFrame, orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Item rows of delivered orders that have a purchase date in the calendar,
    with the order's month, date and delivery measures."""
    delivered = orders.filter(F.col("order_status") == "delivered").select(
        "order_id", "order_date_key", "delivery_days", "is_delivered_on_time"
    )
    days = dim_date.select(F.col("date_key").alias("order_date_key"), "full_date")
    joined = items.join(delivered, "order_id").join(days, "order_date_key")
    return joined.withColumn("report_month", F.trunc("full_date", "month"))


def category_items(items: DataFrame, orders: DataFrame, dim_products: DataFrame, dim_date: DataFrame) -> DataFrame:
    rows = delivered_item_rows(items, orders, dim_date)
    return rows.join(dim_products.select("product_key", "category_name"), "product_key")


def category_performance(items: DataFrame, orders: DataFrame, dim_products: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly sales per category on delivered orders."""
    rows = category_items(items, orders, dim_products, dim_date)
    ratio = F.when(F.col("total_value") != 0, F.col("freight_value").cast("double") / F.col("total_value").cast("double"))
    agg = rows.groupBy("report_month", "category_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("total_value").alias("gross_revenue"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        F.avg(ratio).alias("_ratio"),
    )
    return agg.select(
        "report_month",
        "category_name",
        F.col("total_orders").cast("bigint"),
        F.col("units_sold").cast("bigint"),
        F.round("gross_revenue", 2).cast("decimal(14,2)").alias("gross_revenue"),
        round_mean(F.col("_price_sum"), F.col("_price_n"), 2).cast("decimal(14,2)").alias("avg_price"),
        F.round("_ratio", 4).cast("decimal(6,4)").alias("avg_freight_ratio"),
    )


def customer_months(orders: DataFrame, dim_customers: DataFrame, identity: str = "customer_key", people: DataFrame | None = None) -> DataFrame:
    """One row per customer (by `identity`) and purchase month, with revenue and the
    customer's cohort month. Orders without customer or purchase date drop.

    `people` optionally maps customer_id to a further identity column (for
    example an identity component), joined onto the dimension first.
    """
    dims = dim_customers.select("customer_key", "customer_id", "customer_unique_id")
    if people is not None:
        dims = dims.join(people, "customer_id", "left")
    base = orders.filter(F.col("customer_key").isNotNull() & F.col("order_date_key").isNotNull())
    base = base.join(dims.drop("customer_id") if identity != "customer_id" else dims, "customer_key")
    base = base.select(F.col(identity).alias("customer"), F.trunc(date_of_key("order_date_key"), "month").alias("order_month"), "total_revenue")
    per_month = base.groupBy("customer", "order_month").agg(F.sum("total_revenue").alias("revenue"))
    first = F.min("order_month").over(Window.partitionBy("customer"))
    return per_month.withColumn("cohort_month", first)


def customer_first_order(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Each account's acquisition month: the month of its earliest order."""
    base = orders.filter(F.col("customer_key").isNotNull() & F.col("order_date_key").isNotNull())
    first = base.groupBy("customer_key").agg(F.min("order_date_key").alias("k"))
    return first.join(dim_customers.select("customer_key", "customer_id", "customer_unique_id"), "customer_key").select(
        "customer_id", "customer_unique_id", F.trunc(date_of_key("k"), "month").alias("cohort_month")
    )


def customer_cohort(orders: DataFrame, dim_customers: DataFrame, identity: str = "customer_key", people: DataFrame | None = None) -> DataFrame:
    """Cohort size, active customers, retention and revenue per cohort and month."""
    months = customer_months(orders, dim_customers, identity, people)
    cells = months.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("cohort_revenue")
    )
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    cells = cells.withColumn("cohort_size", size)
    return cells.select(
        "cohort_month",
        "order_month",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        round_mean(F.col("active_customers"), F.col("cohort_size"), 4).cast("decimal(6,4)").alias("retention_rate"),
        F.round("cohort_revenue", 2).cast("decimal(14,2)").alias("cohort_revenue"),
    )


def seller_performance(items: DataFrame, orders: DataFrame, dim_sellers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly seller scorecard on delivered orders, delivery measures weighted by item."""
    rows = delivered_item_rows(items, orders, dim_date).join(dim_sellers.select("seller_key", F.col("seller_id").alias("_sid")), "seller_key")
    agg = rows.groupBy("report_month", "_sid", "seller_key").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_value").alias("total_revenue"),
        F.sum("delivery_days").alias("_days_sum"),
        F.count("delivery_days").alias("_days_n"),
        F.count_if(F.col("is_delivered_on_time")).alias("_on_time"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "report_month",
        F.col("_sid").alias("seller_id"),
        "seller_key",
        F.col("total_orders").cast("bigint"),
        F.round("total_revenue", 2).cast("decimal(14,2)").alias("total_revenue"),
        round_mean(F.col("_days_sum"), F.col("_days_n"), 2).cast("decimal(6,2)").alias("avg_delivery_days"),
        round_mean(F.col("_on_time"), F.col("_n"), 4).cast("decimal(6,4)").alias("on_time_rate"),
    )


def top_k_with_ties(df: DataFrame, groups: list[str], by: str, k: int, rank_col: str, key: str, buckets: int = 64) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater `by`) is at most k.

    First ranks within (group, hash bucket of `key`) and keeps local ranks <= k: a
    row's rank inside its bucket never exceeds its rank in the group, so no top-k
    row or tie is lost. The final rank then sorts at most k x buckets rows (plus
    ties) per group, however large the group.
    """
    local = F.rank().over(Window.partitionBy(*groups, "_b").orderBy(F.col(by).desc()))
    pre = df.withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets))).withColumn("_l", local).filter(F.col("_l") <= k)
    ranked = pre.withColumn(rank_col, F.rank().over(Window.partitionBy(*groups).orderBy(F.col(by).desc())).cast("int"))
    return ranked.filter(F.col(rank_col) <= k).drop("_b", "_l")


def top_sellers_per_month(seller_perf: DataFrame, top: int = 10) -> DataFrame:
    """Sellers ranked by revenue within each month; ties at the boundary kept."""
    rows = seller_perf.select("report_month", "seller_id", "total_revenue", "total_orders")
    return top_k_with_ties(rows, ["report_month"], "total_revenue", top, "sales_rank", "seller_id")


def category_revenue_rollup(items: DataFrame, orders: DataFrame, dim_products: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Delivered revenue by year and category, year subtotals and a grand total."""
    rows = category_items(items, orders, dim_products, dim_date).withColumn("year", F.year("full_date").cast("int"))
    agg = rows.rollup("year", "category_name").agg(
        F.sum("total_value").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("units"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "year").otherwise("total")
    return agg.select(level.alias("level"), "year", "category_name", "revenue", "units", "orders")


def top_products_per_category(items: DataFrame, orders: DataFrame, dim_products: DataFrame, dim_date: DataFrame, top: int = 5) -> DataFrame:
    """Best-selling products per category by units on delivered orders, ties kept."""
    rows = delivered_item_rows(items, orders, dim_date).join(dim_products.select("product_key", F.col("product_id").alias("_pid"), "category_name"), "product_key")
    per = rows.groupBy("category_name", "_pid").agg(F.count(F.lit(1)).alias("units"), F.sum("total_value").alias("revenue"))
    per = per.select("category_name", F.col("_pid").alias("product_id"), F.col("units").cast("bigint"), F.col("revenue").cast("decimal(18,2)"))
    return top_k_with_ties(per, ["category_name"], "units", top, "product_rank", "product_id")
