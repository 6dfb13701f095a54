"""Ready-to-run jobs: each takes a session and the folder of landed tables.

Every job reads the six landed Parquet tables (`purchase_orders`, `order_lines`,
`order_payments`, `customers`, `products`, `sellers`) from `data_dir` and returns
a DataFrame; jobs that store tables write them under the session's checkpoint
folder (see `orderlake.session`). The operators they compose live in
`orderlake.operators`, `orderlake.plans` and `orderlake.streaming`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.ordering import latest_per_key
from .operators import analytics, cleaning, history, metrics, quality, sales, warehouse
from .operators import approx as approx_ops
from .sources.landed import TABLE_OF_DATASET, landed_before, read_all_raw, read_raw

# Fixed clock of a run, so reruns produce identical tables.
RUN_TS = "2022-01-01 00:00:00"
# Reporting date of the look-back and recency reports.
AS_OF = "2021-06-30"
# Landing days that jobs with a stored state merge one by one; older rows are its first load.
DAILY_MERGES = 7


def star(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, landed_cutoff: str | None = None) -> warehouse.Star:
    """Clean the landed tables and wrap them in a lazily built star schema.

    With `landed_cutoff`, only rows landed before it are used (the state of the
    feed at that time).
    """
    raw = read_all_raw(spark, data_dir)
    if landed_cutoff is not None:
        raw = {k: landed_before(v, landed_cutoff) for k, v in raw.items()}
    return warehouse.Star(
        orders_clean=cleaning.clean_orders(raw["purchase_orders"]),
        items_clean=cleaning.clean_order_items(raw["order_lines"]),
        customers_clean=cleaning.clean_customers(raw["customers"]),
        products_clean=cleaning.clean_products(raw["products"]),
        sellers_raw=raw["sellers"],
        run_ts=run_ts,
    )


# ---------------------------------------------------------------- cleaning


def _cleaned(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return cleaning.clean_dataset(dataset, read_raw(spark, data_dir, TABLE_OF_DATASET[dataset]))


def _cleaned_with_report(spark: SparkSession, data_dir: str, dataset: str, report_dir: str | None) -> DataFrame:
    """A cleaned dataset; its input, output and dropped rows are written to `report_dir`.

    The report goes to a new `clean-report-...` folder below the checkpoint root if none is given.
    Counting reads the key columns only.
    """
    from .session import work_dir

    cleaned = _cleaned(spark, data_dir, dataset)
    rows_in, rows_out = read_raw(spark, data_dir, TABLE_OF_DATASET[dataset]).count(), cleaned.count()
    report = spark.createDataFrame([(dataset, rows_in, rows_out, rows_in - rows_out)], "dataset string, input_rows bigint, output_rows bigint, dropped_rows bigint")
    report.coalesce(1).write.mode("append").parquet(report_dir or work_dir(spark, "clean-report"))
    return cleaned


def clean_orders(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Landed orders with parsed timestamps, normalised status and purchase-time parts."""
    return _cleaned_with_report(spark, data_dir, "orders", report_dir)


def clean_order_items(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Landed order lines with parsed money, line total and freight ratio."""
    return _cleaned_with_report(spark, data_dir, "order_items", report_dir)


def clean_customers(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """First landed row per customer account, location normalised."""
    return _cleaned_with_report(spark, data_dir, "customers", report_dir)


def clean_products(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """First landed row per product, numbers parsed, category filled, volume added."""
    return _cleaned_with_report(spark, data_dir, "products", report_dir)


# ---------------------------------------------------------------- quality


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every column of every landed table against a 5% threshold."""
    return quality.null_report(read_all_raw(spark, data_dir), 5.0)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating each landed table's declared key."""
    return quality.duplicate_report(read_all_raw(spark, data_dir))


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows without a parent, per reference between the landed tables."""
    return quality.integrity_report(read_all_raw(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money and instalment bounds, with observed extremes."""
    return quality.range_report(read_all_raw(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the staging schema's keys, not-null columns, lengths and precision."""
    return quality.constraint_report(read_all_raw(spark, data_dir))


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven standard checks on cleaned orders and order items."""
    return quality.quality_suite(_cleaned(spark, data_dir, "orders"), _cleaned(spark, data_dir, "order_items"))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset verdict of the quality suite."""
    return quality.quality_summary(quality_suite(spark, data_dir))


def landing_day_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and table: rows, keyless rows, exact repeats, unparseable rows."""
    raw = read_all_raw(spark, data_dir)
    return quality.union_all([quality.landing_day_quality(df, t) for t, df in raw.items()])


def unparseable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values failing their parse rule per parsed landed column, with examples."""
    return quality.union_all(
        [quality.unparseable_values(read_raw(spark, data_dir, t), t) for t in ("purchase_orders", "order_lines", "order_payments", "products")]
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after purchase order rows land, per purchase month."""
    return quality.late_arrival_report(read_raw(spark, data_dir, "purchase_orders"))


# ---------------------------------------------------------------- warehouse


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar over the span of purchase and delivery dates."""
    return star(spark, data_dir).dim_date


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with surrogate keys and validity columns."""
    return star(spark, data_dir).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with surrogate keys and validity columns."""
    return star(spark, data_dir).dim_products


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension with normalised location and surrogate keys."""
    return star(spark, data_dir).dim_sellers


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact: latest version per order with item totals and delivery measures."""
    return star(spark, data_dir).fact_orders()


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order item fact: latest version per line with product and seller keys."""
    return star(spark, data_dir).fact_order_items()


def surrogate_keys(spark: SparkSession, data_dir: str, existing_before: str = "2020-07-01") -> DataFrame:
    """Stable account keys: accounts first landed before `existing_before` are numbered
    first; later accounts continue after the largest existing key."""
    raw = read_raw(spark, data_dir, "customers").filter(F.col("customer_id").isNotNull())
    first = raw.groupBy("customer_id").agg(F.min("loaded_at").alias("first_landed"))
    old = first.filter(F.col("first_landed") < F.lit(existing_before).cast("timestamp_ntz"))
    existing = warehouse.assign_surrogate_keys(old, "customer_id", "customer_key")
    return warehouse.assign_surrogate_keys(first, "customer_id", "customer_key", existing)


def scd2_merge(spark: SparkSession, data_dir: str, days: int = DAILY_MERGES) -> DataFrame:
    """Stored customer history: one validity interval per change of tracked attributes.

    The rows of each of the last `days` landing days close and open versions on their own.
    """
    versions = history.customer_versions(read_raw(spark, data_dir, "customers"))
    return _merged_by_day(spark, "customer-history", versions, ["customer_id"], _history_merge(history.CUSTOMER_TRACKED), days)


def product_history_scd2(spark: SparkSession, data_dir: str, days: int = DAILY_MERGES) -> DataFrame:
    """Stored product history, kept like the customer history."""
    versions = _product_versions(read_raw(spark, data_dir, "products"))
    return _merged_by_day(spark, "product-history", versions, ["product_id"], _history_merge(history.PRODUCT_TRACKED), days)


def _history_merge(tracked: list[str]):
    def merge(stored: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
        (key,) = keys
        return history.scd2_history(batch, key, tracked) if stored is None else history.scd2_merge(stored, batch, key, tracked)

    return merge


def _merged_by_day(spark: SparkSession, name: str, rows: DataFrame, keys: list[str], merge, days: int) -> DataFrame:
    from .plans.store import PartSet, merge_landing_days
    from .session import work_dir

    return merge_landing_days(PartSet(spark, work_dir(spark, name)), rows, keys, lambda stored, batch: merge(stored, batch, keys), days)


def _product_versions(products_raw: DataFrame) -> DataFrame:
    return cleaning.parse_product_row(products_raw).where("product_id IS NOT NULL").select(
        "product_id",
        "loaded_at",
        F.col("product_category_name").alias("category_name"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_volume_cm3").alias("volume_cm3"),
        F.col("product_photos_qty").alias("photos_qty"),
    )


# ---------------------------------------------------------------- current state and history


def _current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.latest_items(_cleaned(spark, data_dir, "order_items"))


def order_current_state(spark: SparkSession, data_dir: str, days: int = DAILY_MERGES) -> DataFrame:
    """Stored latest version of every order (cleaned columns without time parts).

    The rows of each of the last `days` landing days are merged on their own.
    """
    orders = _cleaned(spark, data_dir, "orders").select(*warehouse.ORDER_STATE_COLUMNS)
    return _merged_by_day(spark, "order-state", orders, ["order_id"], history.merge_latest, days)


def order_items_current_state(spark: SparkSession, data_dir: str, days: int = DAILY_MERGES) -> DataFrame:
    """Stored latest version of every order line, kept like the orders."""
    return _merged_by_day(spark, "line-state", _cleaned(spark, data_dir, "order_items"), ["order_id", "order_item_id"], history.merge_latest, days)


def customer_current_state(spark: SparkSession, data_dir: str, days: int = DAILY_MERGES) -> DataFrame:
    """Stored latest address and person of every customer account, kept like the orders."""
    accounts = history.customer_accounts(read_raw(spark, data_dir, "customers"))
    return _merged_by_day(spark, "customer-state", accounts, ["customer_id"], history.merge_latest, days)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed version of every order with its previous status."""
    return history.order_status_history(_cleaned(spark, data_dir, "orders"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes across landed order versions."""
    return history.order_status_transitions(order_status_history(spark, data_dir))


def customer_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped transitively by shared person ids."""
    return history.identity_components(read_raw(spark, data_dir, "customers"))


# ---------------------------------------------------------------- metrics


def _refreshed(spark: SparkSession, name: str, produced: DataFrame, tables: str | None) -> DataFrame:
    """Upsert a metric into its stored table below `tables`, and return that table.

    Without `tables`, it is stored in a new `metrics-...` folder below the checkpoint root.
    """
    from .plans.etl import METRIC_KEYS
    from .plans.store import VersionedTable, metric_refresh
    from .session import work_dir

    table = VersionedTable(spark, f"{tables or work_dir(spark, 'metrics')}/{name}")
    metric_refresh(table, produced, METRIC_KEYS[name])
    return table.read()


def daily_revenue(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = 90, run_ts: str = RUN_TS, tables: str | None = None) -> DataFrame:
    """Daily orders, revenue and customers over the look-back window, empty days included."""
    s = star(spark, data_dir, run_ts)
    return _refreshed(spark, "daily_revenue", metrics.daily_revenue(s.orders, s.dim_date, as_of, lookback_days, run_ts), tables)


def daily_revenue_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue for every calendar day of the data."""
    s = star(spark, data_dir)
    return metrics.daily_revenue_full_history(s.orders, s.dim_date)


def category_performance(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Monthly sales per product category on delivered orders."""
    s = star(spark, data_dir)
    return _refreshed(spark, "category_performance", metrics.category_performance(s.items, s.orders, s.dim_products, s.dim_date), tables)


def customer_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition month of each customer account."""
    s = star(spark, data_dir)
    return metrics.customer_first_order(s.orders, s.dim_customers)


def customer_cohort(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Cohort retention by account."""
    s = star(spark, data_dir)
    return _refreshed(spark, "customer_cohort", metrics.customer_cohort(s.orders, s.dim_customers, "customer_key"), tables)


def customer_cohort_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention by person (all accounts of a person count once)."""
    s = star(spark, data_dir)
    return metrics.customer_cohort(s.orders, s.dim_customers, "customer_unique_id")


def customer_cohort_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention where a customer is an identity group: accounts linked
    transitively through shared person ids across all landed versions count as one."""
    s = star(spark, data_dir)
    groups = history.identity_components(read_raw(spark, data_dir, "customers")).select("customer_id", "component_id")
    return metrics.customer_cohort(s.orders, s.dim_customers, "component_id", groups)


def seller_performance(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Monthly seller scorecard on delivered orders."""
    s = star(spark, data_dir)
    return _refreshed(spark, "seller_performance", metrics.seller_performance(s.items, s.orders, s.dim_sellers, s.dim_date), tables)


def top_sellers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-revenue sellers per month, ties kept."""
    s = star(spark, data_dir)
    return metrics.top_sellers_per_month(metrics.seller_performance(s.items, s.orders, s.dim_sellers, s.dim_date), 10)


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue by year and category with subtotals and a grand total."""
    s = star(spark, data_dir)
    return metrics.category_revenue_rollup(s.items, s.orders, s.dim_products, s.dim_date)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-selling products per category by units, ties kept."""
    s = star(spark, data_dir)
    return metrics.top_products_per_category(s.items, s.orders, s.dim_products, s.dim_date, 5)


# ---------------------------------------------------------------- operational reports


def delivery_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders that arrived late, with days late and buyer state."""
    s = star(spark, data_dir)
    return analytics.delivery_sla_breaches(s.orders, s.dim_customers)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payment mix by type."""
    s = star(spark, data_dir)
    payments = analytics.latest_payments(read_raw(spark, data_dir, "order_payments"))
    return analytics.payment_type_mix(payments, s.orders)


def state_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery speed and punctuality per buyer state and delivery month."""
    s = star(spark, data_dir)
    return analytics.state_delivery_performance(s.orders, s.dim_customers)


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase month and status with the month share."""
    return analytics.order_status_funnel(star(spark, data_dir).orders)


def customer_rfm(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    s = star(spark, data_dir)
    return analytics.customer_rfm(s.orders, s.dim_customers, as_of)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from their items' worth."""
    s = star(spark, data_dir)
    payments = analytics.latest_payments(read_raw(spark, data_dir, "order_payments"))
    return analytics.payment_reconciliation(s.orders, payments)


def fulfilment_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours per fulfilment stage (approval, hand-over, transit) per purchase month."""
    return analytics.fulfilment_stage_durations(star(spark, data_dir).orders)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of persons who order again after their first delivered order, by first month."""
    s = star(spark, data_dir)
    return analytics.repeat_purchase_rate(s.orders, s.dim_customers)


def seller_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and purchase month, delivered orders and the order-weighted late share."""
    s = star(spark, data_dir)
    return analytics.seller_delivery_sla(s.items, s.orders, s.dim_sellers)


def payment_installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type and month, instalment profile and value paid."""
    s = star(spark, data_dir)
    payments = analytics.latest_payments(read_raw(spark, data_dir, "order_payments"))
    return analytics.payment_installment_profile(payments, s.orders)


# ---------------------------------------------------------------- sold lines


def sales_as_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold lines with the buyer's address and the product's attributes at the time of purchase."""
    orders = latest_per_key(_cleaned(spark, data_dir, "orders").select(*warehouse.ORDER_STATE_COLUMNS), ["order_id"])
    products = history.scd2_history(_product_versions(read_raw(spark, data_dir, "products")), "product_id", history.PRODUCT_TRACKED)
    buyers = history.customer_history(read_raw(spark, data_dir, "customers"))
    return sales.sales_as_of_purchase(_current_order_items(spark, data_dir), orders, buyers, products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products delivered in one order, with their lift over chance."""
    s = star(spark, data_dir)
    return sales.products_bought_together(metrics.category_items(s.items, s.orders, s.dim_products, s.dim_date))


def seller_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each seller's monthly orders that end cancelled or unavailable."""
    s = star(spark, data_dir)
    return sales.seller_cancellation_rate(s.items, s.orders)


def reported_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed order lines, worth how much, reach the category report, and where the others are lost."""
    s = star(spark, data_dir)
    return sales.revenue_audit(read_raw(spark, data_dir, "order_lines"), s.items_clean, s.items, s.orders)


def suspicious_prices(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Current order lines priced far from what their product usually sells for."""
    return sales.suspicious_prices(_current_order_items(spark, data_dir), factor)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the delivered revenue of each month changed as late and corrected rows landed."""
    landed = read_raw(spark, data_dir, "purchase_orders").select("loaded_at").union(read_raw(spark, data_dir, "order_lines").select("loaded_at"))
    orders = _cleaned(spark, data_dir, "orders").select(*warehouse.ORDER_STATE_COLUMNS)
    return sales.revenue_restatements(orders, _cleaned(spark, data_dir, "order_items"), landed)


def rolling_active_customers(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Persons who ordered in the last days, for every day, and how many of them are new."""
    s = star(spark, data_dir)
    return sales.rolling_active_customers(s.orders, s.dim_customers, s.dim_date, window_days)


# ---------------------------------------------------------------- approximate and sampling


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying persons per day."""
    s = star(spark, data_dir)
    return approx_ops.daily_unique_persons(s.orders, s.dim_customers)


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per seller."""
    s = star(spark, data_dir)
    return approx_ops.seller_delivery_quantiles(s.items, s.orders, s.dim_sellers)


def approx_heavy_hitter_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with a large share of current order lines, by a bounded-memory sketch."""
    lines = _current_order_items(spark, data_dir)
    return approx_ops.heavy_hitters(lines, "seller_id", support=0.01, error=0.0005)


def sample_orders_stratified(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible per-status Bernoulli sample of the order fact."""
    facts = star(spark, data_dir).fact_orders()
    return approx_ops.stratified_sample(facts, "order_id", fraction, seed).select(
        "order_id", "order_status", "order_date_key", "total_order_value"
    )


# ---------------------------------------------------------------- stored tables and the batch job


def transform_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all six datasets, write them, and report rows in and out per dataset."""
    from .plans.etl import transform_all as run
    from .session import work_dir
    from .sources.landed import DATASET_OF_TABLE

    raw = {DATASET_OF_TABLE[t]: df for t, df in read_all_raw(spark, data_dir).items()}
    return run(raw, work_dir(spark, "clean"))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the six staging tables with the cleaned datasets."""
    from .plans.etl import load_staging as run
    from .session import work_dir
    from .sources.landed import DATASET_OF_TABLE

    cleaned = {DATASET_OF_TABLE[t]: cleaning.clean_dataset(DATASET_OF_TABLE[t], df) for t, df in read_all_raw(spark, data_dir).items()}
    return run(cleaned, work_dir(spark, "staging"))


def build_warehouse(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Write the six star-schema tables and report their row counts."""
    from .plans.etl import build_warehouse as run
    from .session import work_dir

    return run(star(spark, data_dir, run_ts), work_dir(spark, "warehouse"))


def run_all_metrics(spark: SparkSession, data_dir: str, as_of: str = AS_OF, run_ts: str = RUN_TS) -> DataFrame:
    """Refresh the four stored metric tables in order, reporting status and rows."""
    from .plans.etl import metric_frames
    from .plans.etl import run_all_metrics as run
    from .session import work_dir

    s = star(spark, data_dir, run_ts)
    wh = {"fact_orders": s.orders, "fact_order_items": s.items, "dim_date": s.dim_date, "dim_customers": s.dim_customers, "dim_products": s.dim_products, "dim_sellers": s.dim_sellers}
    return run(spark, metric_frames(wh, as_of, run_ts), work_dir(spark, "metrics"))


def etl_full_run(spark: SparkSession, data_dir: str | Mapping[str, str], run_ts: str = RUN_TS, skip_quality: bool = False) -> DataFrame:
    """The whole batch job over the landed tables of a folder, or of a folder per dataset; returns the run report."""
    from .plans.etl import run_batch
    from .session import work_dir

    report = run_batch(spark, data_dir, work_dir(spark, "etl"), run_ts, AS_OF, skip_quality)
    if not report.success:
        raise RuntimeError(report.error)
    return report.rows


def etl_restart_after_stop(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Stop the batch job after staging, resume it, and return the stored category table."""
    from .plans.etl import run_batch
    from .plans.store import VersionedTable
    from .session import work_dir

    folder = work_dir(spark, "etl-resume")
    first = run_batch(spark, data_dir, folder, run_ts, AS_OF, stop_after="load")
    if first.stopped_after != "load":
        raise RuntimeError(first.error or "the first run did not stop after loading staging")
    second = run_batch(spark, data_dir, folder, run_ts, AS_OF)
    if not second.success:
        raise RuntimeError(second.error)
    return VersionedTable(spark, f"{folder}/metrics/category_performance").read()


def etl_daily_reruns(spark: SparkSession, data_dir: str, first_day: str = "2020-12-31", last_day: str = AS_OF) -> DataFrame:
    """The whole batch job as of an earlier day, then over all rows, into the same tables.

    Reports the rows of every stored table after each run, and how many kept their surrogate key.
    """
    from datetime import date, timedelta

    from .plans.etl import run_days
    from .session import work_dir

    next_day = str(date.fromisoformat(first_day) + timedelta(days=1))
    days = [{"run_ts": f"{next_day} 00:00:00", "as_of": first_day, "landed_before": next_day}, {"run_ts": RUN_TS, "as_of": last_day}]
    return run_days(spark, data_dir, work_dir(spark, "etl-days"), days)


def conform_schema(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Cleaned order lines cast to the declared staging table.

    Rows with values that do not fit are written, as they were, to the folder `misfits`
    of a new `conform-...` folder below the checkpoint root.
    """
    from .schemas import STAGING, conform
    from .session import work_dir

    conformed, misfits = conform(clean_order_items(spark, data_dir), STAGING["order_items"], run_ts)
    misfits.write.parquet(f"{work_dir(spark, 'conform')}/misfits")
    return conformed


def conform_staging_tables(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """All six cleaned datasets in staging tables of the declared types; counts the values that do not fit."""
    from .plans.etl import load_typed_staging
    from .session import work_dir
    from .sources.landed import DATASET_OF_TABLE

    cleaned = {DATASET_OF_TABLE[t]: cleaning.clean_dataset(DATASET_OF_TABLE[t], df) for t, df in read_all_raw(spark, data_dir).items()}
    return load_typed_staging(cleaned, work_dir(spark, "typed-staging"), run_ts)


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined rows per landed table; count quarantined rows per reason."""
    from .plans.etl import validate_and_quarantine as run
    from .session import work_dir

    return run(read_all_raw(spark, data_dir), work_dir(spark, "quarantine"))


def write_partitioned_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item fact in one folder per purchase month and read it back."""
    from .plans.etl import write_partitioned_facts as run
    from .session import work_dir

    s = star(spark, data_dir)
    items = s.fact_order_items().select("order_id", "order_item_id", "price", "freight_value", "total_value")
    return run(items, s.fact_orders(), work_dir(spark, "facts-by-month"))


def update_partitioned_facts(spark: SparkSession, data_dir: str, since: str = "2021-06-01") -> DataFrame:
    """The item fact by month as it stood before `since`, brought up to date with the rows landed from then on."""
    from .plans.monthly import MonthlyFacts
    from .session import work_dir
    from .sources.landed import landed_from

    landed = {t: read_raw(spark, data_dir, t) for t in ("purchase_orders", "order_lines")}
    facts = MonthlyFacts(spark, work_dir(spark, "monthly-facts"))
    facts.build({t: landed_before(df, since) for t, df in landed.items()})
    return facts.apply(landed, {t: landed_from(df, since) for t, df in landed.items()})


# ---------------------------------------------------------------- learned models


def _purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators import learning
    from .session import stored

    s = star(spark, data_dir)
    # Statistics, training and scoring read the features many times.
    return stored(learning.purchase_features(s.orders, s.items, s.dim_customers, s.dim_sellers, s.dim_products), "purchase-features")


def late_delivery_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a delivered order arrives late, from purchase-time features."""
    from .operators import learning

    return learning.late_delivery_probability(_purchase_features(spark, data_dir))


def delivery_days_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted days to delivery, from purchase-time features."""
    from .operators import learning

    return learning.delivery_days_prediction(_purchase_features(spark, data_dir))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories predicted for products without one, plus a held-out check."""
    from .operators import learning

    return learning.impute_categories(_cleaned(spark, data_dir, "products"))


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons clustered by recency, frequency and monetary value."""
    from .operators import learning

    return learning.rfm_segments(customer_rfm(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str, first_week: str = "2021-04-05", weeks: int = 12) -> DataFrame:
    """Units that each category will sell in each of the next weeks, learnt from the weeks before `first_week`."""
    from .operators import forecast

    s = star(spark, data_dir)
    return forecast.demand_forecast(forecast.weekly_units(s.items, s.orders, s.dim_products, first_week), weeks)


def incremental_daily_revenue(spark: SparkSession, data_dir: str, start: str = "2021-01-01", days_per_batch: int = 31) -> DataFrame:
    """Full-history daily revenue built from rows landed before `start`, then kept up
    to date landing batch by landing batch, rewriting only the dates each batch
    touches. A batch spans `days_per_batch` consecutive landing days (one landing
    day per batch with 1); the final table does not depend on the batch span."""
    from .plans.incremental import apply_landing_days
    from .session import work_dir

    raw = read_all_raw(spark, data_dir)
    table = apply_landing_days(spark, raw, work_dir(spark, "incremental-daily"), start, days_per_batch)
    return table.read().select(*metrics.DAILY_COLUMNS)
