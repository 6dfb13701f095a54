"""Plan shape: batch jobs stay inside the JVM and never form all pairs of rows."""

import pytest

from orderlake import jobs
from orderlake.operators import history
from orderlake.sources.landed import read_raw

# Jobs whose result is a plain DataFrame plan over the landed tables.
PLANNED = [
    "clean_orders",
    "clean_order_items",
    "clean_customers",
    "clean_products",
    "check_nulls",
    "check_duplicates",
    "check_referential_integrity",
    "check_value_ranges",
    "check_constraints",
    "quality_suite",
    "landing_day_quality",
    "unparseable_values_report",
    "late_arrival_report",
    "dim_date",
    "dim_customers",
    "fact_orders",
    "fact_order_items",
    "scd2_merge",
    "order_current_state",
    "order_status_history",
    "daily_revenue",
    "daily_revenue_full_history",
    "category_performance",
    "customer_cohort",
    "customer_cohort_by_person",
    "seller_performance",
    "top_sellers_per_month",
    "category_revenue_rollup",
    "top_products_per_category",
    "delivery_sla_breaches",
    "payment_type_mix",
    "payment_reconciliation",
    "customer_rfm",
    "approx_daily_unique_customers",
    "approx_delivery_days_quantiles",
    "sample_orders_stratified",
    "fulfilment_stage_durations",
    "repeat_purchase_rate",
    "seller_delivery_sla",
    "payment_installment_profile",
    "customer_cohort_by_identity",
    "suspicious_prices",
    "revenue_restatements",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_pairs_and_no_python(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_merges_into_stored_tables_have_no_pairs_and_no_python(spark, small_dir):
    landed = read_raw(spark, small_dir, "customers")
    accounts, versions = history.customer_accounts(landed), history.customer_versions(landed)
    merges = [
        history.merge_latest(history.merge_latest(None, accounts, ["customer_id"]), accounts, ["customer_id"]),
        history.scd2_merge(history.customer_history(landed), versions, "customer_id", history.CUSTOMER_TRACKED),
    ]
    for merged in merges:
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert [op for op in FORBIDDEN if op in plan] == []


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = jobs.clean_orders(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in plan
    lines = jobs.dim_products(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:string,product_category_name:string" in lines
    assert "loaded_at" in lines
