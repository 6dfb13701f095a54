"""Every query with expected-result SQL gives the same rows as DuckDB over the same tables."""

import pytest

from orderlake import checking, duckdb_sql, jobs


# Library jobs with expected-result SQL; the slow incremental job has its own test.
LIBRARY_JOBS = sorted(n for n in duckdb_sql.BY_QUERY if hasattr(jobs, n) and n != "incremental_daily_revenue")


@pytest.mark.parametrize("name", LIBRARY_JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_expected_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    expected = checking.duckdb_result(data_dir, duckdb_sql.BY_QUERY[name])
    problems = checking.compare(getattr(jobs, name)(spark, data_dir), expected)
    assert problems == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_and_scorecard_match_sql_apart_from_keys(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    s = jobs.star(spark, data_dir)
    orders = s.fact_orders().drop("order_key", "customer_key")
    assert checking.compare(orders, checking.duckdb_result(data_dir, duckdb_sql.FACT_ORDERS_WITHOUT_KEYS)) == []
    items = s.fact_order_items().drop("item_key", "product_key", "seller_key")
    assert checking.compare(items, checking.duckdb_result(data_dir, duckdb_sql.FACT_ORDER_ITEMS_WITHOUT_KEYS)) == []
    scorecard = jobs.seller_performance(spark, data_dir).drop("seller_key")
    assert checking.compare(scorecard, checking.duckdb_result(data_dir, duckdb_sql.SELLER_SCORECARD)) == []


def test_incremental_daily_revenue_matches_full_history(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = checking.duckdb_result(data_dir, duckdb_sql.DAILY_REVENUE_FULL_HISTORY)
    assert checking.compare(jobs.incremental_daily_revenue(spark, data_dir, days_per_batch=60), expected) == []
