"""A hand-worked four-order example through cleaning, the star schema and the metrics.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators import cleaning, metrics, warehouse

L = dt.datetime(2020, 3, 1)


@pytest.fixture(scope="module")
def star(spark):
    orders = spark.createDataFrame(
        [
            ("1", "a", "delivered", "2020-01-10 09:00:00", None, None, "2020-01-14 10:00:00", "2020-01-20 00:00:00", L),
            ("2", "c", "delivered", "2020-01-10 12:00:00", None, None, "2020-01-20 10:00:00", "2020-01-15 00:00:00", L),
            ("3", "a", "canceled", "2020-02-03 08:00:00", None, None, None, "2020-02-20 00:00:00", L),
            ("4", "b", "shipped", "2020-02-04 08:00:00", None, None, None, "2020-02-20 00:00:00", L),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, loaded_at timestamp_ntz",
    )
    items = spark.createDataFrame(
        [
            ("1", 1, "p", "s", None, "90", "10", L),
            ("1", 2, "p", "s", None, "30", "20", L),
            ("2", 1, "p", "s", None, "0", "0", L),
            ("3", 1, "p", "s", None, "40", "5", L),
        ],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string, loaded_at timestamp_ntz",
    )
    customers = spark.createDataFrame(
        [("a", "u1", "1", "x", "s1", L), ("b", "u1", "1", "x", "s1", L), ("c", "u2", "1", "x", "s2", L)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, loaded_at timestamp_ntz",
    )
    products = spark.createDataFrame(
        [("p", "cat", "1", "1", "1", "1", "1", "1", "1", L)],
        "product_id string, product_category_name string, product_name_lenght string, product_description_lenght string, product_photos_qty string, "
        "product_weight_g string, product_length_cm string, product_height_cm string, product_width_cm string, loaded_at timestamp_ntz",
    )
    sellers = spark.createDataFrame([("s", "1", "x", "y", L)], "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, loaded_at timestamp_ntz")
    return warehouse.Star(
        cleaning.clean_orders(orders),
        cleaning.clean_order_items(items),
        cleaning.clean_customers(customers),
        cleaning.clean_products(products),
        sellers,
        "2020-03-01 00:00:00",
    )


def test_daily_revenue(star):
    rows = {r["report_date"]: r for r in metrics.daily_revenue(star.orders, star.dim_date, "2020-02-04", 90, "2020-03-01 00:00:00").collect()}
    jan10 = rows[dt.date(2020, 1, 10)]
    assert (jan10["total_orders"], jan10["delivered_orders"], jan10["gross_revenue"], jan10["total_freight"], jan10["net_revenue"]) == (2, 2, Decimal("120.00"), Decimal("30.00"), Decimal("90.00"))
    assert (jan10["avg_order_value"], jan10["unique_customers"]) == (Decimal("75.00"), 2)
    feb3 = rows[dt.date(2020, 2, 3)]
    assert (feb3["cancelled_orders"], feb3["gross_revenue"], feb3["net_revenue"], feb3["avg_order_value"]) == (1, Decimal("40.00"), Decimal("35.00"), Decimal("45.00"))
    feb4 = rows[dt.date(2020, 2, 4)]
    assert (feb4["total_orders"], feb4["gross_revenue"], feb4["avg_order_value"]) == (1, Decimal("0.00"), None)
    empty = rows[dt.date(2020, 1, 11)]
    assert (empty["total_orders"], empty["avg_order_value"]) == (0, None)


def test_category_performance_uses_mean_of_ratios(star):
    rows = metrics.category_performance(star.items, star.orders, star.dim_products, star.dim_date).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["report_month"], r["total_orders"], r["units_sold"], r["gross_revenue"], r["avg_price"], r["avg_freight_ratio"]) == (
        dt.date(2020, 1, 1), 2, 3, Decimal("150.00"), Decimal("40.00"), Decimal("0.2500")
    )


def test_customer_cohort_by_account_and_person(star):
    acc = {(r["cohort_month"], r["order_month"]): r for r in metrics.customer_cohort(star.orders, star.dim_customers).collect()}
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert {k: (v["cohort_size"], v["active_customers"], v["retention_rate"], v["cohort_revenue"]) for k, v in acc.items()} == {
        (jan, jan): (2, 2, Decimal("1.0000"), Decimal("120.00")),
        (jan, feb): (2, 1, Decimal("0.5000"), Decimal("40.00")),
        (feb, feb): (1, 1, Decimal("1.0000"), None),
    }
    person = metrics.customer_cohort(star.orders, star.dim_customers, "customer_unique_id").collect()
    assert {(r["cohort_month"], r["order_month"]) for r in person} == {(jan, jan), (jan, feb)}


def test_seller_performance_weights_by_item(star):
    rows = metrics.seller_performance(star.items, star.orders, star.dim_sellers, star.dim_date).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["total_orders"], r["total_revenue"], r["avg_delivery_days"], r["on_time_rate"]) == (2, Decimal("150.00"), Decimal("6.00"), Decimal("0.6667"))
