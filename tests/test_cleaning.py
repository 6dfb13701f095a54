import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from orderlake.operators import cleaning
from orderlake.operators.cleaning import with_row_stats

TS = dt.datetime(2021, 1, 1, 12, 0, 0)
ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
    "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, loaded_at timestamp_ntz"
)


# Made-up texts for a purchase time, many deliberately malformed, with the time that each stands for.
TIME_TEXTS = {
    "2019-08-31": dt.datetime(2019, 8, 31),
    "2020-02-29T23:59:59": dt.datetime(2020, 2, 29, 23, 59, 59),
    "\t2021-05-02 07:06:05 ": dt.datetime(2021, 5, 2, 7, 6, 5),
    "2021-02-29 00:00:00": None,
    "2021-05-02 07:06": None,
    "0000-00-00 00:00:00": None,
    "31/12/2020 09:00": None,
    "soon": None,
    "": None,
}


def test_orders_take_iso_times_only(spark):
    rows = [(text, "buyer", "approved", text, text, None, None, text, TS) for text in TIME_TEXTS]
    found = cleaning.clean_orders(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()
    assert {r["order_id"]: r["order_purchase_timestamp"] for r in found} == TIME_TEXTS
    for r in found:
        time = r["order_purchase_timestamp"]
        parts = (time.year, time.month, time.weekday(), time.hour) if time else (None,) * 4
        assert (r["order_year"], r["order_month"], r["order_day_of_week"], r["order_hour"]) == parts
        assert r["order_approved_at"] == r["order_estimated_delivery_date"] == time and r["order_delivered_carrier_date"] is None


def test_orders_need_both_keys_and_keep_repeats(spark):
    statuses = {"\n In Transit\t": "in transit", None: None, "": ""}
    keys = [(order, buyer) for order in (None, "a", "b") for buyer in (None, "x")]
    rows = [(*key, status, *[None] * 5, TS) for key in keys for status in statuses for _ in range(2)]
    cleaned, stats = with_row_stats(spark.createDataFrame(rows, ORDER_SCHEMA), cleaning.clean_orders, "orders")
    found = Counter((r["order_id"], r["customer_id"], r["order_status"]) for r in cleaned.collect())
    assert found == {(order, "x", status): 2 for order in "ab" for status in statuses.values()}
    assert stats.get() == {"dataset": "orders", "input_rows": 36, "output_rows": 12, "dropped_rows": 24}


def test_order_lines_keep_bad_money_as_zero_and_drop_negative_prices(spark):
    schema = "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string, loaded_at timestamp_ntz"
    # Made-up money texts, some deliberately malformed, with the price, total and freight share expected of each.
    cases = {
        "3": ("1", "3.00", "4.00", 0.25),
        " 7.125 ": ("0.875", "7.13", "8.01", 0.1099),
        "free": ("2.40", "0.00", "2.40", 1.0),
        "6,80": ("-", "0.00", "0.00", None),
        "9": ("-3", "9.00", "6.00", -0.5),
    }
    rows = [(text, 1, "p", None, "soon", text, freight, TS) for text, (freight, *_) in cases.items()]
    rows += [("below zero", 1, "p", None, None, "-0.01", "9", TS), ("no product", 1, None, None, None, "3", "1", TS), (None, 1, "p", None, None, "3", "1", TS)]
    out = cleaning.clean_order_items(spark.createDataFrame(rows, schema)).collect()
    found = {r["order_id"]: (str(r["price"]), str(r["total_item_value"]), r["freight_ratio"]) for r in out}
    assert found == {text: tuple(expected) for text, (_, *expected) in cases.items()}


def test_freight_ratio_ties_round_to_even(spark):
    schema = "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string, loaded_at timestamp_ntz"
    rows = [("o1", 1, "p", "s", None, "12.15", "65.61", TS), ("o2", 1, "p", "s", None, "31.00", "1.00", TS)]
    out = {r["order_id"]: r["freight_ratio"] for r in cleaning.clean_order_items(spark.createDataFrame(rows, schema)).collect()}
    assert out == {"o1": 0.8438, "o2": 0.0312}


def test_accounts_keep_their_first_complete_landing(spark):
    schema = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, loaded_at timestamp_ntz"
    draw = random.Random(12)
    # Made-up landings in random order; the earliest one of an account may lack the person.
    rows = [(f"account {draw.randrange(9)}", draw.choice([None, "ann", "bo"]), "777", "x", "y", TS + dt.timedelta(hours=hour)) for hour in range(80)]
    draw.shuffle(rows)
    expected = {}
    for account, person, *_, landed in sorted(rows, key=lambda row: row[-1]):
        if person:
            expected.setdefault(account, (person, landed))
    found = cleaning.clean_customers(spark.createDataFrame(rows, schema)).collect()
    assert {r["customer_id"]: (r["customer_unique_id"], r["loaded_at"]) for r in found} == expected and len(found) == len(expected)


def test_places_are_normalised(spark):
    schema = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, loaded_at timestamp_ntz"
    # Made-up places as they land, and as they are kept: zips padded but never cut, inner blanks untouched.
    places = {("7", "  Ilha  Bela", "Ba"): ("00007", "ilha  bela", "ba"), ("987654", "ÓBIDOS\n", " PA\t"): ("987654", "óbidos", "pa"), (None, "", None): (None, "", None)}
    rows = [(str(i), "someone", *place, TS) for i, place in enumerate(places)]
    found = sorted(cleaning.clean_customers(spark.createDataFrame(rows, schema)).collect())
    assert [(r["customer_zip_code_prefix"], r["customer_city"], r["customer_state"]) for r in found] == list(places.values())


def test_product_numbers_are_read_leniently(spark):
    names = ["product_id", "product_category_name", *cleaning.PRODUCT_COUNTS, *cleaning.PRODUCT_SIZES]
    # Made-up number texts, with what they give as a count and as a size.
    texts = {"17": (17, "17.00"), "8.0": (8, "8.00"), "0.455": (0, "0.46"), "-": (None, None), "1e3": (None, None), None: (None, None)}
    rows = [(str(i), "Garden_Tools\t" if i else None, *[text] * 7, TS) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names) + ", loaded_at timestamp_ntz")
    found = sorted(cleaning.clean_products(df).collect(), key=lambda r: r["product_id"])
    for r, (count, size) in zip(found, texts.values(), strict=True):
        size = size and Decimal(size)
        assert {r[c] for c in cleaning.PRODUCT_COUNTS} == {count} and {r[c] for c in cleaning.PRODUCT_SIZES} == {size}
        assert r["product_volume_cm3"] == (size and round(size**3 + Decimal("1e-9"), 2))
    assert [r["product_category_name"] for r in found] == ["unknown"] + ["garden_tools"] * 5


def test_volume_that_overflows_is_null(spark):
    names = ["product_id", "product_category_name", *cleaning.PRODUCT_COUNTS, *cleaning.PRODUCT_SIZES]
    row = ("p1", "toys", *["1"] * len(cleaning.PRODUCT_COUNTS), *["99999999"] * len(cleaning.PRODUCT_SIZES), TS)
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in names) + ", loaded_at timestamp_ntz")
    found = cleaning.clean_products(df).first()
    assert found["product_volume_cm3"] is None and found["product_length_cm"] == Decimal("99999999.00")
