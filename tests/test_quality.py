"""Checks on small made-up tables, including deliberately broken keys and values."""

from pyspark.sql import functions as F

from orderlake.operators import quality


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def table(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


def test_null_share_counts_nulls_only_and_includes_the_threshold(spark):
    # 2 of 40 postal codes are missing, exactly the 5 percent allowed; blank text is a value.
    codes = table(spark, "zip string, city string", *[(None if i in (7, 31) else " ", "lund" if i else None) for i in range(40)])
    found = {r["column_name"]: (r["null_rows"], r["null_pct"], r["passed"]) for r in quality.check_nulls(codes, "stops", ["zip", "city"], 5.0).collect()}
    assert found == {"zip": (2, 5.0, True), "city": (1, 2.5, True)}
    assert not one(quality.check_nulls(codes, "stops", ["zip"], 4.99))["passed"]


def test_null_share_is_unknown_without_rows_or_column(spark):
    depots = table(spark, "depot string", ("north",), ("south",))
    for df, column in ((depots, "region"), (depots.where("depot = 'west'"), "depot")):
        found = one(quality.check_nulls(df, "depots", [column], 100.0))
        assert (found["null_pct"], found["passed"]) == (None, False)


def test_every_row_beyond_the_first_of_a_key_is_a_duplicate(spark):
    # Keys: (7, x) three times, (7, null) twice, (null, null) twice; "X" differs from "x".
    keys = [(7, "x")] * 3 + [(7, None)] * 2 + [(None, None)] * 2 + [(7, "X")]
    found = one(quality.check_duplicates(table(spark, "shelf int, slot string", *keys), "slots", ["shelf", "slot"]))
    assert (found["duplicate_count"], found["duplicate_pct"], found["passed"]) == (4, 50.0, False)
    assert one(quality.check_duplicates(table(spark, "shelf int, slot string", *set(keys)), "slots", ["shelf", "slot"]))["passed"]


def test_orphans_are_counted_per_row_and_null_needs_a_null_parent(spark):
    routes = table(spark, "depot string", ("north",), ("north",), ("South",), (None,), ("east",), ("east",), ("east",), ("north",))
    depots = table(spark, "code string", ("north",), ("north",), ("south",))
    found = one(quality.check_referential_integrity(routes, "depot", depots, "code", "routes.depot"))
    assert (found["orphan_count"], found["orphan_pct"], found["passed"]) == (5, 62.5, False)
    with_null = depots.union(table(spark, "code string", (None,)))
    assert one(quality.check_referential_integrity(routes, "depot", with_null, "code", "routes.depot"))["orphan_count"] == 4


def test_range_bounds_are_allowed_values(spark):
    tilts = table(spark, "tilt double", (-4.5,), (0.25,), (None,), (12.0,), (-4.5,))
    check = lambda low: one(quality.check_value_range(tilts, "panels", "tilt", F.col("tilt"), low))
    assert (check(0.25)["violations"], check(0.25)["min_value"], check(0.25)["max_value"]) == (2, -4.5, 12.0)
    assert check(-4.5)["passed"] and not check(-4.4)["passed"]


def test_impossible_dates_are_quarantined(spark):
    # Made-up orders; the first two have a well-formed but impossible date.
    dates = ["2021-02-30", "0000-00-00 00:00:00", "2021-02-28", None, "28/02/2021 10:00"]
    columns = ["order_id", "customer_id", *quality.ORDER_TIMESTAMPS]
    rows = [(f"o{i}", "c", d, *[None] * (len(columns) - 3)) for i, d in enumerate(dates)]
    found = quality.quarantine_reason(table(spark, ", ".join(f"{c} string" for c in columns), *rows), "purchase_orders")
    assert [r["reason"] for r in found.orderBy("order_id").collect()] == ["bad_timestamp", "bad_timestamp", None, None, "bad_timestamp"]


def test_precision_violations_have_no_upper_limit(spark):
    # Made-up weights: at the limit, just below it, far over it, and more digits than any decimal holds.
    weights = ["100000000", "99999999.99", "20000000000", "9" * 60, "-100000000.00", "n/a", None]
    names = ["product_id", "product_category_name", *quality.PRODUCT_SIZES]
    rows = [(f"p{i}", "toys", w, *[None] * (len(names) - 3)) for i, w in enumerate(weights)]
    found = quality.table_constraints(table(spark, ", ".join(f"{c} string" for c in names), *rows), "products")
    assert found.where(f"rule = 'precision' and column_name = '{quality.PRODUCT_SIZES[0]}'").first()["violations"] == 4


def test_suite_and_summary_on_dirty_cleaned_data(spark):
    orders = spark.createDataFrame([("o1", "c1"), ("o1", "c1"), ("o2", None)], "order_id string, customer_id string")
    items = spark.createDataFrame([("o1", "p1", -1.0), ("o9", "p2", 2.0), ("o2", None, 1.0)], "order_id string, product_id string, price double")
    suite = {(r["dataset"], r["check_name"]): r for r in quality.quality_suite(orders, items).collect()}
    assert suite[("orders", "duplicate_order_id")]["failing_rows"] == 1
    assert suite[("orders", "null_customer_id")]["failing_pct"] == 33.33
    assert suite[("order_items", "price_non_negative")]["failing_rows"] == 1
    assert suite[("order_items", "order_items_fk_orders")]["failing_rows"] == 1
    assert suite[("order_items", "null_product_id")]["passed"] is False
    summary = {r["dataset"]: r for r in quality.quality_summary(quality.quality_suite(orders, items)).collect()}
    assert summary["orders"]["failed_checks"] == 2 and summary["orders"]["total_rows"] == 3
    assert summary["order_items"]["failed_checks"] == 3 and summary["order_items"]["passed"] is False


def test_suite_on_empty_input(spark):
    orders = spark.createDataFrame([], "order_id string, customer_id string")
    items = spark.createDataFrame([], "order_id string, product_id string, price double")
    suite = {(r["dataset"], r["check_name"]): r for r in quality.quality_suite(orders, items).collect()}
    assert suite[("orders", "null_order_id")]["passed"] is False
    assert suite[("orders", "duplicate_order_id")]["passed"] is True
    assert suite[("orders", "null_order_id")]["failing_pct"] is None


def test_rows_that_do_not_fit_the_staging_table_are_written(spark, tmp_path, monkeypatch):
    from orderlake import jobs, session

    lines = spark.createDataFrame([("a", 1, 5.0), ("b", 1, 100000000.0), ("c", 2, None)], "order_id string, order_item_id int, price double")
    monkeypatch.setattr(jobs, "clean_order_items", lambda *_: lines)
    monkeypatch.setattr(session, "work_dir", lambda _, name: str(tmp_path / name))
    assert {r["order_id"]: r["price"] for r in jobs.conform_schema(spark, "").collect()} == {"a": 5, "b": None, "c": None}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "conform" / "misfits")).collect()] == [("b", 1, 100000000.0)]
