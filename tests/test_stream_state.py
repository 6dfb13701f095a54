"""Streams that keep one row per key, or wait for a row of another feed, across batches."""

from datetime import datetime

from orderlake.plans.store import BatchTables, PartSet
from orderlake.session import work_dir
from orderlake.sources.landed import RAW_SCHEMAS
from orderlake.streaming import feeds

KEYS = ["order_id", "order_item_id"]


def line(order, item, price, day):
    return (order, item, "p", "s", None, price, "1.00", datetime(2020, 1, day))


def order(order_id, customer, day):
    return (order_id, customer, "shipped", f"2020-01-0{day} 10:00:00", None, None, None, None, datetime(2020, 1, day))


def land(spark, rows, table, folder):
    df = spark.createDataFrame(rows, RAW_SCHEMAS[table])
    df.coalesce(1).write.mode("append").parquet(folder)
    return df.schema


def test_first_arrival_is_kept_across_batches_without_python_workers(spark):
    # Made-up lines: re-sent ones, a tie on the landing time and a line without an order.
    root = work_dir(spark, "test-first")
    batches = [
        [line("a", 1, "5", 1), line("a", 1, None, 1), line("a", 1, "4", 2), line(None, 1, "1", 1)],
        [line("a", 1, "0", 3), line("a", 2, "7", 3), line("b", 1, "8", 3), line("b", 1, "8", 3)],
        [line("b", 1, None, 4), line("a", 2, "1", 4)],
    ]
    for rows in batches:
        schema = land(spark, rows, "order_lines", f"{root}/in")
        feeds.dedupe_first_arrival(spark, f"{root}/in", schema, KEYS, f"{root}/out", f"{root}/progress").awaitTermination()
    found = BatchTables(spark, f"{root}/out").read("rows")
    assert sorted((r["order_id"], r["order_item_id"], r["price"]) for r in found.collect()) == [("a", 1, None), ("a", 2, "7"), ("b", 1, "8")]
    met = feeds.first_arrivals(found, spark.createDataFrame(batches[1], schema), KEYS)
    assert met.isEmpty() and "Python" not in met._jdf.queryExecution().toString()


def test_lines_wait_for_their_order_and_copies_count_once(spark):
    # Made-up rows: line a1 lands before its order, b1 after it, and c1 never finds one.
    root = work_dir(spark, "test-wait")
    lines = [[line("a", 1, "5", 1), line("c", 1, "9", 1)], [line("a", 1, "5", 1), line("b", 1, "6", 2)], [line("b", 1, "6", 3)]]
    orders = [[order("b", "first", 1), order("b", "second", 2)], [order("a", "late", 3)], [order("a", "later", 4), order("b", "third", 4)]]
    for line_rows, order_rows in zip(lines, orders, strict=True):
        line_schema, order_schema = land(spark, line_rows, "order_lines", f"{root}/lines"), land(spark, order_rows, "purchase_orders", f"{root}/orders")
        feeds.lines_orders_join(spark, f"{root}/orders", f"{root}/lines", order_schema, line_schema, f"{root}/out", f"{root}/progress").awaitTermination()
    tables = BatchTables(spark, f"{root}/out")
    found = sorted((r["order_id"], r["line_loaded_at"].day, r["customer_id"], r["order_purchase_timestamp"].day) for r in tables.read("joined").collect())
    assert found == [("a", 1, "late", 3), ("b", 2, "first", 1), ("b", 3, "first", 1)]
    assert [r["order_id"] for r in tables.read("waiting", last=True).collect()] == ["c"]


def test_a_repeated_batch_counts_once(spark):
    tables = BatchTables(spark, work_dir(spark, "test-batches"))
    tables.add(0, {"rows": tables.write(spark.range(3))})
    again = BatchTables(spark, tables.path)
    assert again.has(0) and not again.has(1)
    again.add(1, {"rows": again.write(spark.range(2))})
    assert again.read("rows").count() == 5 and again.read("rows", last=True).count() == 2


def test_a_batch_of_daily_revenue_writes_only_its_own_rows(spark, monkeypatch):
    # Made-up rows: order a moves to another day after its line landed, and b and d never change.
    root, written, write = work_dir(spark, "test-daily"), [], PartSet.write
    monkeypatch.setattr(PartSet, "write", lambda self, df: written.append(df.count()) or write(self, df))
    orders = [[order("a", "x", 1), order("b", "x", 1), order("d", "x", 2)], [order("a", "x", 3)]]
    lines = [[line("a", 1, "5", 1), line("b", 1, "7", 1)], [line("a", 2, "1", 3)]]
    for order_rows, line_rows in zip(orders, lines, strict=True):
        order_schema, line_schema = land(spark, order_rows, "purchase_orders", f"{root}/orders"), land(spark, line_rows, "order_lines", f"{root}/lines")
        feeds.daily_revenue_stream(spark, f"{root}/orders", f"{root}/lines", order_schema, line_schema, f"{root}/out", f"{root}/progress").awaitTermination()
    assert written == [3, 2, 2, 1, 1, 3]
    found = sorted((r["purchase_date"].day, r["orders"], r["items"], int(r["gross_value"]), int(r["freight_value"])) for r in PartSet(spark, f"{root}/out").read("daily").collect())
    assert found == [(1, 1, 1, 7, 1), (2, 1, 0, 0, 0), (3, 1, 2, 6, 2)]
