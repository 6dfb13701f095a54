"""Invariants of keys, merges, history, sketches and samples, checked against brute force."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions.ordering import first_per_key, latest_per_key
from orderlake.operators import approx, history, warehouse
from orderlake.plans import store
from orderlake.session import work_dir


def test_dense_keys_equal_row_number_for_any_partitioning(spark):
    keys = spark.createDataFrame([(f"k{random.Random(i).randint(0, 10**9):010d}{i}",) for i in range(500)], "k string")
    expected = {r["k"]: r["n"] for r in keys.select("k", F.row_number().over(Window.orderBy("k")).alias("n")).collect()}
    for parts in (1, 3, 7):
        got = {r["k"]: r["key"] for r in warehouse.dense_keys(keys, ["k"], "key", partitions=parts).collect()}
        assert got == expected


def test_surrogate_keys_keep_existing_and_continue(spark):
    old = spark.createDataFrame([("b",), ("d",)], "customer_id string")
    existing = warehouse.assign_surrogate_keys(old, "customer_id", "customer_key")
    every = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), (None,)], "customer_id string")
    got = {r["customer_id"]: r["customer_key"] for r in warehouse.assign_surrogate_keys(every, "customer_id", "customer_key", existing).collect()}
    assert got == {"b": 1, "d": 2, "a": 3, "c": 4}


def test_latest_and_first_per_key_treat_null_as_smallest(spark):
    t = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([("k", t, None), ("k", t, "x"), ("k", t - dt.timedelta(days=1), "z")], "k string, loaded_at timestamp_ntz, v string")
    assert latest_per_key(df, ["k"]).collect()[0]["v"] == "x"
    assert first_per_key(df, ["k"]).collect()[0]["v"] == "z"
    same_time = df.filter(F.col("loaded_at") == t)
    assert first_per_key(same_time, ["k"]).collect()[0]["v"] is None


def test_merge_latest_is_idempotent_and_order_free(spark, small_dir):
    orders = jobs.clean_orders(spark, small_dir).select(*warehouse.ORDER_STATE_COLUMNS)
    day = F.to_date("loaded_at")
    days = sorted(r[0] for r in orders.select(day).distinct().collect())
    mid = days[len(days) // 2]
    a, b = orders.filter(day < F.lit(mid)), orders.filter(day >= F.lit(mid))
    forward = history.merge_latest(history.merge_latest(None, a, ["order_id"]), b, ["order_id"])
    backward = history.merge_latest(history.merge_latest(None, b, ["order_id"]), a, ["order_id"])
    twice = history.merge_latest(forward, b, ["order_id"])
    full = jobs.order_current_state(spark, small_dir)
    assert sorted(forward.collect()) == sorted(backward.collect()) == sorted(twice.collect()) == sorted(full.collect())


def test_upsert_equals_current_state_and_is_idempotent(spark, small_dir):
    cleaned = jobs.clean_orders(spark, small_dir).select(*warehouse.ORDER_STATE_COLUMNS)
    cut = F.lit("2020-07-01").cast("timestamp_ntz")
    table = store.VersionedTable(spark, f"{work_dir(spark, 'test-upsert')}/orders")
    table.publish(latest_per_key(cleaned.filter(F.col("loaded_at") < cut), ["order_id"]))
    batch = cleaned.filter(F.col("loaded_at") >= cut)
    store.upsert(table, batch, ["order_id"])
    once = sorted(table.read().collect())
    store.upsert(table, batch, ["order_id"])
    assert sorted(table.read().collect()) == once == sorted(jobs.order_current_state(spark, small_dir).collect())


def test_upsert_rejects_null_keys_and_nulls_overwrite(spark):
    table = store.VersionedTable(spark, f"{work_dir(spark, 'test-upsert-null')}/t")
    t = dt.datetime(2020, 1, 1)
    table.publish(spark.createDataFrame([("a", "x", t), ("b", "y", t)], "k string, v string, loaded_at timestamp_ntz"))
    with pytest.raises(ValueError):
        store.upsert(table, spark.createDataFrame([(None, "z", t)], "k string, v string, loaded_at timestamp_ntz"), ["k"])
    store.upsert(table, spark.createDataFrame([("a", None, t), ("c", "w", t)], "k string, v string, loaded_at timestamp_ntz"), ["k"])
    assert {r["k"]: r["v"] for r in table.read().collect()} == {"a": None, "b": "y", "c": "w"}


def test_write_table_modes(spark):
    path = f"{work_dir(spark, 'test-write')}/t"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert store.write_table(df, path, "refuse") == 2
    with pytest.raises(FileExistsError):
        store.write_table(df, path, "refuse")
    assert store.write_table(df, path, "append") == 2
    assert spark.read.parquet(path).count() == 4
    assert store.write_table(df.filter("x > 5"), path, "replace") == 0
    assert spark.read.parquet(path).count() == 4
    assert store.write_table(df.limit(1), path, "replace") == 1
    assert spark.read.parquet(path).count() == 1


def test_metric_refresh_keeps_unproduced_keys(spark):
    table = store.VersionedTable(spark, f"{work_dir(spark, 'test-metric')}/m")
    table.publish(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    new = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert store.metric_refresh(table, new, ["k"]) == 2
    first = sorted(table.read().collect())
    store.metric_refresh(table, new, ["k"])
    assert sorted(table.read().collect()) == first
    assert {r["k"]: r["v"] for r in first} == {"a": 1, "b": 20, "c": 30}


def test_scd2_merge_incremental_equals_full_history(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/customers.parquet")
    versions = history.customer_versions(raw)
    cut = F.lit("2020-07-01").cast("timestamp_ntz")
    early = history.scd2_history(versions.filter(F.col("loaded_at") < cut), "customer_id", history.CUSTOMER_TRACKED)
    merged = history.scd2_merge(early, versions.filter(F.col("loaded_at") >= cut), "customer_id", history.CUSTOMER_TRACKED)
    full = history.customer_history(raw)
    assert sorted(merged.collect()) == sorted(full.collect())


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_identity_components_match_union_find(spark):
    # Made-up account ("c..") and person ("u..") ids forming a long chain and isolated nodes.
    rows = [(f"c{i:02d}", f"u{i // 2:02d}") for i in range(20)] + [(f"c{i:02d}", f"u{(i + 1) // 2:02d}") for i in range(0, 20, 2)]
    rows += [("c90", None), (None, "u90"), ("c91", "u91"), ("c91", "u91")]
    df = spark.createDataFrame([(a, b, dt.datetime(2020, 1, 1)) for a, b in rows], "customer_id string, customer_unique_id string, loaded_at timestamp_ntz")
    got = {r["customer_id"]: r for r in history.identity_components(df).collect()}
    pairs = [(a, "P" + b) for a, b in rows if a and b]
    find = _union_find(pairs)
    accounts = {a for a, _ in rows if a}
    for a in accounts:
        group = [x for x in accounts if find(x) == find(a)]
        persons = {b for x, b in rows if x in group and b}
        assert got[a]["component_id"] == min(group)
        assert got[a]["component_size"] == len(group)
        assert got[a]["person_ids"] == len(persons)


def test_long_chain_of_accounts_is_one_group(spark):
    # Made-up ids: account i shares one person id with account i + 1, 300 accounts long.
    rows = [(f"c{i:03d}", f"u{j:03d}") for i in range(300) for j in (i, i + 1)]
    df = spark.createDataFrame(rows, "customer_id string, customer_unique_id string")
    got = history.identity_components(df).select("component_id", "component_size", "person_ids").distinct().collect()
    assert [tuple(r) for r in got] == [("c000", 300, 301)]


def test_heavy_hitters_guarantees(spark):
    rnd = random.Random(5)
    values = ["hot"] * 3000 + ["warm"] * 150 + [f"s{rnd.randint(0, 4000)}" for _ in range(6850)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "seller_id string").repartition(6)
    n = sum(v is not None for v in values)
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    got = {r["seller_id"]: r["est_lines"] for r in approx.heavy_hitters(df, "seller_id", 0.01, 0.0005).collect()}
    assert {"hot", "warm"} <= set(got)
    for s, est in got.items():
        assert exact[s] / n >= 0.005
        assert abs(est - exact[s]) <= 0.001 * n


def test_stratified_sample_is_reproducible_and_within_bounds(spark):
    rows = [(f"o{i}", "delivered" if i % 10 else "canceled") for i in range(40000)]
    df = spark.createDataFrame(rows, "order_id string, order_status string")
    a = approx.stratified_sample(df.repartition(3), "order_id", 0.01, 7)
    b = approx.stratified_sample(df.repartition(5), "order_id", 0.01, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r["order_status"]: r["count"] for r in a.groupBy("order_status").count().collect()}
    for status, n in (("delivered", 36000), ("canceled", 4000)):
        k = counts.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_approximate_reports_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    s = jobs.star(spark, d)
    est = jobs.approx_daily_unique_customers(spark, d)
    exact = (
        s.orders.filter(F.col("order_date_key").isNotNull())
        .join(s.dim_customers.select("customer_key", "customer_unique_id"), "customer_key")
        .groupBy("order_date_key")
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
        .select(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd").alias("report_date"), "exact")
    )
    for r in est.join(exact, "report_date").collect():
        assert abs(r["unique_persons"] - r["exact"]) <= 0.05 * r["exact"]
    q = jobs.approx_delivery_days_quantiles(spark, d).collect()
    assert q and all(r["p50_days"] <= r["p90_days"] for r in q)


def test_warehouse_foreign_keys_resolve(spark, small_dir):
    tables = jobs.star(spark, small_dir).tables()
    fo, fi = tables["fact_orders"], tables["fact_order_items"]
    assert fo.join(tables["dim_customers"], "customer_key", "left_anti").filter(F.col("customer_key").isNotNull()).count() == 0
    assert fi.join(tables["dim_products"], "product_key", "left_anti").filter(F.col("product_key").isNotNull()).count() == 0
    assert fi.join(tables["dim_sellers"], "seller_key", "left_anti").filter(F.col("seller_key").isNotNull()).count() == 0
    dates = tables["dim_date"].select(F.col("date_key").alias("k"))
    for c in ("order_date_key", "delivery_date_key"):
        assert fo.filter(F.col(c).isNotNull()).join(dates, F.col(c) == F.col("k"), "left_anti").count() == 0
    assert fo.select("order_key").distinct().count() == fo.count()
    assert fi.select("item_key").distinct().count() == fi.count()


def test_restarted_batch_run_equals_uninterrupted(spark, small_dir):
    from orderlake.plans.etl import run_batch

    whole = work_dir(spark, "test-etl-whole")
    first = run_batch(spark, small_dir, whole, jobs.RUN_TS, jobs.AS_OF)
    assert first.success, first.error
    resumed = work_dir(spark, "test-etl-resumed")
    stopped = run_batch(spark, small_dir, resumed, jobs.RUN_TS, jobs.AS_OF, stop_after="load")
    assert stopped.stopped_after == "load"
    again = run_batch(spark, small_dir, resumed, jobs.RUN_TS, jobs.AS_OF)
    assert again.success
    for t in ("staging/orders", "staging/order_items", "staging/customers"):
        a_rows = store.VersionedTable(spark, f"{whole}/{t}").read().collect()
        b_rows = store.VersionedTable(spark, f"{resumed}/{t}").read().collect()
        assert sorted(a_rows) == sorted(b_rows)
    for t in ("warehouse/fact_orders", "warehouse/dim_customers"):
        assert sorted(spark.read.parquet(f"{whole}/{t}").collect()) == sorted(spark.read.parquet(f"{resumed}/{t}").collect())
    a = store.VersionedTable(spark, f"{whole}/metrics/category_performance").read()
    b = store.VersionedTable(spark, f"{resumed}/metrics/category_performance").read()
    assert sorted(a.collect()) == sorted(b.collect())
    third = run_batch(spark, small_dir, resumed, jobs.RUN_TS, jobs.AS_OF)
    assert sorted(store.VersionedTable(spark, f"{resumed}/metrics/category_performance").read().collect()) == sorted(b.collect())
    assert sorted(third.rows.collect()) == sorted(again.rows.collect())


def test_next_day_runs_anew_into_the_same_tables(spark, small_dir):
    from orderlake.plans.etl import run_batch
    from orderlake.sources.landed import RAW_TABLES, landed_before, read_raw

    landed, folder = work_dir(spark, "test-etl-landed"), work_dir(spark, "test-etl-days")
    for table in RAW_TABLES:
        if table != "sellers":  # the first day comes without this dataset
            landed_before(read_raw(spark, small_dir, table), "2020-06-01").write.parquet(f"{landed}/{table}.parquet")
    days = [run_batch(spark, d, folder, ts, jobs.AS_OF) for d, ts in ((landed, "2021-12-31 00:00:00"), (small_dir, jobs.RUN_TS))]
    assert [d.error for d in days] == [None, None]
    first, second = ({(r["stage"], r["dataset"]): (r["rows"], r["status"]) for r in d.rows.collect()} for d in days)
    assert first["extract", "sellers"] == (0, "skipped") and first["warehouse", "dim_sellers"][0] == 0
    assert second["extract", "orders"][0] == read_raw(spark, small_dir, "purchase_orders").count() > first["extract", "orders"][0] > 0
    assert second["warehouse", "dim_sellers"][0] > 0
    assert store.VersionedTable(spark, f"{folder}/staging/orders").read().count() == second["load", "orders"][0]


def test_first_month_retention_is_one_and_items_reconcile(spark, small_dir):
    cohort = jobs.customer_cohort(spark, small_dir)
    assert cohort.filter(F.col("cohort_month") == F.col("order_month")).filter(F.col("retention_rate") != 1).count() == 0
    s = jobs.star(spark, small_dir)
    items = s.fact_order_items().groupBy("order_id").agg(F.sum("price").alias("p"), F.count("*").alias("n"))
    orders = s.fact_orders().join(items, "order_id", "left")
    assert orders.filter(F.coalesce(F.col("n"), F.lit(0)) != F.col("total_items")).count() == 0
    assert orders.filter(F.col("p").isNotNull() & (F.col("p") != F.col("total_revenue"))).count() == 0


def test_second_writer_from_the_same_commit_is_refused(spark):
    table = store.VersionedTable(spark, f"{work_dir(spark, 'test-conflict')}/t")
    one = lambda x: spark.createDataFrame([(x,)], "x int")
    table.publish(one(1))
    slow, _ = table.stage(one(2))
    table.publish(one(3))
    with pytest.raises(store.WriteConflict):
        table.commit(slow)
    assert [r[0] for r in table.read().collect()] == [3]


def test_writer_stopped_before_its_commit_leaves_the_table_and_blocks_nobody(spark):
    table = store.VersionedTable(spark, f"{work_dir(spark, 'test-stop')}/t")
    rows = lambda *keys: spark.createDataFrame([(k, 1) for k in keys], "k string, n int")
    store.upsert(table, rows("a", "b"), ["k"], ())
    table.stage(rows("lost"))  # the writer ends here
    assert {r["k"] for r in table.read().collect()} == {"a", "b"}
    store.upsert(table, rows("c"), ["k"], ())
    assert {r["k"] for r in table.read().collect()} == {"a", "b", "c"}


def test_rows_a_moment_over_the_lag_are_late(spark):
    from orderlake.streaming.feeds import late_row_routing

    at = lambda micros: dt.datetime(2021, 3, 31, 8, 0, 0, micros)
    df = spark.createDataFrame([("on time", "2021-03-01 08:00:00", at(0)), ("late", "2021-03-01 08:00:00", at(1))], "order_id string, order_purchase_timestamp string, loaded_at timestamp_ntz")
    assert {r["order_id"]: r["reason"] for r in late_row_routing(df).collect()} == {"on time": None, "late": "late"}


def test_build_warehouse_twice_gives_same_tables(spark, small_dir):
    from orderlake.plans.etl import build_warehouse

    a, b = work_dir(spark, "test-wh-a"), work_dir(spark, "test-wh-b")
    build_warehouse(jobs.star(spark, small_dir), a)
    build_warehouse(jobs.star(spark, small_dir), b)
    for t in ("dim_customers", "dim_products", "dim_sellers", "dim_date", "fact_orders", "fact_order_items"):
        assert sorted(spark.read.parquet(f"{a}/{t}").collect()) == sorted(spark.read.parquet(f"{b}/{t}").collect())


def test_identity_components_on_landed_rows(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/customers.parquet")
    rows = [(r[0], r[1]) for r in raw.select("customer_id", "customer_unique_id").collect()]
    find = _union_find([(a, "P" + b) for a, b in rows if a and b])
    accounts = {a for a, _ in rows if a}
    groups = {}
    for a in accounts:
        groups.setdefault(find(a), set()).add(a)
    got = {r["customer_id"]: r for r in jobs.customer_identity_components(spark, small_dir).collect()}
    assert set(got) == accounts
    for members in groups.values():
        persons = {b for a, b in rows if a in members and b}
        for a in members:
            assert (got[a]["component_id"], got[a]["component_size"], got[a]["person_ids"]) == (min(members), len(members), len(persons))


def test_sample_and_quantile_bounds_on_landed_data(spark, data_root):
    d = f"{data_root}/sf0.01"
    s = jobs.star(spark, d)
    n = {r[0]: r[1] for r in s.fact_orders().groupBy("order_status").count().collect()}
    k = {r[0]: r[1] for r in jobs.sample_orders_stratified(spark, d).groupBy("order_status").count().collect()}
    for status, count in n.items():
        assert abs(k.get(status, 0) - 0.01 * count) <= 4 * math.sqrt(0.01 * count) + 2
    delivered = s.orders.filter((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull()).select("order_id", "delivery_days")
    pairs = s.items.select("seller_key", "order_id").distinct().join(delivered, "order_id").join(s.dim_sellers.select("seller_key", "seller_id"), "seller_key")
    values = {}
    for r in pairs.select("seller_id", "delivery_days").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["seller_id"]: r for r in jobs.approx_delivery_days_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for seller, v in values.items():
        v.sort()
        size, tol = len(v), max(1, 0.01 * len(v))
        assert got[seller]["n_orders"] == size
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            ranks = [i + 1 for i, y in enumerate(v) if y == got[seller][col]]
            assert ranks and min(abs(r - math.ceil(q * size)) for r in ranks) <= tol


def test_identity_cohort_uses_union_find_groups(spark, small_dir):
    from orderlake.operators import metrics

    raw = spark.read.parquet(f"{small_dir}/customers.parquet")
    rows = [(r[0], r[1]) for r in raw.select("customer_id", "customer_unique_id").collect()]
    find = _union_find([(a, "P" + b) for a, b in rows if a and b])
    accounts = sorted({a for a, _ in rows if a})
    groups = {}
    for a in accounts:
        groups.setdefault(find(a), []).append(a)
    mapping = spark.createDataFrame([(a, min(m)) for m in groups.values() for a in m], "customer_id string, component_id string")
    s = jobs.star(spark, small_dir)
    expected = metrics.customer_cohort(s.orders, s.dim_customers, "component_id", mapping)
    assert sorted(jobs.customer_cohort_by_identity(spark, small_dir).collect()) == sorted(expected.collect())


def test_runs_into_the_same_tables_keep_every_surrogate_key(spark, small_dir):
    from orderlake.operators.warehouse import SURROGATE_KEYS
    from orderlake.plans.etl import run_days

    early = {"run_ts": "2020-07-01", "as_of": "2020-06-30", "landed_before": "2020-07-01"}
    late = {"run_ts": jobs.RUN_TS, "as_of": jobs.AS_OF}
    rows = run_days(spark, small_dir, work_dir(spark, "test-days"), [early, late, late | {"run_ts": "2022-01-02"}]).collect()
    found = {(r["run_no"], r["table_name"]): (r["rows"], r["kept_keys"]) for r in rows}
    assert len(found) == 3 * 16
    for name in {name for _, name in found}:
        first, second, third = (found[n, name] for n in (1, 2, 3))
        assert third[0] == second[0] >= first[0] > 0
        expected = (0, first[0], second[0]) if name in SURROGATE_KEYS else (None, None, None)
        assert (first[1], second[1], third[1]) == expected


def test_new_keys_are_unused_and_a_repeated_run_gives_the_same(spark):
    from orderlake.plans.keys import KeyBook

    folder = work_dir(spark, "test-keys")
    ids = lambda first, last: spark.range(first, last).selectExpr("cast(id % 40 AS string) AS a", "cast(id AS int) AS b")
    keys = lambda df: {(r["a"], r["b"]): r["key"] for r in df.collect()}
    seen = {}
    for run, rows in (("one", ids(0, 6000)), ("two", ids(3000, 9000)), ("two", ids(3000, 9000)), ("three", ids(0, 12000))):
        numbered = KeyBook(spark, folder, run).number(rows, ["a", "b"], "key")
        KeyBook(spark, folder, run).remember(numbered, ["a", "b"], "key")
        found = keys(numbered)
        assert len(found) == rows.count() and all(found[i] == k for i, k in seen.items() if i in found)
        seen |= found
        assert len(set(seen.values())) == len(seen)
    assert len(seen) == 12000


def test_stored_metrics_are_upserted_and_repeat_without_change(spark, small_dir):
    tables = work_dir(spark, "test-metric-tables")
    early = jobs.daily_revenue(spark, small_dir, as_of="2021-03-01", tables=tables).count()
    first = jobs.daily_revenue(spark, small_dir, as_of="2021-06-30", tables=tables).collect()
    assert len(first) == early  # the later window lies within the stored one
    assert sorted(jobs.daily_revenue(spark, small_dir, tables=tables).collect()) == sorted(first)


def test_cleaning_reports_its_rows(spark, odd_dir):
    from orderlake.sources.landed import read_raw

    folder = work_dir(spark, "test-clean-report")
    cleaned = {"purchase_orders": jobs.clean_orders, "order_lines": jobs.clean_order_items, "customers": jobs.clean_customers, "products": jobs.clean_products}
    expected = sorted((read_raw(spark, odd_dir, table).count(), clean(spark, odd_dir, folder).count()) for table, clean in cleaned.items())
    report = spark.read.parquet(folder).collect()
    assert sorted((r["input_rows"], r["output_rows"]) for r in report) == expected
    assert all(r["dropped_rows"] == r["input_rows"] - r["output_rows"] for r in report)


def test_staging_keeps_its_old_rows_when_a_load_fails(spark):
    from orderlake.plans.etl import load_staging

    folder = work_dir(spark, "test-staging")
    load_staging({"a": spark.range(3), "b": spark.range(4)}, folder)
    failing = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("bad row")).cast("long")).otherwise(F.col("id")))
    report = {r["table_name"]: (r["rows_loaded"], r["status"]) for r in load_staging({"a": failing, "b": spark.range(0)}, folder).collect()}
    assert report == {"a": (0, "failed"), "b": (0, "success")}
    assert [store.VersionedTable(spark, f"{folder}/{t}").read().count() for t in "ab"] == [3, 4]


def test_known_keys_are_found_without_a_join(spark):
    from orderlake.plans.keys import KeyBook
    from orderlake.session import work_dir

    folder, rows = work_dir(spark, "test-book"), spark.range(50).selectExpr("concat('n', id) AS n")
    first = KeyBook(spark, folder, "one").number(rows, ["n"], "key")
    KeyBook(spark, folder, "one").remember(first, ["n"], "key")
    again = KeyBook(spark, folder, "two").number(rows.union(spark.createDataFrame([("new",)], "n string")), ["n"], "key")
    assert "Join" not in again._jdf.queryExecution().toString()
    assert first.exceptAll(again).isEmpty() and again.select("key").distinct().count() == 51
    KeyBook(spark, folder, "two").remember(again, ["n"], "key")
    assert [r["n"] for r in spark.read.parquet(f"{folder}/key/two").collect()] == ["new"]
