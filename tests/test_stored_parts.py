"""Tables and months that change together."""

from datetime import datetime

import pytest

from orderlake import jobs
from orderlake.functions.ordering import split_by_key
from orderlake.operators import history
from orderlake.plans.incremental import DailyRevenueState
from orderlake.plans.monthly import MonthlyFacts, monthly_rows
from orderlake.plans.store import PartSet, WriteConflict, merge_landing_days
from orderlake.session import work_dir
from orderlake.sources.landed import RAW_SCHEMAS, landed_before, landed_from, read_raw


def test_parts_change_together_or_not_at_all(spark):
    folder = work_dir(spark, "test-parts")
    tables = PartSet(spark, folder)
    assert tables.read("a") is None and tables.tag is None
    tables.commit({"a": tables.write(spark.range(3)), "b": tables.write(spark.range(5))}, 7)
    late = PartSet(spark, folder)
    tables.write(spark.range(9))  # a writer that stops before its commit
    assert PartSet(spark, folder).read("a").count() == 3
    tables.commit({"a": tables.write(spark.range(4))}, 8)
    now = PartSet(spark, folder)
    assert (now.read("a").count(), now.read("b").count(), now.read("a", "b").count(), now.tag) == (4, 5, 9, 8)
    assert now.parts["b"] == late.parts["b"]
    with pytest.raises(WriteConflict):
        late.commit({"b": None}, 8)


def test_later_rows_rewrite_the_months_they_change_only(spark, small_dir):
    landed = {t: read_raw(spark, small_dir, t) for t in ("purchase_orders", "order_lines")}
    facts = MonthlyFacts(spark, work_dir(spark, "test-months"))
    facts.build({t: landed_before(df, "2021-06-01") for t, df in landed.items()})
    files = dict(facts.months.parts)
    late = {t: landed_from(df, "2021-06-01") for t, df in landed.items()}
    report = {str(r["order_month"] or "null"): r["rewritten"] for r in facts.apply(landed, late).collect()}
    assert {m for m, folder in facts.months.parts.items() if files.get(m) != folder} == {m for m, new in report.items() if new and m in facts.months.parts}
    assert any(report.values()) and not all(report.values())
    expected = monthly_rows(landed)
    assert sorted(map(str, facts.read().select(expected.columns).collect())) == sorted(map(str, expected.collect()))
    files = dict(facts.months.parts)
    assert not any(r["rewritten"] for r in facts.apply(landed, late).collect()) and facts.months.parts == files
    whole = jobs.write_partitioned_facts(spark, small_dir).groupBy("order_month").count().collect()
    assert {r["order_month"]: r["count"] for r in whole} == {r["order_month"]: r["count"] for r in facts.read().groupBy("order_month").count().collect()}


def merged_days(spark, monkeypatch, merge):
    """Made-up versions of 50 keys, two of which land again in the last two days; the result, and the rows written by each commit."""
    rows = [(f"k{i}", "old", datetime(2020, 1, 1)) for i in range(50)] + [("k1", "new", datetime(2020, 1, 2)), ("k2", "new", datetime(2020, 1, 3)), ("k99", "new", datetime(2020, 1, 3))]
    written, write = [], PartSet.write
    monkeypatch.setattr(PartSet, "write", lambda self, df: written.append(df.count()) or write(self, df))
    tables = PartSet(spark, work_dir(spark, "test-days"))
    found = merge_landing_days(tables, spark.createDataFrame(rows, "id string, state string, loaded_at timestamp_ntz"), ["id"], merge, 2)
    assert tables.number == 3
    return found, written


def test_a_landing_day_rewrites_only_keys_that_land_again(spark, monkeypatch):
    found, written = merged_days(spark, monkeypatch, lambda stored, batch: history.merge_latest(stored, batch, ["id"]))
    assert written == [2, 3]
    assert {r["id"]: r["state"] for r in found.collect()} == {f"k{i}": "new" if i in (1, 2, 99) else "old" for i in (*range(50), 99)}


def test_a_landing_day_rewrites_only_histories_that_go_on(spark, monkeypatch):
    def merge(stored, batch):
        return history.scd2_history(batch, "id", ["state"]) if stored is None else history.scd2_merge(stored, batch, "id", ["state"])

    found, written = merged_days(spark, monkeypatch, merge)
    assert written == [3, 5]
    assert sorted(r["state"] for r in found.where("id IN ('k1', 'k2')").collect()) == ["new", "new", "old", "old"] and found.count() == 53


def test_a_landing_batch_rewrites_only_the_months_of_its_orders(spark):
    # Made-up rows: order a is sent again, and the account of c's buyer lands after the order.
    order = lambda order_id, buyer, month, landed: (order_id, buyer, "delivered", f"2020-0{month}-05 10:00:00", None, None, None, None, datetime(2020, landed, 6))
    account = lambda buyer, landed: (buyer, f"person {buyer}", "1", "town", "ST", datetime(2020, landed, 6))
    table = lambda name, rows: spark.createDataFrame(rows, RAW_SCHEMAS[name])
    first = {"purchase_orders": table("purchase_orders", [order("a", "x", 1, 1), order("b", "x", 2, 2), order("c", "y", 3, 3)]), "order_lines": table("order_lines", []), "customers": table("customers", [account("x", 1)])}
    later = {"purchase_orders": table("purchase_orders", [order("a", "x", 1, 4)]), "order_lines": table("order_lines", [("a", 1, "p", "s", None, "5", "1", datetime(2020, 4, 6))]), "customers": table("customers", [account("y", 4), account("x", 4)])}
    state = DailyRevenueState(spark, work_dir(spark, "test-revenue"))
    state.build(first)
    before = dict(state.facts.parts)
    state.apply({name: rows.unionByName(later[name]) for name, rows in first.items()}, later)
    assert {month for month, folder in state.facts.parts.items() if before[month] != folder} == {"2020-01-01", "2020-03-01"}
    found = {r["report_date"].month: (r["total_orders"], int(r["gross_revenue"]), r["unique_customers"]) for r in state.daily.read().where("total_orders > 0").collect()}
    assert found == {1: (1, 5, 1), 2: (1, 0, 1), 3: (1, 0, 1)} and state.daily.read().count() == 61


def test_rows_are_split_by_key_exactly(spark):
    rows = spark.range(20000).selectExpr("IF(id % 7 = 0, NULL, concat('k', id % 9000)) AS k", "id")
    wanted = spark.createDataFrame([(f"k{i}",) for i in (*range(0, 9000, 3), 5, 5)] + [(None,)], "k string")
    others, found = split_by_key(rows, wanted, "k")
    keys = {f"k{i}" for i in (*range(0, 9000, 3), 5)}
    everything = [tuple(r) for r in rows.collect()]
    assert sorted(r["id"] for r in found.collect()) == [i for k, i in everything if k in keys]
    assert sorted(r["id"] for r in others.collect()) == [i for k, i in everything if k not in keys]
    assert split_by_key(rows, wanted.limit(0), "k")[0].count() == 20000
