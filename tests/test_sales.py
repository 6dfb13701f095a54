"""Joins of sold lines that split hot keys and huge orders, against plain restatements."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators import history, sales


@pytest.mark.parametrize("hot_rows", [20, 1_000_000])
def test_as_of_join_equals_brute_force_with_hot_keys(spark, hot_rows):
    draw = random.Random(9)
    # Key 0 holds a third of all facts; some facts have an unknown key, no key or no time.
    facts = [(i, 0 if i % 3 == 0 else draw.choice([1, 2, 3, 9, None]), draw.choice([None, *range(40)])) for i in range(600)]
    begins = {0: [5, 10, 11, 30], 1: [0], 2: [39, 50], 3: [7, 8]}
    versions = [(k, f"{k}-{b}", b, (bs + [None])[i + 1]) for k, bs in begins.items() for i, b in enumerate(bs)]

    def version(key, at):
        if key not in begins or at is None:
            return None
        return f"{key}-{max((b for b in begins[key] if b <= at), default=begins[key][0])}"

    f = spark.createDataFrame(facts, "id int, key int, at int").repartition(4)
    v = spark.createDataFrame(versions, "key int, name string, valid_from int, valid_to int")
    joined = history.as_of_join(f, v, "key", "at", hot_rows)
    assert joined.columns == ["id", "key", "at", "name"]
    assert sorted((r["id"], r["name"]) for r in joined.collect()) == [(i, version(k, at)) for i, k, at in facts]


def test_pairs_of_a_huge_order_are_counted_in_blocks(spark):
    draw = random.Random(4)
    orders = {"huge": [f"p{i:03}" for i in range(90)]} | {f"o{i}": draw.sample([f"p{i:03}" for i in range(90)], draw.randint(1, 6)) for i in range(60)}
    items = spark.createDataFrame([(o, p) for o, products in orders.items() for p in [*products, products[0]]], "order_id string, product_id string")
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    each = Counter(p for products in orders.values() for p in products)
    found = sales.products_bought_together(items, block=7).collect()
    assert {(r["product_a"], r["product_b"]): r["orders_together"] for r in found} == together and len(found) == len(together)
    for r in found:
        assert (r["orders_a"], r["orders_b"]) == (each[r["product_a"]], each[r["product_b"]])
        assert r["lift"] == pytest.approx(r["orders_together"] * len(orders) / (r["orders_a"] * r["orders_b"]))


def test_audit_adds_up_to_the_landed_lines_and_the_category_report(spark, odd_dir):
    from orderlake.sources.landed import read_raw

    audit = {r["outcome"]: r for r in jobs.reported_revenue_audit(spark, odd_dir).collect()}
    assert sorted(audit) == sorted(sales.OUTCOMES)
    assert sum(r["rows"] for r in audit.values()) == read_raw(spark, odd_dir, "order_lines").count()
    units, revenue = jobs.category_performance(spark, odd_dir).agg(F.sum("units_sold"), F.sum("gross_revenue")).first()
    assert (audit["reported"]["rows"], audit["reported"]["value"]) == (units, revenue)
