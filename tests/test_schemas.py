"""Typed staging tables and strict CSV types on made-up rows."""

import json

import pytest

from orderlake.plans.etl import load_typed_staging
from orderlake.plans.store import VersionedTable
from orderlake.session import work_dir


def test_misfits_become_null_and_are_logged_with_their_key(spark):
    rows = [("o1", 1, "card", 1, "12.345"), ("o1", 2, "x" * 31, 2, "12,50"), ("o" * 51, 3, None, None, "100000000"), (None, 4, "card", 1, None)]
    payments = spark.createDataFrame(rows, "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value string")
    folder = work_dir(spark, "test-typed")
    report = {r["column_name"]: (r["rows"], r["filled"], r["misfits"]) for r in load_typed_staging({"order_payments": payments}, folder, "2022-01-01 00:00:00").collect()}
    assert report == {
        "order_id": (4, 2, 1), "payment_sequential": (4, 4, 0), "payment_type": (4, 2, 1),
        "payment_installments": (4, 3, 0), "payment_value": (4, 1, 2), "loaded_at": (4, 4, 0),
    }
    log = {(r["column_name"], r["value"], json.loads(r["row_key"])["payment_sequential"]) for r in VersionedTable(spark, f"{folder}/misfits").read().collect()}
    assert log == {("payment_type", "x" * 31, 2), ("payment_value", "12,50", 2), ("order_id", "o" * 51, 3), ("payment_value", "100000000", 3)}
    staged = {r["payment_sequential"]: r for r in VersionedTable(spark, f"{folder}/order_payments").read().collect()}
    assert str(staged[1]["payment_value"]) == "12.35" and staged[2]["payment_type"] is None and str(staged[3]["loaded_at"]) == "2022-01-01 00:00:00"
