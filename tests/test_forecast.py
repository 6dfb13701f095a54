"""Demand forecasts against what was sold afterwards."""

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators import forecast


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, data_root, folder):
    data_dir, first = f"{data_root}/{folder}", "2021-04-05"
    s = jobs.star(spark, data_dir)
    sold = forecast.weekly_units(s.items, s.orders, s.dim_products, "2021-06-28")
    actual = {(r["category_name"], str(r["week_start"])): r["units"] for r in sold.where(F.col("week_start") >= "2021-03-29").collect()}
    found = jobs.category_demand_forecast(spark, data_dir).collect()
    categories = {r["category_name"] for r in found}
    assert len(found) == 12 * len(categories) == len({(r["category_name"], r["week_start"]) for r in found})
    assert {str(r["week_start"]) for r in found} == {str(r["week_start"]) for r in sold.where(F.col("week_start") >= first).select("week_start").distinct().collect()}
    errors = [(r["predicted_units"] - actual[r["category_name"], str(r["week_start"])]) ** 2 for r in found]
    naive = [(actual[r["category_name"], "2021-03-29"] - actual[r["category_name"], str(r["week_start"])]) ** 2 for r in found]
    assert all(r["predicted_units"] >= 0 for r in found)
    assert sum(errors) <= 0.75 * sum(naive)


def test_short_and_empty_pasts(spark):
    weekly = spark.createDataFrame([("a", f"2021-01-{4 + 7 * i:02}", float(i)) for i in range(3)], "category_name string, week_start string, units double")
    weekly = weekly.withColumn("week_start", F.to_date("week_start"))
    assert [(str(r["week_start"]), r["predicted_units"]) for r in forecast.demand_forecast(weekly, 2).orderBy("week_start").collect()] == [("2021-01-25", 1.0), ("2021-02-01", 1.0)]
    assert forecast.demand_forecast(weekly.limit(0)).count() == 0
