"""Weekly demand per product category, forecast by one regression over all categories.

Every week of the past is an origin from which the next weeks were once unknown. The model
learns from all of them at once how far recent, seasonal and long-run levels tell what
follows, so categories with few sales borrow from the others.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import date_of_key
from ..session import stored

# Weeks averaged into the levels that forecasts are made of.
SPANS = (4, 12, 26, 52)


def weekly_units(items: DataFrame, orders: DataFrame, dim_products: DataFrame, until: str) -> DataFrame:
    """Units sold per category and week (from Monday) before `until`, weeks without sales included."""
    week = F.to_date(F.date_trunc("week", date_of_key("order_date_key")))
    dated = orders.where("order_date_key IS NOT NULL").select("order_id", week.alias("week_start")).where(F.col("week_start") < F.lit(until).cast("date"))
    categories = dim_products.select("product_key", "category_name")
    sold = stored(items.join(dated, "order_id").join(categories, "product_key").groupBy("category_name", "week_start").agg(F.count(F.lit(1)).alias("units")), "weekly-units")
    span = sold.agg(F.min("week_start").alias("first")).where("first IS NOT NULL")
    weeks = span.select(F.explode(F.sequence("first", F.date_sub(F.lit(until).cast("date"), 7), F.expr("interval 7 days"))).alias("week_start"))
    # Some dozens of categories by some hundreds of weeks.
    every = sold.select("category_name").distinct().join(F.broadcast(weeks))
    return every.join(sold, ["category_name", "week_start"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("double"))


def demand_forecast(weekly: DataFrame, horizon: int = 12) -> DataFrame:
    """Expected units per category for each of the `horizon` weeks after the last one of `weekly`.

    Rows are weighted so that large categories do not drown the small ones. Forecasts are
    never negative. An empty table gives an empty result.
    """
    in_order = Window.partitionBy("category_name").orderBy("week_start")
    levels = {f"mean_{n}": F.avg("units").over(in_order.rowsBetween(1 - n, 0)) for n in SPANS}
    ahead = F.array(*(F.lead("units", h).over(in_order) for h in range(1, horizon + 1)))
    origins = weekly.withColumns(levels | {"ahead": ahead, "age": F.row_number().over(in_order), "last": F.lead("units").over(in_order).isNull()})
    rows = origins.select("*", F.posexplode("ahead").alias("step", "target")).withColumn("weight", 1 / (1 + F.col(f"mean_{SPANS[-1]}")))
    features = VectorAssembler(inputCols=list(levels), outputCol="features")
    rows = stored(features.transform(rows).select("category_name", "week_start", "step", "target", "features", "weight", "age", "last", f"mean_{SPANS[1]}"), "demand-rows")
    known = rows.where(F.col("target").isNotNull() & (F.col("age") >= SPANS[1]))
    wanted = rows.where("last")
    if known.isEmpty():  # too short a past to learn from: the mean of the last weeks
        predicted = wanted.withColumn("prediction", F.col(f"mean_{SPANS[1]}"))
    else:
        predicted = LinearRegression(labelCol="target", weightCol="weight", regParam=0.01, elasticNetParam=0.0).fit(known).transform(wanted)
    week = F.date_add("week_start", (7 * (F.col("step") + 1)).cast("int"))
    return predicted.select("category_name", week.alias("week_start"), F.greatest("prediction", F.lit(0.0)).alias("predicted_units"))
