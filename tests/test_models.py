"""Held-out quality of the learned models and the shape of the segments."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake import jobs


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def auc(y: np.ndarray, p: np.ndarray) -> float:
    ranks = pd.Series(p).rank().to_numpy()
    pos, neg = (y == 1).sum(), (y == 0).sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def labels(spark, d):
    o = jobs.star(spark, d).orders
    return o.select("order_id", (~F.col("is_delivered_on_time")).cast("int").alias("late"), "delivery_days", F.to_date("order_purchase_timestamp").alias("bought"), "order_status")


def test_late_delivery_auc(spark, mid_dir):
    out = jobs.late_delivery_classifier(spark, mid_dir)
    pdf = out.join(labels(spark, mid_dir), "order_id").toPandas()
    assert out.count() == len(pdf) > 0
    assert pdf.late_probability.between(0, 1).all()
    assert auc(pdf.late.to_numpy(), pdf.late_probability.to_numpy()) >= 0.65


def test_delivery_days_beat_the_mean(spark, mid_dir):
    lab = labels(spark, mid_dir)
    pdf = jobs.delivery_days_regression(spark, mid_dir).join(lab, "order_id").toPandas()
    train = lab.filter("order_status = 'delivered' AND delivery_days IS NOT NULL AND bought < DATE'2020-10-01'")
    mean = train.agg(F.avg("delivery_days")).first()[0]
    assert (pdf.predicted_days >= 0).all()
    model = np.abs(pdf.predicted_days - pdf.delivery_days).mean()
    baseline = np.abs(mean - pdf.delivery_days).mean()
    assert model <= 0.9 * baseline


def test_category_imputation_beats_majority(spark, mid_dir):
    out = jobs.category_imputation(spark, mid_dir)
    products = jobs.clean_products(spark, mid_dir).select("product_id", "product_category_name", "loaded_at")
    held = out.filter("is_holdout").join(products, "product_id").toPandas()
    train = products.filter("product_id IS NOT NULL AND product_category_name NOT IN ('unknown', '') AND loaded_at < TIMESTAMP'2021-01-01'").toPandas()
    majority = train.product_category_name.value_counts().index[0]
    seen = set(train.product_category_name)
    assert set(out.toPandas().predicted_category) <= seen
    accuracy = (held.predicted_category == held.product_category_name).mean()
    assert accuracy >= 1.5 * (held.product_category_name == majority).mean()


def test_segments_cover_every_person(spark, small_dir):
    seg = jobs.customer_segments_kmeans(spark, small_dir)
    rfm = jobs.customer_rfm(spark, small_dir)
    assert seg.count() == rfm.count()
    assert seg.select("segment").distinct().count() <= 4


def test_purchase_features_are_computed_once(spark, small_dir):
    # Training passes over them dozens of times.
    plan = jobs._purchase_features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
