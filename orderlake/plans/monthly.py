"""The item fact by purchase month, kept up to date month by month.

Newly landed rows change the lines of some orders, and these change some months: the month
that an order had, and the one it has now. Only those months are written anew, all of them
become current in one commit, and the files of the others stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import month_start
from ..operators import cleaning
from ..operators.warehouse import latest_items, latest_orders
from ..session import stored
from .store import PartSet


def monthly_rows(landed: Mapping[str, DataFrame], order_ids: DataFrame | None = None) -> DataFrame:
    """Current order lines with money and the purchase month of their order, null where it is unknown."""
    orders, lines = cleaning.clean_orders(landed["purchase_orders"]), cleaning.clean_order_items(landed["order_lines"])
    if order_ids is not None:
        orders, lines = (df.join(order_ids, "order_id", "left_semi") for df in (orders, lines))
    months = latest_orders(orders).select("order_id", month_start("order_purchase_timestamp").alias("order_month"))
    rows = latest_items(lines).select("order_id", "order_item_id", "price", "freight_value", F.col("total_item_value").alias("total_value"))
    return rows.join(months, "order_id", "left")


class MonthlyFacts:
    """The stored fact, one part per month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.months = spark, PartSet(spark, folder)

    def read(self) -> DataFrame | None:
        return self.months.read(*self.months.parts)

    def build(self, landed: Mapping[str, DataFrame]) -> None:
        """Store all months of the rows landed so far."""
        self.months.commit(dict.fromkeys(self.months.parts) | self.months.write_split(monthly_rows(landed), "order_month"))

    def apply(self, landed: Mapping[str, DataFrame], batch: Mapping[str, DataFrame]) -> DataFrame:
        """Apply newly landed rows; `landed` holds all rows so far, `batch` the new ones.

        Returns per month its `rows_before` and `rows_after`, the `changed_rows` that it did not hold
        before, and whether it was `rewritten`. Applying the same rows again rewrites nothing.
        """
        ids = batch["purchase_orders"].select("order_id").union(batch["order_lines"].select("order_id"))
        touched = stored(ids.where("order_id IS NOT NULL").distinct(), "touched-orders")
        fresh = stored(monthly_rows(landed, touched), "touched-lines")
        before = self.read()
        before = fresh.limit(0) if before is None else before.select(fresh.columns)
        old = before.join(touched, "order_id", "left_semi")
        added = fresh.exceptAll(old).groupBy("order_month").agg(F.count(F.lit(1)).alias("changed_rows"))
        lost = old.exceptAll(fresh).select("order_month").distinct().withColumn("changed_rows", F.lit(0))
        changes = added.unionByName(lost).groupBy("order_month").agg(F.max("changed_rows").alias("changed_rows"), F.lit(True).alias("rewritten"))
        changes = stored(changes, "changed-months")
        count = lambda rows, name: rows.groupBy("order_month").agg(F.count(F.lit(1)).alias(name))
        counts = stored(count(before, "rows_before"), "month-rows")

        names = {str(r.order_month or "null") for r in changes.select("order_month").collect()}  # a few months
        if names:
            in_months = lambda rows: rows.where(F.coalesce(F.col("order_month").cast("string"), F.lit("null")).isin(*names))
            kept = self.months.read(*names)
            rows = in_months(fresh)
            if kept is not None:
                rows = kept.select(fresh.columns).join(touched, "order_id", "left_anti").unionByName(rows)
            self.months.commit(dict.fromkeys(names) | self.months.write_split(rows, "order_month"))
        now = self.read()
        after = count(fresh.limit(0) if now is None else now, "rows_after")
        found = counts.withColumn("rows_after", F.lit(0)).unionByName(after.withColumn("rows_before", F.lit(0)))
        found = found.groupBy("order_month").agg(F.max("rows_before").alias("rows_before"), F.max("rows_after").alias("rows_after")).alias("f")
        joined = found.join(changes.alias("c"), F.col("f.order_month").eqNullSafe(F.col("c.order_month")), "left")
        return joined.select("f.order_month", "rows_before", "rows_after", F.coalesce("changed_rows", F.lit(0)).cast("bigint").alias("changed_rows"), F.coalesce("rewritten", F.lit(False)).alias("rewritten"))
