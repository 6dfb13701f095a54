"""Incremental maintenance of the full-history daily revenue table.

State kept between landing batches (all below one folder):

- `order_facts`: per order, as of the last applied batch, its purchase date, status, item
  totals and whether its customer account is known; one part per purchase month, so a
  batch rewrites only the months it touches;
- `daily`: the stored daily revenue table, one row per calendar day.

A batch recomputes the facts of the orders it touches (new order versions, new or
re-sent lines, or the first landed account of the buyer) from the rows landed so far,
then rewrites only the report dates those orders had before or have now, plus
calendar days that the batch adds. Untouched dates keep their stored rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import latest_per_key, split_by_key
from ..operators import cleaning, metrics
from ..operators.warehouse import ORDER_STATE_COLUMNS, calendar
from ..session import stored
from .store import PartSet, VersionedTable


FACT_SCHEMA = (
    "order_id string, purchase_date date, order_status string, customer_id string, customer_known boolean, "
    "total_revenue decimal(18,2), total_freight decimal(18,2), total_order_value decimal(18,2)"
)


def known_accounts(customers_raw: DataFrame) -> DataFrame:
    """Ids of the accounts that landed with a person."""
    return cleaning.normalize_columns(customers_raw).filter(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()).select("customer_id")


def order_facts_for(orders_raw: DataFrame, lines_raw: DataFrame, customers_raw: DataFrame, order_ids: DataFrame | None) -> DataFrame:
    """Per-order facts from landed rows, restricted to `order_ids` when given."""
    o = cleaning.clean_orders(orders_raw)
    li = cleaning.clean_order_items(lines_raw)
    if order_ids is not None:
        o, li = (split_by_key(rows, order_ids, "order_id")[1] for rows in (o, li))
    latest = latest_per_key(o.select(*ORDER_STATE_COLUMNS), ["order_id"])
    lines = latest_per_key(li, ["order_id", "order_item_id"])
    totals = lines.groupBy("order_id").agg(
        F.sum("price").cast("decimal(18,2)").alias("total_revenue"), F.sum("freight_value").cast("decimal(18,2)").alias("total_freight")
    )
    known = known_accounts(customers_raw)
    if order_ids is not None:
        latest = stored(latest, "touched-orders")
        known = split_by_key(known, latest, "customer_id")[1]
    known = known.distinct().withColumn("_known", F.lit(True))
    facts = latest.join(totals, "order_id", "left").join(known, "customer_id", "left")
    return facts.select(
        "order_id",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        "order_status",
        "customer_id",
        F.coalesce("_known", F.lit(False)).alias("customer_known"),
        "total_revenue",
        "total_freight",
        (F.col("total_revenue") + F.col("total_freight")).cast("decimal(18,2)").alias("total_order_value"),
    )


def _as_fact_frame(facts: DataFrame) -> DataFrame:
    """Shape per-order facts for `metrics.daily_revenue_days` (distinct customers by id)."""
    return facts.select(
        F.date_format("purchase_date", "yyyyMMdd").cast("int").alias("order_date_key"),
        "order_status",
        "total_revenue",
        "total_freight",
        "total_order_value",
        F.when(F.col("customer_known"), F.col("customer_id")).alias("customer_key"),
    )


def _span(orders_raw: DataFrame) -> DataFrame:
    o = cleaning.clean_orders(orders_raw)
    d = o.select(F.explode(F.array(F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date"))).alias("d"))
    return d.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


class DailyRevenueState:
    """The stored daily revenue table and the per-order state behind it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.facts = PartSet(spark, f"{folder}/order_facts")
        self.daily = VersionedTable(spark, f"{folder}/daily")

    def _write(self, facts: DataFrame) -> dict[str, str]:
        return self.facts.write_split(facts.withColumn("purchase_month", F.trunc("purchase_date", "month")), "purchase_month", keep=False)

    def _read(self, *months: str) -> DataFrame:
        """The facts of some purchase months."""
        found = self.facts.read(*months)
        return self.spark.createDataFrame([], FACT_SCHEMA) if found is None else found

    def build(self, raw: Mapping[str, DataFrame]) -> None:
        """Compute the state from scratch over the given landed rows."""
        facts = order_facts_for(raw["purchase_orders"], raw["order_lines"], raw["customers"], None)
        self.facts.commit(dict.fromkeys(self.facts.parts) | self._write(facts))
        span = _span(raw["purchase_orders"])
        days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
        self.daily.publish(metrics.daily_revenue_days(_as_fact_frame(self._read(*self.facts.parts)), calendar(days)))

    def apply(self, landed_so_far: Mapping[str, DataFrame], batch: Mapping[str, DataFrame]) -> None:
        """Apply one landing batch. `landed_so_far` includes the batch's rows.

        The calendar only grows: its new days are the days between the stored
        first and last report date and the batch's own dates that the stored table
        lacks. Tables of touched orders and dates are stored, so that joins with them are planned by
        their real size.
        """
        facts, daily = self._read(*self.facts.parts), self.daily.read()
        accounts = stored(known_accounts(batch["customers"]).distinct(), "landed-accounts")
        waiting = split_by_key(facts.where("NOT customer_known"), accounts, "customer_id")[1]
        touched = batch["purchase_orders"].select("order_id").unionByName(batch["order_lines"].select("order_id")).unionByName(waiting.select("order_id"))
        touched = stored(touched.filter(F.col("order_id").isNotNull()).distinct(), "touched-ids")
        fresh = order_facts_for(*(landed_so_far[t] for t in ("purchase_orders", "order_lines", "customers")), touched)
        fresh = stored(fresh, "touched-facts")

        span = daily.select(F.col("report_date").alias("d")).unionByName(
            cleaning.clean_orders(batch["purchase_orders"]).select(F.explode(F.array(F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date"))).alias("d"))
        ).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        calendar_days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("purchase_date"))
        new_days = calendar_days.join(daily.select(F.col("report_date").alias("purchase_date")), "purchase_date", "left_anti")
        changed = split_by_key(facts, touched, "order_id")[1].select("purchase_date").unionByName(fresh.select("purchase_date"))
        changed = stored(changed.distinct(), "changed-dates")
        dates = stored(changed.join(calendar_days, "purchase_date", "left_semi").unionByName(new_days).distinct(), "report-dates")

        months = lambda days: {str(r[0] or "null") for r in days.select(F.trunc("purchase_date", "month")).distinct().collect()}  # one value per month
        if names := months(changed):
            kept = split_by_key(self._read(*names), touched, "order_id")[0]
            self.facts.commit(dict.fromkeys(names) | self._write(kept.unionByName(fresh)))
        relevant = self._read(*months(dates)).join(dates, "purchase_date", "left_semi")
        rows = metrics.daily_revenue_days(_as_fact_frame(relevant), calendar(dates.select(F.col("purchase_date").alias("full_date"))))
        kept = daily.join(dates.select(F.col("purchase_date").alias("report_date")), "report_date", "left_anti")
        self.daily.publish(kept.unionByName(rows))


def apply_landing_days(spark: SparkSession, raw: Mapping[str, DataFrame], folder: str, start: str, days_per_batch: int = 1) -> VersionedTable:
    """Build the state from rows landed before `start`, then apply the later rows
    one landing batch (of `days_per_batch` landing days) at a time."""
    tables = ("purchase_orders", "order_lines", "customers")
    state = DailyRevenueState(spark, folder)
    begin = F.lit(start).cast("timestamp_ntz")
    state.build({t: raw[t].filter(F.col("loaded_at") < begin) for t in tables})
    days = sorted(
        r[0]
        for r in raw["purchase_orders"].select(F.to_date("loaded_at").alias("d"))
        .unionByName(raw["order_lines"].select(F.to_date("loaded_at").alias("d")))
        .unionByName(raw["customers"].select(F.to_date("loaded_at").alias("d")))
        .filter(F.col("d") >= F.lit(start).cast("date"))
        .distinct()
        .collect()
    )
    for i in range(0, len(days), days_per_batch):
        first, last = days[i], days[min(i + days_per_batch, len(days)) - 1]
        lo, hi = F.lit(first).cast("timestamp_ntz"), F.date_add(F.lit(last), 1).cast("timestamp_ntz")
        upto = {t: raw[t].filter(F.col("loaded_at") < hi) for t in tables}
        batch = {t: raw[t].filter((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi)) for t in tables}
        state.apply(upto, batch)
    return state.daily
