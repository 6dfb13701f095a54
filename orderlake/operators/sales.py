"""Analyses of sold lines: attributes as of the purchase, products bought together,
cancellations, active buyers, odd prices, how reported revenue changed later, and where landed
revenue is lost before it is reported.

They take the enriched facts of `warehouse.Star`: `items` and `orders` with their natural keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import latest_per_key
from ..functions.parsing import date_of_key, month_start, parse_money_or_zero, round_mean
from ..session import stored
from .cleaning import normalize_columns
from .history import as_of_join

# An order with more products is paired in blocks of so many.
BASKET_BLOCK = 500

# Where a landed line ends, in the order in which the outcomes are tested.
OUTCOMES = ["dropped", "superseded", "unknown_order", "no_purchase_date", "not_delivered", "unknown_product", "reported"]


def sales_as_of_purchase(lines: DataFrame, orders: DataFrame, customer_history: DataFrame, product_history: DataFrame) -> DataFrame:
    """Sold lines with the buyer's address and the product's attributes when the order was placed.

    `lines` and `orders` are current states; histories have one validity interval per row.
    A purchase before the first version gets that version.
    """
    bought = orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchased_at"))
    sold = lines.select("order_id", "order_item_id", "product_id", F.col("total_item_value").alias("total_value")).join(bought, "order_id")
    buyers = customer_history.withColumn("customer_valid_from", F.col("valid_from")).drop("is_current")
    products = product_history.withColumn("product_valid_from", F.col("valid_from")).drop("is_current")
    found = as_of_join(as_of_join(sold, buyers, "customer_id", "purchased_at"), products, "product_id", "purchased_at")
    return found.select(
        *("order_id", "order_item_id", "purchased_at", "total_value"),
        *("customer_unique_id", "zip_code_prefix", "city", "state", "customer_valid_from"),
        *("category_name", "weight_g", "product_valid_from"),
    )


def products_bought_together(items: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products that share an order, with how often they do and the lift over chance.

    `items` has an `order_id` and `product_id` per unit sold. The products of an order
    larger than `block` are dealt into blocks, and each pair of blocks is joined on its own, so
    that no task makes all pairs of a huge order.
    """
    baskets = stored(items.select("order_id", "product_id").distinct(), "baskets")
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = baskets.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = dealt.select("order_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("product_a"))
    right = dealt.select("order_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    pairs = left.join(right, ["order_id", "i", "j"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every = sizes.count()
    found = together.join(each.toDF("product_a", "orders_a"), "product_a").join(each.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together") * F.lit(float(every)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def seller_cancellation_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each seller's orders per purchase month that end cancelled or unavailable."""
    ended = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    month = F.trunc(date_of_key("order_date_key"), "month")
    dated = orders.where("order_date_key IS NOT NULL").select("order_id", month.alias("report_month"), ended.alias("ended"))
    sold = items.where("seller_key IS NOT NULL").select("order_id", "seller_id").distinct()
    counts = sold.join(dated, "order_id").groupBy("report_month", "seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if("ended").alias("cancelled_orders")
    )
    rate = round_mean(F.col("cancelled_orders").cast("decimal(18,0)"), F.col("total_orders"), 4)
    return counts.withColumn("cancellation_rate", rate.cast("decimal(6,4)"))


def revenue_audit(landed_lines: DataFrame, clean_lines: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every landed line under the first reason for which the category report leaves it out, or `reported`.

    Lines lost between two steps are counted as the difference of the steps' totals,
    so cleaning and choosing the latest version need no line numbers. All outcomes are present.
    """
    landed = normalize_columns(landed_lines)
    landed = landed.select(F.lit("landed").alias("step"), (parse_money_or_zero("price") + parse_money_or_zero("freight_value")).alias("value"))
    clean = clean_lines.select(F.lit("clean").alias("step"), F.col("total_item_value").alias("value"))
    known = orders.select("order_id", "order_date_key", "order_status", F.lit(True).alias("known"))
    outcome = (
        F.when(F.col("known").isNull(), "unknown_order")
        .when(F.col("order_date_key").isNull(), "no_purchase_date")
        .when(~F.coalesce(F.col("order_status") == "delivered", F.lit(False)), "not_delivered")
        .when(F.col("product_key").isNull(), "unknown_product")
        .otherwise("reported")
    )
    latest = items.join(known, "order_id", "left").select(outcome.alias("step"), F.col("total_value").alias("value"))
    totals = landed.unionByName(clean).unionByName(latest).groupBy("step").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("value").cast("decimal(28,2)")).alias("value"))
    # One row per step from here on.
    of = lambda name, column: F.coalesce(F.sum(F.when(F.col("step") == name, F.col(column))), F.lit(0))
    later = lambda column: F.coalesce(F.sum(F.when(~F.col("step").isin("landed", "clean"), F.col(column))), F.lit(0))
    lost = {"dropped": lambda c: of("landed", c) - of("clean", c), "superseded": lambda c: of("clean", c) - later(c)}
    found = [F.struct(F.lit(name).alias("outcome"), *(lost.get(name, lambda c, name=name: of(name, c))(c).cast(kind).alias(c) for c, kind in (("rows", "bigint"), ("value", "decimal(28,2)")))) for name in OUTCOMES]
    return totals.agg(F.array(*found).alias("found")).select(F.inline("found"))


def suspicious_prices(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Lines whose price is `factor` times the typical price of their product, or a `factor`-th of it, or beyond.

    `lines` is the current state of the order lines. The typical price is the exact median of
    the prices above 0. It is found from the number of lines per product and price,
    so a product with very many lines is as cheap as one with few. Lines without a product, and
    those of products without any price above 0, are left out.
    """
    priced = lines.where("product_id IS NOT NULL AND price > 0").groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("product_id")
    ranked = priced.withColumns({"upto": F.sum("n").over(product.orderBy("price")), "total": F.sum("n").over(product)})
    # With an even number of prices there are two middle ones.
    middle = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("price")))
    middles = ranked.groupBy("product_id").agg(middle(F.expr("(total + 1) div 2")).alias("low"), middle(F.expr("total div 2 + 1")).alias("high"))
    typical = middles.select("product_id", ((F.col("low") + F.col("high")) * F.lit(Decimal("0.5"))).cast("decimal(20,3)").alias("typical_price"))
    far = (F.col("price") >= factor * F.col("typical_price")) | (factor * F.col("price") <= F.col("typical_price"))
    return lines.join(typical, "product_id").where(far).select("order_id", "order_item_id", "product_id", "price", "typical_price")


def _states_by_month(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last version of each key among those landed in a month, `known_on` the first day of the next month."""
    return latest_per_key(rows.withColumn("known_on", F.add_months(month_start("loaded_at"), 1)), [*keys, "known_on"])


def revenue_restatements(orders: DataFrame, lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Delivered revenue of each purchase month as known at the start of every later month.

    `orders` and `lines` hold all cleaned versions; `landed` has the `loaded_at` of all landed rows
    and sets the first and last `known_on`. `restated` is the change since the `known_on` before.

    Instead of computing the facts anew for each month, every order adds its value from
    the month in which it became known, and takes it back when a later version replaces it.
    """
    begin, end = landed.agg(*(F.add_months(month_start(f("loaded_at")), 1) for f in (F.min, F.max))).first()
    by_month = lambda *keys: Window.partitionBy(*keys).orderBy("known_on")

    states = _states_by_month(lines, ["order_id", "order_item_id"])
    before = F.lag("total_item_value", 1, 0).over(by_month("order_id", "order_item_id"))
    changes = states.withColumn("change", F.col("total_item_value") - before).groupBy("order_id", "known_on").agg(F.sum("change").alias("change"))
    values = changes.select(
        "order_id",
        F.sum("change").over(by_month("order_id")).alias("value"),
        F.col("known_on").alias("value_from"),
        F.lead("known_on").over(by_month("order_id")).alias("value_to"),
    )

    versions = _states_by_month(orders, ["order_id"]).withColumn("known_to", F.lead("known_on").over(by_month("order_id")))
    month = month_start("order_purchase_timestamp").alias("report_month")
    delivered = versions.where("order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL").select("order_id", month, "known_on", "known_to")
    spans = delivered.join(values, "order_id").select(
        "report_month", "value", F.greatest("known_on", "value_from").alias("since"), F.least("known_to", "value_to").alias("until")
    )
    spans = spans.where("until IS NULL OR since < until")
    step = lambda at, sign: F.struct(F.col(at).alias("known_on"), F.lit(sign).alias("orders"), (sign * F.col("value")).alias("revenue"))
    steps = spans.select("report_month", F.inline(F.array(step("since", 1), step("until", -1)))).where("known_on IS NOT NULL")
    steps = steps.groupBy("report_month", "known_on").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))

    # One row per pair of months from here on.
    months = orders.select(month).where("report_month IS NOT NULL").distinct()
    first, last = F.greatest(F.add_months("report_month", 1), F.lit(begin).cast("date")), F.lit(end).cast("date")
    shown = months.where(first <= last).select("report_month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("known_on"))
    rows = steps.withColumn("shown", F.lit(False)).unionByName(shown.withColumns({"orders": F.lit(0), "revenue": F.lit(0), "shown": F.lit(True)}))
    rows = rows.groupBy("report_month", "known_on").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.max("shown").alias("shown"))
    known = {c: F.sum(c).over(by_month("report_month")).cast(kind) for c, kind in (("orders", "bigint"), ("revenue", "decimal(18,2)"))}
    known = rows.withColumns(known).where("shown").drop("shown")
    restated = F.col("revenue") - F.lag("revenue").over(by_month("report_month"))
    return known.withColumn("restated", restated.cast("decimal(18,2)"))


def rolling_active_customers(orders: DataFrame, dim_customers: DataFrame, dim_date: DataFrame, window_days: int = 30) -> DataFrame:
    """Per calendar day, the persons who ordered in the last `window_days` days, the new ones among them, and the orders.

    A person becomes active with an order and stops `window_days` later, unless the next
    order comes first. Adding up these changes day by day counts everybody once, without
    copying any order into each window that holds it.
    """
    persons = dim_customers.select("customer_key", F.col("customer_unique_id").alias("person"))
    bought = orders.where("order_date_key IS NOT NULL").join(persons, "customer_key")
    days = bought.groupBy("person", date_of_key("order_date_key").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    in_order = Window.partitionBy("person").orderBy("day")
    days = days.withColumns({"next": F.lead("day").over(in_order), "first": F.lag("day").over(in_order).isNull()})
    end, new = F.date_add("day", window_days), F.col("first").cast("int")
    change = lambda day, active, new, orders: F.struct(day.alias("day"), active.alias("active"), new.alias("new"), orders.alias("orders"))
    changes = F.array(
        change(F.col("day"), F.lit(1), new, F.col("orders")),
        change(F.coalesce(F.least("next", end), end), F.lit(-1), F.lit(0), F.lit(0).cast("bigint")),
        change(end, F.lit(0), -new, -F.col("orders")),
    )
    daily = days.select(F.inline(changes)).groupBy("day").agg(*(F.sum(c).alias(c) for c in ("active", "new", "orders")))
    # One row per calendar day.
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    joined = dim_date.select(F.col("full_date").alias("report_date")).join(daily, F.col("report_date") == F.col("day"), "left")
    sums = {"active_persons": "active", "new_persons": "new", "orders": "orders"}
    return joined.select("report_date", *(F.coalesce(F.sum(c).over(running), F.lit(0)).cast("bigint").alias(name) for name, c in sums.items()))
