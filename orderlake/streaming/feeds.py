"""Structured Streaming jobs over the landing feed.

The landing feed is a folder that receives Parquet files of landed rows over time
(one or more files per landing batch). Every job reads it with the file source,
keeps its progress in a checkpoint folder, and writes through an exactly-once
sink: the Parquet file sink (its commit log ignores files of unfinished batches),
or `foreachBatch` writes that are idempotent per batch id (a replayed batch
rewrites the same version or folder, or is left out). Per-key state lives in stored
tables beside the result, or in Spark's state store (`dropDuplicates`), which is
checkpointed and partitioned by key across executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.ordering import first_per_key, split_by_key, split_by_keys
from ..functions.parsing import hour_start, parse_timestamp
from ..operators import cleaning
from ..operators.history import merge_latest
from ..operators.warehouse import ORDER_STATE_COLUMNS
from ..plans.store import BatchTables, PartSet, VersionedTable
from ..session import stored


def landing_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 50) -> DataFrame:
    """Read the landing folder as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", False).parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


def orders_to_staging(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean each landed order row and append it to the staging folder exactly once.

    Rows landed and rows staged are observed per micro-batch; `report_drops` writes
    the number of dropped rows per batch while the query runs.
    """
    raw = landing_stream(spark, source_dir, schema, files_per_batch)
    landed = raw.observe("landed", F.count(F.lit(1)).alias("rows"))
    staged = cleaning.clean_orders(landed).observe("staged", F.count(F.lit(1)).alias("rows"))
    writer = staged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start(sink_dir)


def batch_drops(query: StreamingQuery) -> list[dict]:
    """Rows landed, staged and dropped per micro-batch, from the query's progress."""
    out = []
    for p in query.recentProgress:
        m = p.observedMetrics
        if "landed" in m and "staged" in m:
            landed, staged = int(m["landed"]["rows"]), int(m["staged"]["rows"])
            out.append({"batch_id": p.batchId, "landed": landed, "staged": staged, "dropped": landed - staged})
    return out


def report_drops(query: StreamingQuery, report_dir: str, every: float = 5) -> None:
    """Append the counts of `batch_drops` to a Parquet folder until the query ends.

    The query keeps the progress of its last batches only, so it is read every few seconds.
    An error of the query is raised after its last finished batches are written. A batch
    that is repeated after a restart can be reported twice, with the same counts.
    """
    spark, last, ended = SparkSession.active(), -1, False
    while not ended:
        try:
            ended = query.awaitTermination(every)
        finally:
            new = [row for row in batch_drops(query) if row["batch_id"] > last]
            if new:
                spark.createDataFrame(new, "batch_id long, landed long, staged long, dropped long").coalesce(1).write.mode("append").parquet(report_dir)
                last = new[-1]["batch_id"]


def order_state_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch of landed order versions into a current-state table.

    A version replaces the stored one unless the stored one landed later. The merge
    is idempotent, so a batch replayed after a failure changes nothing.
    """
    table = VersionedTable(spark, state_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_orders(batch).select(*ORDER_STATE_COLUMNS)
        stored = table.read() if table.exists() else None
        table.publish(merge_latest(stored, cleaned, ["order_id"]))

    raw = landing_stream(spark, source_dir, schema, files_per_batch)
    writer = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def first_arrivals(seen: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first landed row of each key of a batch that no row of `seen` has.

    Of rows landed at the same time, the smallest by the other columns counts, NULL first.
    """
    rows = batch.withColumn("_new", F.lit(True))
    if seen is not None:
        _, met = split_by_keys(seen.select(*keys), batch, keys)
        rows = rows.unionByName(met.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    return first_per_key(rows, keys, [c for c in ("_new", "loaded_at") if c not in keys]).where("_new").drop("_new")


def dedupe_first_arrival(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    keys: list[str],
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep only the first arrival of each key for the whole stream.

    The stream arrives in loaded_at order; within a micro-batch the smallest row by
    loaded_at and then the other columns wins. The rows kept are also the state: their
    keys never expire. `BatchTables(spark, sink_dir).read("rows")` is the result.
    """
    tables = BatchTables(spark, sink_dir)

    def keep(batch: DataFrame, batch_id: int) -> None:
        if not tables.has(batch_id):
            tables.add(batch_id, {"rows": tables.write(first_arrivals(tables.read("rows"), batch, keys))})

    raw = landing_stream(spark, source_dir, schema, files_per_batch).filter(F.col(keys[0]).isNotNull())
    writer = raw.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def late_row_routing(orders_raw: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Tag order rows: `no_event_time` without a usable purchase time, `late` when
    landing more than `max_lag_days` after it, NULL otherwise."""
    purchase = parse_timestamp("order_purchase_timestamp")
    seconds = F.timestamp_diff("SECOND", purchase, F.col("loaded_at"))
    reason = F.when(purchase.isNull(), "no_event_time").when(F.col("loaded_at") > purchase + F.expr(f"INTERVAL '{max_lag_days}' DAY"), "late")
    lag = F.when(purchase.isNotNull(), F.floor(seconds / 86400).cast("int"))
    return orders_raw.select(
        "order_id", "order_purchase_timestamp", "loaded_at", lag.alias("lag_days"), reason.alias("reason"), *[c for c in orders_raw.columns if c not in ("order_id", "order_purchase_timestamp", "loaded_at")]
    )


def route_late_rows(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    main_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_lag_days: int = 30,
    files_per_batch: int = 50,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Send late or time-less order rows to a quarantine sink, the rest to the main sink."""
    tagged = late_row_routing(landing_stream(spark, source_dir, schema, files_per_batch), max_lag_days)
    main = tagged.filter(F.col("reason").isNull()).drop("reason", "lag_days")
    bad = tagged.filter(F.col("reason").isNotNull()).select("order_id", "order_purchase_timestamp", "loaded_at", "lag_days", "reason")
    q1 = _trigger(main.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/main"), available_now).start(main_dir)
    q2 = _trigger(bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/quarantine"), available_now).start(quarantine_dir)
    return q1, q2


def hourly_order_counts(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct orders per purchase hour; late rows of any lateness update their hour.

    (order, hour) pairs are deduplicated in the state store, counted per hour, and
    each batch's updated hours are upserted into a stored table.
    """
    raw = landing_stream(spark, source_dir, schema, files_per_batch)
    ts = parse_timestamp("order_purchase_timestamp")
    pairs = raw.filter(F.col("order_id").isNotNull()).select("order_id", hour_start(ts).alias("window_start"))
    pairs = pairs.filter(F.col("window_start").isNotNull()).dropDuplicates(["order_id", "window_start"])
    counts = pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"))
    table = VersionedTable(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        from ..plans.store import merge_rows

        rows = batch.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), F.col("orders").cast("bigint"))
        table.publish(merge_rows(table.read(), rows, ["window_start"]) if table.exists() else rows)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


# ---------------------------------------------------------------- two-feed jobs

LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "loaded_at"]
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "loaded_at",
]
FEED_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType())]
    + [T.StructField(c, T.IntegerType() if c == "order_item_id" else (T.TimestampNTZType() if c == "loaded_at" else T.StringType())) for c in dict.fromkeys(ORDER_COLUMNS + LINE_COLUMNS)]
)


def combined_feed(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and lines in one stream with a common schema and a `kind` tag."""

    def shape(df: DataFrame, kind: str) -> DataFrame:
        cols = [F.lit(kind).alias("kind")]
        for f in FEED_SCHEMA.fields[1:]:
            cols.append((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    return shape(orders, "order").unionByName(shape(lines, "line"))


def lines_orders_join(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    order_schema: T.StructType,
    line_schema: T.StructType,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Attach buyer and purchase time to each distinct order line, whichever arrives first.

    Stored beside the result are the first row of each order, the lines seen, and the lines
    that wait for their order. `BatchTables(spark, sink_dir).read("joined")` is the result.
    """
    tables = BatchTables(spark, sink_dir)

    def join(batch: DataFrame, batch_id: int) -> None:
        if tables.has(batch_id):
            return
        orders = first_arrivals(tables.read("orders"), batch.filter("kind = 'order'").select(*ORDER_COLUMNS), ["order_id"])
        added = {"orders": tables.write(orders.select("order_id", "customer_id", "order_purchase_timestamp"))}
        lines, seen = batch.filter("kind = 'line'").select(*LINE_COLUMNS), tables.read("lines")
        if seen is not None:  # copies of a line landed at the same time
            first, last = (F.lit(edge).cast("timestamp_ntz") for edge in lines.agg(F.min("loaded_at").cast("string"), F.max("loaded_at").cast("string")).first())
            seen = seen.filter(F.col("loaded_at").isNull() | F.col("loaded_at").between(first, last))
        added["lines"] = tables.write(first_arrivals(seen, lines, LINE_COLUMNS))
        new = spark.read.parquet(f"{sink_dir}/{added['lines']}")
        rows = new.select("order_id", "order_item_id", "product_id", "seller_id", "price", F.col("loaded_at").alias("line_loaded_at"))
        known, waiting = spark.read.parquet(f"{sink_dir}/{added['orders']}"), tables.read("waiting", last=True)
        known = known if tables.read("orders") is None else known.unionByName(tables.read("orders"))
        rows = rows if waiting is None else rows.unionByName(waiting.select(*rows.columns))
        joined = rows.join(known.withColumn("_known", F.lit(True)), "order_id", "left")
        joined = joined.withColumn("order_purchase_timestamp", parse_timestamp("order_purchase_timestamp")).withColumn("_known", F.col("_known").isNotNull())
        parts = tables.write_split(joined, "_known", keep=False)
        tables.add(batch_id, added | {name: parts[value] for name, value in (("joined", "true"), ("waiting", "false")) if value in parts})

    orders = landing_stream(spark, orders_dir, order_schema, files_per_batch).filter(F.col("order_id").isNotNull())
    lines = landing_stream(spark, lines_dir, line_schema, files_per_batch).filter(F.col("order_id").isNotNull())
    writer = combined_feed(orders, lines).writeStream.foreachBatch(join).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def daily_revenue_stream(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    order_schema: T.StructType,
    line_schema: T.StructType,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Running orders, items and money per purchase date from the order and line feeds.

    Each micro-batch compares its orders before and after its rows, and changes the purchase dates
    that they had or have now by the difference; dates left without orders are removed. No
    row is dropped for lateness. Order and line versions are stored batch by batch and never
    written again; of earlier ones, only those of the batch's orders are looked up.
    All changes of a batch are one commit that carries the batch id, so a batch that is
    replayed after a stop is applied in full or, if its commit was made, not again.
    `PartSet(spark, out_dir).read("daily")` is the result.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables = PartSet(spark, out_dir)
        if tables.tag is not None and tables.tag >= batch_id:
            return
        batch = batch.persist()
        o = cleaning.clean_orders(batch.filter("kind = 'order'").select(*ORDER_COLUMNS)).select(*ORDER_STATE_COLUMNS)
        li = cleaning.clean_order_items(batch.filter("kind = 'line'").select(*LINE_COLUMNS)).select(*LINE_COLUMNS)
        written = {f"orders/{batch_id}": tables.write(o), f"lines/{batch_id}": tables.write(li)}
        batch.unpersist()
        o, li = (spark.read.parquet(f"{out_dir}/{folder}") for folder in written.values())
        touched = stored(o.select("order_id").union(li.select("order_id")).distinct(), "touched-orders")

        def before_and_after(kind: str, rows: DataFrame, keys: list[str]) -> DataFrame:
            """The latest version of each key of the touched orders, without (`old`) and with (`new`) the batch."""
            rows, earlier = rows.withColumn("_old", F.lit(False)), tables.read(*(part for part in tables.parts if part.startswith(kind)))
            if earlier is not None:
                rows = rows.unionByName(split_by_key(earlier, touched, "order_id")[1].withColumn("_old", F.lit(True)))
            version = F.struct("loaded_at", *(c for c in rows.columns if c not in (*keys, "loaded_at", "_old")))
            return rows.groupBy(*keys).agg(F.max(version).alias("new"), F.max(F.when(F.col("_old"), version)).alias("old"))

        lines, sides = before_and_after("lines/", li, ["order_id", "order_item_id"]), ("new", "old")
        sums = [f(F.col(f"{side}{field}")).alias(f"{side}_{name}") for side in sides for name, f, field in (("n", F.count, ""), ("p", F.sum, ".price"), ("f", F.sum, ".freight_value"))]
        orders = before_and_after("orders/", o, ["order_id"]).join(lines.groupBy("order_id").agg(*sums), "order_id", "left")

        def share(side: str, sign: int) -> Column:
            """What an order adds to its purchase date, or takes from it."""
            amount = lambda name, kind: (F.coalesce(F.col(f"{side}_{name}"), F.lit(0)) * sign).cast(kind).alias(name)
            date = F.to_date(F.col(f"{side}.order_purchase_timestamp")).alias("purchase_date")
            return F.struct(date, F.lit(sign).cast("bigint").alias("orders"), amount("n", "bigint"), amount("p", "decimal(18,2)"), amount("f", "decimal(18,2)"))

        daily = orders.select(F.inline(F.array(share("new", 1), share("old", -1)))).toDF("purchase_date", "orders", "items", "gross_value", "freight_value")
        daily = daily.where("purchase_date IS NOT NULL")
        if (old_daily := tables.read("daily")) is not None:
            daily = daily.unionByName(old_daily)
        kinds = {"orders": "bigint", "items": "bigint", "gross_value": "decimal(18,2)", "freight_value": "decimal(18,2)"}
        daily = daily.groupBy("purchase_date").agg(*(F.sum(name).cast(kind).alias(name) for name, kind in kinds.items())).where("orders > 0")
        tables.commit(written | {"daily": tables.write(daily)}, batch_id)

    orders = landing_stream(spark, orders_dir, order_schema, files_per_batch)
    lines = landing_stream(spark, lines_dir, line_schema, files_per_batch)
    writer = combined_feed(orders, lines).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()
