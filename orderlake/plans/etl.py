"""The batch job: extract, clean, check, load staging, build the warehouse, refresh metrics.

Every stage reads what the previous stage wrote, so a stopped run resumes from the
first unfinished stage: a stage writes its outputs, then a small marker holding its
report rows. Markers belong to one run, named by its time: the next day's run does
all stages anew into the same tables. A resumed run skips stages with markers and
replays their report rows; a stage without a marker is redone from scratch (staged versions and
warehouse tables are overwritten, metric upserts are idempotent), so nothing is
loaded twice.
"""

from __future__ import annotations

import json
import logging
import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, metrics, quality, warehouse
from ..schemas import STAGING, typed_rows
from ..session import read_text_file, stored, write_text_file_atomic
from ..sources.files import extract_datasets
from ..sources.landed import DATASET_OF_TABLE, RAW_SCHEMAS, TABLE_OF_DATASET
from .keys import KeyBook
from .store import VersionedTable, metric_refresh, write_counted

DATASETS = list(DATASET_OF_TABLE.values())
STAGES = ["extract", "clean", "quality", "load", "warehouse", "metrics"]
REPORT_SCHEMA = "stage string, dataset string, rows bigint, status string"

# Metric name -> key columns of its stored table, in refresh order.
METRIC_KEYS = {
    "daily_revenue": ["report_date"],
    "category_performance": ["report_month", "category_name"],
    "customer_cohort": ["cohort_month", "order_month"],
    "seller_performance": ["report_month", "seller_id"],
}

log = logging.getLogger(__name__)


def transform_all(raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean every dataset (unknown ones pass through), write each under
    `out_dir/<dataset>`, and report input and output rows per dataset.

    Row counts are observed during the writes, so the report costs no extra pass.
    A cleaner error aborts the whole job.
    """
    spark = next(iter(raw.values())).sparkSession
    rows = []
    for name, df in raw.items():
        out, stats = cleaning.with_row_stats(df, lambda d, n=name: cleaning.clean_dataset(n, d), name)
        out.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        s = stats.get()
        rows.append((name, s["input_rows"], s["output_rows"]))
    return spark.createDataFrame(rows, "dataset string, input_rows bigint, output_rows bigint")


def load_staging(datasets: Mapping[str, DataFrame], staging_dir: str) -> DataFrame:
    """Replace each staging table with its dataset, isolating failures.

    Every table is a `VersionedTable` below `staging_dir`. Its old rows stay in force until all
    new ones are written, and also if the dataset is empty, which is reported with 0 rows.
    """
    spark = next(iter(datasets.values())).sparkSession
    rows = []
    for name, df in datasets.items():
        try:
            table = VersionedTable(spark, f"{staging_dir}/{name}")
            version, n = table.stage(df)
            if n:
                table.commit(version)
            rows.append((name, n, "success", None))
        except Exception as exc:
            rows.append((name, 0, "failed", str(exc)))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, status string, error string")


def load_typed_staging(datasets: Mapping[str, DataFrame], staging_dir: str, run_ts: str) -> DataFrame:
    """Load cleaned datasets into staging tables of their declared columns and types.

    Each dataset is written once, as the next version of `staging_dir/<table>`, with the values
    that do not fit beside their rows; these are then listed in `staging_dir/misfits`, by
    table, column and row key. Returns per table and column the rows, and how many
    hold a value (`filled`) or held one that does not fit (`misfits`).
    """
    spark = next(iter(datasets.values())).sparkSession
    log, report = None, None
    for name, df in datasets.items():
        spec = STAGING[name]
        table = VersionedTable(spark, f"{staging_dir}/{name}")
        table.publish(typed_rows(df, spec, run_ts))
        misfits = table.read().select(F.lit(name).alias("table_name"), F.inline("misfits"))
        log = misfits if log is None else log.unionByName(misfits)
        counts = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(c).alias("filled")) for c, _ in spec.columns]
        filled = table.read().agg(F.array(*counts).alias("found")).select(F.inline("found"))
        report = filled if report is None else report.unionByName(filled)
    found = VersionedTable(spark, f"{staging_dir}/misfits")
    found.publish(log)
    misfits = found.read().groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("misfits"))
    return report.join(misfits, ["table_name", "column_name"], "left").withColumn("misfits", F.coalesce("misfits", F.lit(0)))


def build_warehouse(star: warehouse.Star, out_dir: str, keys: KeyBook | None = None) -> DataFrame:
    """Write the six star-schema tables and report their row counts.

    With `keys`, rows keep the surrogate keys that earlier runs gave to their natural keys.

    Dimensions are written first and read back, so the facts join the stored
    dimensions instead of recomputing them; the order fact totals its items from
    the written item fact.
    """
    spark = star.orders_clean.sparkSession
    rows = []
    if keys:
        star.number = keys.number

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        rows.append((name, write_counted(df, lambda d: d.write.mode("overwrite").parquet(path))))
        written = spark.read.parquet(path)
        if keys and name in warehouse.SURROGATE_KEYS:
            keys.remember(written, *warehouse.SURROGATE_KEYS[name])
        return written

    for name in ("dim_date", "dim_customers", "dim_products", "dim_sellers"):
        star.use(name, write(name, getattr(star, name)))
    items = write("fact_order_items", star.fact_order_items())
    write("fact_orders", warehouse.fact_orders(star.orders_clean, items, star.dim_customers, star.number))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def read_warehouse(spark: SparkSession, wh_dir: str) -> dict[str, DataFrame]:
    names = ["dim_date", "dim_customers", "dim_products", "dim_sellers", "fact_orders", "fact_order_items"]
    return {n: spark.read.parquet(f"{wh_dir}/{n}") for n in names}


def metric_frames(wh: Mapping[str, DataFrame], as_of: str, run_ts: str) -> dict:
    """Builders of the four stored metrics over declared warehouse tables."""
    return {
        "daily_revenue": lambda: metrics.daily_revenue(wh["fact_orders"], wh["dim_date"], as_of, 90, run_ts),
        "category_performance": lambda: metrics.category_performance(wh["fact_order_items"], wh["fact_orders"], wh["dim_products"], wh["dim_date"]),
        "customer_cohort": lambda: metrics.customer_cohort(wh["fact_orders"], wh["dim_customers"]),
        "seller_performance": lambda: metrics.seller_performance(wh["fact_order_items"], wh["fact_orders"], wh["dim_sellers"], wh["dim_date"]),
    }


def run_all_metrics(spark: SparkSession, builders: Mapping, metrics_dir: str) -> DataFrame:
    """Refresh each stored metric in order; a failure is reported and the rest still run."""
    rows = []
    for name, build in builders.items():
        try:
            n = metric_refresh(VersionedTable(spark, f"{metrics_dir}/{name}"), build(), METRIC_KEYS[name])
            rows.append((name, "success", n))
        except Exception:
            log.exception("refreshing %s failed", name)
            rows.append((name, "failed", 0))
    return spark.createDataFrame(rows, "metric_name string, status string, rows_affected bigint")


@dataclass
class RunReport:
    """Outcome of one batch run: per-stage rows, overall verdict, error and duration."""

    rows: DataFrame
    success: bool
    error: str | None
    duration_s: float
    stopped_after: str | None = None


class StopRequested(Exception):
    """Raised to stop a run after a given stage (used to pause and resume a run)."""


def _run_name(run_ts: str) -> str:
    return re.sub(r"\D+", "-", run_ts)


def _marker(work_dir: str, run_ts: str, stage: str) -> str:
    return f"{work_dir}/_stages/{_run_name(run_ts)}/{stage}.json"


def read_staging(spark: SparkSession, work_dir: str, name: str, version: str | None = None) -> DataFrame:
    """A staging table, or its given version; without rows if no run has loaded the dataset yet."""
    table = VersionedTable(spark, f"{work_dir}/staging/{name}")
    if version:
        return spark.read.parquet(f"{table.path}/{version}")
    if table.exists():
        return table.read()
    return cleaning.clean_dataset(name, spark.createDataFrame([], RAW_SCHEMAS[TABLE_OF_DATASET[name]]))


def run_batch(
    spark: SparkSession,
    data_dir: str | Mapping[str, str],
    work_dir: str,
    run_ts: str,
    as_of: str,
    skip_quality: bool = False,
    fmt: str = "parquet",
    stop_after: str | None = None,
    landed_before: str | None = None,
    batch_size: int | None = None,
) -> RunReport:
    """Run the whole batch job, resuming after any stage that the run of `run_ts` has recorded in `work_dir`.

    A dataset that is missing is reported as skipped; its staging table keeps the rows of
    earlier runs, and the warehouse is built from those.

    Runs into the same `work_dir` keep every surrogate key. With `landed_before`, only rows
    landed before that time are read. `batch_size` is the most rows that one staging file
    holds; by default Spark sets the size of files.

    Layout under `work_dir`: `staging/`, `warehouse/`, `metrics/`, `quality/<run>/` with one row
    per quality check, the surrogate keys in `keys/` and the stage markers in `_stages/`. The clean stage writes each cleaned dataset once, as the
    next (unpublished) version of its staging table; the load stage publishes those
    versions by moving each table's pointer, so loading copies no data and an empty
    dataset leaves the previous staging version current. `fmt` is the format of the
    landed datasets. `data_dir` is their folder, or the folder of each dataset that arrived.
    """
    started = time.time()
    report: list[tuple] = []
    error = None
    success = True

    def done(stage: str) -> list | None:
        text = read_text_file(spark, _marker(work_dir, run_ts, stage))
        return None if text is None else [tuple(r) for r in json.loads(text)]

    def finish(stage: str, rows: list[tuple]) -> None:
        write_text_file_atomic(spark, _marker(work_dir, run_ts, stage), json.dumps(rows))
        report.extend(rows)
        if stop_after == stage:
            raise StopRequested(stage)

    staged_text = read_text_file(spark, _marker(work_dir, run_ts, "staged"))
    staged: dict[str, str] = json.loads(staged_text) if staged_text else {}
    try:
        for stage in STAGES:
            previous = done(stage)
            if previous is not None:
                report.extend(previous)
                continue
            if stage == "extract":
                loaded, extracted = extract_datasets(spark, data_dir, DATASETS, fmt, landed_before)
                if not loaded:
                    raise RuntimeError("no dataset could be extracted")
                rows = [("extract", r["dataset"], r["rows"], "success" if r["status"] == "loaded" else "skipped") for r in extracted.collect()]
            elif stage == "clean":
                loaded, _ = extract_datasets(spark, data_dir, DATASETS, fmt, landed_before)
                rows = []
                for name, df in loaded.items():
                    out, stats = cleaning.with_row_stats(df, lambda d, n=name: cleaning.clean_dataset(n, d), name)
                    version, n = VersionedTable(spark, f"{work_dir}/staging/{name}").stage(out, most_rows=batch_size)
                    staged[name] = version
                    rows.append(("clean", name, n, "success"))
                write_text_file_atomic(spark, _marker(work_dir, run_ts, "staged"), json.dumps(staged))
            elif stage == "quality":
                rows = []
                if not skip_quality:
                    suite = quality.quality_suite(*(read_staging(spark, work_dir, n, staged.get(n)) for n in ("orders", "order_items")))
                    checks = f"{work_dir}/quality/{_run_name(run_ts)}"
                    suite.write.mode("overwrite").parquet(checks)
                    for r in quality.quality_summary(spark.read.parquet(checks)).collect():
                        rows.append(("quality", r["dataset"], r["failed_checks"], "passed" if r["passed"] else "failed"))
            elif stage == "load":
                counts = {r[1]: r[2] for r in (done("clean") or [])}
                rows = []
                for name, version in staged.items():
                    table = VersionedTable(spark, f"{work_dir}/staging/{name}")
                    try:
                        if counts.get(name, 0) > 0:
                            table.commit(version)
                        rows.append(("load", name, counts.get(name, 0), "success"))
                    except Exception:
                        rows.append(("load", name, 0, "failed"))
            elif stage == "warehouse":
                staging = {n: read_staging(spark, work_dir, n) for n in ("orders", "order_items", "customers", "products", "sellers")}
                star = warehouse.Star(
                    orders_clean=staging["orders"],
                    items_clean=staging["order_items"],
                    customers_clean=staging["customers"],
                    products_clean=staging["products"],
                    sellers_raw=staging["sellers"],
                    run_ts=run_ts,
                )
                built = build_warehouse(star, f"{work_dir}/warehouse", KeyBook(spark, f"{work_dir}/keys", run_ts))
                rows = [("warehouse", r["table_name"], r["rows"], "success") for r in built.collect()]
            else:
                wh = read_warehouse(spark, f"{work_dir}/warehouse")
                refreshed = run_all_metrics(spark, metric_frames(wh, as_of, run_ts), f"{work_dir}/metrics")
                rows = [("metrics", r["metric_name"], r["rows_affected"], r["status"]) for r in refreshed.collect()]
            finish(stage, rows)
    except StopRequested as stop:
        return RunReport(spark.createDataFrame(report, REPORT_SCHEMA), True, None, time.time() - started, str(stop))
    except Exception as exc:
        success, error = False, f"{type(exc).__name__}: {exc}"
    return RunReport(spark.createDataFrame(report, REPORT_SCHEMA), success, error, time.time() - started)


def stored_tables(spark: SparkSession, work_dir: str) -> dict[str, DataFrame]:
    """All tables that runs into `work_dir` have stored, by name: staging, warehouse, metrics."""
    staging = {name: read_staging(spark, work_dir, name) for name in DATASETS}
    return staging | read_warehouse(spark, f"{work_dir}/warehouse") | {name: VersionedTable(spark, f"{work_dir}/metrics/{name}").read() for name in METRIC_KEYS}


def run_days(spark: SparkSession, data_dir: str, work_dir: str, days: Sequence[Mapping[str, str]]) -> DataFrame:
    """Run the whole job once per entry of `days` into the same tables.

    An entry holds arguments of `run_batch`: `run_ts`, `as_of` and, to see the data as it was,
    `landed_before`. Returns per run and stored table its `rows` and, where it has a surrogate
    key, `kept_keys`: the rows whose natural key had the same surrogate key after the run before.
    """
    counts, before = [], {}
    for number, day in enumerate(days, 1):
        report = run_batch(spark, data_dir, work_dir, **day)
        if not report.success:
            raise RuntimeError(report.error)
        for name, table in stored_tables(spark, work_dir).items():
            kept = None
            if name in warehouse.SURROGATE_KEYS:
                natural, key_col = warehouse.SURROGATE_KEYS[name]
                pairs = table.select(*natural, key_col)
                kept = pairs.join(before[name], pairs.columns, "left_semi").count() if name in before else 0
                if number < len(days):
                    before[name] = stored(pairs, "keys-before")  # the next run replaces the table
            counts.append((number, name, table.count(), kept))
    return spark.createDataFrame(counts, "run_no int, table_name string, rows bigint, kept_keys bigint")


def write_partitioned_facts(items: DataFrame, orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the item fact into one folder per purchase month (NULL in its own folder),
    replacing the whole output, and return what reading the folder back gives."""
    months = orders.select("order_id", F.trunc(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd"), "month").alias("order_month"))
    rows = items.join(months, "order_id", "left")
    rows.write.mode("overwrite").partitionBy("order_month").parquet(out_dir)
    spark = items.sparkSession
    schema = rows.schema
    return spark.read.schema(schema).parquet(out_dir)


def validate_and_quarantine(raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Split each landed table into valid and quarantined rows, written per reason
    under `out_dir/<table>/reason=<reason>` (`valid` for valid rows), and count the
    quarantined rows per table and reason."""
    spark = next(iter(raw.values())).sparkSession
    order_ids = raw.get("purchase_orders")
    counts = []
    for table, df in raw.items():
        tagged = quality.quarantine_reason(df, table, order_ids.select("order_id") if order_ids is not None else None)
        tagged = tagged.withColumn("reason", F.coalesce("reason", F.lit("valid")))
        tagged.write.mode("overwrite").partitionBy("reason").parquet(f"{out_dir}/{table}")
        back = spark.read.parquet(f"{out_dir}/{table}").groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        counts.append(back.filter(F.col("reason") != "valid").select(F.lit(table).alias("table_name"), "reason", F.col("rows").cast("bigint")))
    return quality.union_all(counts)
