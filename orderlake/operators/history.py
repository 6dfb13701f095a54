"""Current state, version history and identity over landed versions.

Landed rows are versions: an order, line or account can land several times. The
current state keeps the latest version per key; history keeps one validity
interval per change of tracked attributes (slowly changing dimension, type 2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import first_per_key, latest_per_key, split_by_keys
from ..session import stored
from .cleaning import normalize_columns, normalize_location
from .components import connected_components


def merge_latest(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a batch into a current-state table: per key the latest version wins.

    "Latest" is the greatest loaded_at, then the greatest by the other columns.
    The merge is idempotent and commutative, so batches can be merged in any order
    and re-merged safely. Only stored rows whose key the batch carries are
    re-aggregated; the rest pass through untouched.
    """
    if stored is None:
        return latest_per_key(batch, keys)
    untouched, touched = split_by_keys(stored, batch, keys)
    return untouched.unionByName(latest_per_key(touched.unionByName(batch), keys))


def customer_accounts(customers_raw: DataFrame) -> DataFrame:
    """Landed rows of accounts with normalised location."""
    df = normalize_columns(customers_raw).filter(F.col("customer_id").isNotNull())
    return normalize_location(df.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", "loaded_at"), "customer")


def order_status_history(orders_clean: DataFrame) -> DataFrame:
    """Every distinct landed version of every order, numbered in landing order,
    with the status it moved from."""
    versions = orders_clean.distinct()
    others = [c for c in versions.columns if c not in ("order_id", "loaded_at", "order_status")]
    order = [F.col("loaded_at").asc_nulls_first(), F.col("order_status").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy("order_id").orderBy(*order)
    return versions.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("version"),
        "loaded_at",
        "order_status",
        F.lag("order_status").over(w).alias("previous_status"),
    )


def order_status_transitions(history: DataFrame) -> DataFrame:
    """Count of each observed status change, and of the orders that made it."""
    moves = history.filter(F.col("previous_status").isNotNull() & (F.col("previous_status") != F.col("order_status")))
    return moves.groupBy(F.col("previous_status").alias("from_status"), F.col("order_status").alias("to_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"), F.count_distinct("order_id").cast("bigint").alias("orders")
    )


def scd2_history(rows: DataFrame, key: str, tracked: Sequence[str], ts: str = "loaded_at") -> DataFrame:
    """Compress timestamped rows into validity intervals.

    At equal timestamps only the smallest row by the tracked attributes counts; a
    row equal to the previous counted row (NULL equal to NULL) adds nothing.
    """
    tracked = list(tracked)
    per_ts = first_per_key(rows.select(key, ts, *tracked), [key, ts], order=tracked)
    w = Window.partitionBy(key).orderBy(ts)
    cur = F.struct(*[F.col(c) for c in tracked])
    changed = per_ts.withColumn("_prev", F.lag(cur).over(w)).filter(F.col("_prev").isNull() | ~cur.eqNullSafe(F.col("_prev")))
    nxt = F.lead(ts).over(w)
    return changed.select(
        key,
        F.col(ts).alias("valid_from"),
        *tracked,
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def scd2_merge(history: DataFrame, updates: DataFrame, key: str, tracked: Sequence[str], ts: str = "loaded_at") -> DataFrame:
    """Apply newly landed rows to a stored history: close changed versions, open new ones.

    Only keys present in `updates` are recomputed; the history of other keys passes
    through untouched. Updates are expected to land after the stored versions.
    """
    touched = updates.select(key).distinct()
    keep = history.join(touched, key, "left_anti")
    redo = history.join(touched, key, "left_semi").select(key, F.col("valid_from").alias(ts), *tracked)
    fresh = scd2_history(redo.unionByName(updates.select(key, ts, *tracked)), key, tracked, ts)
    return keep.unionByName(fresh)


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, at: str, hot_rows: int = 1_000_000) -> DataFrame:
    """Add to each fact the columns of its key's version that was valid at the time `at`.

    `versions` has disjoint intervals, `valid_from` to `valid_to` (exclusive, null without end).
    Facts before a key's first version get that one; those without a version or a
    time get nulls. The facts of a key with more than `hot_rows` of them are dealt to several
    tasks, each with its own copy of the key's few versions.
    """
    first = F.min("valid_from").over(Window.partitionBy(key))
    begins = F.when(F.col("valid_from") > first, F.col("valid_from"))
    spans = versions.withColumns({"_from": begins, "_to": F.col("valid_to")}).drop("valid_from", "valid_to").withColumnRenamed(key, "_key")
    # At most one row per `hot_rows` facts.
    hot = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.ceil(F.count(F.lit(1)) / hot_rows).cast("int").alias("_parts")).where("_parts > 1")
    hot = stored(hot, "hot-keys")
    valid = (F.col(key) == F.col("_key")) & (F.col("_from").isNull() | (F.col("_from") <= F.col(at))) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    valid = valid & F.col(at).isNotNull()
    if hot.isEmpty():
        return facts.join(spans, valid, "left").drop("_key", "_from", "_to")
    parts = F.coalesce("_parts", F.lit(1))
    dealt = facts.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left").withColumn("_part", F.pmod(F.xxhash64(*facts.columns), parts).cast("int"))
    copies = spans.join(F.broadcast(hot), F.col("_key") == F.col("_hot"), "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), parts - 1)))
    joined = dealt.drop("_hot", "_parts").join(copies.drop("_hot", "_parts"), valid & (F.col("_part") == F.col("_copy")), "left")
    return joined.drop("_key", "_from", "_to", "_part", "_copy")


CUSTOMER_TRACKED = ["customer_unique_id", "zip_code_prefix", "city", "state"]
PRODUCT_TRACKED = ["category_name", "weight_g", "volume_cm3", "photos_qty"]


def customer_versions(customers_raw: DataFrame) -> DataFrame:
    """Landed customer rows with normalised tracked attributes."""
    df = normalize_columns(customers_raw).filter(F.col("customer_id").isNotNull())
    df = normalize_location(df, "customer")
    return df.select(
        "customer_id",
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def customer_history(customers_raw: DataFrame) -> DataFrame:
    return scd2_history(customer_versions(customers_raw), "customer_id", CUSTOMER_TRACKED)


def identity_components(customers_raw: DataFrame) -> DataFrame:
    """Group accounts linked through shared person ids, transitively.

    Every account is linked with the least account of each of its persons (one
    map-side-combined aggregate, so a person with very many accounts never sits in
    one task whole); the groups are the connected components of these links.
    """
    edges = customers_raw.select("customer_id", "customer_unique_id").filter(
        F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()
    )
    edges = stored(edges.distinct(), "identity-edges")
    least = edges.groupBy("customer_unique_id").agg(F.min("customer_id").alias("least"))
    groups = connected_components(edges.join(least, "customer_unique_id").select("customer_id", "least"))
    accounts = customers_raw.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    labels = accounts.join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    labels = stored(labels.select("customer_id", F.coalesce("component", "customer_id").alias("label")), "identity-labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    persons = edges.join(labels, "customer_id").groupBy("label").agg(F.count_distinct("customer_unique_id").cast("bigint").alias("person_ids"))
    out = labels.join(sizes, "label").join(persons, "label", "left")
    return out.select("customer_id", F.col("label").alias("component_id"), "component_size", F.coalesce("person_ids", F.lit(0)).cast("bigint").alias("person_ids"))
