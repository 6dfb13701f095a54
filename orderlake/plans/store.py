"""Stored tables on plain Parquet: append / replace / refuse writes and keyed upserts.

Parquet folders cannot be rewritten while they are read, and have no MERGE. A
stored table is therefore a folder of immutable versions and a log of commits: small
files numbered from 1 that name the version to read and are never changed or removed.
An upsert reads the current version, writes the merged result as a new version and
adds the next commit. A stop at any point leaves the last commit in force, and the
next writer can go on at once. Of two writers that start from the same commit, the
second fails instead of undoing the first one's work.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import latest_per_key, split_by_keys
from ..session import list_names, path_exists, read_text_file, write_text_file_atomic

COMMITS = "_commits"


class WriteConflict(RuntimeError):
    """Another writer committed first."""


def write_counted(df: DataFrame, writer_fn) -> int:
    """Run a write and return the number of rows it wrote, counted during the write."""
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer_fn(observed)
    return int(obs.get["rows"])


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> int:
    """Write a batch to a Parquet table by `append`, `replace` or `refuse`.

    `refuse` fails when the table exists and leaves it unchanged. An empty batch
    writes nothing, so a replace with no rows keeps the old rows. Returns the
    number of rows written.
    """
    modes = {"append": "append", "replace": "overwrite", "refuse": "errorifexists"}
    if mode not in modes:
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    if mode == "refuse" and path_exists(spark, path):
        raise FileExistsError(f"table {path} already exists")
    if df.isEmpty():
        return 0

    def write(d: DataFrame) -> None:
        w = d.write.mode(modes[mode])
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    return write_counted(df, write)


class CommitLog:
    """Small numbered files below a folder; the last one says what is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last_commit(self) -> int:
        """Number of the commit in force; 0 before the first."""
        return max((int(name) for name in list_names(self.spark, f"{self.path}/{COMMITS}") if name.isdigit()), default=0)

    def commit_text(self, number: int) -> str | None:
        return read_text_file(self.spark, f"{self.path}/{COMMITS}/{number:09d}") if number else None

    def add_commit(self, number: int, text: str) -> None:
        """Add a commit in one step. Adding the same one again changes nothing; another one of that number is refused."""
        path = f"{self.path}/{COMMITS}/{number:09d}"
        if not write_text_file_atomic(self.spark, path, text, replace=False) and read_text_file(self.spark, path) != text:
            raise WriteConflict(f"{self.path} was changed by another writer")


class PartFolders(CommitLog):
    """Folders of Parquet files that never change and count once a commit names them."""

    def write(self, df: DataFrame) -> str:
        """Write the next folder of a part, not yet current, and return its name."""
        name = f"part-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{name}")
        return name

    def write_split(self, df: DataFrame, by: str, keep: bool = True) -> dict[str, str]:
        """Write the next folders of one part per value of `by` in one job, and return their names by value.

        The rows of one part may come from several tasks. With `keep=False` they are written without `by`.
        """
        name = f"parts-{uuid.uuid4().hex}"
        parts = df.withColumn("_part", F.coalesce(F.col(by).cast("string"), F.lit("null")))
        (parts if keep else parts.drop(by)).write.partitionBy("_part").parquet(f"{self.path}/{name}")
        folders = [folder for folder in list_names(self.spark, f"{self.path}/{name}") if folder.startswith("_part=")]
        return {unquote(folder.removeprefix("_part=")): f"{name}/{folder}" for folder in folders}


class BatchTables(PartFolders):
    """Tables that grow by the rows of numbered batches.

    Each commit names the folders that one batch adds, so the rows written before are never
    written again, and a batch that is repeated after a stop counts once.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.commits = [json.loads(self.commit_text(number)) for number in range(1, self.last_commit() + 1)]

    def has(self, batch: int) -> bool:
        return bool(self.commits) and self.commits[-1]["batch"] >= batch

    def read(self, name: str, last: bool = False) -> DataFrame | None:
        """The rows of a table, or with `last` those of the last batch only; None if there are none."""
        folders = [f"{self.path}/{c['added'][name]}" for c in (self.commits[-1:] if last else self.commits) if name in c["added"]]
        return self.spark.read.parquet(*folders) if folders else None

    def add(self, batch: int, added: Mapping[str, str]) -> None:
        """Make the folders of a batch part of their tables, all at once."""
        commit = {"batch": batch, "added": dict(added)}
        self.add_commit(len(self.commits) + 1, json.dumps(commit))
        self.commits.append(commit)


class PartSet(PartFolders):
    """Several tables, or partitions of one table, that change together.

    Every part is a folder of Parquet files that never change. One commit names the current
    folder of each part, so readers see all changes of an update or none, and
    parts that an update leaves alone keep their files. `tag` says what the last commit applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.load()

    def load(self) -> None:
        """Take over the commit in force."""
        self.number = self.last_commit()
        found = json.loads(self.commit_text(self.number) or '{"parts": {}, "tag": null}')
        self.parts: dict[str, str] = found["parts"]
        self.tag = found["tag"]

    def read(self, *names: str) -> DataFrame | None:
        """The rows of the parts named; None if there is none of them yet."""
        folders = [f"{self.path}/{self.parts[name]}" for name in names if name in self.parts]
        return self.spark.read.parquet(*folders) if folders else None

    def commit(self, changed: Mapping[str, str | None], tag: object = None) -> None:
        """Make new folders current, all at once. A part given as None ends."""
        parts = {name: folder for name, folder in (self.parts | dict(changed)).items() if folder}
        self.add_commit(self.number + 1, json.dumps({"parts": parts, "tag": tag}))
        self.load()


class VersionedTable(CommitLog):
    """A table whose versions are immutable folders published through a pointer."""

    def current(self) -> str | None:
        name = self.commit_text(self.last_commit())
        return name and f"{self.path}/{name}"

    def exists(self) -> bool:
        return self.last_commit() > 0

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no published version of {self.path}")
        return self.spark.read.parquet(cur)

    def publish(self, df: DataFrame, partition_by: Sequence[str] = (), after: int | None = None) -> int:
        """Write `df` as a new version and make it current. Returns its row count.

        `after` is the commit that `df` was made from; if another one was added since,
        WriteConflict is raised and the table stays as it is. With `partition_by`, readers
        filtering on those columns read only the matching folders.
        """
        name, rows = self.stage(df, partition_by, after)
        self.commit(name)
        return rows

    def stage(self, df: DataFrame, partition_by: Sequence[str] = (), after: int | None = None, most_rows: int | None = None) -> tuple[str, int]:
        """Write `df` as a new version without making it current, in files of `most_rows` rows at most.

        Returns the version name and its row count; `commit(name)` publishes it.
        """
        number = (self.last_commit() if after is None else after) + 1
        name = f"v{number:09d}-{uuid.uuid4().hex[:12]}"

        def write(d: DataFrame) -> None:
            w = d.write.option("maxRecordsPerFile", most_rows or 0)
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(f"{self.path}/{name}")

        return name, write_counted(df, write)

    def commit(self, name: str) -> None:
        """Make a staged version current. Committing the current version again changes nothing."""
        if not path_exists(self.spark, f"{self.path}/{name}"):
            raise FileNotFoundError(f"no staged version {name} of {self.path}")
        self.add_commit(int(name[1:10]), name)


def merge_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge: batch keys take the batch's values for the columns it supplies
    (NULLs overwrite); columns it omits and keys only in `stored` keep their values.

    Stored rows whose key is not in the batch pass through after an anti-join with
    the batch keys (broadcast by adaptive execution when small), so only the
    matched stored rows are joined to the batch. A match flag picks each column,
    so a NULL in the batch is written rather than mistaken for "no update".
    """
    keys = list(keys)
    untouched, matched = split_by_keys(stored, batch, keys)
    s = matched.alias("s")
    b = batch.alias("b")
    cond = None
    for k in keys:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(s, cond, "left")
    cols = []
    for c in stored.columns:
        cols.append((F.col(f"b.{c}") if c in batch.columns else F.col(f"s.{c}")).alias(c))
    return untouched.unionByName(joined.select(*cols))


def upsert(table: VersionedTable, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("loaded_at",)) -> int:
    """Insert new keys and overwrite existing ones; the last batch row per key wins.

    Rejects NULL keys. Writes the merged table as a new version atomically and
    returns the number of batch keys applied. Re-running the same upsert changes
    nothing.
    """
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if not batch.filter(null_key).isEmpty():
        raise ValueError(f"upsert batch has NULL values in key columns {keys}")
    last = latest_per_key(batch, keys, order_by) if order_by else batch.dropDuplicates(keys)
    after = table.last_commit()
    if not after:
        return table.publish(last, after=after)
    obs = Observation("batch_keys")
    last = last.observe(obs, F.count(F.lit(1)).alias("rows"))
    table.publish(merge_rows(table.read(), last, keys), after=after)
    return int(obs.get["rows"])


def metric_refresh(table: VersionedTable, produced: DataFrame, keys: Sequence[str]) -> int:
    """Refresh a stored metric: produced keys overwrite, other stored rows stay.

    Returns the number of rows the metric produced.
    """
    after = table.last_commit()
    if not after:
        return table.publish(produced, after=after)
    obs = Observation("produced")
    produced = produced.observe(obs, F.count(F.lit(1)).alias("rows"))
    table.publish(merge_rows(table.read(), produced, keys), after=after)
    return int(obs.get["rows"])


def merge_landing_days(tables: PartSet, rows: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame], days: int) -> DataFrame:
    """Bring a stored table up to date with landed rows, and return it.

    An empty table is first loaded with all rows but those of the last `days` landing
    days. Each of these is then merged as its own commit, as a daily job does.
    `merge(stored, batch)` makes the new rows of the keys stored; `stored` is None for the first load.
    Stored rows whose key lands again in these days are a part of their own, and a
    day rewrites only that part.
    """
    rows = rows.withColumn("_day", F.to_date("loaded_at"))
    # One value per landing day.
    last = sorted(r[0] for r in rows.select("_day").where("_day IS NOT NULL").distinct().orderBy(F.desc("_day")).limit(days).collect())
    recent = F.coalesce(F.col("_day") >= F.lit(last[0]), F.lit(False)) if last else F.lit(False)
    table = tables.read("settled", "active")
    if table is None:
        table = merge(None, rows.where(~recent).drop("_day"))
    again = rows.where(recent).select(*keys).distinct().withColumn("_again", F.lit(True))
    keyless = reduce(or_, [F.col(key).isNull() for key in keys])
    split = table.join(again, list(keys), "left").select(*table.columns, (F.col("_again").isNotNull() | keyless).alias("_again"))
    parts = tables.write_split(split, "_again", keep=False)
    tables.commit({"settled": parts.get("false") or (None if parts else tables.write(table)), "active": parts.get("true")})
    for day in last:
        batch = rows.where(F.col("_day") == F.lit(day)).drop("_day")
        tables.commit({"active": tables.write(merge(tables.read("active"), batch))})
    return tables.read("settled", "active")
