"""Staging tables filled from landed files, reading only files that are new or changed.

Every landed file is one part of its staging table. All parts that a run adds or replaces
become current in one commit, together with the record of what was loaded. So a run that stops
midway loads nothing, and the next one starts where the last whole run ended.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..session import file_stamps, first_line, list_names, literal_path
from ..sources.files import read_landed_csv
from ..sources.landed import DATASET_OF_TABLE, RAW_SCHEMAS
from .store import PartSet

TABLE_OF_DATASET = {dataset: table for table, dataset in DATASET_OF_TABLE.items()}


class FileStaging:
    """Six staging tables below `folder`, one per dataset, with the landed columns and `source_file`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.parts = spark, PartSet(spark, folder)

    def read(self, dataset: str) -> DataFrame | None:
        """All rows of the files loaded so far; None before the first."""
        return self.parts.read(*(name for name in self.parts.parts if name.startswith(f"{dataset}/")))

    def load(self, landing: str) -> DataFrame:
        """Load what is new in `landing`, which has a folder of headed CSV files for each dataset.

        An entry of such a folder is a file, or a folder of parts with equal headers. Its
        columns may come in any order and case. Returns `dataset`, `file`, `action` and `rows`:
        `loaded` for a new file, `replaced` for one whose rows differ from those loaded
        before, and `skipped` (0 rows) for the others. Files whose size and time are as before
        are not read. Rows of files that are gone stay.
        """
        seen = dict(self.parts.tag or {})
        report, changed = [], {}
        found = file_stamps(self.spark, landing) if list_names(self.spark, landing) else {}
        for dataset in TABLE_OF_DATASET:
            root = f"{landing.rstrip('/')}/{dataset}"
            names = sorted(name for name in list_names(self.spark, root) if name[0] not in "_.")
            stamps = {name: found.get(f"{dataset}/{name}", "") for name in names}
            unread = [name for name in names if seen.get(f"{dataset}/{name}", {}).get("stamp") != stamps[name]]
            folders, digests = self._write(dataset, root, unread) if unread else ({}, {})
            for name in names:
                key, action, rows = f"{dataset}/{name}", "skipped", 0
                if name in unread:
                    rows_found, digest = digests.get(name, (0, ""))
                    known = seen.get(key)
                    if known is None or known["digest"] != digest:
                        action, rows = "replaced" if known else "loaded", rows_found
                        changed[key] = folders.get(name)
                    seen[key] = {"stamp": stamps[name], "digest": digest}
                report.append((dataset, name, action, rows))
        if seen != (self.parts.tag or {}):
            self.parts.commit(changed, seen)
        return self.spark.createDataFrame(report, "dataset string, file string, action string, rows bigint")

    def _write(self, dataset: str, root: str, names: list[str]) -> tuple[dict[str, str], dict[str, tuple[int, str]]]:
        """Write the rows of some files as parts; per file its part, and the number and digest of its rows."""
        schema = StructType.fromDDL(RAW_SCHEMAS[TABLE_OF_DATASET[dataset]])
        types = {c.name: c.dataType.simpleString() for c in schema if not isinstance(c.dataType, StringType)}
        alike = defaultdict(list)
        for name in names:
            alike[first_line(self.spark, f"{root}/{name}")].append(literal_path(f"{root}/{name}"))
        alike.pop(None, None)  # files without even a header
        if not alike:
            return {}, {}
        read = [read_landed_csv(self.spark, paths, types=types, path_column="_path").select(*schema.names, "_path") for paths in alike.values()]
        # Paths are URIs, so only their escapes stand for other characters, and "+" for itself.
        inside = F.substring_index(F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B"))), f"/{posixpath.basename(root)}/", -1)
        rows = reduce(DataFrame.unionByName, read).withColumn("source_file", F.substring_index(inside, "/", 1)).drop("_path")
        folders = self.parts.write_split(rows, "source_file")
        if not folders:
            return {}, {}
        written = self.spark.read.parquet(*(f"{self.parts.path}/{folder}" for folder in folders.values()))
        # The sum of the rows' hashes does not depend on their order, and counts repeated rows.
        digest = F.sum(F.xxhash64(*schema.names).cast("decimal(38,0)")).cast("string")
        found = written.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).collect()  # one row per file
        return folders, {r["source_file"]: (r["rows"], f"{r['rows']} {r['digest']}") for r in found}
