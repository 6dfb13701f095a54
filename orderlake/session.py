"""Session settings and shared storage locations.

Jobs that write tables or cut lineage put their files under the folder the cluster
names in `spark.checkpoint.dir`. That folder must be on shared storage (HDFS, S3,
...) so a lost executor's work can be re-read by another one. Only a local-mode
session without the setting (a developer machine or a test) gets a private temporary
folder; a cluster session without it is refused.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings recommended for every job of the library.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Keep streaming state (dedupe keys, pending lines, counts) off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "orderlake") -> SparkSession:
    """A local-mode session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When unset, a local-mode session gets a fresh temporary folder (and the
    session's checkpoint directory is set to it); a cluster session raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running orderlake jobs")
    folder = tempfile.mkdtemp(prefix="orderlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the checkpoint root and read it back.

    This cuts lineage, so the loss of an executor costs no recomputation, and gives
    the planner the real size of the table.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_file_atomic(spark: SparkSession, path: str, text: str, replace: bool = True) -> bool:
    """Write a small text file whole or not at all, by one rename.

    A file of that name is replaced in the same step, so readers see the old or the new
    text and never none. With `replace=False` an existing file stays, and False is returned.
    """
    fs, p = _fs(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    tmp = hadoop.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if replace else rename.NONE
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(tmp), fs.makeQualified(p), how)
    except Exception:
        fs.delete(tmp, False)
        if replace or not fs.exists(p):
            raise
        return False
    return True


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def file_stamps(spark: SparkSession, path: str) -> dict[str, str]:
    """For each `folder/name` below `path`, a short text that changes when that file, or a file in it, gets another size or time.

    Sizes and times are found in one Spark job, without reading the files. What holds no text is left out.
    """
    fs, p = _fs(spark, path)
    root = fs.makeQualified(p).toString().rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(literal_path(root))
    name = F.substring_index(F.substr("path", F.lit(len(root) + 2)), "/", 2)
    # The sum does not depend on the order of the files.
    stamp = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).cast("string")
    return {r["name"]: r["stamp"] for r in files.groupBy(name.alias("name")).agg(stamp.alias("stamp")).collect()}  # one row per name


def literal_path(path: str) -> str:
    """A path as Spark's readers take it, which read paths as patterns."""
    return re.sub(r"([\[\]{}*?])", r"\\\1", path)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, or of a file with text in a folder; None without any."""
    fs, p = _fs(spark, path)
    java = spark.sparkContext._jvm.java.io
    for entry in fs.listStatus(p):
        if entry.isFile() and entry.getLen() and entry.getPath().getName()[0] not in "_.":
            reader = java.BufferedReader(java.InputStreamReader(fs.open(entry.getPath()), "UTF-8"))
            try:
                return reader.readLine()
            finally:
                reader.close()
    return None
