"""Named tables stored as Parquet under one root folder.

A table is a folder of versions named by their write time.  The current
version is the newest one whose Spark job committed (it holds the `_SUCCESS`
marker), so a reader sees either the previous complete version or the new
one, never a half-written table, and an interrupted run leaves the previous
outputs readable.  Older versions stay on storage until an operator removes
them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_SUCCESS"
# Written beside a bucketed version: the bucket column and count, one per line.
BUCKETING = "_BUCKETING"
# Tables are text for the most part, which this codec makes smaller than Spark's default does.
COMPRESSED = {"compression": "zstd"}


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file through Hadoop's file system; it must not exist yet."""
    jvm, fs, target = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm, fs, target = _jvm_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, target = _jvm_fs(spark, path)
    return bool(fs.exists(target))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below `path` (empty when it is absent)."""
    _, fs, target = _jvm_fs(spark, path)
    if not fs.exists(target):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(target))


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Parquet tables by name under `root`, replaced atomically on write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        base = self.table_dir(name)
        for version in reversed(list_names(self.spark, base)):
            if version.startswith("v") and exists(self.spark, f"{base}/{version}/{COMMITTED}"):
                return f"{base}/{version}"
        return None

    def _catalog_name(self, name: str, version: str) -> str:
        return f"ledgerlane_{name}_{version}".replace("-", "_")

    def _bucketed(self, name: str, path: str, column: str, buckets: int) -> DataFrame:
        table = self._catalog_name(name, path.rsplit("/", 1)[1])
        if not self.spark.catalog.tableExists(table):
            fields = self.spark.read.parquet(path).schema.fields
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet "
                f"CLUSTERED BY (`{column}`) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(table)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        bucket_by: tuple[str, int] | None = None,
    ) -> DataFrame:
        """Store `df` as the new version of `name` and return the stored table.

        With `bucket_by=(column, n)` the files are hash-bucketed by `column`,
        so later joins and aggregations on it read the table already
        co-partitioned instead of shuffling it.  Rows should arrive
        partitioned the same way (`repartition(n, column)`), so each task
        writes one file per bucket.
        """
        version = new_version()
        path = f"{self.table_dir(name)}/{version}"
        if bucket_by:
            column, buckets = bucket_by
            (
                df.write.mode("errorifexists")
                .options(**COMPRESSED)
                .format("parquet")
                .bucketBy(buckets, column)
                .option("path", path)
                .saveAsTable(self._catalog_name(name, version))
            )
            write_text(self.spark, f"{path}/{BUCKETING}", f"{column}\n{buckets}\n")
            return self._bucketed(name, path, column, buckets)
        if partition_by:
            # Else every task would write a file to every partition.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").options(**COMPRESSED)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def write_files(self, name: str, df: DataFrame, fmt: str, options: dict | None = None) -> str:
        """Store `df` in format `fmt` as the new version of `name`; return its folder."""
        path = f"{self.table_dir(name)}/{new_version()}"
        df.write.mode("errorifexists").options(**(options or {})).format(fmt).save(path)
        return path

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no stored table named {name} under {self.root}")
        spec = read_text(self.spark, f"{path}/{BUCKETING}")
        if spec:
            column, buckets = spec.split()[:2]
            return self._bucketed(name, path, column, int(buckets))
        return self.spark.read.parquet(path)

    def has(self, name: str) -> bool:
        return self.current_path(name) is not None
