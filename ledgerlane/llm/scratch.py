"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage, survives lost executors, and gives Spark exact
sizes, so later joins broadcast it only when it is small enough.  Shuffle files are
deleted once a table is written, so a long job takes the disk of its largest step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.session import work_path


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once below the shared folder and read it back."""
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


BROADCAST_ROWS = 2_000_000


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most `rows` rows; the default suits a few plain columns.

    A larger one is joined by a shuffle.  Use it against texts, which are dear to move.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
