"""Remove passages that an earlier document already has: three or more lines, or fewer that hold 50 words.

Every run of three consecutive lines is a window, and so is one line or a run of two
with at least `LONG` words.  A window that occurs more than
once keeps its first occurrence (smallest key, then position); the lines of its
later occurrences are covered, overlapping covers merge, and covered lines go.
An occurrence that overlaps the first one covers only what lies outside it.  So each
line that goes has an equal at an earlier place, and the earliest of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.binding import let
from ledgerlane.llm.scratch import stored

LONG = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _windows(text: Column) -> Column:
    """Hashes and line numbers of each window; blank lines are passed over."""

    def hashed(x: Column, i: Column) -> Column:
        line = F.trim(x)
        return F.struct(
            i.alias("at"), F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(LONG), line).alias("other"), F.regexp_count(line, F.lit(r"\S+")).alias("words")
        )

    def window(*lines: Column) -> Column:
        return F.struct(
            F.xxhash64(*[x["hash"] for x in lines]).alias("a"), F.xxhash64(*[x["other"] for x in lines]).alias("b"), F.array(*[x["at"] for x in lines]).alias("at")
        )

    def windows(full: Column) -> Column:
        def starting(x: Column, i: Column) -> Column:
            y, z = F.get(full, i + 1), F.get(full, i + 2)
            # Two lines that are long each by themselves need no window together.
            pair = (x["words"] + y["words"] >= LONG) & (F.least(x["words"], y["words"]) < LONG)
            return F.array(F.when(x["words"] >= LONG, window(x)), F.when(pair, window(x, y)), F.when(z.isNotNull(), window(x, y, z)))

        return F.array_compact(F.flatten(F.transform(full, starting)))

    return let(F.filter(F.transform(_lines(text), hashed), lambda x: x["words"] > 0), windows)


def repeated_lines(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Return `key` and `lines`, the numbers (from 0) of the lines to remove, for documents that have any.

    Null and empty texts have none, nor have those of fewer than three lines and `LONG` words.  Rows that share a key count as one document;
    rows without a key take no part.
    """
    split = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.explode(_windows(F.col(text))).alias("w"))
    windows = stored(split.select("key", "w.a", "w.b", "w.at"), "line-windows")
    repeated = (
        windows.groupBy("a", "b")
        .agg(F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    outside = F.when(F.col("key") == F.col("first.key"), F.array_except("at", "first.at")).otherwise(F.col("at"))
    found = windows.join(repeated, ["a", "b"]).select("key", outside.alias("at")).where(F.size("at") > 0)
    return found.groupBy(F.col("key").alias(key)).agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("lines"))


def remove_repeated_lines(rows: DataFrame, key: str, text: str, removed: str = "removed_lines") -> DataFrame:
    """Return the rows with repeated passages cut from `text`, and the count of cut lines in `removed`.

    All other columns and all rows stay; a text whose every line goes becomes empty.
    """
    gone = repeated_lines(rows, key, text).select(F.col(key).alias("_gone_key"), F.col("lines").alias("_gone_lines"))

    def left(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone_lines"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    joined = rows.join(gone, F.col(key) == F.col("_gone_key"), "left")
    return joined.withColumns(
        {text: F.when(F.col("_gone_lines").isNull(), F.col(text)).otherwise(let(_lines(F.col(text)), left)), removed: F.coalesce(F.size("_gone_lines"), F.lit(0))}
    ).drop("_gone_key", "_gone_lines")
