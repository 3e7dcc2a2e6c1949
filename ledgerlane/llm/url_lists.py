"""Judge every capture of a URL by the list entries in force when it was fetched.

List changes are dated: an entry is added on one day and may be removed on another.
They become validity intervals, and each capture meets those that hold its fetch
time.  An entry names a domain (with all below it) or a URL prefix up to a `/`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.llm.binding import let


def plain_url(url: Column) -> Column:
    """Lower-case host and path without scheme, user, port, query, fragment and end slash."""
    bare = F.regexp_replace(F.trim(url), r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"\.?(:\d*)?$", "")
    return F.rtrim(F.concat(host, F.substring(bare, F.length(F.substring_index(bare, "/", 1)) + 1, 1 << 30)), F.lit("/"))


def validity(changes: DataFrame, entry: str, listed: str, day: str) -> DataFrame:
    """Turn dated changes into intervals: `entry`, `valid_from`, `valid_to` (exclusive; null: still in force).

    `listed` is true where the entry is added, false where it is removed.  Of several
    changes on one day an addition wins.  Changes without an entry, day or kind are left out.
    """
    days = changes.where(F.col(entry).isNotNull() & F.col(day).isNotNull() & F.col(listed).isNotNull())
    days = days.groupBy(plain_url(F.col(entry)).alias("entry"), F.to_date(F.col(day)).alias("day")).agg(F.max(listed).alias("listed"))
    order = Window.partitionBy("entry").orderBy("day")
    turns = days.withColumn("was", F.lag("listed", 1, False).over(order)).where(F.col("listed") != F.col("was"))
    return turns.withColumn("valid_to", F.lead("day").over(order)).where("listed").select("entry", F.col("day").alias("valid_from"), "valid_to")


def _scopes(url: Column) -> Column:
    """Every entry that would cover the URL: its host's domains, and its path up to each `/`."""
    domains = let(
        F.split(F.substring_index(url, "/", 1), r"\."),
        lambda x: F.transform(F.sequence(F.lit(1), F.size(x)), lambda i: F.array_join(F.slice(x, i, F.size(x)), ".")),
    )
    paths = let(F.split(url, "/"), lambda x: F.transform(F.sequence(F.lit(1), F.size(x)), lambda i: F.array_join(F.slice(x, 1, i), "/")))
    return F.array_union(domains, paths)


def judge_captures(captures: DataFrame, key: str, url: str, fetched: str, intervals: DataFrame) -> DataFrame:
    """Return `key`, `blocked` and `entry` (the longest entry in force, else null) for every capture.

    Intervals are dealt over the months they touch, so a capture meets only the
    intervals of its own month, however long an entry's history is.  A capture without
    URL or fetch time isn't blocked.  Rows that share a key give one row, blocked if any is.
    """
    month = lambda day: F.trunc(day, "month")
    # An open interval reaches to the newest capture.
    last = F.lit(captures.agg(F.max(F.to_date(fetched))).first()[0]).cast("date")
    dealt = intervals.where(F.col("valid_from") <= last).select(
        "entry",
        "valid_from",
        "valid_to",
        F.explode(F.sequence(month("valid_from"), month(F.least("valid_to", last)), F.expr("interval 1 month"))).alias("month"),
    )
    asked = captures.select(F.col(key).alias("key"), plain_url(F.col(url)).alias("url"), F.to_date(fetched).alias("day"))
    scoped = asked.select("key", "day", month("day").alias("month"), F.explode(_scopes(F.col("url"))).alias("entry"))
    hits = (
        scoped.join(dealt, ["entry", "month"])
        .where((F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
        .select("key", "entry")
    )
    every = asked.select("key", F.lit(None).cast("string").alias("entry")).unionByName(hits)
    best = every.groupBy("key").agg(F.max(F.struct(F.length("entry").alias("length"), "entry"))["entry"].alias("entry"))
    return best.select(F.col("key").alias(key), F.col("entry").isNotNull().alias("blocked"), "entry")
