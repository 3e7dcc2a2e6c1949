"""Fraud alerts on the authorization stream, each with the card's last messages.

An aggregate keeps the first copy of every message and passes it on in the batch that brought
it.  Beside the alerts, every batch writes the last messages of the cards that it touched; the
next batch starts from these.  Both are written once a batch, so a stop between them, or
anywhere else, neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bus import parse_messages, read_bus
from .sinks import ChangeLog, run_until_caught_up

ARRIVAL = ("arrived_at", "bus_partition", "msg_offset")
FIELDS = ("event_time", "cc_num", "merchant", "category", "amount", "merch_lat", "merch_long")
SHOWN = ("txn_id", "event_time", "merchant", "amount")
RECENT = "array<struct<txn_id:string,event_time:timestamp,merchant:string,amount:double>>"
ALERTS = f"txn_id string, cc_num string, event_time timestamp, merchant string, category string, amount double, fraud_score double, recent_transactions {RECENT}"


def first_messages(messages: DataFrame) -> DataFrame:
    """Valid messages of a stream, each id once: its first copy by arrival, in the batch that brings it.

    Every batch has one time, so an id is new exactly if all of its copies carry the same.
    """
    timed = messages.where("valid").withColumn("batch_time", F.current_timestamp())
    copies = timed.groupBy("txn_id").agg(
        F.min(F.struct(*ARRIVAL, *FIELDS)).alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("now")
    )
    return copies.where("since = now").select("txn_id", "first.*")


def with_recent(messages: DataFrame, known: DataFrame, count: int) -> DataFrame:
    """Add `recent_transactions`: up to `count` messages of the card that arrived before, latest first.

    `known` holds `cc_num` and `recent`, what earlier batches left of each card.  Messages
    without a card number have none.
    """
    # Messages without a card stand alone, so they don't gather in one task.
    card = F.coalesce(F.concat(F.lit("card "), "cc_num"), F.concat(F.lit("message "), "txn_id"))
    order = Window.partitionBy("_card").orderBy(*ARRIVAL)
    shown = F.struct(*SHOWN)
    in_batch = F.reverse(F.collect_list(shown).over(order.rowsBetween(-count, -1)))
    rows = messages.withColumn("_card", card).withColumn("_before", in_batch).withColumn("_turn", F.row_number().over(order.orderBy(*[F.desc(c) for c in ARRIVAL])))
    earlier = F.coalesce("recent", F.array().cast(RECENT))
    joined = rows.join(known, "cc_num", "left").withColumn("recent_transactions", F.slice(F.concat("_before", earlier), 1, count))
    return joined.drop("_card", "_before", "recent")


def fraud_alerts(
    spark: SparkSession, bus: str, root: str, score: Callable[[DataFrame], DataFrame], threshold: float, count: int = 5, files_per_batch: int | None = None
) -> DataFrame:
    """Score what the bus holds now and return all alerts so far: messages scoring above `threshold`.

    `score` adds `fraud_score` to messages.  A later run goes on where this one stopped.
    """
    alerts = ChangeLog(spark, f"{root}/alerts", ["txn_id"])
    cards = ChangeLog(spark, f"{root}/cards", ["cc_num"])

    def process(batch: DataFrame, batch_id: int) -> None:
        known = cards.latest_before(batch_id, schema=f"cc_num string, recent {RECENT}")
        rows = with_recent(batch, known, count).persist()
        if not alerts.is_committed(batch_id):
            raised = score(rows).where(F.col("fraud_score") > threshold)
            alerts.write_batch(raised.selectExpr(*[f.split()[0] for f in ALERTS.split(", ")]), batch_id)
        if not cards.is_committed(batch_id):
            last = rows.where("_turn = 1 and cc_num is not null")
            left = F.slice(F.concat(F.array(F.struct(*SHOWN)), "recent_transactions"), 1, count)
            cards.write_batch(last.select("cc_num", left.alias("recent")), batch_id)
        rows.unpersist()

    messages = first_messages(parse_messages(read_bus(spark, bus, files_per_batch)))
    run_until_caught_up(messages.writeStream.outputMode("update").foreachBatch(process), f"{root}/_checkpoint")
    alerts.compact()
    cards.compact()
    return alerts.read(spark.createDataFrame([], ALERTS))
