"""Fraud scoring: a class-weighted logistic regression on transaction and card-history features.

The label follows smooth trends (larger amounts, night hours, a few
categories, bursts on one card), which a regularised linear model on
standardised features captures without the over-fitting deeper trees show
on rare positives; it is also cheap to train and to apply at scale.

Training uses labelled rows before a cut-off date and scores every labelled
row from that date on, so no label of the scored period reaches the model.
Card-history features look only at the same card's earlier rows.  The
feature pipeline runs on Spark ML transformers, so scoring also works on a
streaming DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import UNKNOWN, coordinate, is_fraud, is_known_label

CUTOFF = _dt.date(2024, 10, 1)
ROW_FEATURES = ["log_amount", "refund", "hour", "night", "dayofweek", "distance"]
HISTORY_FEATURES = [
    "card_rows_before",
    "card_rows_last_day",
    "card_rows_last_hour",
    "card_rows_last_10min",
    "amount_vs_card_mean",
    "amount_vs_card_max",
    "seconds_since_previous",
]


def row_features(df: DataFrame, amount: str, time: str, category: str, distance: Column | None) -> DataFrame:
    """Features of a transaction on its own: size, refund flag, time of day, category, distance."""
    a = F.col(amount)
    return df.withColumns(
        {
            "log_amount": F.log1p(F.abs(F.coalesce(a, F.lit(0.0)))),
            "refund": (F.coalesce(a, F.lit(0.0)) < 0).cast("double"),
            "hour": F.coalesce(F.hour(time), F.lit(-1)).cast("double"),
            "night": F.coalesce(F.hour(time).isin(22, 23, 0, 1, 2, 3), F.lit(False)).cast("double"),
            "dayofweek": F.coalesce(F.dayofweek(time), F.lit(0)).cast("double"),
            "distance": F.coalesce(distance, F.lit(-1.0)) if distance is not None else F.lit(-1.0),
            "category_name": F.coalesce(F.col(category), F.lit(UNKNOWN)),
        }
    )


def history_features(df: DataFrame, card: str, time: str, amount: str, key: str) -> DataFrame:
    """Per card, what its earlier rows say: how many, how many in the last day, usual amount, gap.

    Earlier means strictly before in (time, key) order, so a row never sees
    itself or later rows.
    """
    seconds = F.unix_seconds(F.col(time).cast("timestamp"))
    ordered = Window.partitionBy(card).orderBy(F.col(time).asc_nulls_first(), F.col(key))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    by_seconds = Window.partitionBy(card).orderBy(seconds)
    last_day = by_seconds.rangeBetween(-86_400, -1)
    last_hour = by_seconds.rangeBetween(-3_600, -1)
    last_10min = by_seconds.rangeBetween(-600, -1)
    mean_before = F.avg(amount).over(before)
    max_before = F.max(amount).over(before)
    return df.withColumns(
        {
            "card_rows_before": F.count(F.lit(1)).over(before).cast("double"),
            "card_rows_last_day": F.coalesce(F.count(F.lit(1)).over(last_day), F.lit(0)).cast("double"),
            "card_rows_last_hour": F.coalesce(F.count(F.lit(1)).over(last_hour), F.lit(0)).cast("double"),
            "card_rows_last_10min": F.coalesce(F.count(F.lit(1)).over(last_10min), F.lit(0)).cast("double"),
            "amount_vs_card_max": F.coalesce(
                F.try_divide(F.col(amount), F.when(F.abs(max_before) > 0.01, max_before)), F.lit(1.0)
            ),
            "amount_vs_card_mean": F.coalesce(
                F.try_divide(F.col(amount), F.when(F.abs(mean_before) > 0.01, mean_before)), F.lit(1.0)
            ),
            "seconds_since_previous": F.coalesce(
                (seconds - F.lag(seconds, 1).over(ordered)).cast("double"), F.lit(-1.0)
            ),
        }
    )


def transaction_features(silver: DataFrame, with_history: bool = True) -> DataFrame:
    """Model features for cleaned card transactions (typed, one row per id)."""
    distance = F.sqrt(
        (coordinate("lat") - coordinate("merch_lat")) ** 2 + (coordinate("long") - coordinate("merch_long")) ** 2
    )
    out = row_features(silver, "amt", "event_time", "category", distance)
    if with_history:
        out = history_features(out, "cc_num", "event_time", "amt", "transaction_id")
    return out


def feature_rows(silver: DataFrame, with_history: bool = True, others: tuple[str, ...] = ("transaction_id",)) -> DataFrame:
    """What `fit` and `score_rows` need of the transactions, with the columns `others`.

    Training and scoring read their rows many times: store these first.
    """
    features = ROW_FEATURES + (HISTORY_FEATURES if with_history else [])
    return transaction_features(silver, with_history).select(*others, "is_fraud", "event_time", "category_name", *features)


def pipeline(with_history: bool = True) -> Pipeline:
    numeric = ROW_FEATURES + (HISTORY_FEATURES if with_history else [])
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category_name", outputCol="category_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["category_index"], outputCols=["category_vector"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["category_vector"], outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", regParam=0.01, maxIter=200),
        ]
    )


def labelled(silver: DataFrame) -> DataFrame:
    """Rows with a label exactly '0' or '1' and a readable time."""
    return silver.filter(is_known_label() & F.col("event_time").isNotNull()).withColumn(
        "label", is_fraud().cast("double")
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """Weight fraud rows by the clean-to-fraud ratio so both classes count equally."""
    ratio = train.agg(
        F.try_divide(F.count_if(F.col("label") == 0).cast("double"), F.count_if(F.col("label") == 1).cast("double"))
    ).first()[0]
    return train.withColumn("weight", F.when(F.col("label") == 1, F.lit(ratio or 1.0)).otherwise(F.lit(1.0)))


def train(silver: DataFrame, cutoff: _dt.date | None = CUTOFF, with_history: bool = True) -> PipelineModel:
    """Fit on labelled rows before `cutoff`, or on all of them without one."""
    return fit(transaction_features(silver, with_history), cutoff, with_history)


def fit(rows: DataFrame, cutoff: _dt.date | None = CUTOFF, with_history: bool = True) -> PipelineModel:
    """Fit on rows that hold the features already."""
    history = labelled(rows)
    if cutoff is not None:
        history = history.filter(F.col("event_time") < F.lit(cutoff).cast("timestamp_ntz"))
    return pipeline(with_history).fit(with_class_weights(history))


def fraud_score(scored: DataFrame) -> Column:
    return vector_to_array("probability")[1]


def score_holdout(model: PipelineModel, silver: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Scores for every labelled row from `cutoff` on."""
    return score_rows(model, transaction_features(silver), cutoff)


def score_rows(model: PipelineModel, rows: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """The same for rows that hold the features already."""
    holdout = labelled(rows).filter(F.col("event_time") >= F.lit(cutoff).cast("timestamp_ntz")).withColumn("weight", F.lit(1.0))
    scored = model.transform(holdout)
    return scored.select("transaction_id", "is_fraud", fraud_score(scored).alias("fraud_score"))


def exceeded_by(scores: DataFrame, column: str, share: float, cells: int = 1000) -> float:
    """The least value of a column of numbers from 0 to 1 that at most `share` of all rows exceed.

    Counts by cells find the cell that holds it, which is then cut into cells itself, until all
    of its values are equal; every pass sends one row a cell to the driver.  1.0 without rows.
    """
    above = int(scores.count() * share)
    low, high = 0.0, 1.0
    while True:
        width = (high - low) / cells
        inside = scores.where((F.col(column) >= low) & (F.col(column) <= high))
        cell = F.least(F.floor((F.col(column) - low) / width), F.lit(cells - 1)) if width > 0 else F.lit(0)
        counts = inside.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("least"), F.max(column).alias("most")).collect()
        for row in sorted(counts, key=lambda r: -r["cell"]):
            if row.n > above:
                break
            above -= row.n
        else:
            return high
        if row.least == row.most:
            return row.least
        low, high = row.least, row.most


def roc_auc(scores: DataFrame) -> float | None:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scores.select(F.col("fraud_score").alias("rawPrediction"), (F.col("is_fraud") == "1").cast("double").alias("label"))
    if data.filter("label = 1").limit(1).count() == 0:
        return None
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(data)
