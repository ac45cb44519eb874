"""Next-day purchase propensity per active player.

Features are built per (player, day) from valid events: the day's activity,
7-day rolling activity, purchase history and the roster level.  The label is
whether the player bought on the following day.  A logistic regression is
trained with Spark ML on the earlier days, checked on the last labelled day
(area under the ROC curve), and then scores the players active on the last
day for the day after it.

Event times far ahead of broker time come from wrong client clocks; such an
event counts on the day it arrived.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.columns import present

FEATURES = [
    "events",
    "sessions",
    "purchases",
    "revenue",
    "events_7d",
    "purchases_7d",
    "active_days_7d",
    "purchases_before",
    "days_since_first",
    "level",
    "known_player",
]

def player_days(tagged_valid: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per (player, active day) with features and the next-day label.

    Needs valid events tagged with ``is_purchase`` and ``amount``.  Every
    per-player window runs over day rows, whose number follows the time span,
    not the player's event volume.  An event of a clock that runs ahead counts
    on the day the broker received it.
    """
    happened = F.least("event_timestamp", "kafka_ts")
    daily = tagged_valid.groupBy("user_id", F.to_date(happened).alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_distinct(F.when(present("session_id"), F.col("session_id"))).cast("double").alias("sessions"),
        F.count(F.when(F.col("is_purchase"), 1)).cast("double").alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("is_purchase"), F.col("amount"))), F.lit(0)).cast("double").alias("revenue"),
    )
    day_no = F.unix_date("day")
    by_day = Window.partitionBy("user_id").orderBy(day_no)
    last_week = by_day.rangeBetween(-6, 0)
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    next_day = by_day.rangeBetween(1, 1)
    feats = daily.select(
        "*",
        F.sum("events").over(last_week).alias("events_7d"),
        F.sum("purchases").over(last_week).alias("purchases_7d"),
        F.count(F.lit(1)).over(last_week).cast("double").alias("active_days_7d"),
        F.coalesce(F.sum("purchases").over(before), F.lit(0.0)).alias("purchases_before"),
        (day_no - F.min(day_no).over(by_day.rangeBetween(Window.unboundedPreceding, 0))).cast("double").alias(
            "days_since_first"
        ),
        F.coalesce(F.sum("purchases").over(next_day), F.lit(0.0)).alias("_next"),
    )
    levels = profiles.select("user_id", F.col("level").cast("double").alias("_level"))
    with_profile = feats.join(levels, "user_id", "left")
    return with_profile.select(
        *[c for c in feats.columns if c != "_next"],
        F.coalesce(F.col("_level"), F.lit(0.0)).alias("level"),
        F.col("_level").isNotNull().cast("double").alias("known_player"),
        (F.col("_next") > 0).cast("double").alias("label"),
    )


def fit_and_score(rows: DataFrame) -> DataFrame:
    """Train on all but the last two days, check on the last labelled day, score the last day.

    Returns ``user_id``, ``day``, ``purchase_probability`` and the held-out
    ``holdout_auc`` (NULL when the held-out day has a single class).  With
    fewer than three days there is nothing to learn from, and both are NULL.
    """
    last_day = rows.agg(F.max("day")).scalar()
    labelled_end = F.date_sub(last_day, 1)
    train = rows.where(F.col("day") < labelled_end)
    holdout = rows.where(F.col("day") == labelled_end)
    latest = rows.where(F.col("day") == last_day)
    if train.isEmpty():
        unknown = F.lit(None).cast("double")
        return latest.select("user_id", "day", unknown.alias("purchase_probability"), unknown.alias("holdout_auc"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
        ]
    ).fit(train)
    checked = model.transform(holdout)
    classes = holdout.agg(F.count_distinct("label")).first()[0]
    auc = (
        BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(checked)
        if classes == 2
        else None
    )
    scored = model.transform(latest)
    return scored.select(
        "user_id",
        "day",
        vector_to_array("probability")[1].alias("purchase_probability"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )
