"""How likely a customer is to order again soon, learned from earlier periods.

Every customer is described as of a cut-off date by orders known before it.  For
past cut-offs the following days show who ordered again; a logistic regression on
those gives one weight per measure.  The weights are a small table, so customers
can be scored later without training again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 90
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["orders", "recency", "tenure", "rate", *[f"last_{d}" for d in RECENT_DAYS]]


def customers_at(orders: DataFrame, cuts: Sequence[dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each customer at each cut-off date by which they had ordered: measures, and whether they order again.

    ``orders`` has distinct orders with ``customer_id``, ``order_date`` and
    ``created_at``.  Measures use only what was known at the cut-off: orders
    both dated and created before it.
    """
    cut, date = F.col("cut"), F.col("order_date")
    known = (date < cut) & (F.col("created_at") < cut.cast("timestamp_ntz"))
    age = F.datediff(cut, date)
    seen = (orders.select("customer_id", "order_date", "created_at", F.explode(F.array(*[F.lit(c) for c in cuts]))
                          .alias("cut"))
            .where(known | ((date >= cut) & (date < F.date_add(cut, horizon))))
            .groupBy("customer_id", "cut").agg(
                F.count_if(known).alias("order_count"), F.min(F.when(known, age)).alias("last_age"),
                F.max(F.when(known, age)).alias("first_age"), F.count_if(date >= cut).alias("next_orders"),
                *[F.count_if(known & (age <= d)).alias(f"recent_{d}") for d in RECENT_DAYS])
            .where("order_count > 0"))
    return seen.select(
        "customer_id", "cut", "order_count", (F.col("next_orders") > 0).cast("double").alias("ordered_again"),
        F.log1p("order_count").alias("orders"), F.log1p("last_age").alias("recency"),
        F.log1p("first_age").alias("tenure"), F.log1p(F.col("order_count") * 365 / (F.col("first_age") + 30)).alias("rate"),
        *[F.log1p(f"recent_{d}").alias(f"last_{d}") for d in RECENT_DAYS])


def train_repurchase_model(examples: DataFrame) -> DataFrame:
    """``feature`` and ``weight`` of a logistic regression on :func:`customers_at`.

    The intercept is the feature NULL.  If all or none ordered again, only the
    intercept is left; without any examples every weight is 0.
    """
    spark = examples.sparkSession
    if examples.isEmpty():
        return spark.createDataFrame([(f, 0.0) for f in [None, *FEATURES]], "feature string, weight double")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    model = LogisticRegression(labelCol="ordered_again", regParam=1e-4, maxIter=50).fit(rows)
    intercept = max(-30.0, min(30.0, float(model.intercept)))
    return spark.createDataFrame([(None, intercept), *zip(FEATURES, map(float, model.coefficients))],
                                 "feature string, weight double")


def repurchase_score(model: DataFrame) -> Column:
    """Score from 0 to 1 of a row of :func:`customers_at`."""
    weights = {r.feature: r.weight for r in model.collect()}
    total = F.lit(weights[None])
    for feature in FEATURES:
        total = total + F.col(feature) * weights[feature]
    return 1 / (1 + F.exp(-total))


def ranking_quality(scored: DataFrame, score: str) -> float:
    """Chance that someone who ordered again has a higher ``score`` than someone who did not (ties: half)."""
    if scored.select("ordered_again").distinct().count() < 2:
        return 0.5
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="ordered_again", numBins=0).evaluate(
        scored.withColumn(score, F.col(score).cast("double")))
