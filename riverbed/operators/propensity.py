"""Purchase propensity: the chance that a clickstream event is a purchase.

Each categorical feature (channel, user, product, UTC hour, UTC weekday) is
encoded as the smoothed log-odds of a purchase among training events with
that value, computed by one aggregation over all features; unseen values fall
back to the overall rate. A logistic regression over those encodings gives
the score. Every step is a Spark aggregation, join or ML fit, so it grows
with the data; encoding tables are broadcast only when small enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.joins import broadcast_if_small
from riverbed.operators.journeys import EVENT_TYPES, normalize_type

SMOOTHING = 20.0
HOUR_MS = 3_600_000
#: Training rows in one task of the regression, some 30 MB of its cache.
TASK_ROWS = 500_000


def feature_columns() -> dict[str, Column]:
    """The allowed inputs: channel, user, product and the UTC hour and weekday of event time."""
    hour_of_day = F.pmod(F.floor(F.col("event_time") / HOUR_MS), 24).cast("int")
    # 1970-01-01 was a Thursday; weekday 0 is Monday.
    weekday = F.pmod(F.floor(F.col("event_time") / (24 * HOUR_MS)) + 3, 7).cast("int")
    return {
        "f_channel": F.col("channel"),
        "f_user": F.col("user_id"),
        "f_product": F.coalesce(F.col("product.product_id").cast("string"), F.lit("none")),
        "f_hour": hour_of_day.cast("string"),
        "f_weekday": weekday.cast("string"),
    }


def labelled_rows(events: DataFrame) -> DataFrame:
    etype = normalize_type(F.col("event_type"))
    rows = events.filter(F.col("user_id").isNotNull() & F.col("channel").isNotNull() & F.col("event_time").isNotNull()
                         & etype.isin(EVENT_TYPES))
    feats = feature_columns()
    return rows.select("event_offset", "received_at", (etype == "PURCHASE").cast("double").alias("label"),
                       *[c.alias(n) for n, c in feats.items()])


@dataclass
class PropensityModel:
    prior: float
    #: ``feature``, ``value`` and its smoothed ``log_odds`` of a purchase.
    encodings: DataFrame
    regression: LogisticRegressionModel | None = None

    @cached_property
    def _tables(self) -> dict[str, DataFrame]:
        """One lookup for each feature."""
        return {name: broadcast_if_small(self.encodings.where(F.col("feature") == name).select(
            F.col("value").alias(name), F.col("log_odds").alias(f"{name}_lo"))) for name in feature_columns()}

    def encode(self, rows: DataFrame) -> DataFrame:
        unseen = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, table in self._tables.items():
            rows = rows.join(table, name, "left").withColumn(f"{name}_lo", F.coalesce(F.col(f"{name}_lo"), unseen))
        return VectorAssembler(inputCols=[f"{n}_lo" for n in self._tables], outputCol="features").transform(rows)

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a ``score`` from 0 to 1; values that training did not see count as average."""
        scored = self.regression.transform(self.encode(rows))
        return scored.withColumn("score", vector_to_array(F.col("probability"))[1])


def fit(train: DataFrame, path: str) -> PropensityModel:
    """Learn the encodings, in one pass over the rows, and the regression; all that scoring needs is saved under ``path``."""
    spark = train.sparkSession
    totals = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    if not totals["n"]:
        raise ValueError("no rows to train on")
    prior = (totals["p"] + 1.0) / (totals["n"] + 2.0)
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in feature_columns()]))
    stats = train.select("label", values.alias("v")).groupBy("v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p"))
    rate = (F.col("p") + F.lit(SMOOTHING * prior)) / (F.col("n") + F.lit(SMOOTHING))
    stats.select("feature", "value", F.log(rate / (1 - rate)).alias("log_odds")).write.parquet(f"{path}/encodings")
    spark.createDataFrame([(prior,)], "prior double").write.parquet(f"{path}/prior")
    model = PropensityModel(prior, spark.read.parquet(f"{path}/encodings"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=15, regParam=0.001)
    # The regression caches its rows as compact blocks; cached here too, they would take several times that room.
    # They are dealt out evenly, since large files and busy users leave many rows in one task, which reads them at every iteration.
    model.regression = lr.fit(model.encode(train).select("features", "label").repartition(math.ceil(totals["n"] / TASK_ROWS)))
    model.regression.write().save(f"{path}/regression")
    return model


def load(spark: SparkSession, path: str) -> PropensityModel:
    """The model that ``fit`` saved under ``path``."""
    prior = spark.read.parquet(f"{path}/prior").first()["prior"]
    return PropensityModel(prior, spark.read.parquet(f"{path}/encodings"), LogisticRegressionModel.load(f"{path}/regression"))


def area_under_roc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored))
