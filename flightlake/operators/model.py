"""Cancellation risk: a logistic regression over airline, route, month and schedule.

Trained with Spark ML on decided flights (flown or cancelled) of the earlier
months and used to score later flights. Categorical features are indexed and
one-hot encoded into sparse vectors; training is distributed gradient descent
(L-BFGS), so the flights never leave the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import CANCELLED_STATUS, FLOWN_STATUS, local_date
from flightlake.session import cut_lineage, scratch_dir

CATEGORICAL = ["airline_icao", "origin_icao", "dest_icao", "route", "line_type",
               "month_of_year", "weekday", "hour_block"]


def decided_flights(flights: DataFrame) -> DataFrame:
    """Flown or cancelled flights with their model features and 0/1 label."""
    local_seconds = F.unix_seconds("scheduled_departure") - F.lit(3 * 3600)
    local_hour = F.pmod(local_seconds, F.lit(86_400)) / F.lit(3600)
    decided = flights.where(F.col("status").isin(FLOWN_STATUS, CANCELLED_STATUS)
                            & F.col("scheduled_departure").isNotNull())
    return decided.select(
        "airline_icao", "flight_number", "origin_icao", "dest_icao", "scheduled_departure",
        "yearmonth", "line_type",
        F.concat_ws("-", "origin_icao", "dest_icao").alias("route"),
        (F.col("yearmonth") % 100).cast("string").alias("month_of_year"),
        F.dayofweek(local_date("scheduled_departure")).cast("string").alias("weekday"),
        (local_hour / 3).cast("int").cast("string").alias("hour_block"),
        (F.col("status") == CANCELLED_STATUS).cast("double").alias("label"))


def cancellation_pipeline(reg_param: float = 0.01) -> Pipeline:
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                 maxIter=50)]
    return Pipeline(stages=stages)


def train(decided: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the pipeline on decided flights (with categorical columns filled)."""
    return cancellation_pipeline(reg_param).fit(_fill(decided))


def _fill(df: DataFrame) -> DataFrame:
    """Missing and empty categories become one '?' category."""
    return df.select(*[F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("?")).alias(c)
                       if c in CATEGORICAL else F.col(c) for c in df.columns])


def score(model: PipelineModel, decided: DataFrame) -> DataFrame:
    """Risk (probability of cancellation) per flight."""
    scored = model.transform(_fill(decided))
    return scored.select(
        "airline_icao", "flight_number", "origin_icao", "dest_icao", "scheduled_departure",
        "yearmonth", F.col("label").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("risk"))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the risk against what happened."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="cancelled_d")
    return ev.evaluate(scored.withColumn("cancelled_d", F.col("cancelled").cast("double")))


def cancellation_risk(flights: DataFrame, test_months: int = 3) -> DataFrame:
    """Train on all but the last ``test_months`` months and score those months' flights.

    Scores come from the saved pipeline, read back: a freshly fitted one holds its training
    summary and with it the session, which tasks can't carry.
    """
    months = [r[0] for r in flights.select("yearmonth").distinct().orderBy(F.desc("yearmonth"))
              .limit(test_months).collect()]
    decided = cut_lineage(decided_flights(flights))
    path = scratch_dir(flights.sparkSession, "risk-model")
    train(decided.where(F.col("yearmonth") < min(months))).write().save(path)
    return score(PipelineModel.load(path), decided.where(F.col("yearmonth") >= min(months)))
