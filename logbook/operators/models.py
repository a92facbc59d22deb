"""Predict cancellations and late arrivals from schedule fields with Spark ML.

Only fields known when a flight is scheduled are used: month, day of month,
day of week, scheduled departure and arrival hours, scheduled elapsed time,
carrier, origin, destination and distance.  Codes are one-hot encoded (codes
unseen in training get their own slot) and a regularised logistic regression
is fitted on the training years; scoring and the ROC area run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_FEATURES = ["unique_carrier", "origin", "dest"]
PERIODIC_FEATURES = ["month", "day_of_month", "day_of_week", "dep_hour", "arr_hour"]
NUMERIC_FEATURES = ["crs_elapsed_time", "distance"]
TRAIN_YEARS = (2006, 2007)
TEST_YEAR = 2008


def schedule_features(legs: DataFrame) -> DataFrame:
    """Flights with the schedule-only feature columns (nulls filled) and a label kept as ``label``."""
    def hour(c: str) -> Column:
        return F.coalesce(F.floor(F.col(c) / 100).cast("int") % 24, F.lit(0))

    return legs.select(
        "year",
        "label",
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CODE_FEATURES],
        F.coalesce(F.col("month"), F.lit(0)).alias("month"),
        F.coalesce(F.col("day_of_month"), F.lit(0)).alias("day_of_month"),
        F.coalesce(F.col("day_of_week"), F.lit(0)).alias("day_of_week"),
        hour("crs_dep_time").alias("dep_hour"),
        hour("crs_arr_time").alias("arr_hour"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in NUMERIC_FEATURES],
    )


#: Training ends at its tolerance; reaching this many iterations is an error.
MAX_ITERATIONS = 2000


def _pipeline() -> Pipeline:
    categorical = CODE_FEATURES + PERIODIC_FEATURES
    indexer = StringIndexer(
        inputCols=CODE_FEATURES, outputCols=[f"{c}_ix" for c in CODE_FEATURES], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CODE_FEATURES] + PERIODIC_FEATURES,
        outputCols=[f"{c}_oh" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in categorical] + NUMERIC_FEATURES, outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, elasticNetParam=0.0, maxIter=MAX_ITERATIONS, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_and_score(flights: DataFrame, label: Column) -> DataFrame:
    """Fit on the training years and score the test year: one row ``test_flights, positives, auc``.

    The ROC area is exact over distinct scores (no binning), so tied scores
    count half.
    """
    data = schedule_features(flights.withColumn("label", label.cast("double")))
    train = data.filter(F.col("year").isin(*TRAIN_YEARS)).persist()
    test = data.filter(F.col("year") == TEST_YEAR)
    model = _pipeline().fit(train)
    train.unpersist()
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the model did not converge in {MAX_ITERATIONS} iterations")
    scored = model.transform(test).select("label", vector_to_array("probability")[1].alias("score")).cache()
    totals = scored.agg(F.count(F.lit(1)).alias("test_flights"), F.sum("label").cast("long").alias("positives")).first()
    if totals["positives"] in (None, 0) or totals["positives"] == totals["test_flights"]:
        auc = None
    else:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored))
    scored.unpersist()
    spark = flights.sparkSession
    return spark.createDataFrame(
        [(int(totals["test_flights"]), int(totals["positives"] or 0), auc)], "test_flights long, positives long, auc double"
    )


def cancellation_model(flights: DataFrame) -> DataFrame:
    """Cancellation model: label is ``cancelled = 1``, over all flights."""
    return train_and_score(flights, F.col("cancelled") == 1)


def late_arrival_model(flights: DataFrame) -> DataFrame:
    """Late-arrival model: label is ``arr_delay >= 15``, over flights with an arrival delay."""
    return train_and_score(flights.filter(F.col("arr_delay").isNotNull()), F.col("arr_delay") >= 15)
