"""Logistic regression model for the probability that a cell is congested in the next hour."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import (
    SECONDS_PER_HOUR,
    hour_of_day,
    timestamp_literal,
    add_seconds,
)
from cellgauge.functions.values import clamp, or_zero
from cellgauge.models import TRAIN_UNTIL
from cellgauge.sources.cells import is_congested, get_latest_readings
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage, new_workspace


def build_congestion_examples(cells: DataFrame) -> DataFrame:
    """Build `features` and the `next_congested` label for each reading. The label is null if the next hour is unknown.

    The features use no data after the reading's own hour. They cover its load and congestion, the load change
    from the previous hour, the average change following this hour on earlier days, and the time of day.
    """
    cell_window = Window.partitionBy("cell_name").orderBy("hour_start")
    prior_days_window = (
        Window.partitionBy("cell_name", hour_of_day("hour_start"))
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def lead_by_hours(value: Column, hours: int) -> Column:
        is_expected_hour = F.lead("hour_start", hours).over(cell_window) == add_seconds(
            "hour_start", hours * SECONDS_PER_HOUR
        )
        return F.when(is_expected_hour, F.lead(value, hours).over(cell_window))

    load = F.col("load")
    readings = (
        get_latest_readings(cells, "prb_load_dl", "congested_rate")
        .withColumn("load", clamp("prb_load_dl", 0, 100) / 100)
        .withColumns(
            {
                "last_load": lead_by_hours(load, -1),
                "next_load": lead_by_hours(load, 1),
                "next_congested": lead_by_hours(is_congested(), 1),
            }
        )
        .withColumn("usual_load", F.avg(load).over(prior_days_window))
        .withColumn("usual_next", F.avg("next_load").over(prior_days_window))
    )
    feature_vector = array_to_vector(F.array(*map(or_zero, _features())))
    return readings.select(
        "cell_name", "hour_start", feature_vector.alias("features"), "next_congested"
    )


def _features() -> list[Column]:
    imputed_load = F.coalesce("load", "last_load", "usual_load")
    angle = hour_of_day("hour_start") * (2 * math.pi / 24)
    return [
        imputed_load,
        clamp("congested_rate", 0, 100) / 100,
        F.col("load") - F.col("last_load"),
        F.col("usual_next") - F.col("usual_load"),
        F.coalesce("usual_next", imputed_load),
        *(
            trig_fn(angle * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (F.sin, F.cos)
        ),
    ]


def fit_congestion_model(examples: DataFrame, until: datetime, path: str) -> None:
    """Fit and save a model on examples whose label was known before `until`. If there are none, it predicts 0.5."""
    labeled_df = examples.where(
        (add_seconds("hour_start", SECONDS_PER_HOUR) < timestamp_literal(until))
        & F.col("next_congested").isNotNull()
    )
    train_df = labeled_df.select(
        "features", F.col("next_congested").cast("double").alias("label")
    )
    if train_df.isEmpty():
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_features())))
        train_df = examples.sparkSession.range(2).select(
            zero_vector.alias("features"), F.col("id").alias("label")
        )
    LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(train_df).save(path)


def predict_congestion(examples: DataFrame, since: datetime, path: str) -> DataFrame:
    """Predict the `probability` of congestion in the next hour for each reading from `since` onward."""
    scored = LogisticRegressionModel.load(path).transform(
        examples.where(F.col("hour_start") >= timestamp_literal(since))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "cell_name", "hour_start", probability.alias("probability"), "next_congested"
    )


@job
def congestion_prediction(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Predict which cells will be congested in the next hour, so their load can be rebalanced in advance.

    Returns one row per reading from `train_until` onward, with the probability and the actual outcome if known.
    """
    examples = truncate_lineage(
        build_congestion_examples(read_table(spark, data_dir, "cell_kpis"))
    )
    model_dir = model_dir or new_workspace(spark, "congestion-model")
    fit_congestion_model(examples, train_until, model_dir)
    return predict_congestion(examples, train_until, model_dir)
