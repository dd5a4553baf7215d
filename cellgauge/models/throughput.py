"""Predict each cell's downlink throughput to detect underperforming cells.

Throughput is roughly bandwidth times channel efficiency times the share of free resources, so the
model is log-linear. The normal equation solver fits it in a single pass over the data.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import timestamp_literal
from cellgauge.functions.values import all_finite, clamp
from cellgauge.models import TRAIN_UNTIL
from cellgauge.sources.cells import get_latest_readings
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage, new_workspace

# Features are clamped to their physical ranges so that a counter stuck out of range cannot distort the fit.
FEATURE_RANGES = {
    "prb_load_dl": (0, 100),
    "avg_cqi": (1, 15),
    "dl_bandwidth": (1, 100),
    "rrc_users": (0, 10_000),
}
# Fallback prediction for every cell when there is no training data.
DEFAULT_KBPS = 20_000.0


def _features() -> list[Column]:
    load, cqi, bandwidth, users = (
        clamp(name, *bounds).cast("double") for name, bounds in FEATURE_RANGES.items()
    )
    return [
        load / 100,
        (load / 100) ** 2,
        cqi,
        F.log(cqi),
        F.log(bandwidth),
        F.log1p(users),
    ]


def build_throughput_examples(cells: DataFrame) -> DataFrame:
    """Return `actual_kbps` and a `features` vector for each complete reading with positive throughput."""
    return (
        get_latest_readings(cells, "dl_user_kbps", *FEATURE_RANGES)
        .where(
            all_finite("dl_user_kbps", *FEATURE_RANGES) & (F.col("dl_user_kbps") > 0)
        )
        .select(
            "cell_name",
            "hour_start",
            F.col("dl_user_kbps").alias("actual_kbps"),
            array_to_vector(F.array(*_features())).alias("features"),
        )
    )


def fit_throughput_model(examples: DataFrame, until: datetime, path: str) -> None:
    """Fit and save a model on the examples before `until`. If there are none, it predicts `DEFAULT_KBPS`."""
    train_df = examples.where(F.col("hour_start") < timestamp_literal(until)).select(
        "features", "actual_kbps"
    )
    if train_df.isEmpty():
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_features())))
        train_df = (
            examples.sparkSession.range(1)
            .select(zero_vector, F.lit(DEFAULT_KBPS))
            .toDF(*train_df.columns)
        )
    LinearRegression(solver="normal", regParam=1e-6).fit(
        train_df.withColumn("label", F.log("actual_kbps"))
    ).save(path)


def predict_throughput(
    examples: DataFrame, since: datetime, path: str, min_ratio: float = 0.7
) -> DataFrame:
    """Predict throughput for each reading and flag those below `min_ratio` times the prediction."""
    return (
        LinearRegressionModel.load(path)
        .transform(examples.where(F.col("hour_start") >= timestamp_literal(since)))
        .select(
            "cell_name",
            "hour_start",
            "actual_kbps",
            F.exp("prediction").alias("expected_kbps"),
        )
        .withColumn(
            "underperforms", F.col("actual_kbps") < min_ratio * F.col("expected_kbps")
        )
    )


@job
def throughput_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Predict downlink throughput from load, channel quality and bandwidth, and flag underperforming cells.

    This distinguishes faulty cells from congested ones. Returns one row per complete reading from
    `train_until` onwards.
    """
    examples = truncate_lineage(
        build_throughput_examples(read_table(spark, data_dir, "cell_kpis"))
    )
    model_dir = model_dir or new_workspace(spark, "speed-model")
    fit_throughput_model(examples, train_until, model_dir)
    return predict_throughput(examples, train_until, model_dir)
