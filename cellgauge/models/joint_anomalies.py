"""Multivariate anomaly detection: find hours when a cell's KPIs are unusual together, even if each looks normal."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import timestamp_literal
from cellgauge.functions.values import all_finite
from cellgauge.models import TRAIN_UNTIL
from cellgauge.sources.cells import get_latest_readings, filter_reported_since
from cellgauge.sources.tables import read_table
from cellgauge.workspace import new_workspace

FEATURES = (
    "prb_load_dl",
    "rrc_users",
    "avg_cqi",
    "ul_interference",
    "call_setup_sr",
    "dl_delay_ms",
)
# The 99.9th percentile of chi-squared with six degrees of freedom, giving a 0.1% false positive rate.
ANOMALY_THRESHOLD = 22.458
# Relative variation below this is floating-point noise.
_SINGULARITY_TOLERANCE = 1e-12


def _get_complete_readings(cells: DataFrame) -> DataFrame:
    return get_latest_readings(cells, *FEATURES).where(all_finite(*FEATURES))


def fit_mahalanobis_model(cells: DataFrame, until: datetime, path: str) -> None:
    """Save the feature means and the upper triangle of the sample covariance matrix as a single row."""
    index_pairs = zip(*np.triu_indices(len(FEATURES)))
    (
        _get_complete_readings(cells)
        .where(F.col("hour_start") < timestamp_literal(until))
        .agg(
            F.array(*map(F.avg, FEATURES)).alias("means"),
            F.array(
                *(F.covar_samp(FEATURES[i], FEATURES[j]) for i, j in index_pairs)
            ).alias("covariances"),
        )
        .write.parquet(path)
    )


def score_mahalanobis(
    cells: DataFrame, since: datetime, path: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each reading by squared Mahalanobis distance. Scores are null if the covariance matrix is singular."""
    means, covariances = (
        np.array(values, dtype=float)
        for values in cells.sparkSession.read.parquet(path).first()
    )
    return (
        _get_complete_readings(filter_reported_since(cells, since))
        .where(F.col("hour_start") >= timestamp_literal(since))
        .select(
            "cell_name",
            "hour_start",
            _squared_mahalanobis_distance(means, covariances).alias("score"),
        )
        .withColumn("is_anomaly", F.col("score") > threshold)
    )


def _squared_mahalanobis_distance(means: np.ndarray, covariances: np.ndarray) -> Column:
    """Compute the squared distance via the correlation matrix, so the singularity check is scale-invariant."""
    cov_matrix = np.zeros((len(FEATURES), len(FEATURES)))
    cov_matrix[np.triu_indices(len(FEATURES))] = covariances
    stddevs = np.sqrt(cov_matrix.diagonal())
    if not np.all(
        np.isfinite(stddevs) & (stddevs > _SINGULARITY_TOLERANCE * np.abs(means))
    ):
        return F.lit(None).cast("double")
    eigenvalues, eigenvectors = np.linalg.eigh(
        cov_matrix / np.outer(stddevs, stddevs), UPLO="U"
    )
    if eigenvalues.min() <= _SINGULARITY_TOLERANCE:
        return F.lit(None).cast("double")
    deviations = [F.col(name) - mean for name, mean in zip(FEATURES, means.tolist())]
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    return sum(
        F.pow(sum(x * w for x, w in zip(deviations, weights)), 2)
        for weights in whitening.tolist()
    )


@job
def multivariate_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Fit the covariance of six cell KPIs and flag later hours with an unusual combination of values.

    For example, high delay at low load can be anomalous without breaching either KPI's threshold.
    Returns one row per complete reading from `train_until` onwards.
    """
    cells = read_table(spark, data_dir, "cell_kpis")
    model_dir = model_dir or new_workspace(spark, "joint-behaviour")
    fit_mahalanobis_model(cells, train_until, model_dir)
    return score_mahalanobis(cells, train_until, model_dir)
