"""Cluster cells into peer groups by daily traffic profile, such as office, residential and nightlife areas."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.values import present
from cellgauge.models.traffic import get_traffic_readings
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage, new_workspace, run_concurrently

_BLOCK_HOURS = 4
SHARE_START_HOURS = {
    f"share_{start_hour:02d}": start_hour for start_hour in range(0, 24, _BLOCK_HOURS)
}


def build_daily_profiles(cells: DataFrame) -> DataFrame:
    """Compute each time block's share of a cell's mean traffic, excluding cells with no traffic or missing blocks."""
    block_means = [
        F.avg(
            F.when(
                F.col("hour").between(start_hour, start_hour + _BLOCK_HOURS - 1),
                F.col("total_gb"),
            )
        ).alias(name)
        for name, start_hour in SHARE_START_HOURS.items()
    ]
    total = sum(map(F.col, SHARE_START_HOURS))
    return (
        get_traffic_readings(cells)
        .groupBy("cell_name")
        .agg(*block_means)
        .where(present(total) > 0)
        .select(
            "cell_name",
            *((F.col(name) / total).alias(name) for name in SHARE_START_HOURS),
        )
        .withColumn("features", array_to_vector(F.array(*SHARE_START_HOURS)))
    )


def fit_peer_groups(
    profiles: DataFrame, path: str, groups: int = 4, num_seeds: int = 8
) -> None:
    """Fit k-means with several seeds and save the model with the lowest training cost.

    A single run often converges to a local optimum that merges two cell types or gives an outlier its own cluster.
    """
    kmeans = KMeans(k=groups, tol=0.0, maxIter=100, predictionCol="cluster_no")
    fit_tasks = (
        partial(kmeans.copy({kmeans.seed: seed}).fit, profiles)
        for seed in range(num_seeds)
    )
    min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    ).save(path)


def assign_peer_groups(profiles: DataFrame, path: str) -> DataFrame:
    """Return each cell's traffic shares and the `cluster_no` of the nearest centroid in the saved model."""
    return KMeansModel.load(path).transform(profiles).drop("features")


@job
def cell_profile_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, groups: int = 4
) -> DataFrame:
    """Cluster cells by daily traffic profile so that each can be compared with its peers.

    Returns one row per cell with readings in all six time blocks, with its traffic shares and cluster.
    """
    profiles = truncate_lineage(
        build_daily_profiles(read_table(spark, data_dir, "cell_kpis"))
    )
    if profiles.isEmpty():
        return profiles.drop("features").withColumn("cluster_no", F.lit(0))
    model_dir = model_dir or new_workspace(spark, "peer-groups")
    fit_peer_groups(profiles, model_dir, groups)
    return assign_peer_groups(profiles, model_dir)
