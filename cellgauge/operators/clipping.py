"""Sigma clipping: iteratively remove each group's outliers until none remain."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellgauge.functions.values import present
from cellgauge.operators.frames import broadcast_if_small, union_all
from cellgauge.workspace import truncate_lineage

VALUES_PER_TASK = 200_000
# Prevents floating-point noise from clipping a group of equal values.
TOLERANCE = 1e-6

_RESULT_SCHEMA = "n_values bigint, n_kept bigint, passes int, mean double, kept_min double, kept_max double"
_RESULT_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.int32(),
    pa.float64(),
    pa.float64(),
    pa.float64(),
)


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Clip each group until all values are within `sigmas` standard deviations of the mean, then summarise it.

    Returns `n_values`, `n_kept`, `passes` (iterations that removed values), `mean`, `kept_min` and `kept_max`.
    Groups with at most `values_per_task` distinct values are clipped within a single task using value counts.
    Larger groups stay distributed and need one Spark aggregation per pass.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value_col).alias("value"))
    value_counts = truncate_lineage(
        values.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(
        F.count("*").alias("distinct_values"), F.sum("n").alias("n_values")
    )
    large_groups = truncate_lineage(
        group_sizes.where(F.col("distinct_values") > values_per_task)
    )
    if large_groups.isEmpty():
        return _clip_in_tasks(value_counts, keys, sigmas)
    large_group_keys = broadcast_if_small(large_groups.select(*keys))
    small_group_results = _clip_in_tasks(
        value_counts.join(large_group_keys, keys, "left_anti"), keys, sigmas
    )
    large_group_values = truncate_lineage(values.join(large_group_keys, keys, "semi"))
    return union_all(
        [
            small_group_results,
            *_clip_by_aggregation(large_group_values, large_groups, keys, sigmas),
        ]
    )


def _clip_in_tasks(
    value_counts: DataFrame, keys: list[str], sigmas: float
) -> DataFrame:
    schema = StructType(
        [*value_counts.select(*keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )

    def clip_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = zip(batch["values"], batch["counts"])
            results = [
                _clip_group(values.values.to_numpy(), counts.values.to_numpy(), sigmas)
                for values, counts in groups
            ]
            columns = [
                pa.array(column, arrow_type)
                for column, arrow_type in zip(zip(*results), _RESULT_TYPES)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(keys).columns, *columns], schema.names
            )

    groups = value_counts.groupBy(*keys).agg(
        F.collect_list(F.struct("value", "n")).alias("tally")
    )
    arrays = groups.select(
        *keys, F.col("tally.value").alias("values"), F.col("tally.n").alias("counts")
    )
    return arrays.mapInArrow(clip_groups, schema)


def _clip_group(values: np.ndarray, counts: np.ndarray, sigmas: float) -> tuple:
    n_values, passes = counts.sum(), 0
    while True:
        n_kept = counts.sum()
        mean = np.average(values, weights=counts)
        distances = np.abs(values - mean)
        stddev = np.sqrt((counts * distances**2).sum() / max(n_kept - 1, 1))
        is_outlier = distances > sigmas * stddev + TOLERANCE
        if not is_outlier.any():
            return n_values, n_kept, passes, mean, values.min(), values.max()
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        passes = passes + 1


def _clip_by_aggregation(
    values: DataFrame, groups: DataFrame, keys: list[str], sigmas: float
) -> Iterator[DataFrame]:
    """Yield the groups that converge in each pass, meaning no outliers remain between `low` and `high`."""
    mean = F.col("mean")
    max_distance = sigmas * F.coalesce("deviation", F.lit(0.0)) + TOLERANCE
    groups = groups.withColumns(
        {"low": F.lit(float("-inf")), "high": F.lit(float("inf")), "passes": F.lit(0)}
    )
    while not groups.isEmpty():
        summary = truncate_lineage(
            values.join(broadcast_if_small(groups), keys)
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(*keys, "n_values", "passes")
            .agg(
                F.count("*").alias("n_kept"),
                F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("deviation"),
                F.min("value").alias("kept_min"),
                F.max("value").alias("kept_max"),
            )
            .withColumn("low", F.greatest("kept_min", present(mean - max_distance)))
            .withColumn("high", F.least("kept_max", present(mean + max_distance)))
        )
        has_converged = (F.col("low") == F.col("kept_min")) & (
            F.col("high") == F.col("kept_max")
        )
        yield summary.where(has_converged).drop("deviation", "low", "high")
        groups = summary.where(~has_converged).withColumn("passes", F.col("passes") + 1)
