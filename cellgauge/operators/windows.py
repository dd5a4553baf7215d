"""Skew-resistant window functions for groups too large for one task.

A standard window shuffles all rows of a key to the same task. These operators partition each key
into buckets and exchange only one summary row per bucket. The input is read twice, so it should
come from a shuffle or a checkpoint.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.operators.frames import union_all

NUM_SALT_BUCKETS = 1024


class MergeableAggregate(NamedTuple):
    """An aggregate whose function can also merge its partial results: `F.sum`, `F.min` or `F.max`."""

    function: Callable[[str], Column]
    value: Column


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add cumulative aggregates over the preceding rows of each key; null for the first row.

    `bucket` must be non-decreasing in `order_by`, such as the date of a timestamp.
    """
    frame_bounds = Window.unboundedPreceding, -1
    cross_bucket_window = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*frame_bounds)
    )
    bucket_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_own", *order_by)
        .rowsBetween(*frame_bounds)
    )

    bucketed = df.withColumns(
        {
            "_bucket": bucket,
            "_own": F.lit(True),
            **{name: agg.value for name, agg in aggregates.items()},
        }
    )
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(agg.function(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.function(name).over(cross_bucket_window)
                for name, agg in aggregates.items()
            }
        )
        .withColumn("_own", F.lit(False))
    )
    return (
        union_all([bucketed, prefix_aggregates])
        .withColumns(
            {
                name: agg.function(name).over(bucket_window)
                for name, agg in aggregates.items()
            }
        )
        .where("_own")
        .drop("_bucket", "_own")
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: str,
    window_size: int,
    **aggregates: Column
) -> DataFrame:
    """Add rolling aggregates over up to `window_size` preceding rows of the same key.

    Each bucket receives a copy of its lookback rows, even if they span several earlier buckets.
    `bucket` must be non-decreasing in `order_by`.
    """
    payload_cols = [
        order_by,
        *(name for name in df.columns if name != order_by and name not in keys),
    ]
    cross_bucket_window = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(-window_size, -1)
    )
    bucket_window = Window.partitionBy(*keys, "_bucket")

    bucketed = df.withColumns({"_bucket": bucket, "_own": F.lit(True)})
    lookback_array = F.slice(
        F.sort_array(
            F.flatten(F.collect_list("tail").over(cross_bucket_window)), asc=False
        ),
        1,
        window_size,
    )
    lookback_rows = (
        bucketed.withColumn(
            "_from_end", F.row_number().over(bucket_window.orderBy(F.desc(order_by)))
        )
        .where(F.col("_from_end") <= window_size)
        .groupBy(*keys, "_bucket")
        .agg(F.collect_list(F.struct(*payload_cols)).alias("tail"))
        .withColumn("tail", lookback_array)
        .select(*keys, "_bucket", F.inline("tail"), F.lit(False).alias("_own"))
    )
    trailing_window = bucket_window.orderBy(order_by).rowsBetween(-window_size, -1)
    return (
        union_all([bucketed, lookback_rows])
        .withColumns(
            {name: agg.over(trailing_window) for name, agg in aggregates.items()}
        )
        .where("_own")
        .drop("_bucket", "_own")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add aggregates over all rows of the same key, using null-safe key matching.

    `salt_by` must vary within a key; it spreads a large group over `NUM_SALT_BUCKETS` buckets.
    """
    salted = df.withColumns(
        {
            "_group": F.struct(*keys),
            "_salt": F.pmod(F.xxhash64(salt_by), NUM_SALT_BUCKETS),
        }
    )
    group_aggregates = (
        salted.withColumns({name: agg.value for name, agg in aggregates.items()})
        .groupBy("_group", "_salt")
        .agg(*(agg.function(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.function(name).over(Window.partitionBy("_group"))
                for name, agg in aggregates.items()
            }
        )
    )
    return salted.join(group_aggregates, ["_group", "_salt"]).drop("_group", "_salt")
