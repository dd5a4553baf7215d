"""Select the latest or top N rows per group.

Spark applies a limit on `row_number` in each task before the shuffle (`WindowGroupLimit` in the query plan),
so even a heavily skewed group shuffles only its top N rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group sorted by `order_by`, with a 1-based `rank_no`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Sequence[str],
) -> DataFrame:
    """Return `keys` and `value_exprs` from the latest row per key by `order_by`. Nulls sort as oldest."""
    return top_n_per_group(df, keys, [F.desc(name) for name in order_by], 1).selectExpr(
        *keys, *value_exprs
    )
