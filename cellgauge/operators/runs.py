"""Gaps-and-islands operators that group consecutive rows into runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions.times import add_seconds, utc_date
from cellgauge.operators.windows import MergeableAggregate


def assign_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str | None = None,
    *,
    same: Sequence[str] = (),
    max_gap_seconds: int | None = None,
    may_continue: Column | None = None,
) -> DataFrame:
    """Add `run_no`, a 1-based run number per key, ordered by `start_col`.

    A row continues the previous row's run if the columns in `same` are equal, it starts at most
    `max_gap_seconds` after that row's `end_col`, and `may_continue` is true. One task processes all rows
    of a key, so use this only where the time grain bounds the row count, such as one row per hour.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    previous_end = F.lag(end_col or start_col).over(window)
    continues_run = previous_end.isNotNull()
    for name in same:
        continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
    if max_gap_seconds is not None:
        continues_run &= F.col(start_col) <= add_seconds(previous_end, max_gap_seconds)
    if may_continue is not None:
        continues_run &= may_continue
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run_no", (~continues_run).cast("int")).withColumn(
        "run_no", F.sum("run_no").over(cumulative_window)
    )


def find_runs(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    max_gap_seconds: int,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Return one row per maximal run of a key's samples that meet `condition`, from `first_at` to `last_at`.

    Supports any sampling rate. Runs are first computed per day. Only each day's first and last
    segments are shuffled to a single task per key, which merges runs that cross midnight.
    """
    day_keys = [*keys, "_day"]
    flagged = samples.withColumns(
        {
            "_day": utc_date(time_col),
            "_holds": condition,
            **{name: agg.value for name, agg in aggregates.items()},
        }
    )
    agg_exprs = [agg.function(name).alias(name) for name, agg in aggregates.items()]
    segments = (
        assign_run_numbers(
            flagged,
            day_keys,
            time_col,
            same=["_holds"],
            max_gap_seconds=max_gap_seconds,
        )
        .withColumn(
            "_ends_day",
            F.col("run_no") == F.max("run_no").over(Window.partitionBy(*day_keys)),
        )
        .where("_holds")
        .groupBy(*day_keys, "run_no", "_ends_day")
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *agg_exprs,
        )
        .withColumn("_starts_day", F.col("run_no") == 1)
        .withColumn(
            "_inner_piece",
            F.when(~F.col("_starts_day") & ~F.col("_ends_day"), F.col("first_at")),
        )
        .withColumn("_open_end", F.when(F.col("_ends_day"), F.col("last_at")))
    )
    merge_keys = [*keys, "_inner_piece"]
    numbered_segments = assign_run_numbers(
        segments,
        merge_keys,
        "first_at",
        "_open_end",
        max_gap_seconds=max_gap_seconds,
        may_continue=F.col("_starts_day"),
    )
    return (
        numbered_segments.groupBy(*merge_keys, "run_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *agg_exprs,
        )
        .drop("_inner_piece", "run_no")
    )
