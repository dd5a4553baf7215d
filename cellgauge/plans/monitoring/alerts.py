"""Rule-based threshold alerts and statistical anomaly detection.

`start` and `end` filter a job's input, so periods outside that range do not contribute to breaches or history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import SECONDS_PER_MINUTE, add_seconds, utc_date
from cellgauge.functions.values import all_non_empty, lookup, number
from cellgauge.operators.clipping import clip_outliers
from cellgauge.operators.frames import broadcast_if_small, with_columns_evaluated_once
from cellgauge.operators.runs import find_runs
from cellgauge.operators.windows import (
    MergeableAggregate,
    with_preceding_aggregates,
    with_trailing_aggregates,
)
from cellgauge.sinks.batches import store
from cellgauge.sources.counters import (
    filter_by_period,
    get_latest_samples,
    read_all_counters,
)
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage, new_workspace

# Ordered from lowest to highest. Unknown severities rank below all of these.
SEVERITIES = ("minor", "major", "critical")

# Sign per comparator: after multiplying by it, a greater value is always worse.
_DIRECTIONS = {">": 1.0, "<": -1.0}
# At or below this standard deviation, the history is treated as constant and the z-score is undefined.
_MIN_STDDEV = 1e-6


def raise_alerts(
    counters: DataFrame,
    rules: DataFrame,
    max_gap_seconds: int = 15 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Return one alert per enabled rule and run of at least `min_periods` consecutive breaching samples."""
    series_keys = ["sender", "meas_obj_ldn"]
    direction = F.col("direction")
    active_rules = broadcast_if_small(
        rules.where(F.col("is_enabled") & F.col("comparator").isin(*_DIRECTIONS))
    )
    monitored_counters = counters.where(all_non_empty(*series_keys, "kpi_name")).join(
        active_rules, "kpi_name", "semi"
    )
    samples_with_rules = (
        get_latest_samples(
            monitored_counters, [*series_keys, "kpi_name"], number("kpi_value")
        )
        .join(
            active_rules.withColumn("direction", lookup("comparator", _DIRECTIONS)),
            "kpi_name",
        )
        .where(F.col("applies_to").isNull() | (F.col("applies_to") == F.col("sender")))
    )
    breach_runs = find_runs(
        samples_with_rules,
        ["rule_id", *series_keys, "direction", "min_periods", "severity"],
        "begin_at",
        direction * F.col("value") > direction * F.col("threshold"),
        max_gap_seconds,
        periods=MergeableAggregate(F.sum, F.lit(1)),
        worst=MergeableAggregate(F.max, direction * F.col("value")),
    )
    return breach_runs.where(F.col("periods") >= F.col("min_periods")).select(
        "rule_id",
        *series_keys,
        F.col("first_at").alias("first_begin"),
        F.col("last_at").alias("last_begin"),
        "periods",
        (direction * F.col("worst")).alias("worst_value"),
        "severity",
    )


def group_into_pages(
    alerts: DataFrame, quiet_seconds: int = 15 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Merge a sender's alerts into one page when they overlap or are at most `quiet_seconds` apart."""
    day = utc_date("first_begin")
    order_cols = ["first_begin", "rule_id", "meas_obj_ldn"]
    annotated = with_preceding_aggregates(
        truncate_lineage(alerts),
        ["sender"],
        day,
        order_cols,
        until=MergeableAggregate(F.max, F.col("last_begin")),
    )
    is_same_page = F.col("first_begin") <= add_seconds("until", quiet_seconds)
    annotated = truncate_lineage(
        annotated.withColumn(
            "opens", F.when(is_same_page, None).otherwise(F.col("first_begin"))
        )
    )
    severity_rank = F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    return (
        with_preceding_aggregates(
            annotated,
            ["sender"],
            day,
            order_cols,
            opened=MergeableAggregate(F.max, F.col("opens")),
        )
        .groupBy("sender", F.coalesce("opens", "opened").alias("opened_at"))
        .agg(
            F.max("last_begin").alias("last_breach"),
            F.max_by("severity", F.struct(severity_rank, "severity")).alias("severity"),
            F.count("*").alias("alerts"),
            F.count_distinct("meas_obj_ldn").alias("objects"),
        )
    )


def detect_sudden_changes(
    radio_counters: DataFrame,
    history: int = 24,
    min_history: int = 8,
    limit: float = 3.0,
) -> DataFrame:
    """Return samples whose absolute z-score against the preceding `history` samples exceeds `limit`."""
    series_keys = ["meas_obj_ldn", "kpi_name"]
    samples = get_latest_samples(
        radio_counters.where(all_non_empty(*series_keys)),
        series_keys,
        number("kpi_value"),
    )
    rolling_stats = with_trailing_aggregates(
        samples.withColumnRenamed("value", "kpi_value"),
        series_keys,
        utc_date("begin_at"),
        "begin_at",
        history,
        history_count=F.count("kpi_value"),
        history_mean=F.avg("kpi_value"),
        history_sd=F.stddev_samp("kpi_value"),
    )
    return (
        rolling_stats.where(
            (F.col("history_count") >= min_history)
            & (F.col("history_sd") > _MIN_STDDEV)
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("kpi_value") - F.col("history_mean"), "history_sd"),
        )
        .where(F.round(F.abs("z_score"), 6) > limit)
    )


def compute_clipped_means(radio_counters: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the mean per node and counter, iteratively dropping values beyond `sigmas` standard deviations."""
    group_keys = ["node_id", "kpi_name"]
    records = (
        with_columns_evaluated_once(
            radio_counters.dropna(subset=group_keys), value=number("kpi_value")
        )
        .where(F.col("value").isNotNull())
        .select("record_id", *group_keys, "value")
        .distinct()
    )
    return clip_outliers(records, group_keys, "value", sigmas).withColumnsRenamed(
        {"passes": "rounds", "mean": "baseline"}
    )


def _build_alerts(
    spark: SparkSession, data_dir: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    counters = filter_by_period(read_all_counters(spark, data_dir), start, end)
    return raise_alerts(counters, read_table(spark, data_dir, "alert_rules"))


@job
def threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Apply the alert rules to all counters and write one alert per sustained breach.

    A breach ends at a sample within the threshold or a gap of over 15 minutes. Returns one row per rule,
    object and breach lasting at least the rule's `min_periods`. Overlapping rules fire independently.
    """
    return store(
        _build_alerts(spark, data_dir, start, end),
        output_dir or new_workspace(spark, "alerts"),
    )


@job
def alert_pages(
    spark: SparkSession,
    data_dir: str,
    quiet_seconds: int = 15 * SECONDS_PER_MINUTE,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Group alerts by node or element so that each fault pages the on-call engineer only once.

    A single overload triggers several rules on several boards. Returns one row per sender and alert
    group, with the group's highest severity.
    """
    return group_into_pages(_build_alerts(spark, data_dir, start, end), quiet_seconds)


@job
def kpi_zscore_anomalies(
    spark: SparkSession,
    data_dir: str,
    history: int = 24,
    limit: float = 3.0,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Flag anomalous radio counter values using a rolling z-score per series.

    Catches sudden changes in counters that no alert rule covers. Returns one row per flagged sample,
    with the mean and standard deviation of the preceding samples.
    """
    return detect_sudden_changes(
        filter_by_period(read_table(spark, data_dir, "radio_counters"), start, end),
        history,
        limit=limit,
    )


@job
def clipped_counter_baselines(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Compute a baseline for each node's counters using iterative sigma clipping.

    A single stuck value would make a plain mean unusable for setting thresholds. Returns one row per
    node and counter.
    """
    return compute_clipped_means(read_table(spark, data_dir, "radio_counters"), sigmas)
