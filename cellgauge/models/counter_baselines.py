"""Generic counter anomaly model: a baseline level and spread per object and time-of-day slot.

Values are compared on the asinh scale, which is logarithmic for volumes in the billions and still
defined for levels in dBm. Using quartiles makes the model robust to past incidents.

The feeds encode missing values as 0, so zeros are excluded from both training and scoring.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.times import hour_of_day, in_range, iso_range_pushdown_filter
from cellgauge.functions.values import all_non_empty, number
from cellgauge.operators.frames import broadcast_if_small
from cellgauge.sources.counters import get_latest_samples

SERIES_KEYS = ["sender", "meas_obj_ldn", "kpi_name"]
BASELINE_SCHEMA = "sender string, meas_obj_ldn string, kpi_name string, slot int, level double, spread double"

_IQR_TO_SD = 1 / 1.349
_MIN_SPREAD = 0.02
_MIN_SAMPLES = 8
# Scores are modelled with a heavy-tailed Student's t-distribution because the history also contains anomalies.
_DEGREES_OF_FREEDOM = 3


def null_if_zero(value: Column) -> Column:
    """Replace 0 with null."""
    return F.nullif(value, F.lit(0.0))


def get_counter_samples(counters: DataFrame, until: datetime) -> DataFrame:
    """Return the latest `value` per series and `begin_at` before `until`, from combined radio and hardware counters."""
    records = counters.where(
        all_non_empty(*SERIES_KEYS)
        & iso_range_pushdown_filter("begin_time", None, until)
    )
    return get_latest_samples(
        records, SERIES_KEYS, null_if_zero(number("kpi_value"))
    ).where(in_range("begin_at", None, until))


def fit_baselines(samples: DataFrame, slot_hours: int) -> DataFrame:
    """Fit baselines per slot of `slot_hours`. Rows with a null sender pool a counter across all objects."""
    quartiles = F.percentile_approx(F.asinh("value"), [0.25, 0.5, 0.75], 200)
    # Rare-event counters are mostly 1 and have no measurable spread. Floor it so one extra event is not an anomaly.
    unit_step_spread = F.when(
        F.bool_and(F.col("value") == F.rint("value")), 1 / F.cosh(quartiles[1])
    )
    return (
        _with_slot(samples, slot_hours)
        .groupingSets(
            [[*SERIES_KEYS, "slot"], ["kpi_name", "slot"]], *SERIES_KEYS, "slot"
        )
        .agg(
            quartiles[1].alias("level"),
            F.greatest(
                (quartiles[2] - quartiles[0]) * _IQR_TO_SD,
                unit_step_spread,
                F.lit(_MIN_SPREAD),
            ).alias("spread"),
            F.count("*").alias("samples"),
        )
        .where(F.col("samples") >= _MIN_SAMPLES)
        .drop("samples")
    )


def score_samples(
    samples: DataFrame, baselines: DataFrame, slot_hours: int
) -> DataFrame:
    """Add `expected_value`, `spread` and `score` using the per-object baseline, falling back to the pooled one."""
    baseline = F.struct("level", "spread")
    per_object = baselines.where(F.col("sender").isNotNull()).select(
        *SERIES_KEYS, "slot", baseline.alias("own")
    )
    pooled = baselines.where(F.col("sender").isNull()).select(
        "kpi_name", "slot", baseline.alias("pooled")
    )
    level, spread = (F.coalesce("own", "pooled")[name] for name in ("level", "spread"))
    return (
        _with_slot(samples, slot_hours)
        .join(per_object, [*SERIES_KEYS, "slot"], "left")
        .join(broadcast_if_small(pooled), ["kpi_name", "slot"], "left")
        .select(
            *samples.columns,
            F.sinh(level).alias("expected_value"),
            spread.alias("spread"),
            ((F.asinh("value") - level) / spread).alias("score"),
        )
    )


def negative_log_likelihood() -> Column:
    """Return a scored sample's negative log-likelihood, up to a constant. Penalises wide spreads and large errors."""
    return F.log("spread") + (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(
        F.col("score") ** 2 / _DEGREES_OF_FREEDOM
    )


def _with_slot(samples: DataFrame, slot_hours: int) -> DataFrame:
    return samples.withColumn(
        "slot", F.floor(hour_of_day("begin_at") / slot_hours).cast("int")
    )
