"""Cell dashboard panels. As in the published feed, duplicates are kept and missing metrics default to 0.

Each job applies the dashboard time filter: report times in [`start`, `end`).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.values import present
from cellgauge.operators.ranking import top_n_per_group
from cellgauge.sources.cells import clean_column, read_cells, with_report_hour

# Handover (success, failure) count columns per interface.
HANDOVER_COLUMNS = {
    "X2": ("x2_ho_succ", "x2_ho_fail"),
    "S1": ("s1_ho_succ", "s1_ho_fail"),
}


def _station_name() -> Column:
    return clean_column("enodeb_name").alias("enodeb_name")


def _with_network_totals(station_totals: DataFrame, *keys: str) -> DataFrame:
    """Add rollup rows with grain `network` that sum every non-key column across stations."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in station_totals.columns
        if name not in (*keys, "enodeb_name")
    ]
    grain = F.when(F.grouping("enodeb_name") == 1, "network").otherwise("enodeb")
    grouped = station_totals.groupingSets(
        [[*keys, "enodeb_name"], list(keys)], *keys, "enodeb_name"
    )
    return grouped.agg(grain.alias("grain"), *sum_exprs)


def most_congested_cells(cells: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` cells per hour by mean congestion rate."""
    hourly_rates = (
        with_report_hour(cells)
        .groupBy(
            "hour_start", _station_name(), clean_column("cell_name").alias("cell_name")
        )
        .agg(
            F.avg(clean_column("congested_rate")).alias("mean_rate"),
            F.count("*").alias("samples"),
        )
    )
    # Round to six decimals so that floating-point summation order does not break ties.
    order_by = [F.round("mean_rate", 6).desc(), "cell_name", "enodeb_name"]
    return top_n_per_group(hourly_rates, ["hour_start"], order_by, count).select(
        "hour_start", "rank_no", "enodeb_name", "cell_name", "mean_rate", "samples"
    )


def busiest_stations(cells: DataFrame, count: int = 30) -> DataFrame:
    """Return the top `count` stations by mean connected users. Only these reach the single-partition window."""
    users = clean_column("rrc_users")
    order_by = [F.desc("mean_users"), "enodeb_name"]
    return (
        cells.groupBy(_station_name())
        .agg(
            F.avg(users).alias("mean_users"),
            F.max(users).alias("peak_users"),
            F.count("*").alias("samples"),
        )
        .orderBy(*order_by)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )


def call_setup_success(cells: DataFrame) -> DataFrame:
    """Compute each station's call setup success rate and count the zero-filled samples that lower its mean."""
    rate = clean_column("call_setup_sr")
    return cells.groupBy(_station_name()).agg(
        F.avg(rate).alias("mean_sr"),
        F.min(rate).alias("min_sr"),
        F.count("*").alias("samples"),
        F.count_if(present("call_setup_sr").isNull()).alias("filled_samples"),
    )


def bearer_failures_and_traffic(cells: DataFrame) -> DataFrame:
    """Sum network-wide bearer setup failures and traffic per hour."""
    sum_exprs = [
        F.sum(clean_column(name)).alias(name)
        for name in ("erab_fail", "init_erab_fail", "dl_gb", "ul_gb", "total_gb")
    ]
    return (
        with_report_hour(cells)
        .groupBy("hour_start")
        .agg(*sum_exprs, F.count("*").alias("samples"))
    )


def connection_success_and_congestion(cells: DataFrame) -> DataFrame:
    """Compute hourly mean connection success and resource congestion rates, per station and network-wide."""
    station_totals = (
        with_report_hour(cells)
        .groupBy("hour_start", _station_name())
        .agg(
            F.sum(clean_column("rrc_sr")).alias("success"),
            F.sum(clean_column("rrc_congestion_rate")).alias("congestion"),
            F.count("*").alias("samples"),
        )
    )
    return _with_network_totals(station_totals, "hour_start").select(
        "hour_start",
        "grain",
        "enodeb_name",
        (F.col("success") / F.col("samples")).alias("mean_rrc_sr"),
        (F.col("congestion") / F.col("samples")).alias("mean_congestion"),
        "samples",
    )


def handover_outcomes(cells: DataFrame) -> DataFrame:
    """Sum successful and failed handovers by interface, per station and network-wide."""
    sum_exprs = [
        F.sum(clean_column(name)).alias(name)
        for pair in HANDOVER_COLUMNS.values()
        for name in pair
    ]
    interface_structs = [
        F.struct(
            F.lit(interface).alias("iface"),
            F.col(success_col).alias("succ"),
            F.col(failure_col).alias("fail"),
        )
        for interface, (success_col, failure_col) in HANDOVER_COLUMNS.items()
    ]
    return (
        _with_network_totals(cells.groupBy(_station_name()).agg(*sum_exprs))
        .select("grain", "enodeb_name", F.inline(F.array(*interface_structs)))
        .withColumn(
            "success_ratio", F.try_divide("succ", F.col("succ") + F.col("fail"))
        )
    )


@job
def top_congested_cells(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    count: int = 10,
) -> DataFrame:
    """Rank the most congested cells in each hour.

    These are the top candidates for capacity upgrades. Returns one row per hour and rank, with ties
    broken by name.
    """
    return most_congested_cells(read_cells(spark, data_dir, start, end), count)


@job
def top_enodeb_users(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    count: int = 30,
) -> DataFrame:
    """Rank the base stations with the most connected users.

    Outages at these stations have the highest impact. Returns one row per rank, based on the mean over each station's rows.
    """
    return busiest_stations(read_cells(spark, data_dir, start, end), count)


@job
def cssr_by_enodeb(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Report the call setup success rate of every base station.

    Returns one row per station. `filled_samples` distinguishes real call failures from missing rates
    that were filled with 0.
    """
    return call_setup_success(read_cells(spark, data_dir, start, end))


@job
def erab_fail_traffic(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compare hourly bearer setup failures with downlink and uplink traffic.

    Failures that correlate with traffic suggest a capacity limit; others suggest a fault. Returns one
    network-wide row per hour.
    """
    return bearer_failures_and_traffic(read_cells(spark, data_dir, start, end))


@job
def rrc_vs_congestion(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compare connection success with resource congestion to show whether they are correlated.

    Returns one row per hour and station, plus one per hour averaged over all rows in the network.
    """
    return connection_success_and_congestion(read_cells(spark, data_dir, start, end))


@job
def handover_by_interface(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compare handovers over the X2 and S1 interfaces.

    X2 links stations directly and S1 goes through the core, so a difference helps locate a fault.
    Returns one row per station and interface, plus one network-wide row per interface.
    """
    return handover_outcomes(read_cells(spark, data_dir, start, end))
