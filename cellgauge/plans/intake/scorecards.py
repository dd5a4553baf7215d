"""Per-station KPI reports computed directly from raw files, with corrections applied."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import CSV, GZIP, NETWORK, Feed
from cellgauge.functions.times import hour_start, utc_date
from cellgauge.functions.values import counter_value
from cellgauge.operators.frames import union_all
from cellgauge.operators.ranking import latest_per_key
from cellgauge.sinks.batches import store
from cellgauge.sources.cells import (
    EXPORT_KEY,
    clean_cells,
    has_export_key,
    is_congested,
)
from cellgauge.sources.counters import filter_valid_records
from cellgauge.sources.exports import LINE_ORDER, read_exports
from cellgauge.sources.landing import read_deliveries
from cellgauge.sources.measurements import flatten_documents, judge_documents
from cellgauge.workspace import new_workspace

# Attempt and success counters for connection (RRC) and bearer (E-RAB) setup.
SETUP_COUNTERS = {
    "rrc_att": "Rrc.Setup.Att",
    "rrc_succ": "Rrc.Setup.Succ",
    "erab_att": "Erab.Setup.Att",
    "erab_succ": "Erab.Setup.Succ",
}


def build_daily_scorecard(exports: DataFrame) -> DataFrame:
    """Aggregate traffic, congestion, throughput and bearer setup success per station and day.

    Rows are deduplicated by export key, keeping the latest.
    """
    value_cols = [
        "enodeb_name",
        "total_gb",
        "congested_rate",
        "dl_user_kbps",
        "dl_gb",
        "init_erab_succ",
        "init_erab_fail",
    ]
    export_rows = read_exports(
        exports, "arrived_at", "file_id", columns=[*EXPORT_KEY, *value_cols]
    )
    successes = F.sum("init_erab_succ")
    return (
        latest_per_key(
            clean_cells(export_rows.where(has_export_key())),
            EXPORT_KEY,
            LINE_ORDER,
            value_cols,
        )
        .groupBy(utc_date("report_time").alias("report_day"), "enodeb_name")
        .agg(
            F.count_distinct("cell_name").alias("cells"),
            F.count("*").alias("samples"),
            F.sum("total_gb").alias("total_gb"),
            F.count_if(is_congested()).alias("congested_samples"),
            F.try_divide(
                F.sum(F.col("dl_user_kbps") * F.col("dl_gb")), F.sum("dl_gb")
            ).alias("weighted_kbps"),
            F.try_divide(successes, successes + F.sum("init_erab_fail")).alias(
                "erab_success"
            ),
        )
    )


def compute_node_success_rates(deliveries: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute setup attempts, successes and success rates per node and hour.

    Duplicate results for an object and period resolve to the latest arrival. Ties go to the feed listed
    last in `deliveries`.
    """
    records = union_all(
        flatten_documents(
            judge_documents(files, feed), feed, "arrived_at", "file_id"
        ).withColumn("feed_no", F.lit(feed_no))
        for feed_no, (feed, files) in enumerate(deliveries.items())
    ).where(
        F.col("node_id").isNotNull() & F.col("kpi_name").isin(*SETUP_COUNTERS.values())
    )
    samples = latest_per_key(
        filter_valid_records(records, counter_value("kpi_value")),
        ["begin_at", "node_id", "meas_obj_ldn", "kpi_name"],
        ["arrived_at", "feed_no", "file_id", "record_no"],
        ["value"],
    )
    counter_sums = [
        F.sum(
            F.when(F.col("kpi_name") == kpi_name, F.col("value")).otherwise(0.0)
        ).alias(col_name)
        for col_name, kpi_name in SETUP_COUNTERS.items()
    ]
    return (
        samples.groupBy("node_id", hour_start("begin_at").alias("hour_start"))
        .agg(*counter_sums)
        .withColumn("rrc_ratio", F.try_divide("rrc_succ", "rrc_att"))
        .withColumn("erab_ratio", F.try_divide("erab_succ", "erab_att"))
        .withColumn("setup_ratio", F.col("rrc_ratio") * F.col("erab_ratio"))
    )


@job
def csv_daily_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a daily scorecard for each base station from the raw CSV exports.

    Returns one row per day and station: traffic, congested samples, traffic-weighted user throughput and
    bearer setup success rate. Re-exported hours are deduplicated, keeping the latest values.
    """
    scorecard = build_daily_scorecard(read_deliveries(spark, data_dir, CSV))
    return store(scorecard, output_dir or new_workspace(spark, "scorecard"))


@job
def xml_node_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly connection and bearer success rates per node from raw plain and gzipped XML.

    A call needs both setups, so their product, `setup_ratio`, is the overall call setup success rate.
    Returns one row per node and hour, with redeliveries deduplicated and corrections applied.
    """
    return compute_node_success_rates(
        {feed: read_deliveries(spark, data_dir, feed) for feed in (NETWORK, GZIP)}
    )
