"""Delivery audits that detect unprocessed files and duplicate deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import FEEDS, Feed
from cellgauge.functions.filenames import STAGED_ARCHIVE
from cellgauge.operators.frames import union_all
from cellgauge.operators.windows import MergeableAggregate, with_group_aggregates
from cellgauge.sources.staged import STAGED_TABLE, expected_staged
from cellgauge.sources.tables import read_table, read_table_or_empty
from cellgauge.workspace import truncate_lineage

# Columns that must match an earlier delivery for each kind, in order of precedence.
_MATCH_KEYS_BY_KIND = {
    "repeat": ("digest", "file_name"),
    "copy": ("digest",),
    "revision": ("file_name",),
}


def unprocessed_files(
    deliveries: Mapping[Feed, DataFrame], staged_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Return the landed file names that have their folder's expected suffix but are missing from `processed_df`."""
    landed_dfs = [
        df.where(F.col("file_name").endswith(feed.suffix)).withColumn(
            "folder", F.lit(feed.folder)
        )
        for feed, df in deliveries.items()
    ]
    delivery_stats_df = (
        union_all(
            df.select("folder", "file_name", "arrived_at")
            for df in [*landed_dfs, expected_staged(staged_df)]
        )
        .groupBy("folder", "file_name")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
    )
    has_original_name = F.col("folder").isin(*(feed.folder for feed in FEEDS))
    original_name = F.when(has_original_name, F.col("stored_name")).otherwise(
        STAGED_ARCHIVE.original()
    )
    processed_names_df = processed_df.select(
        "folder", original_name.alias("file_name")
    ).distinct()
    return delivery_stats_df.join(
        processed_names_df, ["folder", "file_name"], "left_anti"
    )


def classify_deliveries(deliveries: Mapping[Feed, DataFrame]) -> DataFrame:
    """Classify each delivery within its folder, returning its `kind` and the `original_id` it matches.

    A `repeat` matches an earlier delivery on name and body, a `copy` on body only and a `revision`
    on name only. Any other delivery is a `first`. Bodies are compared by SHA-256 digest.
    """
    fingerprints_df = truncate_lineage(
        union_all(
            df.select(
                F.lit(feed.folder).alias("folder"),
                "file_id",
                "file_name",
                "arrived_at",
                F.sha2("body", 256).alias("digest"),
            )
            for feed, df in deliveries.items()
        )
    )
    match_keys = F.array(
        *(F.concat(*key_columns) for key_columns in _MATCH_KEYS_BY_KIND.values())
    )
    matches_df = with_group_aggregates(
        fingerprints_df.select(
            "folder",
            "file_id",
            "arrived_at",
            F.posexplode(match_keys).alias("kind_no", "trait"),
        ),
        ["folder", "kind_no", "trait"],
        "file_id",
        earliest=MergeableAggregate(F.min, F.struct("arrived_at", "file_id")),
    )
    matched_kind_index = F.when(
        F.col("earliest.file_id") != F.col("file_id"), F.col("kind_no")
    )
    return matches_df.groupBy("folder", "file_id").agg(
        F.coalesce(
            F.get(F.lit(list(_MATCH_KEYS_BY_KIND)), F.min(matched_kind_index)),
            F.lit("first"),
        ).alias("kind"),
        F.min_by("earliest.file_id", matched_kind_index).alias("original_id"),
    )


def _read_all_deliveries(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_table_or_empty(spark, data_dir, feed.table) for feed in FEEDS}


@job
def reconcile_files(
    spark: SparkSession, data_dir: str, processed_dir: str | None = None
) -> DataFrame:
    """List the landed files that never reached the processed folder.

    Their data is missing from the indices. Returns one row per folder and file name, with the delivery count and
    first and last arrival times. Set `processed_dir` to the publishers' output folder if it differs from `data_dir`.
    """
    staged_df = read_table_or_empty(spark, data_dir, STAGED_TABLE)
    processed_df = read_table(spark, processed_dir or data_dir, "done_files")
    return unprocessed_files(
        _read_all_deliveries(spark, data_dir), staged_df, processed_df
    )


@job
def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify deliveries as first-time, repeated, renamed or corrected.

    The feeds publish all of them, so this helps explain double counting. Returns one row per delivery,
    with the ID of the earlier delivery that it repeats, copies or revises.
    """
    return classify_deliveries(_read_all_deliveries(spark, data_dir))
