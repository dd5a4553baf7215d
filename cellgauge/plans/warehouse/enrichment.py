"""Point-in-time join of radio counters with cell descriptions from the cell exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import iso_time, report_time, utc_date
from cellgauge.functions.values import all_of, integer
from cellgauge.operators.frames import union_all, with_columns_evaluated_once
from cellgauge.operators.ranking import latest_per_key
from cellgauge.operators.windows import MergeableAggregate, with_preceding_aggregates
from cellgauge.sinks.batches import store
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage, new_workspace

# An eNodeB function name is this prefix followed by the node ID.
FUNCTION_PREFIX = "FN_"
DESCRIPTION_COLUMNS = [
    "row_id",
    "cell_name",
    "enodeb_name",
    "frequency_band",
    "dl_bandwidth",
    "latitude",
    "longitude",
]
ROWS_PER_TASK = 250_000

_SPLITS_PER_TASK = 8
_CELL_KEYS = ["node_id", "local_cell_id"]
_PERIOD_KEYS = [*_CELL_KEYS, "begin_at"]
_DAY_KEYS = [*_CELL_KEYS, "_day"]
_SPLIT_KEYS = [*_DAY_KEYS, "_piece"]
# A description and its timestamps. Column order matters: it is the sort order that picks the latest description.
_REPORT_COLUMNS = ["begin_at", "arrived_at", *DESCRIPTION_COLUMNS]


def enrich_counters(
    counters: DataFrame, cells: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """As-of join each distinct counter record to its cell's `DESCRIPTION_COLUMNS` and add the match `outcome`.

    Both sides are shuffled once, by cell and day, into partitions of about `rows_per_task` rows, then
    deduplicated and joined. Lookups across days use only one summary row per cell and day. Skewed
    cell-day keys are salted, and their descriptions are replicated to every salt bucket.
    """
    cell_numbers = F.regexp_extract_all(
        "meas_obj_ldn", F.lit(r"(?<![^,])Cell=([0-9]+)(?![^,])")
    )
    local_cell_id = F.get(
        F.array_compact(F.transform(cell_numbers, lambda digits: integer(digits))), 0
    )
    begin_at = iso_time("begin_time")
    record_counts = counters.groupBy(
        "node_id", "meas_obj_ldn", utc_date(begin_at).alias("_day")
    ).count()
    descriptions = truncate_lineage(_get_cell_descriptions(cells)).withColumn(
        "_day", utc_date("begin_at")
    )
    cell_days = truncate_lineage(
        _summarize_cell_days(
            with_columns_evaluated_once(record_counts, local_cell_id=local_cell_id),
            descriptions,
        )
    )

    required_buckets = F.ceil(F.col("n_rows") * _SPLITS_PER_TASK / rows_per_task)
    skewed_keys = cell_days.where(required_buckets > 1).select(
        F.struct(*_DAY_KEYS).alias("_cell_day"), required_buckets.alias("_pieces")
    )
    skewed_keys = F.broadcast(truncate_lineage(skewed_keys))
    n_buckets = F.coalesce("_pieces", F.lit(1))
    n_rows = cell_days.agg(F.sum("n_rows")).first()[0] or 0
    n_partitions = max(
        counters.sparkSession.sparkContext.defaultParallelism,
        n_rows // rows_per_task + 1,
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_cell_day", F.struct(*_DAY_KEYS)).join(
            skewed_keys, "_cell_day", "left"
        )

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            with_bucket_count(df)
            .select(*df.columns, salt.alias("_piece"))
            .repartition(n_partitions, *_SPLIT_KEYS)
        )

    # Deduplicate to one description per report time before replicating across salt buckets.
    skewed_descriptions = _get_latest_descriptions(
        with_bucket_count(descriptions).where(n_buckets > 1), _DAY_KEYS
    )
    unskewed_descriptions = (
        with_bucket_count(descriptions)
        .where(n_buckets == 1)
        .select(*descriptions.columns)
    )
    candidates = union_all(
        [
            skewed_descriptions,
            unskewed_descriptions,
            _get_day_start_descriptions(cell_days),
        ]
    )
    intervals = _build_validity_intervals(
        repartition_with_salt(
            candidates, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
    )

    records = with_columns_evaluated_once(
        counters, local_cell_id=local_cell_id, begin_at=begin_at
    )
    records_with_day = records.withColumn("_day", utc_date("begin_at"))
    # Deduplicate after the shuffle; before it, `distinct` would hold an entire input split in memory.
    deduplicated = repartition_with_salt(
        records_with_day, F.pmod(F.xxhash64(*counters.columns), n_buckets)
    ).distinct()
    # A shuffle hash join avoids sorting the wide records. Partition sizing includes the descriptions,
    # so the build side fits in memory.
    enriched = deduplicated.alias("record").join(
        intervals.alias("span").hint("shuffle_hash"), _interval_join_condition(), "left"
    )
    outcome = (
        F.when(
            ~all_of(F.col(f"record.{name}").isNotNull() for name in _PERIOD_KEYS),
            "no_key",
        )
        .when(F.col("span._piece").isNull(), "unknown_cell")
        .when(F.col("span.begin_at").isNull(), "too_early")
        .otherwise("matched")
    )
    return enriched.select(
        *(f"record.{name}" for name in records.columns),
        outcome.alias("outcome"),
        *DESCRIPTION_COLUMNS,
    )


def _get_cell_descriptions(cells: DataFrame) -> DataFrame:
    """Return descriptions with a valid cell key and report time, exposing the report time as `begin_at`."""
    enodeb_function = F.col("enodeb_function")
    named_cells = cells.where(
        enodeb_function.startswith(FUNCTION_PREFIX) & F.col("cell_name").isNotNull()
    )
    node_id = F.substr(enodeb_function, F.lit(len(FUNCTION_PREFIX) + 1))
    valid_reports = with_columns_evaluated_once(
        named_cells, node_id=node_id, begin_at=report_time("report_time")
    ).dropna(subset=[*_PERIOD_KEYS, "row_id"])
    # A cell's descriptions are nearly identical, so sorting them together greatly improves shuffle compression.
    return valid_reports.select(*_CELL_KEYS, *_REPORT_COLUMNS).sortWithinPartitions(
        *_PERIOD_KEYS
    )


def _get_latest_descriptions(descriptions: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most recently loaded description per key and report time."""
    return latest_per_key(
        descriptions,
        [*keys, "begin_at"],
        ["arrived_at", "row_id"],
        ["arrived_at", *DESCRIPTION_COLUMNS],
    )


def _summarize_cell_days(
    record_counts: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return the combined record and description count (`n_rows`) and latest description (`last`) per cell and day."""
    reports = descriptions.select(
        *_DAY_KEYS, F.lit(1).alias("count"), F.struct(*_REPORT_COLUMNS).alias("report")
    )
    combined = union_all([reports, record_counts.select(*_DAY_KEYS, "count")])
    return combined.groupBy(*_DAY_KEYS).agg(
        F.sum("count").alias("n_rows"), F.max("report").alias("last")
    )


def _get_day_start_descriptions(cell_days: DataFrame) -> DataFrame:
    """Return each known cell's description at the start of each day, or nulls if it has no earlier description."""
    latest = MergeableAggregate(F.max, F.col("last"))
    matched = with_preceding_aggregates(
        cell_days.dropna(subset=_DAY_KEYS),
        _CELL_KEYS,
        F.year("_day"),
        ["_day"],
        match=latest,
    )
    # There is one row per cell and day, so the window size is bounded by the number of days.
    is_known = F.bool_or(F.col("last").isNotNull()).over(
        Window.partitionBy(*_CELL_KEYS)
    )
    return (
        matched.withColumn("is_known", is_known)
        .where("is_known")
        .select(*_DAY_KEYS, "match.*")
    )


def _build_validity_intervals(descriptions: DataFrame) -> DataFrame:
    """Build validity intervals [`begin_at`, `until`) within each salt bucket. A null bound is open-ended."""
    window = Window.partitionBy(*_SPLIT_KEYS).orderBy("begin_at")
    return _get_latest_descriptions(descriptions, _SPLIT_KEYS).withColumn(
        "until", F.lead("begin_at").over(window)
    )


def _interval_join_condition() -> Column:
    keys_match = all_of(
        F.col(f"record.{name}") == F.col(f"span.{name}") for name in _SPLIT_KEYS
    )
    event_time = F.col("record.begin_at")
    valid_from = F.col("span.begin_at")
    valid_to = F.col("span.until")
    return (
        keys_match
        & (valid_from.isNull() | (valid_from <= event_time))
        & (valid_to.isNull() | (event_time < valid_to))
    )


@job
def counter_cell_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the radio counters enriched with their cell's name, station, band and location as of each period.

    Counters carry only a node ID and cell number. Cells get reconfigured, so current settings would be
    wrong for historical periods. Returns one row per record; `outcome` gives the reason if it is unmatched.
    """
    enriched = enrich_counters(
        read_table(spark, data_dir, "radio_counters"),
        read_table(spark, data_dir, "cell_kpis"),
    )
    stored = store(enriched, output_dir or new_workspace(spark, "enriched-counters"))
    return stored.select(
        "record_id",
        *_CELL_KEYS,
        "kpi_name",
        "begin_at",
        "outcome",
        *DESCRIPTION_COLUMNS,
    )
