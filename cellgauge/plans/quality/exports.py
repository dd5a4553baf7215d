"""Cell export checks for issues that positional column mapping and null filling would mask."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import CSV
from cellgauge.functions.times import report_time
from cellgauge.functions.values import present
from cellgauge.operators.frames import union_all, with_columns_evaluated_once
from cellgauge.sources.export_columns import EXPORT_COLUMNS, MEASURES
from cellgauge.sources.exports import FIELD_READERS, data_lines, file_lines, line_fields
from cellgauge.sources.landing import read_deliveries
from cellgauge.sources.tables import read_table

_NUM_EXPORT_COLUMNS = len(EXPORT_COLUMNS)


def _column_positions(spark: SparkSession, num_columns: int) -> DataFrame:
    """Return one row per column position, so that reports list every column even for empty input."""
    return spark.range(num_columns, numPartitions=1).select(
        F.col("id").cast("int").alias("position")
    )


def audit_fields(exports: DataFrame) -> DataFrame:
    """Count the absent, empty, malformed and valid values in each export column."""
    text, position = F.col("text"), F.col("position")
    is_valid = F.when(position == 0, report_time(text).isNotNull())
    for field_type, parse_field in FIELD_READERS.items():
        type_positions = [
            index
            for index, column in enumerate(EXPORT_COLUMNS)
            if column.type == field_type
        ]
        is_valid = is_valid.when(
            position.isin(type_positions), parse_field(text).isNotNull()
        )
    state = (
        F.when(text.isNull(), "absent")
        .when(text == "", "empty")
        .when(is_valid, "valid")
        .otherwise("malformed")
    )

    padded_fields = F.slice(
        F.concat(
            "fields", F.array_repeat(F.lit(None).cast("string"), _NUM_EXPORT_COLUMNS)
        ),
        1,
        _NUM_EXPORT_COLUMNS,
    )
    line_counts = (
        with_columns_evaluated_once(
            data_lines(exports).select(
                F.posexplode(padded_fields).alias("position", "text")
            ),
            state=state,
        )
        .groupBy(
            "position",
            "state",
            F.when(F.col("state") == "malformed", text).alias("malformed"),
        )
        .agg(F.count("*").alias("lines"))
    )
    state_counts = [
        F.sum(F.when(F.col("state") == name, F.col("lines")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in ("absent", "empty", "malformed", "valid")
    ]
    frequency_sort_key = F.when(
        F.col("malformed").isNotNull(), F.struct(-F.col("lines"), "malformed")
    )
    return (
        union_all(
            [line_counts, _column_positions(exports.sparkSession, _NUM_EXPORT_COLUMNS)]
        )
        .groupBy(
            (position + 1).alias("column_no"),
            F.get(F.lit([column.name for column in EXPORT_COLUMNS]), position).alias(
                "column_name"
            ),
        )
        .agg(
            *state_counts,
            F.min_by("malformed", frequency_sort_key).alias("top_malformed"),
        )
    )


def check_layout(exports: DataFrame) -> DataFrame:
    """Validate each export's header and per-line field counts against the expected schema."""

    def is_header_mismatch(column_no: Column) -> Column:
        expected_header = F.element_at(
            F.lit([column.header for column in EXPORT_COLUMNS]), column_no
        )
        return ~expected_header.eqNullSafe(F.try_element_at("header", column_no))

    def count_lines(predicate) -> Column:
        return F.array_size(F.filter("widths", predicate)).cast("bigint")

    files = with_columns_evaluated_once(
        exports.where(F.col("file_name").endswith(CSV.suffix)),
        lines=file_lines(F.col("body")),
    )
    files = with_columns_evaluated_once(
        files,
        header=line_fields(F.get("lines", 0)),
        widths=F.transform(
            F.slice("lines", 2, F.array_size("lines")),
            lambda line: F.array_size(line_fields(line)),
        ),
    )
    report = with_columns_evaluated_once(
        files,
        wrong=F.filter(
            F.sequence(F.lit(1), F.lit(_NUM_EXPORT_COLUMNS)), is_header_mismatch
        ),
    ).select(
        "file_id",
        F.coalesce(F.array_size("header"), F.lit(0)).alias("header_fields"),
        F.array_size("wrong").alias("wrong_names"),
        F.get("wrong", 0).alias("first_wrong"),
        F.array_size("widths").cast("bigint").alias("data_lines"),
        count_lines(lambda field_count: field_count < _NUM_EXPORT_COLUMNS).alias(
            "short_lines"
        ),
        count_lines(lambda field_count: field_count > _NUM_EXPORT_COLUMNS).alias(
            "long_lines"
        ),
    )
    error_count = F.col("wrong_names") + F.col("short_lines") + F.col("long_lines")
    return report.withColumn(
        "conforms", (F.col("header_fields") == _NUM_EXPORT_COLUMNS) & (error_count == 0)
    )


def profile_measures(cells: DataFrame) -> DataFrame:
    """Compute each measure's missing count, range, and mean with and without zero-filling."""
    measures = F.array(*(F.col(name).cast("double") for name in MEASURES))
    value = present("value")
    measure_stats = (
        cells.select(F.posexplode(measures).alias("position", "value"))
        .groupBy("position")
        .agg(
            (F.count("*") - F.count(value)).alias("n_missing"),
            F.count(value).alias("n_present"),
            F.count_if(value == 0).alias("n_zero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(F.sum(value), F.count(value)).alias("mean_present"),
            (F.coalesce(F.sum(value), F.lit(0.0)) / F.count("*")).alias("mean_filled"),
        )
    )
    return (
        _column_positions(cells.sparkSession, len(MEASURES))
        .join(measure_stats, "position", "left")
        .fillna(0, ["n_missing", "n_present", "n_zero"])
        .select(
            F.get(F.lit(list(MEASURES)), "position").alias("measure_name"),
            *measure_stats.columns[1:],
        )
    )


@job
def csv_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty and malformed CSV fields that cleaning would silently fill.

    Returns one row for each of the 67 columns, with the most frequent malformed value to report to the vendor.
    """
    return audit_fields(read_deliveries(spark, data_dir, CSV))


@job
def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports whose header or field counts would load values into the wrong columns.

    Fields are mapped by position, so schema drift raises no error during ingestion. Returns one row per export.
    """
    return check_layout(read_deliveries(spark, data_dir, CSV))


@job
def zero_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every cell measure and show how much zero-filling missing values biases its mean.

    Dashboard panels show `mean_filled`, while `mean_present` reflects the values actually measured.
    Returns one row for each of the 54 measures.
    """
    return profile_measures(read_table(spark, data_dir, "cell_kpis"))
