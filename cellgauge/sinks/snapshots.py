"""Versioned Parquet tables with atomic commits, so that readers never see a partial write."""

import bisect
import json
from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellgauge.functions.times import utc_date
from cellgauge.operators.frames import conform_to_schema, empty_dataframe, union_all
from cellgauge.sinks.folders import Location
from cellgauge.workspace import default_setting

_MANIFEST_FILE = "_manifest.json"
# Placeholder partition value for tables without a time column.
_UNPARTITIONED_DAY = date(1970, 1, 1)
# Writes to more partitions than this are shuffled by day first; otherwise every task would write a file to each one.
_DAYS_PER_TASK = 16
# Maximum bytes a task buffers for each partition it writes.
_ROW_GROUP_BYTES = 16 * 2**20
_PARTS_PER_MERGE = 8


class SnapshotTable:
    """A versioned table partitioned by the UTC day of a non-null `time`, or unpartitioned if `time` is omitted.

    Each commit creates a version folder with the rewritten partitions and a manifest that also points
    to the unchanged ones. Its cost is proportional to the partitions it touches, and DataFrames read
    before the commit stay valid. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time: Column | str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.dated = time is not None
        self.day = _partition_day(time) if self.dated else F.lit(_UNPARTITIONED_DAY)

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return (self.root / _version_folder_name(1)).exists()

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return _find_latest_version(self.root)

    def days(self) -> list[date]:
        """Return the non-empty day partitions in ascending order."""
        return sorted(map(date.fromisoformat, _manifest(self.root)["days"]))

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the day partitions that `df` would be written to."""
        return (
            [row[0] for row in df.select(self.day).distinct().collect()]
            if self.dated
            else [_UNPARTITIONED_DAY]
        )

    def last_label(self) -> str | None:
        """Return the label of the latest commit, used to detect a replayed batch."""
        return _manifest(self.root)["label"]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given day partitions."""
        folders = _manifest(self.root)["days"]
        selected_days = (
            folders.keys() if days is None else folders.keys() & map(str, days)
        )
        return _read_folders(
            self.root, [folders[day] for day in sorted(selected_days)], self.schema
        )

    def replace(
        self,
        df: DataFrame,
        days: Collection[date] | None = None,
        label: str | None = None,
    ) -> None:
        """Overwrite the given day partitions with `df`, or the whole table if `days` is None."""
        current_manifest = _manifest(self.root)
        version = _version_folder_name(current_manifest["version"] + 1)
        output_df = conform_to_schema(df, self.schema).withColumn("day", self.day)
        if days and len(days) > _DAYS_PER_TASK:
            output_df = output_df.hint("rebalance", "day")
        with self.root.publishing(version) as staging_dir:
            _write_day_partitions(output_df, staging_dir.path)
            written = {
                name.removeprefix("day="): f"{version}/{name}"
                for name in staging_dir.names()
            }
            replaced_days = (
                current_manifest["days"].keys() | written.keys()
                if days is None
                else set(map(str, days))
            )
            if unexpected_days := written.keys() - replaced_days:
                raise ValueError(
                    f"Rows lie on days that are not being replaced: {sorted(unexpected_days)}"
                )
            unchanged = {
                day: folder
                for day, folder in current_manifest["days"].items()
                if day not in replaced_days
            }
            manifest = {
                "version": int(version),
                "label": label,
                "days": unchanged | written,
            }
            (staging_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        days: Collection[date] | None = None,
        label: str | None = None,
    ) -> Collection[date]:
        """Rewrite the affected partitions by applying `combine` to their existing and new rows; return their days.

        `updates_df` is evaluated twice unless `days` is provided.
        """
        days = self.days_of(updates_df) if days is None else days
        if days:
            self.replace(combine(union_all([self.read(days), updates_df])), days, label)
        return days


class MergingLog:
    """A log of batches with tiered compaction. `combine` must be associative, such as adding partial sums.

    An append normally writes only its own rows. Every eighth compacts the last eight batches, every
    64th the last 64, and so on. Readers therefore open few folders, and a row is rewritten once each
    time the log grows eightfold. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.combine = combine
        self.schema = StructType.fromDDL(schema)

    def last_label(self) -> str | None:
        """Return the label of the latest batch, or None if no batch has been committed."""
        return _manifest(self.root)["label"]

    def append(self, df: DataFrame, label: str) -> None:
        """Combine and append the rows, skipping the write if the latest batch already has this label."""
        current_manifest = _manifest(self.root)
        if current_manifest["label"] == label:
            return
        version, span = current_manifest["version"] + 1, 1
        while version % (span * _PARTS_PER_MERGE) == 0:
            span *= _PARTS_PER_MERGE
        unchanged = [
            part
            for part in current_manifest["parts"]
            if part < _version_folder_name(version - span + 1)
        ]
        merged_df = self._read(current_manifest["parts"][len(unchanged) :]).union(
            conform_to_schema(df, self.schema)
        )
        with self.root.publishing(_version_folder_name(version)) as staging_dir:
            conform_to_schema(self.combine(merged_df), self.schema).write.parquet(
                f"{staging_dir.path}/rows"
            )
            manifest = {
                "version": version,
                "label": label,
                "parts": [*unchanged, f"{_version_folder_name(version)}/rows"],
            }
            (staging_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))

    def read(self) -> DataFrame:
        """Read all batches. Rows from different batches are combined only where compaction has merged them."""
        return self._read(_manifest(self.root)["parts"])

    def _read(self, parts: list[str]) -> DataFrame:
        return _read_folders(self.root, parts, self.schema)


def list_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data folders referenced only by older versions, which can be deleted once no reader uses them."""
    root = Location(spark, path)
    manifest = _manifest(root)
    if not manifest["version"]:
        raise FileNotFoundError(f"There is no table in {path}.")
    old_versions = [
        version for version in root.names() if int(version) < manifest["version"]
    ]
    folders = {
        f"{version}/{name}"
        for version in old_versions
        for name in (root / version).names()
    }
    return [
        f"{root.path}/{folder}"
        for folder in sorted(folders - {*manifest["days"].values(), *manifest["parts"]})
    ]


def _write_day_partitions(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by day, using concurrent file writers to avoid Spark's default per-task sort."""
    with default_setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _DAYS_PER_TASK + 1
    ):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "day"
        ).parquet(path)


def _partition_day(time: Column | str) -> Column:
    """Return the UTC date, clamped to Python's date range because timestamps from a faulty clock can exceed it."""
    min_date, max_date = (
        F.lit(bound.isoformat()).cast("date") for bound in (date.min, date.max)
    )
    return F.least(F.greatest(utc_date(time), min_date), max_date)


def _read_folders(root: Location, folders: list[str], schema: StructType) -> DataFrame:
    paths = [f"{root.path}/{folder}" for folder in folders]
    return (
        root.spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(root.spark, schema)
    )


def _version_folder_name(version: int) -> str:
    return f"{version:010d}"


def _find_latest_version(root: Location) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""

    def is_missing(version: int) -> bool:
        return not (root / _version_folder_name(version)).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect.bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
        )
        - 1
    )


def _manifest(root: Location) -> dict:
    defaults = {"version": 0, "label": None, "days": {}, "parts": []}
    version = _find_latest_version(root)
    return (
        defaults
        | json.loads(
            (root / f"{_version_folder_name(version)}/{_MANIFEST_FILE}").read_text()
        )
        if version
        else defaults
    )
