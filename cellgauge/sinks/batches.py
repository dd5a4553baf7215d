"""An append-only table in which each batch is written exactly once."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellgauge.operators.frames import conform_to_schema, empty_dataframe
from cellgauge.sinks.folders import Location

_BATCH_PREFIX = "batch="
_HELD_PREFIX = "_held/"


class BatchLog:
    """A table with one Parquet folder per batch, keyed by a label that is stable across replays.

    The folders are standard partitions, so the table can also be read with `spark.read.parquet(path)`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def __contains__(self, label: str) -> bool:
        return (self.root / (_BATCH_PREFIX + label)).exists()

    def append(
        self, df: DataFrame, label: str, rows_per_file: int | None = None
    ) -> None:
        """Append a batch, unless one with this label already exists."""
        self._write_once(df, _BATCH_PREFIX + label, rows_per_file)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in the table. Skip the write if there are none."""
        new_rows = df.join(self.read(), list(keys), "left_anti")
        if not new_rows.isEmpty():
            self.append(new_rows, uuid.uuid4().hex)

    def hold(self, df: DataFrame, label: str) -> None:
        """Stage a batch, keeping it hidden from readers until `release` is called."""
        if label not in self:
            (self.root / _HELD_PREFIX).create()
            self._write_once(df, _HELD_PREFIX + label)

    def held(self) -> list[str]:
        """Return the labels of staged batches awaiting `release`."""
        return (self.root / _HELD_PREFIX).names()

    def release(self, label: str) -> None:
        """Commit a staged batch, making it visible to readers."""
        (self.root / (_HELD_PREFIX + label)).rename(self.root / (_BATCH_PREFIX + label))

    def read(self) -> DataFrame:
        """Return a snapshot of all committed batches. Later batches do not affect the returned DataFrame."""
        if not self.root.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.root.path, recursiveFileLookup=True
        )

    def read_batch(self, label: str) -> DataFrame:
        """Read a single batch, whether staged or committed."""
        folder = self.root / (
            (_BATCH_PREFIX if label in self else _HELD_PREFIX) + label
        )
        return self.spark.read.schema(self.schema).parquet(f"{folder.path}/part-*")

    def _write_once(
        self, df: DataFrame, folder_name: str, rows_per_file: int | None = None
    ) -> None:
        if not (self.root / folder_name).exists():
            with self.root.publishing(folder_name) as temp_dir:
                conform_to_schema(df, self.schema).write.option(
                    "maxRecordsPerFile", rows_per_file or 0
                ).parquet(temp_dir.path)


def store(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
