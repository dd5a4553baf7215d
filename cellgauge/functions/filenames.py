"""Naming conventions for decompressed, backed-up and archived files."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.functions import as_column
from cellgauge.functions.times import format_filename_timestamp


@dataclass(frozen=True)
class TimestampedFileName:
    """The naming scheme `<prefix><yyyyMMdd><separator><HHmmss>_<original name>`."""

    prefix: str = ""
    separator: str = "_"

    def of(
        self,
        file_name: Column | str = "file_name",
        timestamp: Column | str = "arrived_at",
    ) -> Column:
        """Build the stored file name for the given timestamp."""
        return F.concat(
            F.lit(self.prefix),
            format_filename_timestamp(timestamp, self.separator),
            F.lit("_"),
            file_name,
        )

    def original(self, stored_name: Column | str = "stored_name") -> Column:
        """Extract the original file name, or return null if the stored name does not match this scheme."""
        pattern = rf"(?s)\A{self.prefix}\d{{8}}{self.separator}\d{{6}}_(.*)\z"
        return F.nullif(F.regexp_extract(stored_name, pattern, 1), F.lit(""))


XML_BACKUP = TimestampedFileName()
CSV_BACKUP = TimestampedFileName(separator="")
STAGED_BACKUP = TimestampedFileName("backup_")
STAGED_ARCHIVE = TimestampedFileName("processed_")


def unpacked_name(archive_name: Column | str) -> Column:
    """Return the decompressed file name: both `a.xml.gz` and `a.gz` become `a.xml`."""
    name = as_column(archive_name)
    renamed = F.replace(name, F.lit(".gz"), F.lit(".xml"))
    return F.when(name.endswith(".xml.gz"), _strip_gz_suffix(name)).otherwise(renamed)


def add_counter_suffix(archive_name: Column | str, counter: Column | str) -> Column:
    """Insert the counter before `.gz`, as in `a.xml_2.gz`. A counter of 0 leaves the name unchanged."""
    name = as_column(archive_name)
    counter = as_column(counter)
    return F.when(counter == 0, name).otherwise(
        F.format_string("%s_%d.gz", _strip_gz_suffix(name), counter)
    )


def split_counter(archive_name: Column | str) -> Column:
    """Invert `add_counter_suffix`, returning `(file_name, counter)` or null if the name has no counter."""
    name = as_column(archive_name)
    pattern = r"(?s)\A(.*)_([1-9]\d{0,17})\.gz\z"
    parts = F.struct(
        F.concat(F.regexp_extract(name, pattern, 1), F.lit(".gz")).alias("file_name"),
        F.regexp_extract(name, pattern, 2).try_cast("bigint").alias("counter"),
    )
    return F.when(name.rlike(pattern), parts)


def _strip_gz_suffix(name: Column) -> Column:
    return F.left(name, F.length(name) - len(".gz"))
