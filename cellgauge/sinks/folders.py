"""Path operations and atomic folder publishing on Hadoop-compatible file systems."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path wrapper with the file operations that the sinks need."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def names(self, pattern: str = "[!_.]*") -> list[str]:
        """Return the sorted names of entries matching a glob. Defaults to all non-hidden entries."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus((self / pattern)._path) or []
        ]

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: "Location") -> None:
        """Rename this folder to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot publish {target.path}; is another job writing there?"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator["Location"]:
        """Yield a hidden temporary folder and rename it to the subfolder `name` if the block succeeds.

        Readers never see partial output. Like streaming checkpoints, this relies on atomic renames.
        """
        temp_dir = self / f"_draft-{uuid.uuid4().hex}"
        yield temp_dir
        temp_dir.rename(self / name)
