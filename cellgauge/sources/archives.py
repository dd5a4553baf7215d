"""Gzip decompression. Spark decompresses files but not binary columns, and a corrupt file fails the whole task."""

import gzip
import zlib

from pyspark.sql import DataFrame

from cellgauge.sources.bodies import decode_bodies


def gunzip(body: bytes) -> bytes | None:
    """Decompress all gzip members in order; return None if the input is truncated, corrupt or not gzip."""
    try:
        return gzip.decompress(body)
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return None


def unpack(archives_df: DataFrame) -> DataFrame:
    """Replace `body` with its decompressed `content`, which is null for a corrupt archive."""
    return decode_bodies(archives_df, gunzip, "content", "binary")


def filter_valid_archives(archives_df: DataFrame) -> DataFrame:
    """Return the archives that decompress successfully, without the `body` column."""
    checked_df = decode_bodies(
        archives_df, lambda body: gunzip(body) is not None, "intact", "boolean"
    )
    return checked_df.where("intact").drop("intact")
