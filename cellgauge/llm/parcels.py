"""Pack many small records into a few rows to reduce shuffle overhead.

A corpus produces a hash or suffix record every few bytes. One row per record would cost several times
the payload size, so each task packs all its records for a bucket into one row. With very many buckets
those rows would be tiny again, so a two-stage shuffle routes them through intermediate buckets.
"""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData

from cellgauge.llm.arrays import to_binary_array, lengths_to_offsets, mix64, find_runs
from cellgauge.llm.corpus import group_evenly

MAX_DIRECT_BUCKETS = 20_000


class PackedRecordLayout:
    """A packed row layout: the `bucket` grouping key and one binary column of values per record field."""

    def __init__(self, n_buckets: int, **fields: DTypeLike):
        self.n_buckets = n_buckets
        # Each range of `run` consecutive target buckets shares `run` intermediate buckets.
        self.run = math.isqrt(n_buckets) if n_buckets > MAX_DIRECT_BUCKETS else 1
        fields |= {"target": np.int32} if self.run > 1 else {}
        self.fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in fields)])

    def pack(self, bucket: np.ndarray, **values: np.ndarray) -> pa.Table:
        """Pack records into rows to be shuffled by bucket. Values that are not fields of this layout are ignored."""
        if self.run == 1:
            return self._rows(bucket, values)
        salt = int(mix64(bucket.astype(np.uint64)).sum()) % self.run
        return self._rows(
            bucket - bucket % self.run + salt, values | {"target": bucket}
        )

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Group packed rows by the target bucket of their records."""

        def repack_by_target(rows: pa.Table) -> pa.Table:
            records = self.unpack(rows)
            return self._rows(records.target, vars(records))

        if self.run > 1:
            packed_df = group_evenly(
                packed_df, "bucket", self.n_buckets + self.run
            ).applyInArrow(repack_by_target, self.schema)
        return group_evenly(packed_df, "bucket", self.n_buckets)

    def unpack(self, rows: pa.Table) -> SimpleNamespace:
        """Unpack rows into one array per record field."""
        buffers = {name: b"".join(rows[name].to_pylist()) for name in self.fields}
        return SimpleNamespace(
            **{
                name: np.frombuffer(buffers[name], dtype)
                for name, dtype in self.fields.items()
            }
        )

    def _rows(self, bucket: np.ndarray, values: dict[str, np.ndarray]) -> pa.Table:
        order = np.argsort(
            bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
        )
        starts, lengths = find_runs(bucket[order])
        columns = {"bucket": bucket[order[starts]].astype(np.int32)}
        for name, dtype in self.fields.items():
            sorted_values = (
                values[name].astype(dtype.base, copy=False).take(order, axis=0)
            )
            columns[name] = to_binary_array(
                sorted_values, lengths_to_offsets(lengths) * dtype.itemsize
            )
        return pa.table(columns)
