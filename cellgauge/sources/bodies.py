"""Helpers for applying a Python decoder to file bodies inside Spark tasks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

# Size at which an Arrow batch is flushed between Spark and Python, in either direction.
MAX_BYTES_PER_BATCH = 2 * 2**20
# A nested Arrow array has about 12 KB of overhead, so small files share one array, up to this many input bytes.
_BYTES_PER_ARRAY = 64 * 2**10
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_bodies(
    files_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` to rows that hold whole files, limiting each batch to a few megabytes.

    Spark reads the batch size from the session config at execution time, so the limit is set on the
    session and not restored afterwards. An explicitly configured size takes precedence.
    """
    conf = files_df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, MAX_BYTES_PER_BATCH)
    return files_df.mapInArrow(func, schema)


def decode_bodies(
    deliveries_df: DataFrame,
    decode: Callable[..., object],
    output_col: str,
    ddl_type: str,
    keep_body: bool = False,
    **decoder_args: Column,
) -> DataFrame:
    """Add `output_col` by calling `decode` with each row's `body` bytes, followed by its `decoder_args` in order."""
    passthrough_fields = [
        field for field in deliveries_df.schema if field.name != "body"
    ]
    inputs = {
        "body": F.col("body").cast("binary"),
        **{f"_{key}": value for key, value in decoder_args.items()},
    }
    binary_df = deliveries_df.select(
        *(field.name for field in passthrough_fields),
        *(value.alias(key) for key, value in inputs.items()),
    )
    if keep_body:
        passthrough_fields.append(binary_df.schema["body"])
    passthrough_cols = [field.name for field in passthrough_fields]
    input_cols = list(inputs)
    output_field = StructField(output_col, DataType.fromDDL(ddl_type))
    arrow_type = to_arrow_type(output_field.dataType)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays, buffered_bytes, start = [], 0, 0
            for end, rows in _chunk_rows_by_size(batch.select(input_cols)):
                arrays.append(pa.array([decode(*row) for row in rows], arrow_type))
                buffered_bytes += arrays[-1].get_total_buffer_size()
                if buffered_bytes >= MAX_BYTES_PER_BATCH or end == batch.num_rows:
                    yield batch[start:end].select(passthrough_cols).append_column(
                        output_col, pa.concat_arrays(arrays)
                    )
                    arrays, buffered_bytes, start = [], 0, end

    return map_bodies(
        binary_df, decode_batches, StructType([*passthrough_fields, output_field])
    )


def _chunk_rows_by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple]]]:
    """Yield `(end offset, rows)` chunks of about `_BYTES_PER_ARRAY` bytes. The body is the first item of each row."""
    rows, chunk_bytes = [], 0
    arg_columns = (column.to_pylist() for column in batch.columns[1:])
    for end, (body, *args) in enumerate(zip(batch.column(0), *arg_columns), 1):
        content = body.as_py() or b""
        rows.append((content, *args))
        chunk_bytes += len(content)
        if chunk_bytes >= _BYTES_PER_ARRAY or end == batch.num_rows:
            yield end, rows
            rows, chunk_bytes = [], 0
