"""Shared operator utilities for reading corpus tables, building document keys and adding result columns."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cellgauge.llm.texts import SLICE_BYTES, TextBatch, iter_slices
from cellgauge.sources.tables import table_path
from cellgauge.workspace import new_workspace

DOC_KEY_COLUMNS = ["doc_rank", "text_hash"]
DOC_KEY_SCHEMA = "doc_rank long, text_hash long"
MAX_RANK = 2**63 - 1

_GROUPS_PER_TASK = 2
_INPUT_BYTES_PER_FILE = 16 << 20
_MAX_TASKS = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark` or `embeddings` table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_rank() -> Column:
    """Return the document sort key: `doc_id`, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))


def build_doc_key() -> list[Column]:
    """Build the `DOC_KEY_COLUMNS`, which distinguish documents even when ids are null or duplicated."""
    return [doc_rank().alias("doc_rank"), F.xxhash64("text").alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must be unique on `DOC_KEY_COLUMNS`, to `docs`. Unmatched documents get nulls.

    `results` is materialized first because Spark cannot split a skewed join if that side aggregates on the join key.
    """
    result_cols = [name for name in results.columns if name not in DOC_KEY_COLUMNS]
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY_COLUMNS]
    struct_col = unique_column_name(docs, "found")
    packed = (
        materialize(results, "results")
        .select(*DOC_KEY_COLUMNS, F.struct(*result_cols))
        .toDF(*join_keys, struct_col)
    )
    joined = docs.withColumns(dict(zip(join_keys, build_doc_key()))).join(
        packed, join_keys, "left"
    )
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in result_cols}
    ).drop(*join_keys, struct_col)


def add_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Mapping],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema` by applying `compute` to slices of documents in an Arrow UDF.

    `compute` takes a `TextBatch` and one Arrow array for each of `inputs`, and returns values keyed by column name.
    No other column leaves the JVM. An output named `text` holds the rewritten text as bytes; null text stays null.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        text, *input_arrays = columns
        chunks = []
        for row_slice in iter_slices(text, slice_bytes):
            results = compute(
                TextBatch(text[row_slice]),
                *(array[row_slice] for array in input_arrays),
            )
            arrays = [pa.array(results[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Catalyst would inline a deterministic UDF into each downstream filter on its output and evaluate it twice.
    compute_udf = F.arrow_udf(compute_batch, result_type).asNondeterministic()
    struct_col = unique_column_name(docs, "computed")
    with_struct = docs.withColumn(
        struct_col, compute_udf(F.col("text").cast("string"), *inputs)
    )
    results = {name: F.col(struct_col)[name] for name in result_type.names}
    if "text" in results:
        results["text"] = F.when(
            F.col("text").isNotNull(), results["text"].cast("string")
        )
    return with_struct.withColumns(results).drop(struct_col)


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of non-overlapping, half-open spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it is computed once and survives executor loss."""
    path = new_workspace(df.sparkSession, purpose)
    write_intermediate_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_intermediate_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table and have Spark clean up its shuffle files immediately.

    Small inputs are repartitioned to avoid writing one small file per shuffle partition.
    """
    spark = df.sparkSession
    n_files = max(
        math.ceil(_estimate_input_bytes(df) / _INPUT_BYTES_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    if _get_shuffle_partitions(spark) > 2 * n_files:
        df = df.repartition(n_files)
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")


def compute_group_count(spark: SparkSession, total_size: float, group_size: int) -> int:
    """Return the number of task-sized groups needed for `total_size`, with at least one per shuffle partition."""
    return max(math.ceil(total_size / group_size), _get_shuffle_partitions(spark))


def group_evenly(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based int column and distribute the groups evenly, about two per task.

    Hash partitioning would give some tasks several times the work of others. It would also let tens of megabytes
    queue up for a Python worker that is busy writing, which can stall its socket on some kernels.
    """
    n_tasks = compute_group_count(
        df.sparkSession, min(n_groups, _GROUPS_PER_TASK * _MAX_TASKS), _GROUPS_PER_TASK
    )
    return df.repartitionById(min(n_tasks, n_groups), group_col).groupBy(group_col)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = (leaves.apply(i) for i in range(leaves.size()))
    # Skip checkpoints, whose reported size is only an optimizer estimate.
    return sum(
        int(str(leaf.stats().sizeInBytes()))
        for leaf in inputs
        if leaf.nodeName() != "LogicalRDD"
    )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
