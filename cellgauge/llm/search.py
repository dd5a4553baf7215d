"""Exact top-k maximum inner product search, using one ball tree per shard of vectors.

Queries probe the shards in rounds, starting with one shard and increasing the fan-out. Each query
carries its kth best score into the next round as a threshold, so the trees can prune against all
earlier results and return only better matches. A task holds one tree and one block of queries at a
time. Rounds are capped at a few probes per vector, so the shuffle files on disk at any time scale
with the table sizes rather than with queries times shards.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.llm.arrays import lengths_to_segment_ids, concat_ranges, find_runs
from cellgauge.llm.ball_tree import LEAF_SIZE, NO_SCORE, Ball, TopK
from cellgauge.llm.corpus import materialize
from cellgauge.operators.frames import (
    empty_dataframe,
    union_all,
    with_columns_evaluated_once,
)

COMPONENTS_PER_SHARD = 4_000_000
MAX_SQUARED_NORM = 2.0**62
# Maximum shard probes per indexed vector in one round. Every query still probes at least one shard.
VISITS_PER_VECTOR = 2

_QUERIES_PER_BLOCK = 1024
_ROUND_GROWTH_FACTOR = 16
_MATCH_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), or null if it is null, non-finite or too large to score."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(scaled * scaled < MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    components_per_shard: int = COMPONENTS_PER_SHARD,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product as `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both DataFrames need a `vec_id` and an integer `vector`, so scores are exact; see `quantize`. Ties
    go to the smaller `vec_id`. With `exclude_own_id`, a query never matches a row with the same id.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm reaches
    `MAX_SQUARED_NORM`, beyond which scores could overflow. Shorter vectors are zero-padded.
    Duplicate rows count as separate matches or queries. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    vectors = materialize(_filter_valid_vectors(vectors), "vectors")
    queries = materialize(_filter_valid_vectors(queries), "queries")
    n_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    dim = dim or 1
    min_shards = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_vectors / leaf_size)
    )
    n_shards = max(math.ceil(n_vectors * dim / components_per_shard), min_shards, 1)
    base_shard = F.pmod(F.xxhash64("row"), F.lit(n_shards))
    shards = vectors.withColumns({"shard": base_shard, "is_query": F.lit(False)})
    max_shards_per_round = max(
        VISITS_PER_VECTOR * n_vectors // max(queries.count(), 1), 1
    )
    rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shards(batches, k, dim, leaf_size, exclude_own_id)

    top_k = empty_dataframe(spark, f"{_MATCH_SCHEMA}, rank int")
    n_probed = 0
    while n_probed < n_shards:
        round_end = min(
            max(n_probed * _ROUND_GROWTH_FACTOR, 1),
            n_probed + max_shards_per_round,
            n_shards,
        )
        thresholds = top_k.where(F.col("rank") == k).selectExpr(
            "query_row AS row", "score AS floor", "vec_id AS floor_id"
        )
        shard_offset = F.explode(F.sequence(F.lit(n_probed), F.lit(round_end - 1)))
        probes = queries.join(thresholds, "row", "left").withColumn(
            "step", shard_offset
        )
        probes = probes.withColumns(
            {"shard": (base_shard + F.col("step")) % n_shards, "is_query": F.lit(True)}
        ).drop("step")
        partitioned = union_all([shards, probes]).repartitionById(
            n_shards, F.col("shard").cast("int")
        )
        candidates = partitioned.sortWithinPartitions("is_query").mapInArrow(
            search_partition, _MATCH_SCHEMA
        )
        ranked = (
            top_k.drop("rank")
            .union(candidates)
            .withColumn("rank", F.row_number().over(rank_window))
        )
        top_k = materialize(ranked.where(F.col("rank") <= k), "matches")
        n_probed = round_end
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = with_columns_evaluated_once(
        df.selectExpr("vec_id", "vector AS given"),
        vector=F.col("given").cast("array<long>"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return valid_df.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long"),
        "vector",
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    k: int,
    dim: int,
    leaf_size: int,
    exclude_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    """Build a ball tree from a partition's vectors, which must come first, and stream its queries through it."""
    tree = None
    for is_query, chunks in itertools.groupby(
        _split_by_role(batches), lambda chunk: chunk["is_query"][0].as_py()
    ):
        if not is_query:
            shard = pa.concat_batches(list(chunks))
            tree = Ball(
                _to_matrix(shard["vector"], dim), shard["vec_id"].to_numpy(), leaf_size
            )
        elif tree:
            for chunk in chunks:
                for start in range(0, len(chunk), _QUERIES_PER_BLOCK):
                    yield _search_block(
                        tree,
                        chunk.slice(start, _QUERIES_PER_BLOCK),
                        k,
                        dim,
                        exclude_own_id,
                    )


def _split_by_role(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, length in zip(
            *find_runs(batch["is_query"].to_numpy(zero_copy_only=False))
        ):
            yield batch.slice(start, length)


def _search_block(
    tree: Ball, block: pa.RecordBatch, k: int, dim: int, exclude_own_id: bool
) -> pa.RecordBatch:
    top_k = TopK(
        k,
        block["floor"].fill_null(NO_SCORE).to_numpy(),
        block["floor_id"].fill_null(0).to_numpy(),
    )
    tree.search(
        _to_matrix(block["vector"], dim),
        block["vec_id"].to_numpy() if exclude_own_id else None,
        top_k,
    )
    query_idx, match_idx = np.nonzero(top_k.scores != NO_SCORE)
    query_columns = {
        "query_row": block["row"].take(query_idx),
        "query_id": block["vec_id"].take(query_idx),
    }
    return pa.record_batch(
        {
            **query_columns,
            "vec_id": top_k.ids[query_idx, match_idx],
            "score": top_k.scores[query_idx, match_idx],
        }
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :dim]
