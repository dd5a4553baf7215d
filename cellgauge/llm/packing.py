"""Pack documents into training sequences of several allowed lengths using variable-capacity best-fit bin packing.

Documents are split only if they exceed the maximum sequence length, as in Ding et al., "Fewer Truncations
Improve Language Modeling" (2024). Sequence length selection follows Crainic et al., "Efficient Lower
Bounds and Heuristics for the Variable Cost and Size Bin Packing Problem" (2011).
"""

import bisect
import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.corpus import DOC_KEY_COLUMNS, doc_rank, build_doc_key, materialize
from cellgauge.llm.tokens import with_token_counts, with_token_ids
from cellgauge.operators.ranking import top_n_per_group

# Training cost per sequence, in tokens: fixed overhead, a linear token term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}
# At this shard size, best fit wastes less than one sequence per shard, so larger shards would gain little.
PIECES_PER_SHARD = 4096

_COPIES_PER_ROW = 4096
_PLAN_SCHEMA = (
    "doc_id long, text_hash long, piece long, token_start long, n_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, sequence_length long"
)


class PackingResult(NamedTuple):
    """The `bin` and `offset` of each item, and the `load` and `capacity` of each bin."""

    bin: np.ndarray
    offset: np.ndarray
    load: np.ndarray
    capacity: np.ndarray


def best_fit_decreasing(sizes: np.ndarray, costs: Mapping[int, float]) -> PackingResult:
    """Pack items into bins. `costs` maps each bin capacity to its cost; no item may exceed the largest capacity.

    Items are placed in descending size order, each in the open bin with the tightest fit. If none
    fits, a new bin is opened with the lowest cost per unit of capacity the remaining items could
    fill. Finally, each bin is resized to the cheapest capacity that holds its load.
    """
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    loads = []
    open_bins = []
    remaining_size = int(sizes.sum())

    def find_cheapest_capacity(min_size: int, max_load: int) -> int:
        return min(
            (size for size in sorted(costs) if size >= min_size),
            key=lambda size: costs[size] / min(size, max_load),
        )

    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        best_fit_idx = bisect.bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = find_cheapest_capacity(size, remaining_size)
            bin_id = len(loads)
            loads.append(0)
        bins[item], offsets[item] = bin_id, loads[bin_id]
        loads[bin_id] += size
        remaining_size -= size
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    capacities = [find_cheapest_capacity(load, load) for load in loads]
    return PackingResult(
        bins, offsets, np.array(loads, np.int64), np.array(capacities, np.int64)
    )


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    vocabulary: str | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build a packing plan for whole documents, each followed by one end-of-text token; see `pack_lengths`.

    A null or empty text contributes only that token. See `with_token_counts` for `vocabulary`.
    """
    token_counts = with_token_counts(docs.select("doc_id", "text"), vocabulary)
    return pack_lengths(
        token_counts.withColumn("n_tokens", F.col("n_tokens") + 1),
        costs,
        pieces_per_shard,
    )


def build_training_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    vocabulary: str | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents as in `pack_documents` and return the unpadded token sequences.

    Returns one row per `sequence_id`, with its `sequence_length`, its `token_ids`, and the `doc_ids` and
    `offsets` of its pieces, which can be used to mask cross-document attention.
    """
    tokenized = with_token_ids(
        docs.select("doc_id", "text", *build_doc_key()), vocabulary
    )
    tokenized = materialize(
        tokenized.drop("text").withColumn("n_tokens", F.size("token_ids")), "tokens"
    )
    plan = _build_packing_plan(tokenized, costs, pieces_per_shard)
    max_length = max(costs)

    starts = F.sequence(F.lit(1), F.col("n_tokens"), F.lit(max_length))
    piece_columns = F.posexplode(
        F.transform(starts, lambda start: F.slice("token_ids", start, max_length))
    ).alias("piece", "tokens")
    pieces = top_n_per_group(tokenized, DOC_KEY_COLUMNS, DOC_KEY_COLUMNS, 1).select(
        *DOC_KEY_COLUMNS, piece_columns
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "tokens"))
    ).alias("parts")
    return (
        plan.withColumn("doc_rank", doc_rank())
        .join(pieces, [*DOC_KEY_COLUMNS, "piece"])
        .groupBy("sequence_id", "sequence_length")
        .agg(sorted_parts)
        .selectExpr(
            "*",
            "flatten(parts.tokens) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
        .drop("parts")
    )


def pack_lengths(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build a packing plan from `doc_id` and `n_tokens`. `costs` maps each allowed sequence length to its cost.

    Returns one row per piece: `n_tokens` tokens of `doc_id`, starting at `token_start`, are placed in
    `sequence_id` at `offset`. That sequence uses `sequence_tokens` of its `sequence_length`. Only
    documents over the maximum length are split. Pieces are hash-partitioned into shards of about
    `pieces_per_shard` and ties are broken by `doc_id`, so the plan is independent of input partitioning.

    Every row is packed, including duplicates and rows with a null `doc_id`. A null or zero length
    produces no pieces. Other columns are dropped, and empty input produces an empty plan.
    """
    return _build_packing_plan(
        docs.withColumn("text_hash", F.lit(0).cast("long")), costs, pieces_per_shard
    ).drop("text_hash")


def _build_packing_plan(
    docs: DataFrame, costs: Mapping[int, float], pieces_per_shard: int
) -> DataFrame:
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "costs must price at least one length, and lengths and prices must be positive."
        )
    costs, max_length = dict(costs), max(costs)
    doc_lengths = docs.selectExpr(
        "BIGINT(doc_id) AS doc_id", "text_hash", "BIGINT(n_tokens) AS length"
    ).where("length > 0")
    copy_counts = materialize(
        doc_lengths.groupBy(*doc_lengths.columns).agg(F.count("*").alias("copies")),
        "lengths",
    )
    n_pieces = (
        copy_counts.agg(
            F.sum(F.col("copies") * F.ceil(F.col("length") / max_length))
        ).first()[0]
        or 0
    )
    n_shards = max(math.ceil(n_pieces / pieces_per_shard), 1)

    # Salt duplicate rows with a copy index to spread them across shards. Explode in two steps to keep arrays small.
    copies_end = F.least("copies", F.col("first_copy") + _COPIES_PER_ROW)
    pieces = (
        copy_counts.withColumn(
            "first_copy", _explode_range(F.lit(0), F.col("copies"), _COPIES_PER_ROW)
        )
        .withColumn("copy", _explode_range(F.col("first_copy"), copies_end))
        .withColumn(
            "token_start", _explode_range(F.lit(0), F.col("length"), max_length)
        )
        .select(
            "doc_id",
            "text_hash",
            F.expr(f"token_start DIV {max_length}").alias("piece"),
            "token_start",
            F.least(F.col("length") - F.col("token_start"), F.lit(max_length)).alias(
                "n_tokens"
            ),
            F.pmod(
                F.xxhash64(*doc_lengths.columns, "copy", "token_start"), F.lit(n_shards)
            ).alias("shard"),
        )
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "text_hash", "piece")]
        )
        packing = best_fit_decreasing(rows["n_tokens"].to_numpy(), costs)
        placement_columns = {
            "sequence_id": packing.bin * n_shards + rows["shard"].to_numpy(),
            "offset": packing.offset,
            "sequence_tokens": packing.load[packing.bin],
            "sequence_length": packing.capacity[packing.bin],
        }
        return pa.table(
            {name: rows[name] for name in rows.column_names if name != "shard"}
            | placement_columns
        )

    return pieces.groupBy("shard").applyInArrow(pack_shard, _PLAN_SCHEMA)


def _explode_range(start: Column, stop: Column, step: int = 1) -> Column:
    return F.explode(F.sequence(start.cast("long"), stop - 1, F.lit(step).cast("long")))
