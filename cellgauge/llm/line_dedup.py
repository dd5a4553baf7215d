"""Cross-document line deduplication using a sharded minimal perfect hash.

The index takes about seven bytes per distinct line and stores no text. Lines are looked up in the
index arrays, which avoids joining on lines or exploding and reassembling documents in a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.arrays import lengths_to_segment_ids, find_runs
from cellgauge.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    add_computed_columns,
    join_on_doc_key,
    doc_rank,
    group_evenly,
    build_doc_key,
    materialize,
    unique_column_name,
    write_intermediate_table,
)
from cellgauge.llm.perfect_hash import PerfectHash
from cellgauge.llm.texts import TextBatch, iter_slices
from cellgauge.operators.frames import broadcast_if_small
from cellgauge.workspace import new_workspace

MIN_CHARACTERS = 10
LINES_PER_SHARD = 200_000
MAX_IN_MEMORY_INDEX_BYTES = 256 << 20

_PROBES_PER_TASK = 1_000_000
_SLICE_BYTES = 4 << 20
_LINES_SCHEMA = f"{DOC_KEY_SCHEMA}, high long, low long"
_ARRAY_TYPES = {
    "words": np.uint64,
    "ranks": np.uint32,
    "level_bounds": np.int64,
    "fingerprints": np.uint32,
    "counts": np.uint16,
    "shared_slots": np.uint32,
    "keepers": np.int64,
}
_SHARD_SCHEMA = ", ".join(
    [
        "shard long, n_shards long, min_characters long",
        *(f"{name} binary" for name in _ARRAY_TYPES),
    ]
)


class _Shard(NamedTuple):
    """An index shard storing, per perfect hash slot, a line's fingerprint and the number of rows containing it.

    Counts saturate at 65,535. For the `shared_slots` (count of two or more), `keepers` stores the
    smallest `doc_id` containing the line.
    """

    hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    shared_slots: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, lines: pa.Table) -> "_Shard":
        keys = _extract_keys(lines)
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        counts = np.minimum(
            lines["count"].to_numpy()[slot_order], np.iinfo(np.uint16).max
        )
        shared_slots = np.flatnonzero(counts > 1)
        return cls(
            perfect_hash,
            _fingerprints(keys[slot_order]),
            counts,
            shared_slots,
            lines["keeper"].to_numpy()[slot_order[shared_slots]],
        )

    @classmethod
    def from_row(cls, row: dict) -> "_Shard":
        arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _ARRAY_TYPES.items()
        }
        return cls(
            PerfectHash(*(arrays.pop(name) for name in PerfectHash._fields)), **arrays
        )

    def to_row(self) -> dict:
        arrays = self._asdict() | self.hash._asdict()
        return {
            name: arrays[name].astype(dtype).tobytes()
            for name, dtype in _ARRAY_TYPES.items()
        }

    def is_kept_elsewhere(self, keys: np.ndarray, doc_ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the shared lines that also occur in a document with a smaller rank."""
        slots = self.hash.slots(keys)
        is_duplicate = (
            (slots >= 0)
            & (self.fingerprints[slots] == _fingerprints(keys))
            & (self.counts[slots] > 1)
        )
        is_duplicate[is_duplicate] = (
            self.keepers[
                np.searchsorted(
                    self.shared_slots, slots[is_duplicate].astype(np.uint32)
                )
            ]
            < doc_ranks[is_duplicate]
        )
        return is_duplicate


@dataclass(frozen=True)
class LineIndex:
    """A line index stored as a Parquet table at `path`, with one row of arrays per shard."""

    path: str
    n_shards: int
    n_bytes: int
    min_characters: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load the metadata of the index that `build_line_index` wrote to `path`."""
        shard_bytes = sum(F.octet_length(name).cast("long") for name in _ARRAY_TYPES)
        stats = (
            _read_shards(spark, path)
            .agg(F.max("n_shards"), F.sum(shard_bytes), F.max("min_characters"))
            .first()
        )
        return cls(path, *stats) if stats[0] else cls(path, 1, 0, MIN_CHARACTERS)


def build_line_index(
    docs: DataFrame,
    path: str | None = None,
    min_characters: int = MIN_CHARACTERS,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index all normalized lines of at least `min_characters`, writing to a new `path` or the shared workspace."""
    spark = docs.sparkSession
    by_key = _hash_distinct_lines(docs, min_characters).groupBy("high", "low")
    lines = materialize(
        by_key.agg(F.count("*").alias("count"), F.min("doc_rank").alias("keeper")),
        "lines",
    )
    n_shards = -(-lines.count() // lines_per_shard) or 1

    def build_shard(rows: pa.Table) -> pa.Table:
        metadata = {
            "shard": rows["shard"][0].as_py(),
            "n_shards": n_shards,
            "min_characters": min_characters,
        }
        return pa.Table.from_pylist([metadata | _Shard.build(rows).to_row()])

    path = path or new_workspace(spark, "line-index")
    write_intermediate_table(
        group_evenly(_with_shard(lines, n_shards), "shard", n_shards).applyInArrow(
            build_shard, _SHARD_SCHEMA
        ),
        path,
    )
    return LineIndex.load(spark, path)


def remove_shared_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    with_counts: bool = True,
    resident_bytes: int = MAX_IN_MEMORY_INDEX_BYTES,
) -> DataFrame:
    """Deduplicate lines across documents, keeping each shared line only in the one with the smallest `doc_id`.

    Texts are split on line feeds. Lines are compared after stripping surrounding ASCII whitespace and
    ASCII-lowercasing; those left with fewer code points than the index's minimum are always kept. `index`
    is built from `docs` by default; with another corpus's index, unseen lines have a false positive rate
    of about one in four billion. `text` is replaced by the remaining lines, and `with_counts` adds
    `n_lines` (before deduplication) and `n_dropped`.

    If the index is at most `resident_bytes`, each task loads it from storage and documents are not
    shuffled. Otherwise, the line hashes are shuffled to the index shards.

    A null or empty text counts as one empty line and is unchanged. Every occurrence of a line is kept
    in all rows with the smallest id. A null `doc_id` sorts last. Other columns are preserved unless
    they collide with an output column. Empty input returns an empty DataFrame.
    """
    index = index or build_line_index(docs)
    schema = (
        "text binary, n_lines long, n_dropped long" if with_counts else "text binary"
    )
    files = _read_shards(docs.sparkSession, index.path).inputFiles()
    if index.n_bytes <= resident_bytes and all(map(_arrow_can_read, files[:1])):
        return add_computed_columns(
            docs,
            _InMemoryIndex(index, files).drop_lines,
            schema,
            doc_rank(),
            slice_bytes=_SLICE_BYTES,
        )

    def drop_lines(texts: TextBatch, digests_to_drop: pa.Array) -> dict:
        return _HashedLines(texts, index.min_characters).without(
            [set(digests or ()) for digests in digests_to_drop.to_pylist()]
        )

    digests_col = unique_column_name(docs, "lost")
    duplicates_by_doc = (
        _probe_in_shards(docs, index)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("digest").alias(digests_col))
    )
    return add_computed_columns(
        join_on_doc_key(docs, duplicates_by_doc), drop_lines, schema, F.col(digests_col)
    ).drop(digests_col)


class _HashedLines:
    """The lines of a text batch and the 128-bit digest of each normalized line (None if it is too short)."""

    def __init__(self, texts: TextBatch, min_characters: int):
        self.lines = [text.split(b"\n") for text in texts.each]
        self.digests = [
            [_hash_line(line, min_characters) for line in lines] for lines in self.lines
        ]

    def distinct_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct digests as parallel arrays of text indices and pairs of 64-bit halves."""
        distinct_digests = [set(digests) - {None} for digests in self.digests]
        keys = np.frombuffer(
            b"".join(digest for digests in distinct_digests for digest in digests),
            np.uint64,
        )
        return lengths_to_segment_ids(
            np.array([len(digests) for digests in distinct_digests])
        ), keys.reshape(-1, 2)

    def without(self, digests_to_drop: list[set[bytes]]) -> dict:
        """Remove the lines matching each text's `digests_to_drop`, and return the texts with line counts."""
        retained_lines = [
            [line for line, digest in zip(lines, digests) if digest not in drop_set]
            for lines, digests, drop_set in zip(
                self.lines, self.digests, digests_to_drop
            )
        ]
        n_lines = [len(lines) for lines in self.lines]
        n_dropped = [
            n_original - len(lines)
            for n_original, lines in zip(n_lines, retained_lines)
        ]
        return {
            "text": [b"\n".join(lines) for lines in retained_lines],
            "n_lines": n_lines,
            "n_dropped": n_dropped,
        }


class _InMemoryIndex:
    """Holds all index shards in task memory, loading them lazily on first use."""

    def __init__(self, index: LineIndex, files: list[str]):
        self.index = index
        self.files = files
        self.shards = None

    def drop_lines(self, texts: TextBatch, doc_ranks: pa.Array) -> dict:
        if self.shards is None:
            rows = (
                row
                for file in self.files
                for row in pq.read_table(file, use_threads=False).to_pylist()
            )
            self.shards = {row["shard"]: _Shard.from_row(row) for row in rows}
        lines = _HashedLines(texts, self.index.min_characters)
        digests_to_drop = [set() for _ in texts.each]
        doc_idx, keys = lines.distinct_keys()
        shard_ids = keys[:, 0].view(np.int64) % self.index.n_shards
        shard_order = np.argsort(shard_ids)
        for probe_indices in np.split(
            shard_order, find_runs(shard_ids[shard_order])[0]
        )[1:]:
            if shard := self.shards.get(shard_ids[probe_indices[0]]):
                for key_idx in probe_indices[
                    shard.is_kept_elsewhere(
                        keys[probe_indices],
                        doc_ranks.to_numpy()[doc_idx[probe_indices]],
                    )
                ]:
                    digests_to_drop[doc_idx[key_idx]].add(keys[key_idx].tobytes())
        return lines.without(digests_to_drop)


def _probe_in_shards(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Return the `digest` of each line to drop per document. Hot shards are replicated across tasks by salting."""
    probes = materialize(
        _with_shard(_hash_distinct_lines(docs, index.min_characters), index.n_shards),
        "line-probes",
    )
    replica_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / _PROBES_PER_TASK).alias("n_copies")
    )
    replica_counts = materialize(replica_counts, "shard-copies")
    salt = F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "low"), "n_copies")
    salted_probes = probes.join(broadcast_if_small(replica_counts), "shard").withColumn(
        "copy", salt
    )
    shards = replica_counts.join(_read_shards(docs.sparkSession, index.path), "shard")
    replicated_shards = shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    )

    def probe_shard(probe_rows: pa.Table, shard: pa.Table) -> pa.Table:
        keys, is_duplicate = _extract_keys(probe_rows), np.zeros(len(probe_rows), bool)
        for row in shard.to_pylist():
            is_duplicate = _Shard.from_row(row).is_kept_elsewhere(
                keys, probe_rows["doc_rank"].to_numpy()
            )
        digests = pa.array([key.tobytes() for key in keys[is_duplicate]], pa.binary())
        return (
            probe_rows.select(DOC_KEY_COLUMNS)
            .filter(is_duplicate)
            .append_column("digest", digests)
        )

    cogrouped = (
        salted_probes.drop("n_copies")
        .groupBy("shard", "copy")
        .cogroup(replicated_shards.drop("n_copies").groupBy("shard", "copy"))
    )
    return cogrouped.applyInArrow(probe_shard, f"{DOC_KEY_SCHEMA}, digest binary")


def _hash_distinct_lines(docs: DataFrame, min_characters: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            doc_idx, keys = _HashedLines(
                TextBatch(rows["text"]), min_characters
            ).distinct_keys()
            high, low = keys.view(np.int64).T
            yield pa.record_batch(
                {
                    **{name: rows[name].take(doc_idx) for name in DOC_KEY_COLUMNS},
                    "high": high,
                    "low": low,
                }
            )

    return docs.select(*build_doc_key(), F.col("text").cast("string")).mapInArrow(
        hash_lines, _LINES_SCHEMA
    )


def _hash_line(line: bytes, min_characters: int) -> bytes | None:
    normalized = line.strip().lower()
    meets_min_length = (
        len(normalized) >= 4 * min_characters
        or len(normalized.decode(errors="replace")) >= min_characters
    )
    return xxhash.xxh3_128_digest(normalized) if meets_min_length else None


def _extract_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys[:, 1].astype(np.uint32)


def _with_shard(lines: DataFrame, n_shards: int) -> DataFrame:
    return lines.withColumn("shard", F.pmod("high", F.lit(n_shards)).cast("int"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(path)


def _arrow_can_read(uri: str) -> bool:
    """Check whether PyArrow can read `uri`. Some file systems are accessible only through Spark's readers."""
    try:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        return filesystem.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False
