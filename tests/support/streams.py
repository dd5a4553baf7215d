"""Helpers for running streaming jobs incrementally and simulating crash recovery."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import append_part_file


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash by deleting the latest checkpoint commit, leaving its batch written but uncommitted."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_incrementally_with_replay(
    spark: SparkSession, job, tables: dict[str, list[dict]], work_dir: Path
) -> DataFrame:
    """Append the rows in three chunks and run the job after each, forcing a replay of the second run's last batch."""
    for chunk_index in range(3):
        for table_name, rows in tables.items():
            append_part_file(
                work_dir / "data",
                table_name,
                rows[chunk_index * len(rows) // 3 : (chunk_index + 1) * len(rows) // 3],
            )
        result_df = job(
            spark, str(work_dir / "data"), state_dir=str(work_dir / "state")
        )
        if chunk_index == 1:
            for commits_dir in (work_dir / "state").glob("checkpoint*/**/commits"):
                remove_last_commit(commits_dir.parent)
    return result_df


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet part files in a directory."""
    return set(directory.rglob("part-*.parquet"))
