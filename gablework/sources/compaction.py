"""Small-file compaction that leaves well-sized files untouched."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.functions import expr, lit

from gablework.operators.frames import union_all
from gablework.sources import files
from gablework.sources.commits import COMPACT, RESET, DataFolder
from gablework.sources.table import Table

TARGET_FILE_BYTES = 128_000_000
# Number of commits between compactions of a streaming sink.
COMPACT_EVERY = 50

# Tiny files are mostly Parquet footers, so merged files can be undersized and need another pass.
_MAX_PASSES = 3


@dataclass(frozen=True)
class FileStats:
    n_files: int = 0
    n_bytes: int = 0

    def __add__(self, other: FileStats) -> FileStats:
        return FileStats(self.n_files + other.n_files, self.n_bytes + other.n_bytes)

    def is_near(self, target_bytes: int, spare_files: int = 0) -> bool:
        """Check that files average 0.25x to 2x the target, allowing ``spare_files`` extra files."""
        ideal_file_count = self.n_bytes / target_bytes
        return (
            ideal_file_count / 2 <= self.n_files <= 4 * ideal_file_count + spare_files
        )


def get_folder_stats(table: Table) -> dict[DataFolder, FileStats]:
    """Return the file count and total size of each folder read by a full table scan."""
    return {
        folder: FileStats(*files.get_data_size(table.spark, folder.path))
        for folder in table.folders()
    }


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition into files of about ``target_bytes``, preserving rows and labels.

    Only folders with poorly sized files are rewritten, so cost scales with the data loaded since
    the last compaction, not with table size. Each pass is one commit, so it is safe to interrupt.
    """
    if target_bytes < 1:
        raise ValueError(f"Files can't be compacted towards {target_bytes} bytes.")
    for _ in range(_MAX_PASSES):
        history = table.history()
        superseded = history.commits[: len(history.commits) - len(history.current)]
        to_compact = _find_folders_to_compact(get_folder_stats(table), target_bytes)
        if not to_compact and all(
            commit.kind in (RESET, COMPACT) for commit in superseded
        ):
            return
        merge_folders(table, to_compact, target_bytes)


def compact_when_due(table: Table) -> None:
    """Compact every ``COMPACT_EVERY`` commits, for tables that get one commit per micro-batch."""
    if table.version() % COMPACT_EVERY == 0:
        compact(table)


def compact_history(table: Table) -> None:
    """Compact the history so readers don't list earlier commits. No data files are rewritten."""
    merge_folders(table, {})


def merge_folders(
    table: Table,
    folder_stats: Mapping[DataFolder, FileStats],
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite the given folders as files of about ``target_bytes``, sorted by the first column.

    Each small partition is written by a single task. Large ones are range-partitioned.
    """
    n_bytes = Counter()
    for folder, stats in folder_stats.items():
        n_bytes[folder.partition] += stats.n_bytes
    n_files = {
        partition: round(total / target_bytes) for partition, total in n_bytes.items()
    }
    large_partitions = {
        partition: count for partition, count in n_files.items() if count > 1
    }

    partition_spec = table.division()
    sort_column = table.schema.names[0]
    partition_key = (
        expr(partition_spec.key_of(partition_spec.column))
        if partition_spec
        else lit("all")
    )
    small_df = table.read_with_labels(
        [folder for folder in folder_stats if folder.partition not in large_partitions]
    )
    dfs = [
        small_df.repartition(
            max(1, len(n_files) - len(large_partitions)), partition_key
        )
    ]
    if large_partitions:
        large_df = table.read_with_labels(
            [folder for folder in folder_stats if folder.partition in large_partitions]
        )
        dfs.append(
            large_df.repartitionByRange(
                sum(large_partitions.values()), partition_key, sort_column
            )
        )
    table.rewrite(folder_stats, union_all(dfs).sortWithinPartitions(sort_column))


def _find_folders_to_compact(
    folder_stats: Mapping[DataFolder, FileStats], target_bytes: int
) -> dict[DataFolder, FileStats]:
    """Return folders with poorly sized files, skipping partitions with only one small file left."""
    by_partition = defaultdict(dict)
    for folder, stats in folder_stats.items():
        if not (stats.n_files and stats.is_near(target_bytes)):
            by_partition[folder.partition][folder] = stats
    return {
        folder: stats
        for candidates in by_partition.values()
        if not sum(candidates.values(), FileStats()).is_near(
            target_bytes, spare_files=1
        )
        for folder, stats in candidates.items()
    }
