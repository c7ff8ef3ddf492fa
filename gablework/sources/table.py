"""A Parquet table with atomic, idempotent writes.

Each write is a regular Spark job into a new, numbered subfolder, and is committed once Spark
writes that folder's success marker. Readers never see a partial write, and an interrupted job
leaves the previous data intact. Nothing is overwritten. A table supports one writer at a time.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from gablework.functions.text import literal
from gablework.operators.frames import empty_frame, union_all
from gablework.sources import files
from gablework.sources.commits import (
    APPEND,
    COMPACT,
    REPLACE,
    RESET,
    REVISE,
    Commit,
    DataFolder,
    CommitHistory,
)
from gablework.sources.division import PARTITION_COLUMN, Condition, PartitionSpec
from gablework.sources.scratch import new_scratch_path

# Hidden column in compacted files that holds each row's original commit label.
COMMIT_LABEL_COLUMN = "written_as"

_PATH_LABEL_PATTERN = literal(
    rf"/\d{{8,}}-[\w.]+-[0-9a-f]+-?([^/]*)/(?:{PARTITION_COLUMN}=[^/]*/)?[^/]+$"
)
# Folders written by the current process. Only these are ever deleted.
_written_by_process: set[str] = set()


@dataclass(frozen=True)
class Table:
    """The table at ``path``. A plain export at ``path``.parquet provides its initial data.

    Each commit inherits the partition spec of the previous one, and the first uses
    ``first_division``. ``file_options`` are passed to the Parquet writer.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    first_division: PartitionSpec | None = None
    file_options: Mapping[str, object] = field(default_factory=dict)

    def history(self) -> CommitHistory:
        return CommitHistory.of(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.history().commits)

    def is_empty(self) -> bool:
        """Return whether the table has no rows or has never been written."""
        last = self.history().last
        return not last or last.kind == RESET or self.read().isEmpty()

    def was_ever_filled(self) -> bool:
        """Return whether the table was ever populated, even if it has since been reset."""
        return any(commit.kind != RESET for commit in self.history().commits)

    def last_label(self) -> str:
        """Return the label of the latest commit, or an empty string if there is none."""
        return last.label if (last := self.history().last) else ""

    def version(self) -> int:
        """Return the latest commit number, ignoring compactions, or 0 if there are no commits."""
        return last.number if (last := self.history().last) else 0

    def division(self) -> PartitionSpec | None:
        return last.division if (last := self.history().last) else self.first_division

    def read(self, condition: Condition | None = None) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame.

        Partitions are pruned when ``condition`` filters on the partition column.
        """
        commits = self.history().current
        if condition is None:
            return self._scan(commits)
        partition_spec = _get_partition_spec(commits)
        if not partition_spec or partition_spec.column != condition.column:
            return self._scan(commits).filter(condition.on_rows)
        df = self._scan_with_keys(commits, partition_spec).filter(
            condition.on_partitions(partition_spec)
        )
        return df.filter(condition.on_rows).drop(PARTITION_COLUMN)

    def read_with_keys(self) -> DataFrame:
        """Like ``read``, but include the partition key as ``filed_under`` if partitioned."""
        commits = self.history().current
        partition_spec = _get_partition_spec(commits)
        return (
            self._scan_with_keys(commits, partition_spec)
            if partition_spec
            else self._scan(commits)
        )

    def read_after(self, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if a later commit isn't an append."""
        new_commits = [
            commit for commit in self.history().commits if commit.number > version
        ]
        return (
            self._scan(new_commits)
            if all(commit.kind == APPEND for commit in new_commits)
            else None
        )

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows committed with this label, if any."""
        return self._read_labelled(
            lambda candidate: candidate == label,
            f"{COMMIT_LABEL_COLUMN} = {literal(label)}",
        )

    def read_labelled(self, prefix: str, except_label: str | None = None) -> DataFrame:
        """Read the rows whose commit label starts with ``prefix``.

        Rows stay readable until a reset or, once they have been replaced, until a compaction.
        """
        return self._read_labelled(
            lambda candidate: candidate.startswith(prefix)
            and candidate != except_label,
            f"startswith({COMMIT_LABEL_COLUMN}, {literal(prefix)}) AND {_exclude_label_expr(except_label)}",
        )

    def read_filed(
        self, partition_keys: Collection[int], except_label: str | None = None
    ) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        partition_names = set(map(str, partition_keys))
        selected_folders = [
            folder for folder in self.folders() if folder.partition in partition_names
        ]
        if except_label is None:
            return self._read(selected_folders, self.schema)
        return (
            self.read_with_labels(selected_folders)
            .filter(_exclude_label_expr(except_label))
            .drop(COMMIT_LABEL_COLUMN)
        )

    def labels(self, prefix: str) -> list[str]:
        """Return the labels committed since the last reset that start with ``prefix``."""
        return self._labels(self.history(), prefix)

    def has_commit(self, label: str) -> bool:
        """Return whether this label has been committed since the last reset."""
        return label in self.labels(label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df``, unless this label has already been committed."""
        self._commit(APPEND, df, label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        self._commit(REPLACE, df, label)

    def replace_divided(
        self, df: DataFrame, partition_spec: PartitionSpec | None
    ) -> None:
        """Like ``replace``, but also switch the table to ``partition_spec`` (None to unpartition)."""
        self._write_commit(self.history(), REPLACE, df, "", partition_spec)

    def reset(self) -> None:
        """Clear all rows, labels and side tables, keeping the schema and partition spec."""
        self._commit(RESET, empty_frame(self.spark, self.schema), "")

    def side_table(
        self, name: str, schema: StructType, **file_options: object
    ) -> Table:
        """Return a metadata table that is stored in this table's folder and discarded on reset."""
        path = f"{self.path}/_since-{self.history().last_reset}/{name}"
        return Table(self.spark, path, schema, file_options=file_options)

    def folders(self) -> list[DataFolder]:
        """List the current data folders: one per commit, or per commit and partition."""
        data_folders = []
        for commit in self.history().current:
            for folder in commit.folders:
                if commit.division and folder.partition is None:
                    names = files.list_names(
                        self.spark, folder.path, f"{PARTITION_COLUMN}=*"
                    )
                    data_folders += [
                        DataFolder(f"{folder.path}/{name}", folder.label)
                        for name in names
                    ]
                else:
                    data_folders.append(folder)
        return data_folders

    def read_folders(self, folders: Sequence[DataFolder]) -> DataFrame:
        """Read the given data folders."""
        return self._read(folders, self.schema)

    def replace_folders(
        self, folders: Collection[DataFolder], df: DataFrame, label: str = ""
    ) -> None:
        """Like ``replace``, but ``df`` replaces only the given ``folders``."""
        replaced = set(folders)
        retained_folders = [
            folder for folder in self.folders() if folder not in replaced
        ]
        self._commit(
            REVISE if retained_folders else REPLACE, df, label, retained_folders
        )

    def read_with_labels(self, folders: Sequence[DataFolder]) -> DataFrame:
        """Read the given ``folders``, including each row's commit label as ``written_as``."""
        df = self._read(
            folders, _append_field(self.schema, COMMIT_LABEL_COLUMN, StringType())
        )
        if not folders:
            return df
        path_label_expr = (
            f"regexp_extract(_metadata.file_path, {_PATH_LABEL_PATTERN}, 1)"
        )
        label_expr = f"coalesce({COMMIT_LABEL_COLUMN}, {path_label_expr}) AS {COMMIT_LABEL_COLUMN}"
        return df.selectExpr(*self.schema.names, label_expr)

    def rewrite(self, folders: Collection[DataFolder], df: DataFrame) -> None:
        """Atomically replace the given ``folders`` with compacted files.

        ``df`` holds their rows from ``read_with_labels``, partitioned so each task writes one file.
        """
        history, replaced = self.history(), set(folders)
        compaction_path = history.begin_compaction(
            self.spark, (f for f in self.folders() if f not in replaced)
        )
        new_labels = [
            c.label for c in history.remembered if c.label and c.kind != COMPACT
        ]
        label_dfs = [
            self.spark.createDataFrame(
                pa.table({"label": pa.array(new_labels, pa.string())})
            )
        ]
        label_dfs += [
            self._labels_before(c) for c in history.remembered if c.kind == COMPACT
        ]
        union_all(label_dfs).orderBy("label").write.parquet(f"{compaction_path}/labels")
        if folders:
            self._write(df, f"{compaction_path}/rows", history.last.division)
        else:
            files.write_text(self.spark, f"{compaction_path}/rows/_SUCCESS", "")

    def superseded_paths(self) -> list[str]:
        """List the paths that new readers no longer need, for a retention policy to delete."""
        spark, history = self.spark, self.history()
        live_paths = {
            folder.path for commit in history.current for folder in commit.folders
        }
        live_paths.add(f"{self.path}/_since-{history.last_reset}")
        if history.compaction:
            live_paths |= {
                f"{history.compaction.path}/{name}"
                for name in ("labels", "rows/_SUCCESS")
            }

        compaction_dirs = [
            f"_compacted/{name}/"
            for name in files.list_names(spark, f"{self.path}/_compacted")
        ]
        candidates = [f"{self.path}.parquet"] * files.exists(
            spark, f"{self.path}.parquet"
        )
        for directory in (
            f"{self.path}/{directory}" for directory in ("", *compaction_dirs)
        ):
            candidates += [
                directory + name
                for name in files.list_completed_outputs(spark, directory)
            ]
        candidates += [
            f"{self.path}/{name}"
            for name in files.list_names(spark, self.path, "_since-*")
        ]
        for parent in sorted(
            set(candidates) & set(map(posixpath.dirname, live_paths)) - live_paths
        ):
            candidates.remove(parent)
            candidates += [
                f"{parent}/{name}" for name in files.list_names(spark, parent, "[a-z]*")
            ]
        return [path for path in candidates if path not in live_paths]

    def free_own_superseded(self) -> None:
        """Delete superseded commits this process wrote, invalidating DataFrames that read them."""
        for path in _written_by_process.intersection(self.superseded_paths()):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            _written_by_process.remove(path)

    def _labels(self, history: CommitHistory, prefix: str) -> list[str]:
        labels = []
        for commit in history.remembered:
            if commit.kind == COMPACT:
                compacted_labels = self._labels_before(commit).filter(
                    f"startswith(label, {literal(prefix)})"
                )
                labels += [row.label for row in compacted_labels.collect()]
            elif commit.label.startswith(prefix):
                labels.append(commit.label)
        return labels

    def _labels_before(self, compaction: Commit) -> DataFrame:
        return self.spark.read.schema("label string").parquet(
            f"{compaction.path}/labels"
        )

    def _read_labelled(
        self, matches_label: Callable[[str], bool], row_filter: str
    ) -> DataFrame:
        commits = self.history().remembered
        folders = [folder for commit in commits for folder in commit.labelled_folders]
        recursive = any(commit.division for commit in commits)
        selected_folders = [
            f for f in folders if f.label is not None and matches_label(f.label)
        ]
        df = self._read(selected_folders, self.schema, recursive)
        if compacted_folders := [folder for folder in folders if folder.label is None]:
            compacted_df = self._read(
                compacted_folders,
                _append_field(self.schema, COMMIT_LABEL_COLUMN, StringType()),
                recursive,
            )
            return df.unionByName(
                compacted_df.filter(row_filter).drop(COMMIT_LABEL_COLUMN)
            )
        return df

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        folders = [folder for commit in commits for folder in commit.folders]
        df = self._read(
            folders, self.schema, any(commit.division for commit in commits)
        )
        return df if self.schema else df.drop(COMMIT_LABEL_COLUMN)

    def _scan_with_keys(
        self, commits: Sequence[Commit], partition_spec: PartitionSpec
    ) -> DataFrame:
        data_paths = [
            folder.path for c in commits if c.kind != RESET for folder in c.folders
        ]
        reader = self.spark.read.schema(
            _append_field(self.schema, PARTITION_COLUMN, partition_spec.key_type)
        )
        # Each commit has its own partition folders, a layout that partition discovery would reject.
        reader = reader.option("ignoreInvalidPartitionPaths", True).option(
            "basePath", self.path
        )
        return reader.parquet(*data_paths)

    def _read(
        self,
        folders: Sequence[DataFolder],
        schema: StructType | None,
        recursive: bool = False,
    ) -> DataFrame:
        if folders:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(
                *(f.path for f in folders), recursiveFileLookup=recursive or None
            )
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return empty_frame(self.spark, schema)

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        label: str,
        retained_folders: Sequence[DataFolder] = (),
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]*", label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}."
            )
        history = self.history()
        if not (label and label in self._labels(history, label)):
            partition_spec = (
                history.last.division if history.last else self.first_division
            )
            self._write_commit(
                history, kind, df, label, partition_spec, retained_folders
            )

    def _write_commit(
        self,
        history: CommitHistory,
        kind: str,
        df: DataFrame,
        label: str,
        partition_spec: PartitionSpec | None,
        retained_folders: Sequence[DataFolder] = (),
    ) -> None:
        if self.schema and df.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {df.schema.simpleString()}."
            )
        folder = history.next_commit(kind, label, partition_spec)
        if kind == REVISE:
            history.begin_revision(self.spark, folder, retained_folders)
        # A reset is written unpartitioned so that its single empty file preserves the schema.
        self._write(df, folder, None if kind == RESET else partition_spec, gather=True)

    def _write(
        self,
        df: DataFrame,
        folder: str,
        partition_spec: PartitionSpec | None,
        gather: bool = False,
    ) -> None:
        """Write ``df`` as Parquet. With ``gather``, rebalance time-partitioned data first.

        Otherwise every task would write to every month. Rebalancing also splits large partitions.
        """
        writer = df.write
        if partition_spec:
            keyed_df = df.selectExpr(
                "*",
                f"{partition_spec.key_of(partition_spec.column)} AS {PARTITION_COLUMN}",
            )
            if gather and partition_spec.is_by_time:
                keyed_df = keyed_df.hint("rebalance", PARTITION_COLUMN)
            sorted_df = keyed_df.sortWithinPartitions(PARTITION_COLUMN, df.columns[0])
            writer = sorted_df.write.partitionBy(PARTITION_COLUMN)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self.file_options).parquet(folder)
        _written_by_process.add(folder)


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if given, otherwise a new path in the shared scratch directory."""
    return output or new_scratch_path(spark, purpose)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the data read back from it."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _get_partition_spec(commits: Sequence[Commit]) -> PartitionSpec | None:
    """Return the partition spec of these commits, if any. A reset is unpartitioned."""
    return commits[-1].division if commits and commits[-1].kind != RESET else None


def _append_field(schema: StructType, name: str, data_type: DataType) -> StructType:
    return StructType([*schema, StructField(name, data_type)])


def _exclude_label_expr(label: str | None) -> str:
    return f"{COMMIT_LABEL_COLUMN} IS DISTINCT FROM {literal(label)}"
