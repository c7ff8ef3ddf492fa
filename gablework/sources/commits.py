"""A table's commit history and data locations, derived from its folder layout.

    users.parquet                        an export, treated as commit 0
    users/00000001-append-<id>-<label>/  a commit; partitioned ones use ``append.<partition spec>``
    users/_kept/<commit>.json            manifest of earlier folders retained by a ``revise`` commit
    users/_compacted/<n>-<id>/           a compaction: ``state.json``, ``labels`` and ``rows``
    users/_compacted/<n>-<id>/00000009-append-<id>-<label>/

Commits made after a compaction are stored in its folder, so readers never list earlier ones.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from gablework.sources import files
from gablework.sources.division import PARTITION_COLUMN, PartitionSpec

APPEND = "append"
REPLACE = "replace"
REVISE = "revise"
RESET = "reset"
COMPACT = "compact"

_COMMIT_NAME_PATTERN = re.compile(
    r"(\d+)-(append|replace|revise|reset)\.?([\w.]*)-[0-9a-f]+-?(.*)"
)


@dataclass(frozen=True)
class DataFolder:
    """A folder of data files from one write. ``label`` is None when labels are stored per row."""

    path: str
    label: str | None

    @property
    def partition(self) -> str | None:
        """The partition key, or None if this is not a partition folder."""
        name = posixpath.basename(self.path)
        return (
            name.partition("=")[2] if name.startswith(f"{PARTITION_COLUMN}=") else None
        )


@dataclass(frozen=True)
class Commit:
    """A completed write. ``label`` is an idempotency key that lets a restarted job skip it.

    A compaction supersedes all earlier commits. It inherits the last one's number and label,
    lists the folders it left unchanged in ``kept``, and records ``last_reset``. A ``revise``
    commit replaces all of the table's data except the folders in ``kept``.
    """

    number: int
    kind: str
    label: str
    path: str
    division: PartitionSpec | None = None
    kept: tuple[DataFolder, ...] = ()
    last_reset: int = 0

    @property
    def folders(self) -> list[DataFolder]:
        if self.kind == COMPACT:
            return [*self.kept, DataFolder(f"{self.path}/rows", None)]
        return [*self.kept, DataFolder(self.path, self.label)]

    @property
    def labelled_folders(self) -> list[DataFolder]:
        """The commit's ``folders``, excluding those covered by an earlier commit in the history."""
        return self.folders[len(self.kept) :] if self.kind == REVISE else self.folders


@dataclass(frozen=True)
class CommitHistory:
    """The commits of the table at ``path``, starting from its latest compaction."""

    path: str
    commits: tuple[Commit, ...]

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> CommitHistory:
        commits, commits_dir = [], path
        if markers := files.matching(spark, f"{path}/_compacted/*/rows/_SUCCESS"):
            commits_dir = (
                f"{path}/_compacted/{max(marker.split('/')[-3] for marker in markers)}"
            )
            commits.append(_read_compaction(spark, path, commits_dir))
        elif files.exists(spark, f"{path}.parquet"):
            commits.append(Commit(0, REPLACE, "", f"{path}.parquet"))
        for name in files.list_completed_outputs(spark, commits_dir):
            if match := _COMMIT_NAME_PATTERN.fullmatch(name):
                number, kind, partition_spec, label = match.groups()
                partition_spec = PartitionSpec.parse(partition_spec)
                commits.append(
                    Commit(
                        int(number),
                        kind,
                        label,
                        f"{commits_dir}/{name}",
                        partition_spec,
                    )
                )
        for i in [i for i, commit in enumerate(commits) if commit.kind == REVISE][-1:]:
            manifest = json.loads(
                files.read_text(spark, _get_manifest_path(commits[i].path))
            )
            commits[i] = replace(commits[i], kept=_to_absolute_folders(path, manifest))
        return cls(path, tuple(commits))

    @property
    def last(self) -> Commit | None:
        return self.commits[-1] if self.commits else None

    @property
    def compaction(self) -> Commit | None:
        return next(
            (commit for commit in self.commits[:1] if commit.kind == COMPACT), None
        )

    @property
    def current(self) -> tuple[Commit, ...]:
        """The commits that make up the table's current snapshot."""
        return self._since_last(REPLACE, REVISE, RESET)

    @property
    def remembered(self) -> tuple[Commit, ...]:
        """The commits from the last reset onward, whose labels still count as committed."""
        return self._since_last(RESET)

    @property
    def last_reset(self) -> int:
        return max(
            (c.number if c.kind == RESET else c.last_reset for c in self.commits),
            default=0,
        )

    def next_commit(
        self, kind: str, label: str, partition_spec: PartitionSpec | None
    ) -> str:
        """Return the path for a new commit. Each attempt gets a unique path."""
        number = self.last.number + 1 if self.last else 1
        kind = f"{kind}.{partition_spec}" if partition_spec else kind
        name = "-".join(
            filter(None, [f"{number:08d}", kind, uuid.uuid4().hex[:8], label])
        )
        return f"{self.compaction.path if self.compaction else self.path}/{name}"

    def begin_revision(
        self, spark: SparkSession, commit_path: str, retained: Iterable[DataFolder]
    ) -> None:
        """Write the manifest of folders retained by the pending revision at ``commit_path``."""
        files.write_text(
            spark,
            _get_manifest_path(commit_path),
            json.dumps(_to_relative_paths(self.path, retained)),
        )

    def begin_compaction(
        self, spark: SparkSession, retained: Iterable[DataFolder]
    ) -> str:
        """Create the folder for a new compaction, which commits once ``rows`` is fully written."""
        previous_number = (
            posixpath.basename(self.compaction.path)[:8] if self.compaction else 0
        )
        compaction_dir = f"{self.path}/_compacted/{int(previous_number) + 1:08d}-{uuid.uuid4().hex[:8]}"
        state = {
            "number": self.last.number,
            "label": self.last.label,
            "division": str(self.last.division or ""),
            "kept": _to_relative_paths(self.path, retained),
            "last_reset": self.last_reset,
        }
        files.write_text(spark, f"{compaction_dir}/state.json", json.dumps(state))
        return compaction_dir

    def _since_last(self, *kinds: str) -> tuple[Commit, ...]:
        start = max(
            (i for i, c in enumerate(self.commits) if c.kind in kinds), default=0
        )
        return self.commits[start:]


def _read_compaction(
    spark: SparkSession, table_path: str, compaction_dir: str
) -> Commit:
    state = json.loads(files.read_text(spark, f"{compaction_dir}/state.json"))
    return Commit(
        state["number"],
        COMPACT,
        state["label"],
        compaction_dir,
        PartitionSpec.parse(state["division"]),
        _to_absolute_folders(table_path, state["kept"]),
        state["last_reset"],
    )


def _get_manifest_path(commit_path: str) -> str:
    parent_dir, name = posixpath.split(commit_path)
    return f"{parent_dir}/_kept/{name}.json"


def _to_relative_paths(
    table_path: str, folders: Iterable[DataFolder]
) -> dict[str, str | None]:
    """Map folder paths to labels. Paths are relative so that the table can be moved."""
    return {folder.path.removeprefix(table_path): folder.label for folder in folders}


def _to_absolute_folders(
    table_path: str, manifest: Mapping[str, str | None]
) -> tuple[DataFolder, ...]:
    return tuple(
        DataFolder(table_path + path, label) for path, label in manifest.items()
    )
