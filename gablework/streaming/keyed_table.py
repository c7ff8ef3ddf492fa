"""A result table that supports streaming upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructType

from gablework.operators.frames import union_all
from gablework.operators.ranking import first_per_group
from gablework.operators.skew import lookup_join
from gablework.sources.compaction import COMPACT_EVERY, compact_history
from gablework.sources.division import PartitionSpec
from gablework.sources.table import Table


class KeyedTable:
    """A merge-on-read table with one current row per key.

    A merge appends only the changed rows, and readers take the latest version of each key. Every
    ``compact_every`` merges, the table is compacted to drop superseded rows, and readers no longer
    list earlier commits. Merges are idempotent. If given, ``division`` must partition by one of
    the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
        division: PartitionSpec | None = None,
    ) -> None:
        versioned_schema = (
            StructType(list(schema))
            .add("_version", LongType())
            .add("_gone", BooleanType())
        )
        self._table = Table(spark, path, versioned_schema, division)
        self._keys = list(keys)
        self._compact_every = compact_every

    def read(
        self, among: DataFrame | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``among``, whose columns must be keys.

        The semi-join filters rows during the scan, before versions are compared. If ``partitions``
        is given, only those partitions are read.
        """
        versions = (
            self._table.read()
            if partitions is None
            else self._table.read_filed(partitions)
        )
        if among is not None:
            versions = lookup_join(versions, among, among.columns, "left_semi").select(
                versions.columns
            )
        return self._current(versions).drop("_version", "_gone")

    def merge(self, updates: DataFrame, replaced: DataFrame | None = None) -> None:
        """Delete the ``replaced`` rows and upsert ``updates`` in a single commit."""
        version = self._table.version() + 1
        changes = [(updates, False)] + ([] if replaced is None else [(replaced, True)])
        self._table.append(
            union_all(
                df.selectExpr("*", f"{version}L AS _version", f"{is_deleted} AS _gone")
                for df, is_deleted in changes
            )
        )
        if version % self._compact_every == 0:
            self._table.replace(self._current(self._table.read()))
            compact_history(self._table)

    def _current(self, versions: DataFrame) -> DataFrame:
        latest_versions = first_per_group(
            versions, self._keys, ["_version DESC", "_gone"]
        )
        return latest_versions.filter("NOT _gone")
