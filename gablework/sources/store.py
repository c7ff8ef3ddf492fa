"""A directory containing the five tables as a Parquet export, a job-managed store, or both."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gablework.functions.clock import utc_now
from gablework.operators.frames import records_frame, union_all
from gablework.operators.id_set import IdSet
from gablework.schema import TABLES, ForeignKey, TableSpec
from gablework.session import map_concurrently
from gablework.sources.division import Condition
from gablework.sources.table import Table, resolve_output_folder
from gablework.sources.views import register_table

# Marks the label of a commit that continues the table's id sequence. Followed by its last id.
ID_BOUND_MARKER = ".until-"


@dataclass(frozen=True)
class Store:
    """The tables under ``root``, always read with their declared schemas."""

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, output: str | None) -> Store:
        """Return the store at ``output``, or a new one in the shared scratch directory."""
        return cls(spark, resolve_output_folder(spark, output, "store"))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}", spec.schema)

    def read(self, spec: TableSpec, condition: Condition | None = None) -> DataFrame:
        return self._existing(spec).read(condition)

    def next_id(self, spec: TableSpec) -> int:
        """Return the next id to assign: the maximum stored or retired id plus one, or 1 if none.

        If the latest commit came from a load, the id is parsed from its label without a scan.
        """
        _, marker, last_id = self.table(spec).last_label().rpartition(ID_BOUND_MARKER)
        if marker:
            return int(last_id) + 1
        ids = self.read(spec).select(spec.key).union(self.retired_ids(spec).read())
        return ids.selectExpr(f"coalesce(max({spec.key}), 0) + 1").collect()[0][0]

    def retire_ids(self, spec: TableSpec, label: str) -> None:
        """Record the id high-water mark so that ids are not reused after rows are deleted."""
        max_id_df = records_frame(
            self.spark, [[self.next_id(spec) - 1]], **{spec.key: "bigint"}
        )
        self.retired_ids(spec).replace(max_id_df, label)

    def retired_ids(self, spec: TableSpec) -> Table:
        return self.table(spec).side_table(
            "retired_ids", StructType([spec.schema[spec.key]])
        )

    def parent_ids(self, foreign_keys: Iterable[ForeignKey]) -> dict[TableSpec, IdSet]:
        """Return the ids of each parent table referenced by ``foreign_keys``."""
        parents = list(dict.fromkeys(key.parent for key in foreign_keys))
        ids = map_concurrently(
            self.spark, lambda spec: IdSet.of(self.read(spec), spec.key), parents
        )
        return dict(zip(parents, ids))

    def first_time(self, spec: TableSpec, label: str) -> datetime:
        """Return the timestamp of the first call with this label since the table was last reset.

        This lets a job that fills in the current time reuse the same value after a restart.
        """
        now_df = records_frame(self.spark, [[utc_now()]], time="timestamp_ntz")
        timestamps = self.table(spec).side_table("times", now_df.schema)
        timestamps.append(now_df, label)
        return timestamps.read_commit(label).collect()[0].time

    def id_ranges(self) -> DataFrame:
        """Return one row per table: ``table_name``, ``row_count``, ``min_id`` and ``max_id``."""
        return union_all(
            self.read(spec).selectExpr(
                f"'{spec.name}' AS table_name",
                "count(*) AS row_count",
                f"min({spec.key}) AS min_id",
                f"max({spec.key}) AS max_id",
            )
            for spec in TABLES
        )

    def create_tables(self, specs: Iterable[TableSpec] = TABLES) -> None:
        """Create missing tables as empty tables with their schemas. Existing ones are unchanged."""
        missing = [table for table in map(self.table, specs) if not table.exists()]
        map_concurrently(self.spark, Table.reset, missing)

    def truncate_tables(self) -> None:
        """Truncate all tables, children first, so that an interruption leaves no orphaned rows."""
        for spec in reversed(TABLES):
            try:
                self.table(spec).reset()
            except Exception as error:
                raise RuntimeError(
                    f"Could not empty table {spec.name} in {self.root}."
                ) from error

    def import_tables(self, source: Store, specs: Iterable[TableSpec] = TABLES) -> None:
        """Copy tables from ``source`` without transforming or validating their rows.

        Tables that were ever populated are skipped, even if they have since been truncated.
        """

        def copy_table(spec: TableSpec) -> None:
            if self.table(spec).was_ever_filled():
                return
            source_columns = source.columns_on_file(spec)
            if missing := [name for name in spec.names if name not in source_columns]:
                raise ValueError(
                    f"Table {spec.name} in {source.root} lacks the columns {missing}."
                )
            self.table(spec).append(source.read(spec))

        map_concurrently(self.spark, copy_table, specs)

    def columns_on_file(self, spec: TableSpec) -> list[str]:
        """Return a table's physical columns. Reading with a schema fills missing ones with nulls."""
        if self.table(spec).division():
            return spec.names
        return Table(self.spark, self.table(spec).path).read().columns

    def register_views(self) -> None:
        """Register the tables as temporary views, with ``properties`` as an alias for listings."""
        for spec in TABLES:
            register_table(self._existing(spec), spec)

    def _existing(self, spec: TableSpec) -> Table:
        table = self.table(spec)
        if not table.exists():
            raise FileNotFoundError(f"There is no table {spec.name} in {self.root}.")
        return table


def read_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    condition: Condition | None = None,
) -> DataFrame:
    """Read a table from the export or store in ``data_dir``, filtered by ``condition`` if given."""
    return Store(spark, data_dir).read(spec, condition)


def ensure_working_copy(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    specs: Iterable[TableSpec] = TABLES,
) -> Store:
    """Return the store at ``output``, seeding any never-populated tables from ``data_dir``."""
    store = Store.for_output(spark, output)
    store.import_tables(Store(spark, data_dir), specs)
    return store
