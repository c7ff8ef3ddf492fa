"""Diff two copies of the database row by row and apply the changes to the old copy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gablework.operators.frames import row_digest, union_all
from gablework.operators.matching import semi_join
from gablework.schema import DEPENDENCY_LEVELS, TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.revision import delete_and_insert
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.store import Store
from gablework.sources.table import Table, publish


def reconcile(old: Store, new: Store, changes_dir: str) -> DataFrame:
    """Sync ``old`` to match ``new`` by running ``write_changes`` and then ``apply_changes``."""
    changes_df = write_changes(old, new, changes_dir)
    apply_changes(old, changes_dir)
    return changes_df


def find_changed_ids(old: Store, new: Store, spec: TableSpec) -> DataFrame:
    """Return the IDs of inserted, updated or deleted rows. Only IDs and row hashes are shuffled."""
    old_df, new_df = (
        store.read(spec).selectExpr(spec.key, f"{row_digest(spec.names[1:])} AS {side}")
        for side, store in (("old", old), ("new", new))
    )
    return (
        old_df.join(new_df, spec.key, "full")
        .filter("old IS DISTINCT FROM new")
        .select(spec.key)
    )


def write_changes(old: Store, new: Store, changes_dir: str) -> DataFrame:
    """Publish changed rows to ``changes_dir``/<table> with their ``old`` and ``new`` values.

    Rows are joined by ID and compared using exact, null-safe equality. The result lists each
    ``change`` (insert, update or delete) and, for updates, the ``changed_columns``. Unchanged rows
    are filtered out during the scan.
    """

    def diff_table(spec: TableSpec) -> DataFrame:
        changed_ids_df = materialize(find_changed_ids(old, new, spec))
        old_df, new_df = (
            semi_join(store.read(spec), changed_ids_df, [spec.key]).selectExpr(
                f"{spec.key} AS row_id", f"struct(*) AS {side}"
            )
            for side, store in (("old", old), ("new", new))
        )
        column_diffs_sql = ", ".join(
            f"IF(old.{c} <=> new.{c}, NULL, '{c}')" for c in spec.names
        )
        change_type_expr = (
            "IF(old IS NULL, 'insert', IF(new IS NULL, 'delete', 'update'))"
        )
        changes_df = old_df.join(new_df, "row_id", "full").selectExpr(
            "*",
            f"{change_type_expr} AS change",
            f"IF(change = 'update', concat_ws(',', {column_diffs_sql}), NULL) AS changed_columns",
        )
        return publish(changes_df, f"{changes_dir}/{spec.name}").selectExpr(
            f"'{spec.name}' AS table_name", "row_id", "change", "changed_columns"
        )

    with scratch_scope(old.spark):
        return union_all(map_concurrently(old.spark, diff_table, TABLES))


def apply_changes(store: Store, changes_dir: str) -> None:
    """Apply the published inserts, updates and deletes. Idempotent and safe to rerun if interrupted.

    Parent upserts run before child changes and parent deletes run last, so an interruption never
    creates an orphan that exists in neither copy. Folders without a changed ID are not rewritten.
    """

    def apply_table_changes(spec: TableSpec, condition: str) -> None:
        changes_df = (
            Table(store.spark, f"{changes_dir}/{spec.name}").read().filter(condition)
        )
        if changes_df.isEmpty():
            return
        changed_ids_df = changes_df.selectExpr(f"row_id AS {spec.key}")
        delete_and_insert(
            store.table(spec),
            changed_ids_df,
            changes_df.filter("change <> 'delete'").select("new.*"),
        )

    parent_specs = [spec for level in DEPENDENCY_LEVELS[:-1] for spec in level]
    with scratch_scope(store.spark):
        for spec in parent_specs:
            apply_table_changes(spec, "change <> 'delete'")
        map_concurrently(
            store.spark,
            lambda spec: apply_table_changes(spec, "true"),
            DEPENDENCY_LEVELS[-1],
        )
        for spec in reversed(parent_specs):
            apply_table_changes(spec, "change = 'delete'")
