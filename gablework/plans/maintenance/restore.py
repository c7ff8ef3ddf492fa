"""Restore a database from a SQL dump, enforcing all declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.rules import stored_value
from gablework.operators.frames import union_all
from gablework.operators.id_set import has_unique_non_null_ids
from gablework.operators.matching import split_by_match
from gablework.plans.loading.ledger import OnError, build_ledger
from gablework.plans.maintenance.transfer import dump_store
from gablework.schema import DEPENDENCY_LEVELS, TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.sql_dump import DumpContents, import_inserts
from gablework.sources.store import Store
from gablework.sources.table import Table, resolve_output_folder, publish

_OUTCOME_EXPR = """
    CASE WHEN outcome = 'skipped' THEN 'duplicate'
         WHEN startswith(reason, 'reference:') THEN 'orphan'
         ELSE 'invalid' END AS outcome
"""


def restore_store(dump_dir: str, store: Store) -> None:
    """Overwrite a store's tables from a dump, as if inserting rows one at a time in ID order.

    IDs are preserved. Rows that are ``invalid``, or an ``orphan`` or ``duplicate`` relative to the
    restored rows, go to the rejects table (see ``get_restore_rejects_table``). If any statements
    fail to parse, they are listed in the store's ``_unreadable`` folder and nothing is restored.
    A dump with missing or extra parts also aborts the restore.
    """
    spark = store.spark

    def restore_table(spec: TableSpec) -> None:
        df = dump_dfs[spec]
        incoming_df = df.selectExpr(
            f"{spec.key} AS seq", "0L AS batch_id", *spec.names[1:]
        )
        ledger_df = build_ledger(
            incoming_df, spec, store, store, OnError.SKIP_ROW, seq_is_id=True
        )
        reject_reasons_df = ledger_df.filter("row_id IS NULL")
        reject_reasons_df = materialize(
            reject_reasons_df.selectExpr(f"seq AS {spec.key}", _OUTCOME_EXPR, "reason")
        )
        rejected_df, valid_df = split_by_match(df, reject_reasons_df, [spec.key])
        get_restore_rejects_table(store, spec).replace(
            rejected_df.join(reject_reasons_df, spec.key)
        )
        store.table(spec).replace(valid_df.selectExpr(*map(stored_value, spec.columns)))

    with scratch_scope(spark):
        dump_dfs = _read_validated_dump(dump_dir, store)
        store.truncate_tables()
        for level in DEPENDENCY_LEVELS:
            map_concurrently(spark, restore_table, level)


def get_restore_rejects_table(store: Store, spec: TableSpec) -> Table:
    """Return the table of rows rejected by the last restore, with their ``outcome`` and ``reason``."""
    return Table(store.spark, f"{store.root}/_not_restored/{spec.name}")


def dump_and_restore_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Dump the database to SQL, restore it from the dump alone, and return each row's outcome.

    Writes to ``output``/dump and ``output``/store. Restored rows are read back and reported as a
    timestamp plus their other values joined with ``|``. ``compression`` is passed to ``dump_store``.
    """
    output = resolve_output_folder(spark, output, "restore")
    store = Store(spark, f"{output}/store")
    dump_store(Store(spark, data_dir), f"{output}/dump", compression=compression)
    restore_store(f"{output}/dump", store)
    return union_all(_read_restore_outcomes(store, spec) for spec in TABLES)


def _read_validated_dump(dump_dir: str, store: Store) -> dict[TableSpec, DataFrame]:
    """Return each table's rows after validating the dump's statements, row counts and IDs."""
    spark = store.spark
    contents = DumpContents.of(store.spark, dump_dir)
    parse_results = map_concurrently(
        spark, lambda spec: import_inserts(spark, spec, contents.files[spec]), TABLES
    )
    dump_dfs = {spec: df for spec, (df, _) in zip(TABLES, parse_results)}
    errors_df = union_all(
        [contents.unknown, *(malformed_df for _, malformed_df in parse_results)]
    )
    if first_error := errors_df.first():
        error_count = publish(errors_df, f"{store.root}/_unreadable").count()
        raise ValueError(
            f"{error_count} statements can't be read, one of them in {first_error.file}."
        )
    if not contents.has_schema or None in contents.stated_rows.values():
        raise ValueError(
            f"The dump in {dump_dir} lacks some of its schema or of its row counts."
        )

    def validate_table(spec: TableSpec) -> None:
        if (actual_count := dump_dfs[spec].count()) != (
            expected_count := contents.stated_rows[spec]
        ):
            raise ValueError(
                f"The dump in {dump_dir} has {actual_count} of its {expected_count} rows of {spec.name}."
            )
        if not has_unique_non_null_ids(dump_dfs[spec], spec.key):
            raise ValueError(
                f"The dump in {dump_dir} has a missing or repeated id in {spec.name}."
            )

    map_concurrently(spark, validate_table, TABLES)
    return dump_dfs


def _read_restore_outcomes(store: Store, spec: TableSpec) -> DataFrame:
    id_exprs = [f"'{spec.name}' AS table_name", f"{spec.key} AS row_id"]
    value_exprs = [
        f"coalesce(string({c.name}), '<null>')"
        for c in spec.value_columns
        if not c.is_time
    ]
    restored_df = store.read(spec).selectExpr(
        *id_exprs,
        "'restored' AS outcome",
        f"CAST({spec.time or 'NULL'} AS TIMESTAMP_NTZ) AS row_time",
        f"concat_ws('|', {', '.join(value_exprs)}) AS row_text",
    )
    return union_all(
        [
            restored_df,
            get_restore_rejects_table(store, spec)
            .read()
            .selectExpr(*id_exprs, "outcome"),
        ]
    )
