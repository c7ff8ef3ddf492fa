"""Audit stored tables against all declared constraints, as required after an unvalidated load."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.rules import (
    ROW_RULE_KINDS,
    violated_rule_names,
    comparison_keys,
    build_row_rules,
)
from gablework.operators.frames import (
    alias_expressions,
    records_frame,
    aggregate_by,
    union_all,
)
from gablework.operators.id_set import has_unique_non_null_ids
from gablework.operators.sizing import fits_broadcast
from gablework.operators.skew import lookup_join, repeat_rows
from gablework.operators.unique_keys import find_duplicate_candidates
from gablework.operators.validation import check_foreign_keys
from gablework.schema import TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.store import Store
from gablework.sources.table import resolve_output_folder, publish

log = logging.getLogger(__name__)

RULE_KINDS = ("primary_key", "unique", "reference", *ROW_RULE_KINDS)


@dataclass(frozen=True)
class Audit:
    """The result of auditing a store: the published violations and their count."""

    violations: DataFrame
    violation_count: int

    @property
    def passed(self) -> bool:
        return self.violation_count == 0


def audit_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the five tables and count invalid rows per table and rule kind.

    A row counts once per kind, even if it violates several rules of that kind. The violations and
    verdict tables are written to ``output``.
    """
    store = Store(spark, data_dir)
    audit = audit_store(store, resolve_output_folder(spark, output, "audit"))
    # Rows with duplicate ids are indistinguishable, so use each id's highest count for any rule.
    per_rule = audit.violations.groupBy(
        "table_name", "rule_kind", "row_id", "rule"
    ).count()
    per_row = aggregate_by(
        per_rule, ["table_name", "rule_kind", "row_id"], "max(count) AS copies"
    )
    zero_records = [(spec.name, kind, 0) for spec in TABLES for kind in RULE_KINDS]
    zero_counts = records_frame(
        spark, zero_records, table_name="string", rule_kind="string", copies="bigint"
    )
    per_kind = aggregate_by(
        union_all([per_row, zero_counts]),
        ["table_name", "rule_kind"],
        "sum(copies) AS bad_rows",
        "min(row_id) AS first_bad_id",
    )
    return per_kind.join(store.id_ranges(), "table_name").select(
        "table_name", "rule_kind", "row_count", "bad_rows", "first_bad_id"
    )


def audit_store(store: Store, output: str) -> Audit:
    """Publish violations to ``output``/violations and pass/fail status to ``output``/verdict."""
    with scratch_scope(store.spark):
        violations = publish(find_violations(store), f"{output}/violations")
    audit = Audit(violations, violations.count())
    verdict = ("passed" if audit.passed else "failed", audit.violation_count)
    verdict_df = records_frame(
        store.spark, [verdict], verdict="string", violation_count="bigint"
    )
    publish(verdict_df, f"{output}/verdict")
    log.info("The audit of %s %s with %d violations.", store.root, *verdict)
    return audit


def find_violations(store: Store, all_foreign_keys: bool = False) -> DataFrame:
    """Return table_name, rule_kind, rule and row_id for each stored row and rule it violates.

    With ``all_foreign_keys``, also report orphaned rows for unenforced foreign keys.
    """
    parent_ids = store.parent_ids(key for spec in TABLES for key in spec.foreign_keys)

    def find_table_violations(spec: TableSpec) -> DataFrame:
        df = store.read(spec)
        foreign_keys = spec.foreign_keys if all_foreign_keys else spec.enforced_keys
        violations_expr = f"{violated_rule_names(build_row_rules(spec, with_id=True))} AS broken_rules"
        checked = df.selectExpr(
            f"{spec.key} AS row_id",
            *[key.column for key in foreign_keys],
            violations_expr,
        )
        checked = check_foreign_keys(checked, foreign_keys, parent_ids, skewed_like=df)
        violations = [
            checked.selectExpr(
                "explode(split(nullif(broken_rules, ''), ',')) AS rule", "row_id"
            ),
            *_find_primary_key_violations(df, spec),
            *_find_unique_key_violations(df, spec),
        ]
        return union_all(violations).selectExpr(
            f"'{spec.name}' AS table_name",
            "substring_index(rule, ':', 1) AS rule_kind",
            "*",
        )

    return union_all(map_concurrently(store.spark, find_table_violations, TABLES))


def _find_primary_key_violations(df: DataFrame, spec: TableSpec) -> Iterator[DataFrame]:
    """Yield violations for rows with a null or duplicate primary key."""
    if not has_unique_non_null_ids(df, spec.key):
        ids = df.selectExpr(f"{spec.key} AS row_id")
        invalid_ids = (
            ids.groupBy("row_id").count().filter("count > 1 OR row_id IS NULL")
        )
        violations = repeat_rows(invalid_ids, "count", "copy")
        yield violations.selectExpr(f"'primary_key:{spec.key}' AS rule", "row_id")


def _find_unique_key_violations(df: DataFrame, spec: TableSpec) -> Iterator[DataFrame]:
    """Yield the duplicates for each unique key, excluding the lowest id in each group."""
    if not spec.unique_keys:
        return
    key_exprs = alias_expressions(comparison_keys(spec, spec.unique_keys))
    keys_df = df.selectExpr(f"{spec.key} AS row_id", *key_exprs)
    if not fits_broadcast(keys_df):
        keys_df = materialize(
            find_duplicate_candidates(
                keys_df, [key.columns for key in spec.unique_keys]
            )
        )
    for key in spec.unique_keys:
        key_counts = aggregate_by(
            keys_df, key.columns, "min(row_id) AS first_id", "count(*) AS holders"
        )
        duplicates = lookup_join(
            keys_df, key_counts.filter("holders > 1"), key.columns
        ).filter("row_id > first_id")
        yield duplicates.selectExpr(f"'unique:{key.name}' AS rule", "row_id")
