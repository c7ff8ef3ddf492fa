"""Restore referential integrity for all foreign keys, including those the schema doesn't enforce."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gablework.operators.frames import union_all
from gablework.operators.id_set import IdSet
from gablework.schema import INQUIRIES, DEPENDENCY_LEVELS, LISTINGS, USERS, TableSpec
from gablework.session import map_concurrently, run_concurrently
from gablework.sources.store import Store
from gablework.sources.table import publish


class _ReferenceCheck(NamedTuple):
    """A check that fails if the ID in ``column`` is absent from ``ids`` (present, if ``when_held``)."""

    reason: str
    column: str
    ids: IdSet
    when_held: bool = False


def remove_orphans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a store without orphaned rows or their dependents, and return the changes.

    An inquiry whose only violation is a missing agent is retained with a null ``agent_id``. Removed
    rows are saved unchanged in ``output``/_removed/<table>.
    """
    source = Store(spark, data_dir)
    target = Store.for_output(spark, output)
    parent_ids = source.parent_ids(INQUIRIES.foreign_keys)

    def publish_violations(spec: TableSpec, checks: list[_ReferenceCheck]) -> DataFrame:
        violations_df = _find_reference_violations(source.read(spec), spec, checks)
        return publish(violations_df, f"{target.root}/_orphans/{spec.name}")

    def repair_table(spec: TableSpec, violations_df: DataFrame) -> DataFrame:
        retained_df, removed_df = _apply_cleanup(source.read(spec), spec, violations_df)
        target.table(spec).replace(retained_df)
        publish(removed_df, f"{target.root}/_removed/{spec.name}")
        return violations_df

    orphan_listings_df = publish_violations(
        LISTINGS, [_ReferenceCheck("missing_user", "owner_id", parent_ids[USERS])]
    )
    checks = [
        _ReferenceCheck("missing_user", "user_id", parent_ids[USERS]),
        _ReferenceCheck("missing_listing", "property_id", parent_ids[LISTINGS]),
        _ReferenceCheck(
            "removed_listing",
            "property_id",
            IdSet.of(orphan_listings_df, "row_id"),
            when_held=True,
        ),
        _ReferenceCheck("missing_agent", "agent_id", parent_ids[USERS]),
    ]
    *_, child_violation_dfs = run_concurrently(
        spark,
        lambda: target.table(USERS).replace(source.read(USERS)),
        lambda: repair_table(LISTINGS, orphan_listings_df),
        lambda: map_concurrently(
            spark,
            lambda spec: repair_table(spec, publish_violations(spec, checks)),
            DEPENDENCY_LEVELS[-1],
        ),
    )
    return union_all([orphan_listings_df, *child_violation_dfs])


def _find_reference_violations(
    df: DataFrame, spec: TableSpec, checks: list[_ReferenceCheck]
) -> DataFrame:
    """Return each row to remove or update with its first failed check, using only key columns."""
    fk_columns = [key.column for key in spec.foreign_keys]
    keys_df = df.select(spec.key, *fk_columns)
    when_clauses = []
    for check in checks:
        if check.column in fk_columns:
            keys_df = check.ids.mark(
                keys_df, check.column, f"held_{len(when_clauses)}", skewed_like=df
            )
            when_clauses.append(
                f"WHEN held_{len(when_clauses)} = {check.when_held} THEN '{check.reason}'"
            )
    reason_expr = f"CASE {' '.join(when_clauses)} END"
    return keys_df.filter(f"{reason_expr} IS NOT NULL").selectExpr(
        f"'{spec.name}' AS table_name",
        f"{spec.key} AS row_id",
        f"IF({reason_expr} = 'missing_agent', 'agent_cleared', 'removed') AS outcome",
        f"{reason_expr} AS reason",
    )


def _apply_cleanup(
    df: DataFrame, spec: TableSpec, violations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    flagged_df = df.join(
        violations_df.selectExpr(f"row_id AS {spec.key}", "outcome"), spec.key, "left"
    )
    retained_df = flagged_df.filter("NOT outcome <=> 'removed'")
    if spec is INQUIRIES:
        retained_df = retained_df.withColumn(
            "agent_id", expr("IF(outcome IS NULL, agent_id, NULL)")
        )
    return retained_df.select(*spec.names), flagged_df.filter(
        "outcome = 'removed'"
    ).select(*spec.names)
