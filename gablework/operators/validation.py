"""Validation of incoming rows against a table's row rules and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gablework.functions.rules import RowRule, violated_rule_names, build_row_rules
from gablework.operators.frames import alias_expressions
from gablework.operators.id_set import IdSet
from gablework.operators.sizing import fits_broadcast
from gablework.schema import ForeignKey, TableSpec

IS_CLEAN = "broken_rules = ''"


def validate(
    incoming: DataFrame,
    spec: TableSpec,
    parent_ids: Mapping[TableSpec, IdSet],
    extra_columns: Mapping[str, str] | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """One row per ``seq`` with ``broken_rules``, such as ``length:city,reference:owner_id``.

    The names follow the declarations, row rules first, and a clean row has none. Besides ``seq``,
    ``batch_id`` and the foreign keys, only the expressions named in ``carry`` are kept, so long
    texts are checked during the scan and never shuffled. Unless ``has_copies``, no ``seq`` repeats.
    """
    projection = {
        name: name
        for name in ("seq", "batch_id", *(k.column for k in spec.enforced_keys))
    }
    projection |= extra_columns or {}
    violations = f"{violated_rule_names(build_row_rules(spec))} AS broken_rules"
    rows = incoming.selectExpr(*alias_expressions(projection), violations)
    rows = rows.distinct() if has_copies else rows
    return check_foreign_keys(
        rows, spec.enforced_keys, parent_ids, skewed_like=incoming
    )


def check_foreign_keys(
    rows: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    parent_ids: Mapping[TableSpec, IdSet],
    skewed_like: DataFrame,
) -> DataFrame:
    """Append a violation to ``broken_rules`` for each foreign key with no matching parent."""
    flagged, rules = rows, []
    for key in foreign_keys:
        flagged = parent_ids[key.parent].mark(
            flagged, key.column, f"has_{key.column}", skewed_like
        )
        rules.append(RowRule("reference", key.column, f"NOT has_{key.column}"))
    violations = f"concat_ws(',', nullif(broken_rules, ''), nullif({violated_rule_names(rules)}, ''))"
    return flagged.withColumn("broken_rules", expr(violations)).select(*rows.columns)


def join_validation_results(
    incoming: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate incoming rows and join them to validation results on ``seq``, in one shuffle."""
    if fits_broadcast(results):
        return incoming.join(results, "seq", how).distinct()
    return incoming.dropDuplicates(["seq"]).join(results, "seq", how)
