"""Split deliveries into valid rows and rows quarantined for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.rules import stored_value
from gablework.operators.frames import union_all
from gablework.operators.validation import IS_CLEAN, validate, join_validation_results
from gablework.schema import TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.deliveries import read_delivery
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.store import Store
from gablework.sources.table import resolve_output_folder, publish

_VIOLATED_KINDS_EXPR = (
    "array_distinct(split(regexp_replace(broken_rules, ':[^,]*', ''), ','))"
)


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the five deliveries into valid and quarantined rows, and return the rejection reasons.

    Each row is validated independently against the row rules and foreign keys. Valid rows go to
    ``output``/clean/<delivery> with storage types and canonical values; invalid rows go unchanged
    to ``output``/quarantine/<delivery>, with the kinds and names of the rules they violate.
    """
    output = resolve_output_folder(spark, output, "quarantine")

    def process_delivery(spec: TableSpec) -> DataFrame:
        incoming = read_delivery(spark, data_dir, spec)
        with scratch_scope(spark):
            valid, invalid = split_valid_invalid(incoming, spec, Store(spark, data_dir))
            publish(valid, f"{output}/clean/{spec.delivery}")
            invalid = publish(invalid, f"{output}/quarantine/{spec.delivery}")
        return invalid.selectExpr(
            f"'{spec.delivery}' AS table_name", "seq", "batch_id", "reasons"
        )

    return union_all(map_concurrently(spark, process_delivery, TABLES))


def split_valid_invalid(
    incoming: DataFrame, spec: TableSpec, parent_store: Store
) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into valid and invalid rows. Each input row appears exactly once."""
    validated = validate(incoming, spec, parent_store.parent_ids(spec.enforced_keys))
    reasons_expr = f"array_join(sort_array({_VIOLATED_KINDS_EXPR}), ',') AS reasons"
    violations = validated.filter(f"NOT {IS_CLEAN}")
    violations = materialize(violations.selectExpr("seq", reasons_expr, "broken_rules"))
    valid = join_validation_results(incoming, violations, "left_anti")
    normalized = valid.selectExpr(
        "seq", "batch_id", *map(stored_value, spec.value_columns)
    )
    return normalized, join_validation_results(incoming, violations)
