"""Value-level validation of incoming rows.

Duplicate rows count once. Checks that return rows filter before deduplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.rules import (
    build_check_rule,
    canonical_enum_value,
    build_row_rules,
)
from gablework.operators.frames import aggregate_by, union_all
from gablework.schema import (
    IMAGE_ORDER,
    IMAGES,
    INQUIRIES,
    INQUIRY_CONTACT,
    LISTINGS,
    TABLES,
    USER_IDENTITY,
    USERS,
    Check,
)
from gablework.sources.deliveries import read_delivery


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required delivery column, including columns with no nulls."""
    null_counts = []
    for spec in TABLES:
        required_columns = [
            column.name for column in spec.value_columns if column.required
        ]
        is_null_exprs = [f"{name} IS NULL AS {name}" for name in required_columns]
        null_flags = (
            read_delivery(spark, data_dir, spec)
            .selectExpr("seq", *is_null_exprs)
            .distinct()
        )
        summary_exprs = [
            f"struct('{name}' AS column_name, count(*) AS offered_rows, "
            f"count_if({name}) AS null_rows, min(IF({name}, seq, NULL)) AS first_seq)"
            for name in required_columns
        ]
        totals = null_flags.selectExpr(f"array({', '.join(summary_exprs)}) AS findings")
        null_counts.append(
            totals.selectExpr(f"'{spec.delivery}' AS table_name", "inline(findings)")
        )
    return union_all(null_counts)


def check_user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming users whose username and email address are both blank."""
    return _find_failing_rows(
        read_delivery(spark, data_dir, USERS), USER_IDENTITY, "username", "email"
    )


def check_image_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming images whose ``img_order`` is zero or negative."""
    return _find_failing_rows(
        read_delivery(spark, data_dir, IMAGES), IMAGE_ORDER, "property_id", "img_order"
    )


def check_inquiry_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming inquiries with no message and no phone number. Only spaces count as blank."""
    incoming = read_delivery(spark, data_dir, INQUIRIES)
    return _find_failing_rows(incoming, INQUIRY_CONTACT, "message", "phone_number")


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw status and property type with the canonical value a load would store."""
    enum_columns = [column for column in LISTINGS.columns if column.choices]
    incoming = read_delivery(spark, data_dir, LISTINGS)
    values = incoming.select(
        "seq", *[column.name for column in enum_columns]
    ).distinct()
    unpivoted = values.unpivot("seq", None, "column_name", "offered_value").dropna()
    value_counts = aggregate_by(
        unpivoted, ["column_name", "offered_value"], "count(*) AS row_count"
    )
    cases = [
        f"WHEN '{c.name}' THEN {canonical_enum_value('offered_value', c.choices)}"
        for c in enum_columns
    ]
    canonical_expr = f"CASE column_name {' '.join(cases)} END"
    return value_counts.selectExpr(
        "column_name",
        "offered_value",
        f"{canonical_expr} IS NOT NULL AS allowed",
        f"{canonical_expr} AS stored_value",
        "row_count",
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that are too long or out of range, with their length or value."""
    results = []
    for spec in TABLES:
        bounds_rules = [rule for rule in build_row_rules(spec) if rule.measure]
        if not bounds_rules:
            continue
        result_exprs = [
            f"struct('{rule.subject}' AS column_name, '{rule.kind}' AS rule_kind, "
            f"bigint({rule.measure}) AS measured, {rule.broken} AS broken)"
            for rule in bounds_rules
        ]
        incoming = read_delivery(spark, data_dir, spec)
        table_results = incoming.filter(
            " OR ".join(rule.broken for rule in bounds_rules)
        ).selectExpr(
            f"'{spec.delivery}' AS table_name",
            "seq",
            f"inline(array({', '.join(result_exprs)}))",
        )
        results.append(table_results)
    return union_all(results).filter("broken").drop("broken").distinct()


def _find_failing_rows(
    incoming: DataFrame, check: Check, *output_columns: str
) -> DataFrame:
    return (
        incoming.filter(build_check_rule(check).broken)
        .select("seq", "batch_id", *output_columns)
        .distinct()
    )
