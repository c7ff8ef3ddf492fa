"""Apply schema defaults to columns omitted from an insert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from gablework.functions.clock import timestamp_literal
from gablework.functions.text import literal
from gablework.schema import ColumnSpec, TableSpec


def with_defaults(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Add table columns missing from ``df`` with their defaults. Explicit nulls are preserved.

    Extra columns, such as ``seq``, come first, followed by the table's columns in schema order.
    Raises ``ValueError`` if a required column without a default is omitted, except for the id.
    """
    omitted = [column for column in spec.value_columns if column.name not in df.columns]
    if missing := [column.name for column in omitted if not column.may_be_omitted]:
        raise ValueError(
            f"An insert into {spec.name} must supply the columns {missing}."
        )
    value_columns = [column.name for column in spec.value_columns]
    filled = df.selectExpr(
        "*", *[_default_column_expr(column, now) for column in omitted]
    )
    return filled.select(
        *[name for name in df.columns if name not in value_columns], *value_columns
    )


def default_value(column: ColumnSpec, now: datetime) -> str:
    """Return the column's default value as a SQL literal."""
    return (
        timestamp_literal(now)
        if column.defaults_to_load_time
        else literal(column.default)
    )


def _default_column_expr(column: ColumnSpec, now: datetime) -> str:
    return f"CAST({default_value(column, now)} AS {column.sql_type}) AS {column.name}"
