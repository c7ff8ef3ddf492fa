"""Helpers for common DataFrame operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructType

from gablework.functions.text import literals


def aggregate_by(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``; both may be aliased expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a list of aliased select expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def row_hash(columns: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit row hash.

    ``xxhash64`` skips nulls, so null flags are included to distinguish (x, NULL) from (NULL, x).
    """
    return f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"


def row_digest(columns: Sequence[str]) -> str:
    """Return a SQL expression for the SHA-256 of a row's length-prefixed values.

    Use this when equal digests must imply equal rows.
    """
    values = [
        f"coalesce(octet_length(string({c})) || ':' || string({c}), '-')"
        for c in columns
    ]
    return f"unhex(sha2(concat({', '.join(values)}), 256))"


def sort_keys(order_by: Sequence[str]) -> list[Column]:
    """Convert sort terms such as ``price`` and ``listing_count DESC`` to ``orderBy`` columns."""
    return [
        desc(expr(term.removesuffix(" DESC"))) if term.endswith(" DESC") else expr(term)
        for term in order_by
    ]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema
    )
    return spark.sql(
        f"SELECT * FROM VALUES ({nulls}) AS nulls({', '.join(schema.names)}) LIMIT 0"
    )


def records_frame(
    spark: SparkSession, records: Sequence[Sequence], **types: str
) -> DataFrame:
    """Create an inline table with the given SQL types from a few records, such as job metrics."""
    values = [
        literals(None if v is None else str(v) for v in record) for record in records
    ]
    columns = alias_expressions(
        {name: f"CAST({name} AS {sql_type})" for name, sql_type in types.items()}
    )
    return spark.sql(
        f"SELECT {', '.join(columns)} "
        f"FROM VALUES ({'), ('.join(values)}) AS records({', '.join(types)})"
    ).coalesce(1)
