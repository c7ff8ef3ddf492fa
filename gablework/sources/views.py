"""SQL views that give ad hoc queries the same partition pruning as the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gablework.schema import TableSpec
from gablework.sources.division import (
    PARTITION_COLUMN,
    IS_UNHASHED_KEY,
    PARTITION_VALUE_EXPR,
    PartitionSpec,
)
from gablework.sources.table import Table


def register_table(table: Table, spec: TableSpec) -> None:
    """Register a view of the current snapshot, plus a table function if it has a time column.

    If the table is partitioned by value, any filter on that column prunes partitions. Spark can't
    infer a month partition from a timestamp filter, so ``<table>_between(since, before)`` does it
    instead. It returns the rows in ``[since, before)`` however the table is partitioned. A null
    bound leaves that side of the range unbounded.
    """
    keyed_df = table.read_with_keys()
    partition_spec = table.division() if PARTITION_COLUMN in keyed_df.columns else None
    is_value_partitioned = partition_spec and not partition_spec.is_by_time
    view_df = (
        _restore_partition_values(keyed_df, partition_spec)
        if is_value_partitioned
        else keyed_df
    )
    for name in filter(None, (spec.name, spec.alias)):
        view_df.select(*spec.names).createOrReplaceTempView(name)
    if spec.time:
        _register_time_range_function(keyed_df, spec, partition_spec)


def _restore_partition_values(
    keyed_df: DataFrame, partition_spec: PartitionSpec
) -> DataFrame:
    """Derive column values from partition keys, so only hashed partitions need a scan for them."""
    unhashed_df = keyed_df.filter(IS_UNHASHED_KEY).withColumn(
        partition_spec.column, expr(PARTITION_VALUE_EXPR)
    )
    return unhashed_df.unionByName(keyed_df.filter(f"NOT ({IS_UNHASHED_KEY})"))


def _register_time_range_function(
    keyed_df: DataFrame, spec: TableSpec, partition_spec: PartitionSpec | None
) -> None:
    source = spec.name
    start_filter = f"{spec.time} >= since"
    end_filter = f"{spec.time} < before"
    if partition_spec and partition_spec.column == spec.time:
        keyed_df.createOrReplaceTempView(source := f"_filed_{spec.name}")
        inclusive_end = "(before - INTERVAL 1 MICROSECOND)"
        start_filter += f" AND {PARTITION_COLUMN} >= {partition_spec.key_of('since')}"
        end_filter += (
            f" AND {PARTITION_COLUMN} <= {partition_spec.key_of(inclusive_end)}"
        )
    keyed_df.sparkSession.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            {spec.name}_between(since TIMESTAMP_NTZ, before TIMESTAMP_NTZ) RETURNS TABLE
        RETURN SELECT {", ".join(spec.names)} FROM {source}
            WHERE (since IS NULL OR {start_filter}) AND (before IS NULL OR {end_filter})"""
    )
