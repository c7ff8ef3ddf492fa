"""Measure per-column distribution drift between stored rows and incoming or generated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.text import collation_key, literals
from gablework.operators.frames import records_frame, aggregate_by, union_all
from gablework.operators.numbering import add_running_total
from gablework.schema import TABLES, ColumnSpec, TableSpec
from gablework.sources.deliveries import read_delivery
from gablework.sources.scratch import materialize
from gablework.sources.store import read_table

CATEGORICAL_COLUMNS = ("city", "state", "status", "property_type")

_COLUMNS = [(spec, column) for spec in TABLES for column in spec.value_columns]


def compare_distributions(
    spark: SparkSession,
    data_dir: str,
    incoming: str | None = None,
    other_store: str | None = None,
) -> DataFrame:
    """Return each column's null rates and the exact distance between stored and incoming values.

    Incoming data is read from ``other_store`` if given, otherwise from the deliveries in
    ``incoming`` (default: ``data_dir``). The distance ranges from 0 to 1. For ``categories`` it is
    the total variation distance over collation keys; for numbers and timestamps (``values``) and
    the ``lengths`` of other text it is the Kolmogorov-Smirnov statistic. A single shuffle counts
    the values of all columns, and only those counts are sorted.
    """

    def read_incoming(spec: TableSpec) -> DataFrame:
        if other_store:
            return _select_comparison_values(read_table(spark, other_store, spec), spec)
        return _select_comparison_values(
            read_delivery(spark, incoming or data_dir, spec), spec, "seq"
        ).distinct()

    datasets = [
        (_select_comparison_values(read_table(spark, data_dir, spec), spec), spec, True)
        for spec in TABLES
    ]
    datasets += [(read_incoming(spec), spec, False) for spec in TABLES]
    counts = aggregate_by(
        union_all(_unpivot_columns(*dataset) for dataset in datasets),
        ["column_no", "number", "category"],
        "count_if(is_stored) AS stored",
        "count_if(NOT is_stored) AS offered",
    )
    counts = materialize(
        counts.selectExpr("*", "number IS NULL AND category IS NULL AS is_null")
    )
    sums = aggregate_by(
        counts, ["column_no", "is_null"], "sum(stored)", "sum(offered)"
    ).collect()
    totals = {(i, is_null): pair for i, is_null, *pair in sums}
    non_null_counts = [totals.get((i, False), (0, 0)) for i in range(len(_COLUMNS))]
    scaled_distances = _compute_scaled_distances(
        counts.filter("NOT is_null"), non_null_counts
    )

    records = []
    for i, (spec, column) in enumerate(_COLUMNS):
        null_counts, scale = (
            totals.get((i, True), (0, 0)),
            non_null_counts[i][0] * non_null_counts[i][1],
        )
        null_rates = [
            n / (n + non_null) if n + non_null else None
            for n, non_null in zip(null_counts, non_null_counts[i])
        ]
        distance = int(scaled_distances[i]) / scale if scale else None
        records.append(
            (spec.name, column.name, *null_rates, _get_measure_name(column), distance)
        )
    return records_frame(
        spark,
        records,
        table_name="string",
        column_name="string",
        stored_null_share="double",
        offered_null_share="double",
        measure="string",
        distance="double",
    )


def _get_measure_name(column: ColumnSpec) -> str:
    if column.name in CATEGORICAL_COLUMNS:
        return "categories"
    return "lengths" if column.is_text else "values"


def _select_comparison_values(
    df: DataFrame, spec: TableSpec, *passthrough_columns: str
) -> DataFrame:
    """Project each column to its comparison value to avoid shuffling long text."""

    def comparison_expr(column: ColumnSpec) -> str:
        if column.name in CATEGORICAL_COLUMNS:
            return collation_key(column.name)
        if column.is_time:
            since_epoch = f"{column.name} - TIMESTAMP_NTZ '1970-01-01'"
            return f"bigint(CAST({since_epoch} AS DECIMAL(18, 6)) * 1000000)"
        return (
            f"bigint(length({column.name}))"
            if column.is_text
            else f"bigint({column.name})"
        )

    return df.selectExpr(
        *passthrough_columns,
        *[f"{comparison_expr(c)} AS {c.name}" for c in spec.value_columns],
    )


def _unpivot_columns(df: DataFrame, spec: TableSpec, is_stored: bool) -> DataFrame:
    stack_rows = [
        (
            f"{i}, bigint(NULL), {c.name}"
            if c.name in CATEGORICAL_COLUMNS
            else f"{i}, {c.name}, string(NULL)"
        )
        for i, (table, c) in enumerate(_COLUMNS)
        if table is spec
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_no, number, category)"
    return df.selectExpr(stack_expr, f"{is_stored} AS is_stored")


def _compute_scaled_distances(counts: DataFrame, non_null_counts: list) -> dict:
    """Return each column's distance multiplied by both sample sizes, which makes it an integer.

    A column's relative frequency differences sum to zero, so one running total covers all columns.
    """
    n_stored, n_incoming = (
        f"array({literals(sizes)})[column_no]" for sizes in zip(*non_null_counts)
    )
    diff_expr = f"CAST(stored AS DECIMAL(16)) * {n_incoming} - CAST(offered AS DECIMAL(16)) * {n_stored}"
    diffs = counts.selectExpr(
        "column_no", "number", "category", f"{diff_expr} AS excess"
    )
    diffs = add_running_total(
        diffs, ["column_no", "number", "category"], "excess", "lead"
    )
    distance_expr = "IF(count(category) > 0, sum(greatest(excess, 0)), max(abs(lead)))"
    return dict(aggregate_by(diffs, ["column_no"], distance_expr).collect())
