"""Export and import MySQL-compatible SQL dumps with one statement per line.

A dump is a folder of files replayed in path order. The first creates the tables with all their
constraints and deletes existing rows, child tables first. The next insert rows in id order, parent
tables first. The last records each table's row count in a comment so data loss can be detected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.rules import violated_rule_names, build_row_rules
from gablework.functions.text import literal, literals
from gablework.operators.frames import records_frame, aggregate_by
from gablework.schema import TABLES, USERS, ColumnSpec, TableSpec
from gablework.sources.delimited import (
    ESCAPES,
    escape_column,
    is_malformed,
    parse_field,
    unescape_fields,
)
from gablework.sources.jdbc import BATCH_ROWS
from gablework.sources.scratch import materialize

# Well below the target database's default limit of 16 MB per statement.
STATEMENT_BYTES = 1_000_000
USER_BATCH_ROWS = 5_000
TABLE_OPTIONS = "DEFAULT CHARSET=utf8mb4 COLLATE=utf8mb4_general_ci"
# INSERT IGNORE would coerce invalid values, so invalid rows are written as comments.
INVALID_MARKER = "-- invalid: "

_SCHEMA_FOLDER = "0-schema"
_COUNTS_FOLDER = "9-counts"
_ROW_COUNT_PATTERN = r"^-- (\w+): (\d{1,18}) rows$"
_VALUE_PATTERN = (
    rf"NULL|-?+\d++|(?:'(?:[^'\\\t]++|\\[\{''.join(ESCAPES.values())}])*+')++"
)


def get_table_folder(dump_dir: str, spec: TableSpec) -> str:
    return f"{dump_dir}/{TABLES.index(spec) + 1}-{spec.name}"


def build_schema_statements() -> list[str]:
    """Return idempotent statements that create the five tables and delete any existing rows."""
    deletes = [f"DELETE FROM {spec.database_name};" for spec in reversed(TABLES)]
    return ["SET NAMES utf8mb4;", *map(_build_table_ddl, TABLES), *deletes]


def export_schema(spark: SparkSession, dump_dir: str) -> None:
    statements_df = records_frame(
        spark, [[line] for line in build_schema_statements()], value="string"
    )
    statements_df.write.text(f"{dump_dir}/{_SCHEMA_FOLDER}")


def export_counts(
    spark: SparkSession, dump_dir: str, counts: Mapping[TableSpec, int]
) -> None:
    lines = [
        [f"-- {spec.database_name}: {count} rows"] for spec, count in counts.items()
    ]
    records_frame(spark, lines, value="string").write.text(
        f"{dump_dir}/{_COUNTS_FOLDER}"
    )


def export_inserts(
    df: DataFrame,
    spec: TableSpec,
    folder: str,
    skip_duplicates: bool = False,
    statement_bytes: int = STATEMENT_BYTES,
    compression: str | None = None,
) -> None:
    """Write ``df`` as multi-row INSERT statements to ``folder``, which must not already exist.

    Each statement covers an ordered id range, holds at most one batch, and exceeds
    ``statement_bytes`` by at most one row. With ``skip_duplicates``, a replay skips rows that
    violate a constraint; otherwise it fails on the first. ``compression`` sets the output codec.
    """
    values = f"concat('(', concat_ws(',', {', '.join(map(_sql_literal_expr, spec.columns))}), ')')"
    batch_size = USER_BATCH_ROWS if spec is USERS else BATCH_ROWS
    tuples_df = df.selectExpr(
        f"{spec.key} AS id",
        f"{spec.key} - pmod({spec.key}, {batch_size}) AS block",
        f"{skip_duplicates} AND {violated_rule_names(build_row_rules(spec))} <> '' AS is_withheld",
        f"{values} AS row",
    ).repartitionByRange("block")
    cumulative_bytes = (
        "sum(octet_length(row) + 1) OVER (PARTITION BY block ORDER BY id)"
    )
    group_keys = ["block", "part", "is_withheld"]
    statements_df = aggregate_by(
        tuples_df.selectExpr("*", f"{cumulative_bytes} DIV {statement_bytes} AS part"),
        group_keys,
        "array_join(sort_array(collect_list(struct(id, row))).row, ',') AS tuples",
    )
    prefix = f"IF(is_withheld, '{INVALID_MARKER}', ''), '{_build_insert_prefix(spec, skip_duplicates)}'"
    lines_df = statements_df.sortWithinPartitions(*group_keys).selectExpr(
        f"concat({prefix}, tuples, ';')"
    )
    lines_df.write.text(folder, compression)


@dataclass(frozen=True)
class DumpContents:
    """A summary of a dump's statements, classified by prefix across all of its files.

    ``files`` lists the files containing each table's inserts. ``stated_rows`` holds each table's
    declared row count, or None unless it is declared exactly once. ``unknown`` has the ``file``
    and ``statement`` of every unrecognized line. Files starting with ``_`` or ``.`` are markers
    and checksums, and are ignored.
    """

    files: dict[TableSpec, list[str]]
    stated_rows: dict[TableSpec, int | None]
    has_schema: bool
    unknown: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, dump_dir: str) -> DumpContents:
        """Scan the dump once, collecting only a few aggregates per file to the driver."""
        cases = {_is_insert(spec): literal(spec.name) for spec in TABLES}
        is_schema_file = f"file RLIKE '/{_SCHEMA_FOLDER}/[^/]+$'"
        cases[
            f"{is_schema_file} AND statement IN ({literals(build_schema_statements())})"
        ] = "statement"
        table_expr, count_expr = (
            f"regexp_extract(statement, {literal(_ROW_COUNT_PATTERN)}, {i})"
            for i in (1, 2)
        )
        cases[f"{table_expr} IN ({literals(s.database_name for s in TABLES)})"] = (
            f"'#' || {table_expr}"
        )
        when_clauses = " ".join(
            f"WHEN {condition} THEN {name}" for condition, name in cases.items()
        )
        lines_df = _read_statements(spark, [dump_dir]).selectExpr(
            "*", f"CASE {when_clauses} END AS kind"
        )
        aggregations = [
            "count(*) AS n",
            f"max(try_cast({count_expr} AS BIGINT)) AS n_rows",
        ]
        summary_rows = aggregate_by(lines_df, ["kind", "file"], *aggregations).collect()

        def get_files(kind: str | None) -> list[str]:
            return [unquote(row.file) for row in summary_rows if row.kind == kind]

        def get_declared_row_count(spec: TableSpec) -> int | None:
            declarations = [
                row for row in summary_rows if row.kind == f"#{spec.database_name}"
            ]
            return (
                declarations[0].n_rows
                if sum(row.n for row in declarations) == 1
                else None
            )

        return cls(
            {spec: get_files(spec.name) for spec in TABLES},
            {spec: get_declared_row_count(spec) for spec in TABLES},
            all(map(get_files, build_schema_statements())),
            lines_df.filter(f"{bool(get_files(None))} AND kind IS NULL").drop("kind"),
        )


def import_inserts(
    spark: SparkSession, spec: TableSpec, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return a table's parsed rows, and the ``file`` and ``statement`` of malformed inserts."""
    row_pattern = (
        rf"\((?:{_VALUE_PATTERN})(?:,(?:{_VALUE_PATTERN})){{{len(spec.columns) - 1}}}\)"
    )
    rebuilt_statements = [
        f"concat('{prefix}', array_join(tuples, ','), ';')"
        for prefix in _list_insert_prefixes(spec)
    ]
    unquoted = r"replace(substring(v, 2, length(v) - 2), '\'\'', '\'')"
    raw_fields = rf"""
        transform(regexp_extract_all(statement, {literal(_VALUE_PATTERN)}, 0),
            v -> CASE WHEN startswith(v, '\'') THEN {unquoted} WHEN v <> 'NULL' THEN v END)"""
    fields = [(column, f"get(fields, {i})") for i, column in enumerate(spec.columns)]
    malformed = " OR ".join(
        is_malformed(c, field) for c, field in fields if not c.is_text
    )
    # Exploding a one-element array stops the optimizer from recomputing it for every reference.
    parsed_df = materialize(
        _read_statements(spark, paths)
        .filter(_is_insert(spec))
        .selectExpr(
            "*", f"regexp_extract_all(statement, {literal(row_pattern)}, 0) AS tuples"
        )
        .selectExpr(
            "*",
            f"size(tuples) > 0 AND statement IN ({', '.join(rebuilt_statements)}) AS is_whole",
        )
        .selectExpr(
            "file",
            "is_whole",
            "explode(IF(is_whole, tuples, array(statement))) statement",
        )
        .selectExpr(
            "*",
            f"explode(array(IF(is_whole, {unescape_fields(raw_fields)}, NULL))) AS fields",
        )
        .selectExpr(
            f"IF(NOT is_whole OR {malformed}, struct(file, statement), NULL) AS unreadable",
            *[
                f"{parse_field(column, field)} AS {column.name}"
                for column, field in fields
            ],
        )
    )
    valid_df = parsed_df.filter("unreadable IS NULL").drop("unreadable")
    return valid_df, parsed_df.filter("unreadable IS NOT NULL").select("unreadable.*")


def _read_statements(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    statements_df = lines_df.selectExpr(
        "_metadata.file_path AS file", "value AS statement"
    )
    return statements_df.filter("statement <> ''")


def _is_insert(spec: TableSpec) -> str:
    return " OR ".join(
        f"startswith(statement, '{prefix}')" for prefix in _list_insert_prefixes(spec)
    )


def _list_insert_prefixes(spec: TableSpec) -> list[str]:
    insert = _build_insert_prefix(spec, False)
    insert_ignore = _build_insert_prefix(spec, True)
    return [insert, insert_ignore, INVALID_MARKER + insert_ignore]


def _build_insert_prefix(spec: TableSpec, skip_duplicates: bool) -> str:
    verb = "INSERT IGNORE" if skip_duplicates else "INSERT"
    return f"{verb} INTO {spec.database_name} ({', '.join(spec.names)}) VALUES "


def _sql_literal_expr(column: ColumnSpec) -> str:
    value = escape_column(column)
    if column.is_text or column.is_time:
        value = rf"concat('\'', replace({value}, '\'', '\'\''), '\'')"
    return f"coalesce({value}, 'NULL')"


def _build_table_ddl(spec: TableSpec) -> str:
    definitions = [
        f"{spec.key} BIGINT NOT NULL AUTO_INCREMENT",
        *map(_build_column_ddl, spec.value_columns),
        f"PRIMARY KEY ({spec.key})",
        *(f"UNIQUE ({', '.join(key.columns)})" for key in spec.unique_keys),
        *(
            f"FOREIGN KEY ({key.column}) REFERENCES {key.parent.database_name} ({key.parent.key})"
            for key in spec.enforced_keys
        ),
        *(
            f"CONSTRAINT {check.name} CHECK ({check.predicate})"
            for check in spec.checks
        ),
    ]
    return f"CREATE TABLE IF NOT EXISTS {spec.database_name} ({', '.join(definitions)}) {TABLE_OPTIONS};"


def _build_column_ddl(column: ColumnSpec) -> str:
    if column.choices:
        clauses = [f"ENUM({literals(column.choices)})"]
    elif column.is_text:
        clauses = [f"VARCHAR({column.max_chars})" if column.max_chars else "TEXT"]
    else:
        clauses = ["DATETIME" if column.is_time else column.sql_type.upper()]
    if column.required:
        clauses.append("NOT NULL")
    if column.defaults_to_load_time:
        clauses.append("DEFAULT CURRENT_TIMESTAMP")
    if column.default is not None:
        clauses.append(f"DEFAULT {column.default!r}")
    if column.bounds:
        clauses.append(
            f"CHECK ({column.name} BETWEEN {column.bounds[0]} AND {column.bounds[1]})"
        )
    return " ".join([column.name, *clauses])
