"""Read and write tables as tab-separated UTF-8 text, the default format of SQL bulk loaders.

There is one record per line. Null is ``\\N``, and backslashes, tabs, line breaks and NUL are
escaped with a backslash. Unlike multiline CSV, these files are splittable at any line, so a large
file can be read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.text import literal
from gablework.schema import ColumnSpec, TableSpec

NULL_MARKER = "\\N"
# Maps each special character to the escape code written after the backslash.
ESCAPES = {"\\": "\\", "\t": "t", "\n": "n", "\r": "r", "\0": "0"}

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$"


def export_text(df: DataFrame, spec: TableSpec, folder: str) -> None:
    """Write ``df`` as tab-separated text to ``folder``, which must not already exist."""
    fields = [
        f"coalesce({escape_column(column)}, {literal(NULL_MARKER)})"
        for column in spec.columns
    ]
    df.selectExpr(f"concat_ws('\\t', {', '.join(fields)}) AS value").write.text(folder)


def import_text(
    spark: SparkSession, spec: TableSpec, folder: str, rejects_path: str | None = None
) -> DataFrame:
    """Read text files with a table's declared schema. Records are never dropped silently.

    By default a malformed record fails the job, reporting the file and the error. If
    ``rejects_path`` is set, malformed records are written to that new folder instead and the
    valid ones are returned.
    """
    lines_df = spark.read.text(folder, lineSep="\n")
    raw_fields = "split(value, '\\t')"
    # explode() stops the optimizer from repeating the split for every field reference.
    records_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "value AS record",
        f"explode(array(IF({_has_backslash('value')}, {unescape_fields(raw_fields)}, {raw_fields}))) AS fields",
    )
    fields = [(column, f"get(fields, {i})") for i, column in enumerate(spec.columns)]
    error_cases = {
        "NOT is_valid_utf8(record)": "'not UTF-8'",
        f"size(fields) <> {len(fields)}": f"concat(size(fields), ' fields, not {len(fields)}')",
        _has_unknown_escape("record"): "'unknown escape'",
        **{
            is_malformed(c, field): f"'bad {c.name}'"
            for c, field in fields
            if not c.is_text
        },
    }
    error_expr = f"CASE {' '.join(f'WHEN {condition} THEN {message}' for condition, message in error_cases.items())} END"
    if rejects_path is None:
        raise_expr = (
            f"raise_error(concat('Unreadable record in ', file, ': ', {error_expr}))"
        )
        valid_df = records_df.filter(f"IF({error_expr} IS NULL, true, {raise_expr})")
    else:
        errors_df = records_df.selectExpr("file", "record", f"{error_expr} AS fault")
        errors_df.filter("fault IS NOT NULL").write.parquet(rejects_path)
        valid_df = records_df.filter(f"{error_expr} IS NULL")
    return valid_df.selectExpr(
        *[f"{parse_field(c, field)} AS {c.name}" for c, field in fields]
    )


def escape_column(column: ColumnSpec) -> str:
    """Return SQL that formats a column as escaped, single-line text, preserving nulls."""
    if not column.is_text:
        return f"string({column.name})"
    return _replace_all(
        column.name, [(raw, "\\" + code) for raw, code in ESCAPES.items()]
    )


def _replace_all(expr: str, replacements: list[tuple[str, str]]) -> str:
    for old, new in replacements:
        expr = f"replace({expr}, {literal(old)}, {literal(new)})"
    return expr


def unescape_fields(raw_fields: str) -> str:
    """Return SQL that unescapes an array of fields and converts null markers to null."""
    # A field can't contain a raw tab, so tab-prefixed placeholders can represent backslashes and
    # tabs until the other escapes are decoded. This prevents double unescaping.
    placeholders = [("\\\\", "\tb"), ("\\t", "\tt")]
    other_escapes = [
        ("\\" + code, raw) for raw, code in ESCAPES.items() if raw not in "\\\t"
    ]
    unescaped = _replace_all(
        "cell", [*placeholders, *other_escapes, ("\tb", "\\"), ("\tt", "\t")]
    )
    return (
        f"transform({raw_fields}, cell -> CASE WHEN NOT {_has_backslash('cell')} THEN cell "
        f"WHEN cell <> {literal(NULL_MARKER)} THEN {unescaped} END)"
    )


def _has_unknown_escape(line: str) -> str:
    stripped = _replace_all("cell", [("\\" + code, "") for code in ESCAPES.values()])
    is_invalid = f"cell <> {literal(NULL_MARKER)} AND {_has_backslash(stripped)}"
    return (
        f"{_has_backslash(line)} AND exists(split({line}, '\\t'), cell -> {is_invalid})"
    )


def parse_field(column: ColumnSpec, field: str) -> str:
    """Return SQL that casts a field to its column's type, yielding null if the cast fails."""
    if column.is_text:
        return field
    # Cast numbers to BIGINT first so that fractional values are rejected instead of rounded.
    value = field if column.is_time else f"try_cast({field} AS BIGINT)"
    return f"try_cast({value} AS {column.sql_type})"


def is_malformed(column: ColumnSpec, field: str) -> str:
    """Return a SQL predicate matching fields invalid for their numeric or timestamp column."""
    cast_failed = f"{field} IS NOT NULL AND {parse_field(column, field)} IS NULL"
    return (
        f"{cast_failed} OR {field} NOT RLIKE {literal(_TIMESTAMP_PATTERN)}"
        if column.is_time
        else cast_failed
    )


def _has_backslash(expr: str) -> str:
    return f"contains({expr}, '\\\\')"
