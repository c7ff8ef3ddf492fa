"""SQL expressions that validate and normalize rows according to a table spec."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from gablework.functions.text import collation_key, literal, literals
from gablework.schema import Check, ColumnSpec, TableSpec, UniqueKey

ROW_RULE_KINDS = ("required", "length", "range", "enum", "check")


@dataclass(frozen=True)
class RowRule:
    """A row-level validation rule, violated when the ``broken`` predicate is true.

    ``subject`` names the column or check; ``measure`` is the value a length or range rule limits.
    """

    kind: str
    subject: str
    broken: str
    measure: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.subject}"


def build_row_rules(spec: TableSpec, with_id: bool = False) -> list[RowRule]:
    """Build a table's row-level rules. Id validation is opt-in, as incoming rows have no id yet."""
    columns = spec.columns if with_id else spec.value_columns
    rules = [rule for column in columns for rule in _build_column_rules(column)]
    return rules + [build_check_rule(check) for check in spec.checks]


def build_check_rule(check: Check) -> RowRule:
    return RowRule("check", check.name, f"NOT ({check.predicate})")


def _build_column_rules(column: ColumnSpec) -> Iterator[RowRule]:
    name = column.name
    if column.required:
        yield RowRule("required", name, f"{name} IS NULL")
    for len_fn, limit in (
        ("char_length", column.max_chars),
        ("octet_length", column.max_bytes),
    ):
        if limit is not None:
            yield RowRule(
                "length", name, f"{len_fn}({name}) > {limit}", f"{len_fn}({name})"
            )
    if column.bounds:
        low, high = column.bounds
        yield RowRule("range", name, f"({name} < {low} OR {name} > {high})", name)
    if column.choices:
        not_in_enum = f"{canonical_enum_value(name, column.choices)} IS NULL"
        yield RowRule("enum", name, f"({name} IS NOT NULL AND {not_in_enum})")


def canonical_enum_value(expr: str, choices: Sequence[str]) -> str:
    """Match ``expr`` to one of the lowercase ASCII ``choices`` by collation key, or return null."""
    map_entries = literals(
        item for choice in choices for item in (choice.upper(), choice)
    )
    normalized = f"try_element_at(map({map_entries}), {collation_key(expr)})"
    return f"IF({expr} IN ({literals(choices)}), {expr}, {normalized})"


def violated_rule_names(rules: Iterable[RowRule]) -> str:
    """Return the comma-separated names of the rules a row violates; empty for a valid row."""
    names = [f"IF({rule.broken}, {literal(rule.name)}, NULL)" for rule in rules]
    return f"concat_ws(',', {', '.join(names)})" if names else "''"


def stored_value(column: ColumnSpec) -> str:
    """Convert a valid input to its storage type and canonical form, keeping the column name."""
    if column.choices:
        return f"{canonical_enum_value(column.name, column.choices)} AS {column.name}"
    if column.offered_type:
        return f"CAST({column.name} AS {column.sql_type}) AS {column.name}"
    return column.name


def comparison_keys(spec: TableSpec, keys: Iterable[UniqueKey]) -> dict[str, str]:
    """Map each column of the given unique keys to its comparison expression."""
    names = [name for key in keys for name in key.columns]
    return {
        name: collation_key(name) if spec.column(name).is_text else name
        for name in names
    }
