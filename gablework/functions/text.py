"""Text comparison under the marketplace's collation, and SQL literal escaping."""

from __future__ import annotations

from collections.abc import Iterable

# Uppercase letters whose accents the collation ignores, and their unaccented equivalents.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖŠÙÚÛÜÝŽ"
PLAIN = "AAAAAACEEEEIIIINOOOOOSUUUUYZ"


def collation_key(text: str) -> str:
    """Build the normalized key used to compare, group and sort text.

    Ignores case, common accents and trailing spaces. An explicit key is needed because Spark's
    built-in collations are either accent-sensitive or sort ``_`` before letters. ASCII text skips
    ``translate``, which is several times more expensive than the rest of the expression.
    """
    return (
        f"IF(octet_length({text}) = length({text}), upper(rtrim({text})), "
        f"translate(upper(replace(rtrim({text}), 'ß', 's')), '{ACCENTED}', '{PLAIN}'))"
    )


def literal(value: str | int | None) -> str:
    """Format a value as a SQL literal. Escapes ``$`` to prevent Spark variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return f"{int(value)}{'L' if -(2**63) <= value < 2**63 else 'BD'}"


def literals(values: Iterable[str | int | None]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
