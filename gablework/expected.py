"""Load the DuckDB reference queries that independently define each job's expected result."""

from __future__ import annotations

import re
from pathlib import Path

from gablework.functions.text import ACCENTED, PLAIN

_FOLD_REPLACEMENT = (
    rf"translate(upper(replace(rtrim(\1, ' '), 'ß', 's')), '{ACCENTED}', '{PLAIN}')"
)


def load_expected_sql(job_name: str) -> str:
    """Read ``<job_name>.sql`` and expand each ``fold(column)`` macro."""
    (path,) = Path(__file__).parent.rglob(f"{job_name}.sql")
    return re.sub(
        r"\bfold\(([\w.]+)\)", _FOLD_REPLACEMENT, path.read_text(encoding="utf-8")
    )
