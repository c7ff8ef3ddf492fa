"""Copy-on-write deletes and updates that rewrite only the affected folders.

One column-pruned scan finds the folders containing rows to delete. Only those are read in full and
rewritten, so the cost of dropping an old month or correcting a few recent rows scales with the
affected folders, not with table size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gablework.functions.text import literal
from gablework.operators.matching import anti_join, semi_join
from gablework.sources.commits import DataFolder
from gablework.sources.division import PARTITION_COLUMN
from gablework.sources.table import Table

# A row filter: either a SQL predicate or a DataFrame of keys to match.
Selection = str | DataFrame

# A folder's path suffix, which is unique within its table and unchanged by URL encoding.
_FOLDER_NAME_PATTERN = rf"/(\d{{8,}}-[^/]*(?:/rows)?(?:/{PARTITION_COLUMN}=[^/]*)?)"


def delete_and_insert(
    table: Table,
    to_delete: Selection,
    insert_df: DataFrame | None = None,
    label: str = "",
) -> None:
    """Delete the rows matching ``to_delete`` and insert ``insert_df`` in a single commit.

    Null keys and predicates that evaluate to null match nothing. Inserted rows are partitioned by
    their own values, regardless of the rows they replace. No-op if ``label`` is already committed.
    """
    affected_folders = _find_matching_folders(table, to_delete)
    retained_df = _exclude_matching_rows(
        table.read_folders(affected_folders), to_delete
    )
    table.replace_folders(
        affected_folders,
        retained_df if insert_df is None else retained_df.unionByName(insert_df),
        label,
    )


def filter_matching_rows(df: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows matching ``selection``, which ``delete_and_insert`` would delete."""
    if isinstance(selection, str):
        return df.filter(selection)
    return semi_join(df, selection, selection.columns)


def _exclude_matching_rows(df: DataFrame, selection: Selection) -> DataFrame:
    if isinstance(selection, str):
        return df.filter(f"({selection}) IS NOT TRUE")
    return anti_join(df, selection, selection.columns)


def _find_matching_folders(table: Table, selection: Selection) -> Sequence[DataFolder]:
    """Return the folders with matching rows, collecting only one name per folder to the driver."""
    if not (folders := table.folders()):
        return []
    folder_expr = f"regexp_extract(_metadata.file_path, {literal(_FOLDER_NAME_PATTERN + '/[^/]+$')}, 1) AS _folder"
    matched_df = filter_matching_rows(
        table.read_folders(folders).selectExpr("*", folder_expr), selection
    )
    matched_names = {
        row[0] for row in matched_df.select("_folder").distinct().collect()
    }

    export = DataFolder(f"{table.path}.parquet", "")
    by_name = {
        re.search(f"{_FOLDER_NAME_PATTERN}$", f.path)[1]: f
        for f in folders
        if f != export
    }
    matched_folders = {by_name.get(name, export) for name in matched_names}
    return [folder for folder in folders if folder in matched_folders]
