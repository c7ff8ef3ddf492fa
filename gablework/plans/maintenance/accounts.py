"""Find and merge duplicate user accounts introduced by unvalidated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from gablework.functions.text import collation_key
from gablework.operators.components import connected_components
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.sizing import materialize_for_stats
from gablework.operators.skew import lookup_join
from gablework.schema import FAVORITES, INQUIRIES, LISTINGS, TABLES, USERS, TableSpec
from gablework.session import map_concurrently
from gablework.sources.scratch import scratch_scope
from gablework.sources.store import Store, read_table
from gablework.sources.table import publish

# Counts reported per merged account: metric name -> (table, column referencing the user).
_USER_REFERENCES = {
    "listing_count": (LISTINGS, "owner_id"),
    "favorite_count": (FAVORITES, "user_id"),
    "inquiry_count": (INQUIRIES, "user_id"),
    "handled_count": (INQUIRIES, "agent_id"),
}


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared username or email address.

    Values are compared by collation key, and blanks are ignored. Each account is linked only to the
    lowest user ID sharing each value, so a common value yields a star graph instead of all pairs.
    """
    identifiers_expr = f"posexplode(array({collation_key('username')}, {collation_key('email')})) AS (kind, name)"
    identifiers_df = (
        read_table(spark, data_dir, USERS)
        .selectExpr("user_id", identifiers_expr)
        .filter("name <> ''")
    )
    counts_df = aggregate_by(
        identifiers_df,
        ["kind", "name"],
        "min(user_id) AS first_id",
        "count(*) AS holders",
    )
    edges_df = lookup_join(
        identifiers_df,
        materialize_for_stats(counts_df.filter("holders > 1")),
        ["kind", "name"],
    )
    groups_df = connected_components(
        edges_df.filter("user_id <> first_id").select("user_id", "first_id")
    )
    return groups_df.toDF("user_id", "group_id", "group_size")


def merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a store with accounts deduplicated and return reference counts per merged account.

    The oldest account in each group is retained, and the others' listings, favorites and inquiries
    are reassigned to it. ``output``/_merged_accounts maps each dropped ID to the retained ID.
    """
    source = Store(spark, data_dir)
    target = Store.for_output(spark, output)
    with scratch_scope(spark):
        merge_map_df = publish(
            build_account_merge_map(spark, data_dir), f"{target.root}/_merged_accounts"
        )

    def write_merged_table(spec: TableSpec) -> None:
        target.table(spec).replace(
            apply_account_merges(source.read(spec), spec, merge_map_df)
        )

    map_concurrently(spark, write_merged_table, TABLES)
    retained_df = aggregate_by(
        merge_map_df, ["kept_id AS user_id"], "count(*) AS dropped_accounts"
    )
    references_df = union_all(
        target.read(spec).selectExpr(f"{column} AS user_id", f"'{metric}' AS holding")
        for metric, (spec, column) in _USER_REFERENCES.items()
    )
    count_exprs = [
        f"count_if(holding = '{metric}') AS {metric}" for metric in _USER_REFERENCES
    ]
    accounts_df = (
        target.read(USERS).select("user_id", "username").join(retained_df, "user_id")
    )
    totals_df = accounts_df.join(
        aggregate_by(references_df, ["user_id"], *count_exprs), "user_id", "left"
    )
    return totals_df.fillna(0, list(_USER_REFERENCES))


def build_account_merge_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate account's ``dropped_id`` to the ``kept_id`` that replaces it."""
    duplicates_df = duplicate_account_groups(spark, data_dir).filter(
        "user_id <> group_id"
    )
    return duplicates_df.selectExpr("user_id AS dropped_id", "group_id AS kept_id")


def apply_account_merges(
    source_df: DataFrame, spec: TableSpec, merge_map_df: DataFrame
) -> DataFrame:
    """Apply the account merge map to a table, keeping the first favorite per user and listing."""
    if spec is USERS:
        return source_df.join(
            merge_map_df.selectExpr("dropped_id AS user_id"), "user_id", "left_anti"
        )
    df = source_df
    for column in [key.column for key in spec.foreign_keys if key.parent is USERS]:
        lookup_df = merge_map_df.withColumnRenamed("dropped_id", column)
        df = lookup_join(df, lookup_df, [column], "left", skewed_like=source_df)
        df = df.withColumn(column, coalesce("kept_id", column)).drop("kept_id")
    if spec is FAVORITES:
        dedup_exprs = [
            "min(favorite_id) AS favorite_id",
            "min_by(created_at, favorite_id) AS created_at",
        ]
        df = aggregate_by(df, ["user_id", "property_id"], *dedup_exprs)
    return df.select(*spec.names)
