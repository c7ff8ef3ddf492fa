"""Upsert incoming listings into the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from gablework.functions.clock import EXPORT_TIME
from gablework.functions.rules import stored_value
from gablework.functions.text import collation_key
from gablework.operators.frames import alias_expressions, aggregate_by, union_all
from gablework.operators.numbering import number_rows
from gablework.operators.skew import lookup_join
from gablework.operators.validation import IS_CLEAN, validate, join_validation_results
from gablework.schema import LISTINGS
from gablework.session import run_concurrently
from gablework.sources.deliveries import read_delivery_with_defaults
from gablework.sources.revision import delete_and_insert, filter_matching_rows
from gablework.sources.scratch import materialize
from gablework.sources.store import Store, ensure_working_copy

# Merge key: listings that match on these expressions refer to the same property.
_MERGE_KEY_EXPRS = {
    "owner_id": "owner_id",
    "city_key": collation_key("city"),
    "address_key": collation_key("address"),
}


def upsert_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming listings into a copy of the table, updating matches and inserting the rest."""
    store, incoming_df = run_concurrently(
        spark,
        lambda: ensure_working_copy(spark, data_dir, output, [LISTINGS]),
        lambda: read_delivery_with_defaults(spark, data_dir, LISTINGS, EXPORT_TIME),
    )
    return merge_listings(store, incoming_df, parents=Store(spark, data_dir)).select(
        "property_id", "owner_id", "address", "price", "status", "listing_at", "outcome"
    )


def merge_listings(
    store: Store, incoming_df: DataFrame, parents: Store | None = None
) -> DataFrame:
    """Upsert in place in a single commit and return every listing with its ``outcome``.

    Only the latest valid record per merge key is used. It updates the price and status of every
    matching listing, or is inserted if there is no match. The merge is idempotent. Full rows are
    shuffled only for changed listings, and only their folders are rewritten.
    """
    existing_df = store.read(LISTINGS)
    latest_df, first_new_id = run_concurrently(
        store.spark,
        lambda: materialize(_get_latest_valid_records(incoming_df, parents or store)),
        lambda: store.next_id(LISTINGS),
    )
    keyed_df = existing_df.selectExpr(
        "property_id", "price", "status", *alias_expressions(_MERGE_KEY_EXPRS)
    )
    unmatched_df = latest_df.join(
        keyed_df.select(*_MERGE_KEY_EXPRS).distinct(),
        list(_MERGE_KEY_EXPRS),
        "left_anti",
    )
    updates_df, inserts_df = run_concurrently(
        store.spark,
        lambda: materialize(_compute_updates(keyed_df, latest_df)),
        lambda: number_rows(unmatched_df, ["seq"], "property_id", start=first_new_id),
    )

    updated_ids_df = updates_df.select("property_id")
    updated_df = filter_matching_rows(existing_df, updated_ids_df).join(
        updates_df, "property_id"
    )
    updated_df = updated_df.withColumns(
        {name: coalesce(f"new_{name}", name) for name in ("price", "status")}
    )
    delete_and_insert(
        store.table(LISTINGS),
        updated_ids_df,
        union_all([updated_df, inserts_df]).select(*LISTINGS.names),
    )

    outcome_expr = (
        f"CASE WHEN property_id >= {first_new_id} THEN 'inserted' "
        "WHEN new_price IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS outcome"
    )
    merged_df = store.read(LISTINGS).join(updates_df, "property_id", "left")
    return merged_df.selectExpr(*LISTINGS.names, outcome_expr)


def _get_latest_valid_records(incoming_df: DataFrame, parents: Store) -> DataFrame:
    validated_df = validate(
        incoming_df,
        LISTINGS,
        parents.parent_ids(LISTINGS.enforced_keys),
        _MERGE_KEY_EXPRS,
    )
    latest_seq_df = aggregate_by(
        validated_df.filter(IS_CLEAN), list(_MERGE_KEY_EXPRS), "max(seq) AS seq"
    ).drop("owner_id")
    latest_df = join_validation_results(incoming_df, latest_seq_df)
    return latest_df.selectExpr(
        *latest_seq_df.columns, *map(stored_value, LISTINGS.value_columns)
    )


def _compute_updates(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    new_values_df = latest_df.selectExpr(
        *_MERGE_KEY_EXPRS, "price AS new_price", "status AS new_status"
    )
    matched_df = lookup_join(existing_df, new_values_df, list(_MERGE_KEY_EXPRS))
    changed_df = matched_df.filter(
        "NOT (price <=> new_price AND status <=> new_status)"
    )
    return changed_df.select("property_id", "new_price", "new_status")
