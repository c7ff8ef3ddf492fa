"""Append synthetic rows to an already populated store."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME, timestamp_literal
from gablework.functions.draws import DEFAULT_SEED
from gablework.functions.rules import comparison_keys
from gablework.operators.frames import alias_expressions, union_all
from gablework.operators.key_pool import KeyPool
from gablework.operators.numbering import number_rows
from gablework.operators.unique_keys import deduplicate_by_keys
from gablework.plans.loading.stored_keys import UniqueKeyIndex
from gablework.plans.seeding import generators
from gablework.plans.seeding.database import TableSizes
from gablework.plans.seeding.single_tables import generate, id_pool, hash_config
from gablework.schema import (
    FAVORITES,
    DEPENDENCY_LEVELS,
    LISTINGS,
    TABLES,
    USERS,
    TableSpec,
)
from gablework.session import map_concurrently
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.store import Store, read_table, ensure_working_copy
from gablework.sources.table import publish

log = logging.getLogger(__name__)

_REPORT_COLUMNS = (
    "user_id",
    "property_id",
    "agent_id",
    "img_order",
    "username",
    "email",
)
# Stored favorites may include duplicates or orphans, so their count overestimates the pairs in use.
_MIN_FREE_FRACTION = 0.05


def grow_store(
    store: Store,
    sizes: TableSizes,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> dict[TableSpec, DataFrame]:
    """Append generated rows to all five tables in dependency order and return the committed rows.

    Ids continue from each table's maximum, and foreign keys are sampled from both existing and new
    rows. Users and images with a unique key conflict are skipped; conflicting favorites are
    resampled. Row counts are published to the store's ``_grown`` folder. The call is idempotent:
    repeating it only resumes an interrupted run, so change ``seed`` or ``now`` to append more rows.
    """
    commit_label = f"grow-{hash_config((sizes, seed, now))}"
    pools = {}

    def append_rows(spec: TableSpec) -> None:
        first_id = store.next_id(spec)
        # Derive a new seed so that reusing the store's original seed doesn't repeat its rows.
        table_seed = int(hash_config((seed, first_id))[:15], 16)
        if spec is FAVORITES:
            df = _generate_new_favorites(
                store, sizes.favorites, pools[USERS], pools[LISTINGS], table_seed, now
            )
        elif spec.unique_keys:
            df = _generate_unique_rows(
                store, spec, sizes.of(spec), pools, table_seed, now
            )
        else:
            df = generate(store.spark, spec, sizes.of(spec), pools, table_seed, now)
        id_override = {spec.key: f"{spec.key} + {first_id - 1}"}
        store.table(spec).append(
            generators.select_table_columns(df, spec, **id_override), commit_label
        )

    with scratch_scope(store.spark):
        for level in DEPENDENCY_LEVELS:
            pending_specs = [
                s
                for s in level
                if sizes.of(s) and not store.table(s).has_commit(commit_label)
            ]
            parents = {
                key.parent for spec in pending_specs for key in spec.foreign_keys
            }
            pools.update(
                {spec: id_pool(store, spec) for spec in parents - pools.keys()}
            )
            map_concurrently(store.spark, append_rows, pending_specs)

    appended_dfs = {
        spec: store.table(spec).read_commit(commit_label) for spec in TABLES
    }
    counts_df = union_all(
        df.selectExpr(
            f"'{spec.name}' AS table_name",
            f"{sizes.of(spec)}L AS offered_rows",
            f"{sizes.of(spec)} - count(*) AS skipped_rows",
            "count(*) AS appended_rows",
        )
        for spec, df in appended_dfs.items()
    )
    for report in publish(counts_df, f"{store.root}/_grown").collect():
        log.info("Grew %s: %d rows offered, %d skipped, %d appended.", *report)
    return appended_dfs


def grow_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: TableSizes | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Append generated rows to a copy of the database and return their ids and key columns.

    By default, the number of candidate rows per table equals the listing count in ``data_dir``.
    """
    sizes = sizes or TableSizes.equal(read_table(spark, data_dir, LISTINGS).count())
    appended_dfs = grow_store(
        ensure_working_copy(spark, data_dir, output), sizes, seed, now
    )
    return union_all(
        df.selectExpr(
            "*", f"'{spec.name}' AS table_name", f"{spec.key} AS row_id"
        ).withColumnRenamed("owner_id", "user_id")
        for spec, df in appended_dfs.items()
    ).select("table_name", "row_id", *_REPORT_COLUMNS)


def _generate_unique_rows(
    store: Store,
    spec: TableSpec,
    count: int,
    pools: dict[TableSpec, KeyPool],
    seed: int,
    now: datetime,
) -> DataFrame:
    """Generate rows numbered from 1 that share no unique key with stored rows or each other."""
    if spec is USERS:
        candidates_df = generators.generate_users(
            store.spark, count, seed, now, skip_repeats=False
        )
    else:
        candidates_df = generators.generate_images(
            store.spark, count, pools[LISTINGS], seed, False
        )
    candidates_df = materialize(candidates_df)
    key_columns = [key.columns for key in spec.unique_keys]
    accepted_df = deduplicate_by_keys(
        materialize(_filter_new_keys(store, spec, candidates_df)), key_columns, spec.key
    )
    numbered_df = number_rows(
        materialize(accepted_df.select(spec.key)), [spec.key], "place"
    )
    return generators.select_table_columns(
        candidates_df.join(numbered_df, spec.key), spec, **{spec.key: "place"}
    )


def _generate_new_favorites(
    store: Store,
    count: int,
    users: KeyPool,
    listings: KeyPool,
    seed: int,
    now: datetime,
) -> DataFrame:
    """Return the first ``count`` sampled favorites whose pair isn't stored, numbered from 1.

    Every draw yields a distinct pair, so if a batch falls short, the next one resumes at the next
    draw and nothing is generated or checked twice. Each batch oversamples to allow for existing
    pairs, so a second batch is rarely needed. The result is independent of batch boundaries.
    """
    spark = store.spark
    num_pairs = users.size * listings.size
    num_stored = store.read(FAVORITES).count()
    batches, num_sampled, num_missing = [], 0, count
    while num_missing > 0:
        if num_sampled == num_pairs:
            raise ValueError(
                f"Only {count - num_missing} pairs of a user and a listing are left."
            )
        batch_size = _draws_for(
            num_missing,
            num_pairs - num_sampled,
            num_stored - (num_sampled - count + num_missing),
        )
        candidates_df = generators.generate_favorites(
            spark, batch_size, users, listings, seed, now, num_sampled
        )
        batches.append(
            materialize(_filter_new_keys(store, FAVORITES, materialize(candidates_df)))
        )
        num_sampled = num_sampled + batch_size
        num_missing = num_missing - batches[-1].count()
    numbered_df = number_rows(union_all(batches), ["favorite_id"], "place").filter(
        f"place <= {count}"
    )
    return generators.select_table_columns(
        numbered_df, FAVORITES, favorite_id="place", created_at=timestamp_literal(now)
    )


def _draws_for(num_missing: int, num_unsampled: int, num_conflicts: int) -> int:
    """Return a sample size very likely to yield ``num_missing`` new pairs despite conflicts."""
    free_fraction = max(1 - num_conflicts / num_unsampled, _MIN_FREE_FRACTION)
    return min(
        num_unsampled,
        math.ceil((num_missing + 6 * math.sqrt(num_missing)) / free_fraction),
    )


def _filter_new_keys(
    store: Store, spec: TableSpec, candidates_df: DataFrame
) -> DataFrame:
    """Return the id and unique keys of candidates that have no key conflict with a stored row."""
    keys_df = candidates_df.selectExpr(
        spec.key, *alias_expressions(comparison_keys(spec, spec.unique_keys))
    )
    for key in spec.unique_keys:
        existing_keys_df = UniqueKeyIndex(store, spec, key).among(candidates_df)
        keys_df = keys_df.join(existing_keys_df, list(key.columns), "left_anti")
    return keys_df
