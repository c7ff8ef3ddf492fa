"""Seed individual tables, referencing the existing users and listings in ``data_dir``.

Each job generates ``count`` candidate rows (by default, the table's row count in ``data_dir``),
writes them to the empty table in the store at ``output``, and returns that table. Users and images
are deduplicated on their unique keys, so ``output``/_seeded/<table> records their candidate and
stored row counts.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME
from gablework.functions.draws import DEFAULT_SEED, SeededRandom
from gablework.operators.key_pool import KeyPool
from gablework.plans.seeding import generators
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, LISTINGS, USERS, TableSpec
from gablework.session import run_concurrently
from gablework.sources.scratch import scratch_scope
from gablework.sources.store import Store
from gablework.sources.table import publish

log = logging.getLogger(__name__)


def seed_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Generate users, skipping those with a duplicate username or email."""
    return _seed_table(Store(spark, data_dir), USERS, output, count, seed, now)


def seed_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Generate listings, each owned by an existing user."""
    return _seed_table(Store(spark, data_dir), LISTINGS, output, count, seed, now)


def seed_property_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate images in random slots of existing listings, skipping duplicate slots."""
    return _seed_table(Store(spark, data_dir), IMAGES, output, count, seed, EXPORT_TIME)


def seed_favorites(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Generate an exact number of different pairs of an existing user and listing."""
    return _seed_table(Store(spark, data_dir), FAVORITES, output, count, seed, now)


def seed_inquiries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Generate inquiries for existing users and listings, about 20% of them with an agent."""
    return _seed_table(Store(spark, data_dir), INQUIRIES, output, count, seed, now)


def sample_foreign_key(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a user for each inquiry uniformly from existing ids, ignoring gaps in the sequence."""
    source = Store(spark, data_dir)
    inquiries_df = source.read(INQUIRIES).select("inquiry_id")
    rng = SeededRandom(seed, INQUIRIES.name, "inquiry_id")
    return id_pool(source, USERS).draw(inquiries_df, "drawn_user_id", rng)


def id_pool(store: Store, spec: TableSpec) -> KeyPool:
    """Build a sampling pool from a stored table's ids. Fails if the table is empty."""
    return KeyPool.of(store.read(spec), spec.key)


def generate(
    spark: SparkSession,
    spec: TableSpec,
    count: int,
    pools: dict[TableSpec, KeyPool],
    seed: int,
    now: datetime,
) -> DataFrame:
    """Generate rows for any table, given the id pools of its parent tables."""
    if spec is USERS:
        return generators.generate_users(spark, count, seed, now)
    if spec is LISTINGS:
        return generators.generate_listings(spark, count, pools[USERS], seed, now)
    if spec is IMAGES:
        return generators.generate_images(spark, count, pools[LISTINGS], seed)
    if spec is FAVORITES:
        return generators.generate_favorites(
            spark, count, pools[USERS], pools[LISTINGS], seed, now
        )
    return generators.generate_inquiries(
        spark, count, pools[USERS], pools[LISTINGS], seed, now
    )


def hash_config(config: tuple) -> str:
    """Return a 16-character hexadecimal hash of ``config``."""
    return hashlib.sha256(repr(config).encode()).hexdigest()[:16]


def populate_table(
    store: Store, spec: TableSpec, generate_rows: Callable[[], DataFrame], config: tuple
) -> None:
    """Write generated rows to an empty table in one commit.

    A table already populated with the same ``config`` is skipped, so an interrupted run can resume.
    """
    table = store.table(spec)
    commit_label = f"seed-{hash_config(config)}"
    if table.has_commit(commit_label):
        return
    if not table.is_empty():
        raise ValueError(
            f"Table {spec.name} in {store.root} isn't empty; clear or grow it."
        )
    with scratch_scope(store.spark):
        table.append(generate_rows(), commit_label)


def _seed_table(
    source: Store,
    spec: TableSpec,
    output: str | None,
    count: int | None,
    seed: int,
    now: datetime,
) -> DataFrame:
    spark = source.spark
    store = Store.for_output(source.spark, output)
    parents = list(
        dict.fromkeys(foreign_key.parent for foreign_key in spec.foreign_keys)
    )
    with scratch_scope(spark):
        num_candidates, *pools = run_concurrently(
            spark,
            lambda: source.read(spec).count() if count is None else count,
            *[partial(id_pool, source, parent) for parent in parents],
        )
        generate_rows = partial(
            generate, spark, spec, num_candidates, dict(zip(parents, pools)), seed, now
        )
        populate_table(
            store, spec, generate_rows, (source.root, num_candidates, seed, now)
        )
    if spec in (USERS, IMAGES):
        _log_seed_counts(store, spec, num_candidates)
    return store.read(spec)


def _log_seed_counts(store: Store, spec: TableSpec, num_candidates: int) -> None:
    counts_df = store.read(spec).selectExpr(
        f"{num_candidates}L AS offered_rows", "count(*) AS stored_rows"
    )
    (report,) = publish(counts_df, f"{store.root}/_seeded/{spec.name}").collect()
    log.info("Seeded %s: %d rows offered, %d stored.", spec.name, *report)
