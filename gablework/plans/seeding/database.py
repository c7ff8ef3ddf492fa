"""Seed all five tables of a database in dependency order."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME
from gablework.functions.draws import DEFAULT_SEED
from gablework.operators.frames import records_frame, aggregate_by, union_all
from gablework.plans.quality.audit import audit_store, find_violations
from gablework.plans.reports.batch import publish_reports
from gablework.plans.seeding.single_tables import populate_table, generate, id_pool
from gablework.schema import DEPENDENCY_LEVELS, LISTINGS, TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.store import Store, read_table, ensure_working_copy
from gablework.sources.table import resolve_output_folder

FULL_SIZE = 2_000_000


@dataclass(frozen=True)
class TableSizes:
    """Row counts to generate per table, before users and images are deduplicated on unique keys."""

    users: int
    listings: int
    property_images: int
    favorites: int
    inquiries: int

    @classmethod
    def equal(cls, listings: int = FULL_SIZE) -> TableSizes:
        """Return the same row count for every table."""
        return cls(listings, listings, listings, listings, listings)

    @classmethod
    def proportional(cls, listings: int = FULL_SIZE) -> TableSizes:
        """Return sizes with 2 users, 100 images, 10 favorites and 5 inquiries per 20 listings."""
        return cls(
            users=(listings + 9) // 10,
            listings=listings,
            property_images=5 * listings,
            favorites=(listings + 1) // 2,
            inquiries=(listings + 3) // 4,
        )

    def of(self, spec: TableSpec) -> int:
        return getattr(self, spec.name)


def seed_store(
    store: Store,
    sizes: TableSizes,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> None:
    """Seed an empty store, one commit per table. Repeat the same call to resume if interrupted."""
    id_pools = {}

    def seed_table(spec: TableSpec) -> None:
        generate_rows = partial(
            generate, store.spark, spec, sizes.of(spec), id_pools, seed, now
        )
        populate_table(store, spec, generate_rows, (sizes, seed, now))

    for level in DEPENDENCY_LEVELS:
        map_concurrently(store.spark, seed_table, level)
        if level is not DEPENDENCY_LEVELS[-1]:
            id_pools.update({spec: id_pool(store, spec) for spec in level})


def reseed_store(
    store: Store,
    sizes: TableSizes,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> None:
    """Truncate and reseed a store, regardless of its current state."""
    store.truncate_tables()
    seed_store(store, sizes, seed, now)


def seed_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: TableSizes | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Seed all five tables and return the generated, stored and invalid row counts for each.

    By default, each table's generated row count is the number of listings in ``data_dir``.
    """
    sizes = sizes or TableSizes.equal(read_table(spark, data_dir, LISTINGS).count())
    store = Store.for_output(spark, output)
    seed_store(store, sizes, seed, now)
    return _build_seed_report(store, sizes)


def reseed_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: TableSizes | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Truncate and reseed a copy of the database, and return a summary per table.

    By default, the listing count is preserved and the other tables are sized proportionally.
    """
    sizes = sizes or TableSizes.proportional(
        read_table(spark, data_dir, LISTINGS).count()
    )
    store = ensure_working_copy(spark, data_dir, output)
    counts_before = store.id_ranges().selectExpr(
        "table_name", "row_count AS rows_before"
    )
    reseed_store(store, sizes, seed, now)
    return counts_before.join(_build_seed_report(store, sizes), "table_name")


def seed_audit_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: TableSizes | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Create and seed a database, audit it and publish its reports, timing each stage.

    Writes the store, audit and reports folders under ``output``. A stage's ``row_count`` is the
    number of rows stored, violations found or rows reported.
    """
    sizes = sizes or TableSizes.equal(read_table(spark, data_dir, LISTINGS).count())
    output = resolve_output_folder(spark, output, "end-to-end")
    store = Store(spark, f"{output}/store")

    start_time = time.monotonic()
    store.create_tables()
    create_end_time = time.monotonic()
    seed_store(store, sizes, seed, now)
    stored_count = sum(table.row_count for table in store.id_ranges().collect())
    seed_end_time = time.monotonic()
    audit = audit_store(store, f"{output}/audit")
    stages = [
        ("create", create_end_time - start_time, 0, True),
        ("seed", seed_end_time - create_end_time, stored_count, True),
        (
            "audit",
            time.monotonic() - seed_end_time,
            audit.violation_count,
            audit.passed,
        ),
    ]
    for run in publish_reports(spark, store.root, f"{output}/reports", now):
        stages.append((run.report.name, run.seconds, run.row_count, run.error is None))
    return records_frame(
        spark,
        [(stage_no, *stage) for stage_no, stage in enumerate(stages, 1)],
        stage_no="int",
        stage="string",
        seconds="double",
        row_count="bigint",
        passed="boolean",
    )


def _build_seed_report(store: Store, sizes: TableSizes) -> DataFrame:
    """Read back each table and report its size, id range and count of invalid or orphaned rows."""
    generated_counts = [(spec.name, sizes.of(spec)) for spec in TABLES]
    generated_counts = records_frame(
        store.spark, generated_counts, table_name="string", offered_rows="bigint"
    )
    invalid = (
        find_violations(store, all_foreign_keys=True)
        .select("table_name", "row_id")
        .distinct()
    )
    return aggregate_by(
        union_all([generated_counts, store.id_ranges(), invalid]),
        ["table_name"],
        "max(offered_rows) AS offered_rows",
        "max(row_count) AS stored_rows",
        "max(min_id) AS min_id",
        "max(max_id) AS max_id",
        "count(row_id) AS bad_rows",
    )
