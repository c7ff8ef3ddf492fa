"""Test that delete-and-insert changes only matching rows and rewrites only affected directories."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from gablework.plans.loading.upsert import merge_listings
from gablework.plans.maintenance.archive import (
    DEFAULT_CUTOFF,
    archive_store,
    build_archive_report,
)
from gablework.plans.maintenance.layout import partition_tables
from gablework.plans.maintenance.reconcile import reconcile
from gablework.schema import FAVORITES, INQUIRIES, LISTINGS
from gablework.sources.compaction import compact
from gablework.sources.division import Before, PartitionSpec, Since
from gablework.sources.revision import delete_and_insert
from gablework.sources.store import Store
from gablework.sources.table import Table
from tests.support import (
    sort_by_id,
    collect_dicts,
    make_favorite,
    make_listing,
    offer,
    read_stored_rows,
    collect_tuples,
    make_user,
    write_tables,
)

SCHEMA = StructType().add("id", LongType()).add("at", TimestampNTZType())
MONTHLY_PARTITIONING = PartitionSpec("at", "month")
MARCH = datetime(2024, 3, 1)


def create_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def get_partition_values(paths) -> set[str]:
    return {path.split("/")[-2].partition("=")[2] for path in paths}


@pytest.mark.parametrize("division", [None, MONTHLY_PARTITIONING])
def test_write_sequence_matches_in_memory_model(spark, tmp_path, division):
    rng = random.Random(3)
    timestamps = [None, *(datetime(2024, month, 1) for month in range(1, 5))]
    root = tmp_path / "20240215-a store"
    table, expected = Table(spark, f"{root}/events", SCHEMA, division), []
    if not division:
        create_df(spark, expected := [(n, MARCH) for n in range(3)]).write.parquet(
            f"{table.path}.parquet"
        )

    steps = (
        "append append keys append condition compact append keys keys compact condition"
    )
    for number, step in enumerate(steps.split()):
        new_rows = [
            (rng.choice([None, *range(12)]), rng.choice(timestamps)) for _ in range(5)
        ]
        if step == "append":
            table.append(create_df(spark, new_rows), f"load-{number}")
            expected += new_rows
        elif step == "keys":
            delete_and_insert(
                table,
                create_df(spark, new_rows[:2]).select("id"),
                create_df(spark, new_rows),
            )
            deleted_keys = {key for key, _ in new_rows[:2]} - {None}
            expected = [
                row for row in expected if row[0] not in deleted_keys
            ] + new_rows
        elif step == "condition":
            delete_and_insert(table, Before("at", MARCH).on_rows)
            expected = [(key, ts) for key, ts in expected if not (ts and ts < MARCH)]
        else:
            compact(table)
            table.free_own_superseded()
        assert Counter(collect_tuples(table.read())) == Counter(expected)
        recent_rows = Counter(collect_tuples(table.read(Since("at", MARCH))))
        assert recent_rows == Counter(
            (key, ts) for key, ts in expected if ts and ts >= MARCH
        )
    assert sorted(table.labels("load")) == ["load-0", "load-1", "load-3", "load-6"]

    superseded = set(table.superseded_paths())
    shutil.copytree(
        root,
        tmp_path / "copy",
        ignore=lambda directory, names: [
            name for name in names if f"{directory}/{name}" in superseded
        ],
    )
    assert Counter(
        collect_tuples(Table(spark, f"{tmp_path}/copy/events", SCHEMA).read())
    ) == Counter(expected)


def test_rewrites_only_directory_with_matching_key(spark, tmp_path, as_if_large):
    table = Table(spark, str(tmp_path / "events"), SCHEMA)
    for load_id in range(3):
        table.append(
            create_df(spark, [(10 * load_id + n, MARCH) for n in range(3)]),
            f"load-{load_id}",
        )
    files_before = set(table.read().inputFiles())
    affected_files = set(table.read_commit("load-1").inputFiles())
    for _ in range(2):
        delete_and_insert(
            table, spark.range(11, 12), create_df(spark, [(99, None)]), "mended"
        )
    assert files_before - set(table.read().inputFiles()) == affected_files
    assert sorted(key for key, _ in collect_tuples(table.read())) == [
        0,
        1,
        2,
        10,
        12,
        20,
        21,
        22,
        99,
    ]
    assert table.read_commit("load-0").count() == 3 and table.read_after(3) is None


def test_failed_delete_and_insert_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "events"), SCHEMA, MONTHLY_PARTITIONING)
    delete_and_insert(table, "true", create_df(spark, rows := [(1, MARCH), (2, None)]))
    failing_df = create_df(spark, rows).selectExpr(
        "IF(id = 2, raise_error('power cut'), id) AS id", "at"
    )
    with pytest.raises(Exception, match="power cut"):
        delete_and_insert(table, "id = 1", failing_df)
    assert sorted(collect_tuples(table.read())) == rows


@pytest.mark.runs("archive_old_rows")
def test_archive_rewrites_only_old_month_and_sold_partitions(
    spark, run, marketplace, tmp_path
):
    live = Store(spark, str(tmp_path / "live"))
    archive = Store(spark, str(tmp_path / "old"))
    partition_tables(Store(spark, marketplace), live)
    files_before = {
        spec: set(live.read(spec).inputFiles())
        for spec in (LISTINGS, FAVORITES, INQUIRIES)
    }
    archive_store(live, archive, DEFAULT_CUTOFF)
    for spec, paths in files_before.items():
        old_months = {
            month for month in get_partition_values(paths) if month <= "202308"
        }
        rewritten = get_partition_values(paths - set(live.read(spec).inputFiles()))
        assert (
            rewritten
            == ({"sold"} if spec is LISTINGS else old_months)
            != get_partition_values(paths)
        )
    report_rows = collect_dicts(build_archive_report(live, archive, DEFAULT_CUTOFF))
    assert sorted(report_rows, key=str) == sorted(run("archive_old_rows").rows, key=str)


def test_upsert_updates_status_and_rewrites_only_old_partition(spark, tmp_path):
    statuses = {1: "active", 2: "pending", 3: "pending", 4: "sold"}
    listings = [
        make_listing(n, address=f"{n} Elm Road", status=status)
        for n, status in statuses.items()
    ]
    store = Store(
        spark, write_tables(tmp_path / "homes", users=[make_user(1)], listings=listings)
    )
    partition_tables(store, store)
    files_before = set(store.read(LISTINGS).inputFiles())
    incoming_rows = [
        listings[1] | {"status": "sold"},
        make_listing(9, address="9 Elm Road", status="active"),
    ]
    merge_listings(
        store,
        spark.createDataFrame(map(offer, incoming_rows), LISTINGS.delivery_schema),
    )
    expected = statuses | {2: "sold", 5: "active"}
    assert sorted(
        collect_tuples(store.read(LISTINGS), "property_id", "status")
    ) == list(expected.items())
    assert get_partition_values(
        files_before - set(store.read(LISTINGS).inputFiles())
    ) == {"pending"}


def test_reconcile_rewrites_only_partitions_with_removed_rows(spark, tmp_path):
    old_rows = [
        make_favorite(month, 1, month, datetime(2023, month, 1))
        for month in range(1, 7)
    ]
    new_rows = [
        *old_rows[2:],
        make_favorite(2, 1, 2, MARCH),
        make_favorite(7, 1, 7, datetime(2023, 6, 2)),
    ]
    old_store = Store(spark, write_tables(tmp_path / "old", favorites=old_rows))
    new_store = Store(spark, write_tables(tmp_path / "new", favorites=new_rows))
    partition_tables(old_store, old_store)
    files_before = set(old_store.read(FAVORITES).inputFiles())
    reconcile(old_store, new_store, str(tmp_path / "changes"))
    assert read_stored_rows(spark, old_store.root, FAVORITES) == sort_by_id(new_rows)
    assert get_partition_values(
        files_before - set(old_store.read(FAVORITES).inputFiles())
    ) == {"202301", "202302"}
