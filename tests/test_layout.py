"""Partitioning and compaction change which files are scanned without changing query results."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gablework.catalog import JOBS
from gablework.plans.loading.load import Load, ledger_table
from gablework.plans.maintenance.layout import (
    BY_STATUS_AND_MONTH,
    compact_tables,
    build_compaction_report,
    describe_partitions,
    partition_tables,
    compute_table_stats,
)
from gablework.plans.reports.ad_hoc import ad_hoc_sql
from gablework.plans.reports.standard import cheapest_listings, recent_inquiries
from gablework.schema import FAVORITES, INQUIRIES, LISTINGS, TABLES, USERS
from gablework.sources import files
from gablework.sources.compaction import compact, get_folder_stats
from gablework.sources.division import PartitionSpec, OneOf, Since
from gablework.sources.store import Store
from gablework.sources.table import Table
from tests.support import (
    assert_same_table,
    sort_by_id,
    collect_dicts,
    make_favorite,
    make_listing,
    sum_metric,
    offer,
    collect_plan_nodes,
    run_sql,
    read_stored_rows,
    collect_tuples,
    write_rows,
    write_tables,
)

REPORT_NAMES = (
    "cheapest_listings",
    "listings_per_user",
    "popular_cities",
    "favorite_listings",
    "most_photographed",
    "recent_inquiries",
)


def get_input_paths(df) -> set[Path]:
    return {Path(file.removeprefix("file://")) for file in df.inputFiles()}


def load(store: Store, label: str, *rows: dict) -> Load:
    incoming_df = store.spark.createDataFrame(
        [offer(row) for row in rows], FAVORITES.delivery_schema
    )
    Load(store, FAVORITES, label).run(incoming_df.coalesce(1))
    return Load(store, FAVORITES, label)


@pytest.mark.runs("partition_store")
def test_partitioning_preserves_schema_and_rows(spark, run, tables):
    store = Store(spark, run("partition_store").output)
    for spec in TABLES:
        assert store.read(spec).schema == spec.schema
        assert read_stored_rows(spark, store.root, spec) == sort_by_id(
            tables[spec.name]
        )
        assert store.table(spec).division() == BY_STATUS_AND_MONTH.get(spec)
    for path in get_input_paths(store.read(INQUIRIES)):
        timestamps = pq.ParquetFile(path).read()["inquiry_at"].to_pylist()
        assert {f"filed_under={ts:%Y%m}" for ts in timestamps} == {path.parent.name}


@pytest.mark.runs("partition_store", *REPORT_NAMES)
@pytest.mark.parametrize("report", REPORT_NAMES)
def test_partitioning_preserves_report_results(spark, run, report):
    assert (
        collect_dicts(JOBS[report](spark, run("partition_store").output))
        == run(report).rows
    )


@pytest.mark.runs("partition_store")
@pytest.mark.parametrize(
    ("report", "spec", "column", "partitions"),
    [
        (cheapest_listings, LISTINGS, "status", {"active"}),
        (recent_inquiries, LISTINGS, "status", {"active", "no-value"}),
        (recent_inquiries, INQUIRIES, "inquiry_at", {"202401", "202402", "202403"}),
    ],
)
def test_report_prunes_partitions(spark, run, report, spec, column, partitions):
    store = Store(spark, run("partition_store").output)
    all_paths = get_input_paths(store.read(spec))
    expected_paths = [
        path for path in all_paths if path.parent.name.split("=")[1] in partitions
    ]
    scan_pattern = (
        rf"FileScan parquet \[[^]]*{column}.*PartitionFilters: \[[^]]*filed_under"
    )
    nodes = collect_plan_nodes(report(spark, store.root))
    assert (
        sum_metric(nodes, scan_pattern, "numFiles")
        == len(expected_paths)
        < len(all_paths)
    )
    assert sum_metric(nodes, scan_pattern, "filesSize") == sum(
        path.stat().st_size for path in expected_paths
    )


@pytest.mark.runs("partition_store")
@pytest.mark.parametrize(
    ("condition", "partitions"),
    [
        ("status = :wanted", {"sold"}),
        ("status IS NULL OR status = 'active'", {"active", "no-value"}),
        ("status NOT IN ('active', 'sold') AND price > 0", {"pending"}),
        ("fold(status) = fold('Söld ')", {"sold"}),
    ],
)
def test_sql_prunes_status_partitions(spark, run, marketplace, condition, partitions):
    store = Store(spark, run("partition_store").output)
    keys = [
        path.parent.name.split("=")[1] for path in get_input_paths(store.read(LISTINGS))
    ]
    expected_keys = [
        key for key in keys if key in partitions or key.startswith("sha256-")
    ]
    statement = (
        f"SELECT property_id, status FROM properties WHERE {condition} ORDER BY 1"
    )
    result_df = ad_hoc_sql(spark, store.root, statement, {"wanted": "sold"})
    assert (
        sum_metric(collect_plan_nodes(result_df), "FileScan", "numFiles")
        == len(expected_keys)
        < len(keys)
    )
    assert collect_tuples(result_df) == collect_tuples(
        ad_hoc_sql(spark, marketplace, statement, {"wanted": "sold"})
    )


@pytest.mark.runs("partition_store")
@pytest.mark.parametrize(
    ("since", "before"),
    [
        (datetime(2023, 12, 1), datetime(2024, 1, 1)),
        (datetime(2024, 1, 16, 12), None),
        (None, datetime(2023, 6, 10, 3, 30)),
    ],
)
def test_sql_date_range_prunes_month_partitions(
    spark, run, marketplace, tables, since, before
):
    store = Store(spark, run("partition_store").output)
    bounds = (since, before)
    start = since or datetime.min
    end = before or datetime.max
    expected_rows = sort_by_id(
        row for row in tables["inquiries"] if start <= row["inquiry_at"] < end
    )
    months = {f"filed_under={row['inquiry_at']:%Y%m}" for row in expected_rows}
    expected_paths = [
        path
        for path in get_input_paths(store.read(INQUIRIES))
        if path.parent.name in months
    ]
    bounds_sql = ", ".join(
        f"TIMESTAMP_NTZ '{bound}'" if bound else "NULL" for bound in bounds
    )
    statement = f"SELECT * FROM inquiries_between({bounds_sql})"
    result_df = ad_hoc_sql(spark, store.root, statement)
    assert sum_metric(collect_plan_nodes(result_df), "FileScan", "numFiles") == len(
        expected_paths
    )
    assert (
        sort_by_id(collect_dicts(result_df))
        == sort_by_id(collect_dicts(ad_hoc_sql(spark, marketplace, statement)))
        == expected_rows
    )


@pytest.mark.runs("partition_store")
def test_date_range_table_function_supports_joins(spark, run, marketplace):
    join_template = "SELECT inquiry_id FROM {} JOIN listings USING (property_id) WHERE status = 'active'"
    statement = join_template.format("inquiries_between(DATE '2024-01-01', NULL)")
    actual = ad_hoc_sql(spark, run("partition_store").output, statement).toArrow()
    reference_sql = (
        join_template.format("inquiries") + " AND inquiry_at >= DATE '2024-01-01'"
    )
    assert_same_table(actual, run_sql(marketplace, reference_sql))


def test_each_distinct_status_gets_its_own_partition(spark, tmp_path):
    statuses = [
        None,
        "",
        " ",
        "sold",
        "Sold",
        "sold ",
        "sold\n",
        "no-value",
        "a/b=%",
        "x" * 999,
    ]
    listings = [make_listing(n, status=status) for n, status in enumerate(statuses)]
    store = Store(spark, write_tables(tmp_path, listings=listings))
    partition_tables(store, store)
    assert read_stored_rows(spark, store.root, LISTINGS) == listings
    assert len({path.parent for path in get_input_paths(store.read(LISTINGS))}) == len(
        statuses
    )
    expected_names = ["no_status", *(f"status={status}" for status in statuses[1:])]
    actual = collect_tuples(describe_partitions(store), "min_id", "partition_name")
    assert sorted(actual) == list(enumerate(expected_names))
    for n, status in enumerate(statuses):
        assert collect_tuples(
            store.read(LISTINGS, OneOf("status", (status,))), "property_id"
        ) == [(n,)]
    assert recent_inquiries(spark, store.root).isEmpty()
    assert (
        collect_dicts(
            ad_hoc_sql(spark, store.root, "SELECT * FROM listings ORDER BY 1")
        )
        == listings
    )
    store.truncate_tables()
    assert ad_hoc_sql(
        spark, store.root, "SELECT * FROM listings WHERE status = 'sold'"
    ).isEmpty()
    assert ad_hoc_sql(
        spark, store.root, "SELECT * FROM favorites_between(NULL, NULL)"
    ).isEmpty()


def test_loads_and_truncation_preserve_partitioning(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path, favorites=[make_favorite(7)]))
    partition_tables(store, store)
    late_arriving_ts = datetime(2021, 12, 31, 23, 59, 59)
    far_future_ts = datetime(9999, 1, 1)

    def get_month_partitions() -> set[str]:
        return {folder.partition for folder in store.table(FAVORITES).folders()}

    load(
        store,
        "first",
        make_favorite(1, 1, 2, late_arriving_ts),
        make_favorite(2, 1, 3, far_future_ts),
    )
    assert get_month_partitions() == {"202112", "202402", "999901"}
    recent_df = store.read(FAVORITES, Since("created_at", datetime(2022, 1, 1)))
    assert sorted(collect_tuples(recent_df, "favorite_id")) == [(7,), (9,)]
    store.truncate_tables()
    assert store.read(FAVORITES, Since("created_at", late_arriving_ts)).isEmpty()
    load(store, "first", make_favorite(1, 1, 2, late_arriving_ts))
    assert get_month_partitions() == {"202112"}
    assert collect_tuples(
        store.read(FAVORITES, Since("created_at", late_arriving_ts)), "favorite_id"
    ) == [(1,)]


def test_failed_partitioning_leaves_table_unchanged(spark, tmp_path):
    store = Store(
        spark,
        write_tables(
            tmp_path, listings=[make_listing(1), make_listing(2, status="sold")]
        ),
    )
    failing_df = store.read(LISTINGS).filter("status = 'active' OR raise_error('stop')")
    with pytest.raises(Exception, match="stop"):
        store.table(LISTINGS).replace_divided(failing_df, BY_STATUS_AND_MONTH[LISTINGS])
    assert (
        store.table(LISTINGS).division() is None and store.read(LISTINGS).count() == 2
    )
    with pytest.raises(ValueError, match="can't be divided"):
        partition_tables(store, store, {USERS: PartitionSpec("username", "month")})


def test_compacting_many_commits_limits_files_listed_and_scanned(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, write_tables(tmp_path))
    first_load = load(
        store,
        "monday",
        make_favorite(1, 1, 1),
        make_favorite(2, 1, 2),
        make_favorite(3, 1, 1),
    )
    # Simulate the commit directories written by 1,000 more single-row loads.
    for n in range(3, 1003):
        commit_dir = (
            tmp_path / "favorites" / f"{n:08d}-append-0123abcd-load{n}.until-{n}"
        )
        write_rows(commit_dir / "part-0.parquet", "favorites", [make_favorite(n, 2, n)])
        (commit_dir / "_SUCCESS").touch()
    expected_rows = [make_favorite(n, 1 if n < 3 else 2, n) for n in range(1, 1003)]
    compact_tables(store)

    listed_paths = []
    original_matching = files.matching

    def spy_matching(*args):
        listed_paths.extend(matches := original_matching(*args))
        return matches

    with monkeypatch.context() as patch:
        patch.setattr(files, "matching", spy_matching)
        assert (
            len(store.table(FAVORITES).read().inputFiles()) == 1
            and len(listed_paths) <= 3
        )
    assert read_stored_rows(spark, store.root, FAVORITES) == expected_rows
    assert collect_tuples(
        store.table(FAVORITES).read_commit("load77.until-77"), "favorite_id"
    ) == [(77,)]
    load(
        store,
        "monday",
        make_favorite(1, 1, 1),
        make_favorite(2, 1, 2),
        make_favorite(3, 1, 1),
    )
    store.table(FAVORITES).append(store.read(FAVORITES), "load500.until-500")
    assert read_stored_rows(spark, store.root, FAVORITES) == expected_rows
    assert first_load.loaded().count() == 2 and collect_tuples(
        first_load.rejected(), "seq"
    ) == [(3,)]
    later_load = load(
        store, "tuesday", make_favorite(1, 2, 500), make_favorite(2, 3, 3)
    )
    assert collect_tuples(later_load.loaded(), "favorite_id", "user_id") == [(1003, 3)]


def test_compaction_deletes_only_current_process_files_and_keeps_load_history(
    spark, tmp_path
):
    store = Store(spark, write_tables(tmp_path, favorites=[make_favorite(7)]))
    table = store.table(FAVORITES)
    load(store, "monday", make_favorite(1, 1, 2))
    table.replace(table.read().filter("favorite_id = 7"))
    load(store, "tuesday", make_favorite(1, 1, 3))
    stats_before = compute_table_stats(store)
    commit_dirs = list((tmp_path / "favorites").glob("0*"))
    compact_tables(store)
    assert len(commit_dirs) == 3 and not any(path.exists() for path in commit_dirs)
    assert table.superseded_paths() == [str(tmp_path / "favorites.parquet")]
    (report,) = collect_dicts(
        build_compaction_report(stats_before, store).filter("table_name = 'favorites'")
    )
    total_bytes = sum(path.stat().st_size for path in get_input_paths(table.read()))
    assert list(report.values()) == ["favorites", 2, 2, 2, 1, total_bytes, 8, 0]
    assert len(ledger_table(store, FAVORITES).read().inputFiles()) == 1

    load(store, "monday", make_favorite(1, 1, 2))
    assert sorted(collect_tuples(table.read(), "property_id")) == [(1,), (3,)]
    store.truncate_tables()
    assert collect_tuples(
        load(store, "monday", make_favorite(1, 1, 2)).loaded(), "favorite_id"
    ) == [(1,)]


@pytest.fixture
def log(spark, tmp_path) -> Table:
    """Return a table partitioned by month, with a different file layout in each partition.

    January has one small file, February has several small files, March has one oversized
    file, and April has files that are already near the target size.
    """

    def make_month_df(month: int, start: int, stop: int):
        timestamp_expr = f"make_timestamp_ntz(2024, {month}, 1, 0, 0, 0) AS at"
        text_expr = "sha2(string(id), 256) AS text"
        return spark.range(start, stop, 1, 1).selectExpr(
            "id", timestamp_expr, text_expr
        )

    table = Table(
        spark,
        str(tmp_path / "log"),
        make_month_df(1, 0, 0).schema,
        PartitionSpec("at", "month"),
    )
    table.append(make_month_df(1, 0, 5).union(make_month_df(2, 5, 10)), "a")
    table.append(make_month_df(2, 10, 15).union(make_month_df(3, 15, 10_000)), "b")
    table.append(make_month_df(4, 10_000, 11_000), "c")
    table.append(make_month_df(4, 11_000, 12_000), "d")
    return table


def test_compaction_resizes_files_and_skips_already_compact_partitions(log):
    paths_before = get_input_paths(log.read())
    expected_rows = sorted(collect_tuples(log.read()))
    compact(log, target_bytes=100_000)
    paths_after = get_input_paths(log.read())
    assert sorted(path.parent.name[-2:] for path in paths_before & paths_after) == [
        "01",
        "04",
        "04",
    ]
    assert (
        sorted(collect_tuples(log.read())) == expected_rows
        and log.read_commit("a").count() == 10
    )
    assert sum(path.parent.name.endswith("02") for path in paths_after) == 1
    sizes = [
        path.stat().st_size for path in paths_after if path.parent.name.endswith("03")
    ]
    assert len(sizes) > 3 and all(50_000 < size < 200_000 for size in sizes)
    assert log.read(Since("at", datetime(2024, 2, 1))).count() == len(expected_rows) - 5
    assert log.read_filed([202401, 202402], except_label="a").count() == 5

    superseded_paths = [Path(path) for path in log.superseded_paths()]
    superseded_files = {
        path
        for path in paths_before | paths_after
        if any(map(path.is_relative_to, superseded_paths))
    }
    assert superseded_files == paths_before - paths_after
    all_paths = sorted(Path(log.path).rglob("*"))
    compact(log, target_bytes=100_000)
    assert sorted(Path(log.path).rglob("*")) == all_paths
    compact(log)
    log.free_own_superseded()
    assert [stats.n_files for stats in get_folder_stats(log).values()] == [1] * 4
    assert sorted(collect_tuples(log.read())) == expected_rows and sorted(
        log.labels("")
    ) == list("abcd")


def test_compaction_splits_unpartitioned_table_by_range_only_when_oversized(log):
    log.replace_divided(log.read().coalesce(1), None)
    paths_before = get_input_paths(log.read())
    compact(log)
    assert (
        get_input_paths(log.read()) == paths_before and len(log.history().commits) == 1
    )
    compact(log, target_bytes=200_000)
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in get_input_paths(log.read())
    ]
    assert len(ids_per_file) > 2 and sum(sorted(ids_per_file), []) == list(
        range(12_000)
    )


def test_failed_compaction_leaves_table_unchanged_and_retry_succeeds(log, monkeypatch):
    paths_before = get_input_paths(log.read())
    original_write = Table._write

    def failing_write(table, df, *args):
        original_write(table, df.filter("id <> 11500 OR raise_error('stop')"), *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(Table, "_write", failing_write)
        compact(log)
    log.free_own_superseded()
    assert get_input_paths(log.read()) == paths_before and log.read().count() == 12_000
    compact(log)
    assert (
        len(get_input_paths(log.read())) == 4
        and log.read().distinct().count() == 12_000
    )
    assert not any(re.search("/rows", path) for path in log.superseded_paths())
