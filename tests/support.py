"""Test data builders and plain-Python reference implementations for verifying jobs.

All accounts, credentials and messages built here are synthetic test data.
"""

from __future__ import annotations

import json
import math
import re
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gablework.schema import TABLES, TableSpec
from gablework.sources.store import Store
from gablework.sources.table import Table

NOW = datetime(2024, 2, 15, 12)
EARLIER = datetime(2024, 2, 1, 9)

_SCHEMAS = {spec.name: spec.schema for spec in TABLES}
_SCHEMAS |= {spec.delivery: spec.delivery_schema for spec in TABLES}
_ACCENTS = str.maketrans("ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖŠÙÚÛÜÝŽ", "AAAAAACEEEEIIIINOOOOOSUUUUYZ")


def make_user(user_id, username=None, email=None, **overrides) -> dict:
    return {
        "user_id": user_id,
        "username": f"user{user_id}" if username is None else username,
        "email": f"user{user_id}@example.com" if email is None else email,
        "password_hash": "made-up",
        "phone_number": None,
        "created_at": datetime(2020, 1, 1),
    } | overrides


def make_listing(property_id, owner_id=1, **overrides) -> dict:
    return {
        "property_id": property_id,
        "owner_id": owner_id,
        "address": f"{property_id} Oak",
        "city": "Tartu",
        "state": "Tartu",
        "zipcode": None,
        "price": 50_000,
        "description": None,
        "bedrooms": 2,
        "bathrooms": 1,
        "sqft": 700,
        "listing_at": datetime(2023, 1, 1),
        "status": "active",
        "property_type": "house",
    } | overrides


def make_image(img_id, property_id=1, img_order=1, **overrides) -> dict:
    return {
        "img_id": img_id,
        "property_id": property_id,
        "img_url": f"https://img.example/{img_id}",
        "img_order": img_order,
        "alt_text": None,
    } | overrides


def make_favorite(favorite_id, user_id=1, property_id=1, created_at=EARLIER) -> dict:
    return {
        "favorite_id": favorite_id,
        "user_id": user_id,
        "property_id": property_id,
        "created_at": created_at,
    }


def make_inquiry(
    inquiry_id, user_id=1, property_id=1, inquiry_at=EARLIER, **overrides
) -> dict:
    return {
        "inquiry_id": inquiry_id,
        "user_id": user_id,
        "property_id": property_id,
        "agent_id": None,
        "message": "Is it free?",
        "phone_number": None,
        "inquiry_at": inquiry_at,
    } | overrides


def offer(row: dict, batch_id: int | None = None) -> dict:
    """Convert a row to the delivery schema. Its id becomes ``seq`` and the default ``batch_id``."""
    (_, seq), *values = row.items()
    return {
        "seq": seq,
        "batch_id": seq if batch_id is None else batch_id,
        **dict(values),
    }


def table_names() -> list[str]:
    return list(_SCHEMAS)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(_SCHEMAS[table_name])), path
    )


def write_tables(export_dir: Path, **rows: list[dict]) -> str:
    """Write an export with all ten tables and return its path. Omitted tables are empty."""
    for name in _SCHEMAS:
        write_rows(export_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(export_dir)


def read_rows(export_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(export_dir / f"{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]


def sort_by_id(rows: Iterable[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: next(iter(row.values())))


def read_stored_rows(spark, root: str, spec: TableSpec) -> list[dict]:
    return sort_by_id(collect_dicts(Store(spark, root).read(spec)))


def read_published_rows(spark, path: str) -> list[dict]:
    return collect_dicts(Table(spark, path).read())


def run_sql(export_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in _SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    for actual_col, expected_col in zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    ):
        expected_values = expected_col.to_pylist()
        if pa.types.is_floating(expected_col.type):
            expected_values = [
                None if v is None else pytest.approx(v, rel=1e-9)
                for v in expected_values
            ]
        assert actual_col.to_pylist() == expected_values


def assert_uniform_distribution(values: Iterable, num_bins: int) -> None:
    """Assert ``num_bins`` distinct values occur equally often, within six standard deviations."""
    counts = Counter(values)
    mean = counts.total() / num_bins
    assert len(counts) == num_bins
    assert all(
        abs(n - mean) <= 6 * math.sqrt(mean * (1 - 1 / num_bins))
        for n in counts.values()
    )


def fold(text: str) -> str:
    return text.rstrip(" ").replace("ß", "s").upper().translate(_ACCENTS)


def is_valid(spec: TableSpec, row: dict) -> bool:
    for column in spec.value_columns:
        value = row[column.name]
        if value is None:
            if column.required:
                return False
        elif (
            (column.max_chars and len(value) > column.max_chars)
            or (column.max_bytes and len(value.encode()) > column.max_bytes)
            or (column.bounds and not column.bounds[0] <= value <= column.bounds[1])
            or (column.choices and fold(value).lower() not in column.choices)
        ):
            return False
    match spec.name:
        case "users":
            return (row["username"] + row["email"]).strip(" ") != ""
        case "property_images":
            return row["img_order"] > 0
        case "inquiries":
            return ((row["message"] or "") + (row["phone_number"] or "")).strip(
                " "
            ) != ""
    return True


def simulate_row_by_row_load(
    spec: TableSpec, tables: dict[str, list[dict]]
) -> tuple[list[dict], dict]:
    """Simulate inserting a delivery row by row. Return the new rows and the outcome per ``seq``."""
    incoming = sorted({row["seq"]: row for row in tables[spec.delivery]}.items())
    parent_ids = {
        key.column: {None, *(row[key.parent.key] for row in tables[key.parent.name])}
        for key in spec.enforced_keys
    }

    def passes_validation(row: dict) -> bool:
        return is_valid(spec, row) and all(
            row[name] in ids for name, ids in parent_ids.items()
        )

    def get_unique_keys(row: dict) -> list[tuple]:
        return [
            (
                key.name,
                *(
                    fold(v) if isinstance(v, str) else v
                    for v in map(row.get, key.columns)
                ),
            )
            for key in spec.unique_keys
        ]

    existing_keys = {key for row in tables[spec.name] for key in get_unique_keys(row)}
    invalid_batch_ids = {
        row["batch_id"] for _, row in incoming if not passes_validation(row)
    }
    max_id = max((row[spec.key] for row in tables[spec.name]), default=0)
    inserted_rows, outcomes = [], {}
    for seq, row in incoming:
        if not passes_validation(row):
            outcomes[seq] = "invalid"
        elif conflicts := [
            key[0] for key in get_unique_keys(row) if key in existing_keys
        ]:
            outcomes[seq] = f"{conflicts[0]}_taken"
        elif not spec.unique_keys and row["batch_id"] in invalid_batch_ids:
            outcomes[seq] = "batch_refused"
        else:
            outcomes[seq] = "accepted"
            existing_keys.update(get_unique_keys(row))
            values = {
                column.name: (
                    fold(row[column.name]).lower()
                    if column.choices
                    else row[column.name]
                )
                for column in spec.value_columns
            }
            inserted_rows.append({spec.key: max_id + len(inserted_rows) + 1, **values})
    return inserted_rows, outcomes


def collect_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return its physical plan nodes with their metrics populated."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        nodes.append(node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def sum_metric(nodes: list, pattern: str, metric_name: str) -> int:
    """Sum a metric over nodes from ``collect_plan_nodes`` whose description matches ``pattern``."""
    matching_nodes = [
        node for node in nodes if re.search(pattern, node.simpleString(100))
    ]
    return sum(node.metrics().apply(metric_name).value() for node in matching_nodes)


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute ``df`` and return the column names and row count of each shuffle."""
    return [
        (
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in collect_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]


@contextmanager
def counting_rows(spark) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` by tasks in the block, using a Spark event log."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    counts = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield counts
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "block").read_bytes().splitlines())
        for task_metrics in filter(
            None, (event.get("Task Metrics") for event in events)
        ):
            counts["read"] += task_metrics["Input Metrics"]["Records Read"]
            counts["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


@contextmanager
def stopping_after_write(path: str) -> Iterator[None]:
    """Inject and expect a failure right after a commit to the table whose path ends in ``path``."""
    original_commit = Table._commit

    def commit_then_fail(table: Table, *args) -> None:
        original_commit(table, *args)
        if table.path.endswith(f"/{path}"):
            raise OSError("power cut")

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(Exception, match="power cut"),
    ):
        patch.setattr(Table, "_commit", commit_then_fail)
        yield
