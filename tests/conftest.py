"""Shared fixtures: a Spark session, a dataset with edge cases, and job results on that dataset."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest

from gablework.catalog import JOBS
from gablework.operators import skew
from gablework.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import read_rows, table_names, write_tables

# Use a zone with daylight saving time so that any reliance on local time produces wrong results.
TIME_ZONE = "Europe/Tallinn"
JVM_OPTIONS = "-Xmx6g -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": TIME_ZONE,
        # Fail any plan that contains a cross join, even an intermediate one.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with pytest.MonkeyPatch.context() as env_patch:
        env_patch.setenv("TZ", TIME_ZONE)
        env_patch.setenv("_JAVA_OPTIONS", JVM_OPTIONS, prepend=" ")
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> dict[str, list[dict]]:
    """Return the sample export's rows by table name, with edge-case rows appended."""
    export_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return {
        name: read_rows(export_dir, name) + EDGE_CASE_ROWS.get(name, [])
        for name in table_names()
    }


@pytest.fixture(scope="session")
def marketplace(tmp_path_factory, tables) -> str:
    """Write ``tables`` to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("marketplace"), **tables)


@dataclass(frozen=True)
class JobRun:
    """A job's result and output directory."""

    result: pa.Table
    output: str

    @property
    def rows(self) -> list[dict]:
        return self.result.to_pylist()


@pytest.fixture(scope="session", autouse=True)
def run(request, spark, marketplace, tmp_path_factory):
    """Provide tests marked with ``runs`` with a job's ``JobRun`` on the marketplace dataset.

    Jobs this small mostly wait, so all jobs the selected tests need run concurrently up front.
    """
    output_root = tmp_path_factory.mktemp("outputs")
    marks = [
        mark for test in request.session.items for mark in test.iter_markers("runs")
    ]
    required_jobs = {name for mark in marks for name in mark.args}

    def run_job(name: str) -> JobRun:
        job, output = JOBS[name], str(output_root / name)
        kwargs = (
            {"output": output} if "output" in inspect.signature(job).parameters else {}
        )
        return JobRun(job(spark, marketplace, **kwargs).toArrow(), output)

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_job, name) for name in JOBS if name in required_jobs
        }
    return lambda name: futures[name].result()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths by disabling broadcast joins and lowering the skew threshold."""
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    monkeypatch.setattr(skew, "PROBE_SHARE", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
