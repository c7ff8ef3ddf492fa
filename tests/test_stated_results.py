"""Tests that each job with a reference SQL query returns exactly that query's result."""

from __future__ import annotations

from pathlib import Path

import pytest

import gablework
from gablework.catalog import JOBS
from gablework.expected import load_expected_sql
from gablework.plans.reports.ad_hoc import INTEREST_BY_PROPERTY_TYPE
from tests.support import assert_same_table, run_sql

SQL_QUERY_NAMES = sorted(
    path.stem for path in Path(gablework.__file__).parent.rglob("*.sql")
)


@pytest.mark.parametrize(
    "job", [pytest.param(job, marks=pytest.mark.runs(job)) for job in SQL_QUERY_NAMES]
)
def test_job_matches_reference_sql(run, marketplace, job):
    expected = run_sql(marketplace, load_expected_sql(job))
    assert expected.num_rows > 0
    assert_same_table(run(job).result, expected)


@pytest.mark.parametrize(
    "job",
    [
        "archive_old_rows",
        "audit_database",
        "check_primary_keys",
        "check_unique_columns",
        "check_unique_composites",
        "load_favorites_skip_duplicates",
        "repair_image_slots",
    ],
)
def test_large_table_code_path_matches_reference_sql(
    spark, marketplace, as_if_large, job
):
    actual = JOBS[job](spark, marketplace).toArrow()
    assert_same_table(actual, run_sql(marketplace, load_expected_sql(job)))


@pytest.mark.runs("ad_hoc_sql")
def test_default_ad_hoc_query_matches_across_engines(run, marketplace):
    assert_same_table(
        run("ad_hoc_sql").result, run_sql(marketplace, INTEREST_BY_PROPERTY_TYPE)
    )


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
