"""Run the six standard reports as one batch job."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME
from gablework.operators.frames import records_frame, union_all
from gablework.plans.reports import standard
from gablework.session import map_concurrently
from gablework.sources.scratch import scratch_scope
from gablework.sources.table import resolve_output_folder, publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report definition, with the label and numeric columns to show in the summary."""

    name: str
    build: Callable[[SparkSession, str], DataFrame]
    label: str
    figure: str


@dataclass(frozen=True)
class ReportRun:
    """The result of a report run: the published ``rows`` on success, or ``error`` on failure."""

    report: Report
    seconds: float
    rows: DataFrame | None = None
    row_count: int | None = None
    error: str | None = None


def build_standard_reports(now: datetime) -> list[Report]:
    recent_inquiries = partial(standard.recent_inquiries, now=now)
    return [
        Report("cheapest_listings", standard.cheapest_listings, "address", "price"),
        Report(
            "listings_per_user", standard.listings_per_user, "username", "listing_count"
        ),
        Report("popular_cities", standard.popular_cities, "city", "listing_count"),
        Report("favorite_listings", standard.favorite_listings, "username", "price"),
        Report(
            "most_photographed", standard.most_photographed, "address", "image_count"
        ),
        Report("recent_inquiries", recent_inquiries, "username", "inquiry_id"),
    ]


def publish_reports(
    spark: SparkSession, data_dir: str, output: str, now: datetime
) -> list[ReportRun]:
    """Write each report to ``output``/<report name>, and the run log to ``output``/runs."""

    def run_report(report: Report) -> ReportRun:
        start_time = time.monotonic()
        try:
            with scratch_scope(spark):
                df = publish(report.build(spark, data_dir), f"{output}/{report.name}")
            return ReportRun(report, time.monotonic() - start_time, df, df.count())
        except Exception as error:
            log.exception("Report %s failed.", report.name)
            return ReportRun(report, time.monotonic() - start_time, error=str(error))

    runs = map_concurrently(spark, run_report, build_standard_reports(now))
    run_log = records_frame(
        spark,
        [(run.report.name, run.row_count, run.seconds, run.error) for run in runs],
        report="string",
        row_count="bigint",
        seconds="double",
        error="string",
    )
    publish(run_log, f"{output}/runs")
    return runs


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Publish the six standard reports and return a summary with one row per report row.

    A failed report is recorded with its error and does not block the others. The job itself
    fails only if every report fails.
    """
    runs = publish_reports(
        spark, data_dir, resolve_output_folder(spark, output, "reports"), now
    )
    if all(run.rows is None for run in runs):
        raise RuntimeError(f"Every report failed, the first with: {runs[0].error}")
    return union_all(
        run.rows.selectExpr(
            f"'{run.report.name}' AS report",
            "row_no",
            f"{run.report.label} AS label",
            f"bigint({run.report.figure}) AS figure",
        )
        for run in runs
        if run.rows is not None
    )
