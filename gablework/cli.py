"""Command-line interface. Unlike jobs, commands that modify a store do so in place."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gablework.catalog import JOBS
from gablework.functions.clock import utc_now
from gablework.functions.draws import DEFAULT_SEED
from gablework.plans.loading.load import load_store
from gablework.plans.maintenance.archive import archive_store, build_archive_report
from gablework.plans.maintenance.layout import (
    compact_tables,
    build_compaction_report,
    describe_partitions,
    partition_tables,
    compute_table_stats,
)
from gablework.plans.maintenance.lifecycle import truncate_store
from gablework.plans.maintenance.reconcile import reconcile
from gablework.plans.maintenance.restore import restore_store
from gablework.plans.maintenance.transfer import dump_store, pull_store, push_store
from gablework.plans.quality.audit import audit_store
from gablework.plans.reports.ad_hoc import ad_hoc_sql
from gablework.plans.reports.batch import publish_reports
from gablework.plans.seeding.database import FULL_SIZE, TableSizes, seed_store
from gablework.plans.seeding.growth import grow_store
from gablework.plans.seeding.single_tables import hash_config
from gablework.schema import TABLES, USERS
from gablework.session import build_session
from gablework.sources.compaction import TARGET_FILE_BYTES
from gablework.sources.jdbc import Database
from gablework.sources.store import Store
from gablework.sources.table import resolve_output_folder, publish

_PROFILES = {"equal": TableSizes.equal, "proportional": TableSizes.proportional}
_MAX_DISPLAY_ROWS = 50
# Read credentials from environment variables so other users on the host can't see them.
_CREDENTIAL_ENV_VARS = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}

Command = Callable[[Store, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gablework").setLevel(logging.INFO)
    return (
        options.command(Store(build_session(options.master), options.store), options)
        or 0
    )


def _create(store: Store, options: argparse.Namespace) -> None:
    """Create the five tables and optionally populate them from an export."""
    store.create_tables()
    if options.source:
        store.import_tables(Store(store.spark, options.source))
    _show(store.id_ranges())


def _seed(store: Store, options: argparse.Namespace) -> None:
    """Seed an empty store with synthetic rows. Rerun to resume after an interruption."""
    now = options.now or store.first_time(USERS, "seed")
    seed_store(store, _PROFILES[options.profile](options.listings), options.seed, now)
    _show(store.id_ranges())


def _reseed(store: Store, options: argparse.Namespace) -> None:
    """Truncate a store's tables and seed them with synthetic rows."""
    store.truncate_tables()
    _seed(store, options)


def _grow(store: Store, options: argparse.Namespace) -> None:
    """Append synthetic rows. Rerun to resume after an interruption, or change --seed to add more."""
    sizes = _PROFILES[options.profile](options.listings)
    now = options.now or store.first_time(
        USERS, f"grow-{hash_config((sizes, options.seed))}"
    )
    grow_store(store, sizes, options.seed, now)


def _clear(store: Store, options: argparse.Namespace) -> None:
    """Truncate the five tables."""
    _show(truncate_store(store).orderBy("clear_order"))


def _load(store: Store, options: argparse.Namespace) -> None:
    """Validate the incoming data in a directory and append it to the five tables."""
    load_store(store, options.incoming, options.now, options.delivery)


def _push(store: Store, options: argparse.Namespace) -> None:
    """Copy the five tables into a relational database."""
    push_store(store, _get_database(store, options))


def _pull(store: Store, options: argparse.Namespace) -> None:
    """Overwrite the five tables with data from a relational database."""
    pull_store(_get_database(store, options), store)


def _dump(store: Store, options: argparse.Namespace) -> None:
    """Export the schema and data of the five tables as a SQL dump."""
    dump_store(store, options.dump)


def _restore(store: Store, options: argparse.Namespace) -> None:
    """Overwrite the five tables with the rows from a SQL dump that satisfy all constraints."""
    restore_store(options.dump, store)
    _show(store.id_ranges())


def _reconcile(store: Store, options: argparse.Namespace) -> None:
    """Sync a store with a newer snapshot and save the change log."""
    changes_dir = resolve_output_folder(store.spark, options.output, "changes")
    changes_df = reconcile(store, Store(store.spark, options.newer), changes_dir)
    _show(
        changes_df.groupBy("table_name", "change")
        .count()
        .orderBy("table_name", "change")
    )


def _partition(store: Store, options: argparse.Namespace) -> None:
    """Partition the tables by status and month. Later writes use the same partitioning."""
    partition_tables(Store(store.spark, options.source or store.root), store)
    _show(describe_partitions(store).orderBy("table_name", "partition_name"))


def _compact(store: Store, options: argparse.Namespace) -> None:
    """Compact the small files left by loads. Rerun to resume after an interruption."""
    stats_before = compute_table_stats(store)
    compact_tables(store, options.file_bytes)
    _show(build_compaction_report(stats_before, store).orderBy("table_name"))


def _superseded(store: Store, options: argparse.Namespace) -> None:
    """List the paths that new readers no longer need, for a retention policy to remove."""
    for spec in TABLES:
        for path in store.table(spec).superseded_paths():
            print(path)


def _archive(store: Store, options: argparse.Namespace) -> None:
    """Move rows older than a cutoff to an archive, unless a retained row references them."""
    archive = Store(store.spark, options.archive)
    archive_store(store, archive, options.cutoff)
    report_df = build_archive_report(store, archive, options.cutoff)
    _show(
        report_df.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def _audit(store: Store, options: argparse.Namespace) -> int:
    """Check all constraints; exit with status 1 if any is violated."""
    audit = audit_store(
        store, resolve_output_folder(store.spark, options.output, "audit")
    )
    _show(
        audit.violations.groupBy("table_name", "rule")
        .count()
        .orderBy("table_name", "rule")
    )
    return 0 if audit.passed else 1


def _report(store: Store, options: argparse.Namespace) -> int:
    """Run the six standard reports; exit with status 1 if any fails."""
    output_dir = resolve_output_folder(store.spark, options.output, "reports")
    runs = publish_reports(
        store.spark, store.root, output_dir, options.now or utc_now()
    )
    for run in runs:
        print(
            f"{run.report.name}: {run.error or f'{run.row_count} rows'} ({run.seconds:.2f} s)"
        )
        if run.rows is not None:
            _show(run.rows.orderBy("row_no"))
    return 0 if all(run.error is None for run in runs) else 1


def _sql(store: Store, options: argparse.Namespace) -> None:
    """Run a SQL statement against the five tables."""
    _output_results(ad_hoc_sql(store.spark, store.root, options.statement), options)


def _run(store: Store, options: argparse.Namespace) -> None:
    """Run a job from the catalog."""
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    cli_args = {"output": options.output, "now": options.now or utc_now()}
    job_kwargs = {name: value for name, value in cli_args.items() if name in job_params}
    _output_results(job(store.spark, store.root, **job_kwargs), options)


def _get_database(store: Store, options: argparse.Namespace) -> Database:
    credentials = {
        name: os.environ[key]
        for name, key in _CREDENTIAL_ENV_VARS.items()
        if key in os.environ
    }
    return Database(store.spark, options.url, credentials, options.connections)


def _output_results(rows: DataFrame, options: argparse.Namespace) -> None:
    _show(publish(rows, options.save) if options.save else rows)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "incoming": {"help": "the folder that holds the deliveries"},
        "--delivery": {
            "help": "a name that tells this delivery from an earlier, equal one"
        },
        "dump": {"help": "the folder of a SQL dump"},
        "newer": {"help": "the store to catch up with"},
        "archive": {"help": "the store that receives the old rows"},
        "cutoff": {"type": datetime.fromisoformat, "help": "a UTC time"},
        "--file-bytes": {
            "type": int,
            "default": TARGET_FILE_BYTES,
            "help": "default: %(default)s",
        },
        "url": {
            "help": "a JDBC URL; the login is taken from $JDBC_USER and $JDBC_PASSWORD"
        },
        "--connections": {"type": int, "default": 8, "help": "default: %(default)s"},
        "statement": {"help": "a Spark SQL statement"},
        "job": {"choices": JOBS, "metavar": "job", "help": "one of: %(choices)s"},
        "--source": {"help": "an export or store to import"},
        "--listings": {
            "type": int,
            "default": FULL_SIZE,
            "help": "default: %(default)s",
        },
        "--profile": {
            "choices": _PROFILES,
            "default": "equal",
            "help": "the other tables' sizes",
        },
        "--seed": {
            "type": int,
            "default": DEFAULT_SEED,
            "help": "default: %(default)s",
        },
        "--now": {
            "type": datetime.fromisoformat,
            "help": "a UTC time; default: the clock",
        },
        "--output": {
            "help": "where the job writes; default: a new folder in the working space"
        },
        "--save": {"help": "a folder in which to publish the whole result"},
    }
    seed_args = ("--listings", "--profile", "--seed", "--now")
    commands: dict[str, tuple[Command, tuple[str, ...]]] = {
        "create": (_create, ("--source",)),
        "seed": (_seed, seed_args),
        "reseed": (_reseed, seed_args),
        "grow": (_grow, seed_args),
        "clear": (_clear, ()),
        "load": (_load, ("incoming", "--now", "--delivery")),
        "push": (_push, ("url", "--connections")),
        "pull": (_pull, ("url", "--connections")),
        "dump": (_dump, ("dump",)),
        "restore": (_restore, ("dump",)),
        "reconcile": (_reconcile, ("newer", "--output")),
        "partition": (_partition, ("--source",)),
        "compact": (_compact, ("--file-bytes",)),
        "superseded": (_superseded, ()),
        "archive": (_archive, ("archive", "cutoff")),
        "audit": (_audit, ("--output",)),
        "report": (_report, ("--output", "--now")),
        "sql": (_sql, ("statement", "--save")),
        "run": (_run, ("job", "--output", "--now", "--save")),
    }
    parser = argparse.ArgumentParser(prog="gablework")
    parser.add_argument(
        "--master", help="a Spark master URL, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("store", help="the folder that holds the five tables")
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
