"""Append source rows to a store with exactly-once semantics.

A load commits its ledger to a side table, then commits the accepted rows, all under the load's
label. If interrupted, rerunning the same call reuses the ledger and writes only the missing rows.
Other loads into the table are rejected until it completes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from gablework.functions.clock import EXPORT_TIME
from gablework.functions.rules import stored_value
from gablework.operators.frames import aggregate_by
from gablework.operators.validation import join_validation_results
from gablework.plans.loading.ledger import (
    LEDGER_SCHEMA,
    OnError,
    build_ledger,
    summarize_batches,
)
from gablework.schema import DEPENDENCY_LEVELS, TableSpec
from gablework.session import map_concurrently, run_concurrently
from gablework.sources.deliveries import (
    fingerprint_delivery,
    read_delivery_with_defaults,
)
from gablework.sources.scratch import scratch_scope
from gablework.sources.store import ID_BOUND_MARKER, Store
from gablework.sources.table import Table

log = logging.getLogger(__name__)

_REJECTED_BATCH_SCHEMA = (
    StructType()
    .add("batch_id", LongType())
    .add("offered_rows", LongType())
    .add("bad_rows", LongType())
    .add("broken_rules", StringType())
)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts by outcome and the first assigned ID, as recorded in a load's ledger."""

    offered_rows: int
    bad_rows: int
    skipped_rows: int
    loaded_rows: int
    first_id: int | None

    @property
    def last_id(self) -> int | None:
        return self.first_id + self.loaded_rows - 1 if self.loaded_rows else None


@dataclass(frozen=True)
class Load:
    """A resumable load of one delivery into one table. ``label`` must be unique to the delivery."""

    store: Store
    spec: TableSpec
    label: str

    def run(
        self,
        source_rows: DataFrame,
        on_error: OnError | None = None,
        parents: Store | None = None,
        commits: int = 1,
        stop_after: int | None = None,
    ) -> LoadCounts:
        """Start or resume loading ``source_rows``.

        By default, tables with unique keys skip individual rows and other tables reject whole
        batches. Foreign keys are validated against ``parents``, which defaults to the target store.
        Rows are split into ``commits`` equal chunks, and this call writes at most ``stop_after``.
        """
        on_error = on_error or (
            OnError.SKIP_ROW if self.spec.unique_keys else OnError.REFUSE_BATCH
        )
        ledgers = ledger_table(self.store, self.spec)
        is_resumed = ledgers.has_commit(self.label)
        if not is_resumed:
            if previous_label := ledgers.last_label():
                Load(self.store, self.spec, previous_label)._require_finished()
            with scratch_scope(self.store.spark):
                ledger = build_ledger(
                    source_rows, self.spec, self.store, parents or self.store, on_error
                )
                ledgers.append(ledger, self.label)

        counts, _ = run_concurrently(
            self.store.spark,
            lambda: self._append(source_rows, is_resumed, commits, stop_after),
            lambda: self._keep_rejected(source_rows, on_error),
        )
        log.info("Load %s into %s: %s", self.label, self.spec.name, counts)
        return counts

    def ledger(self) -> DataFrame:
        """Return the outcome of every source row."""
        return ledger_table(self.store, self.spec).read_commit(self.label)

    def loaded(self) -> DataFrame:
        """Read the rows this load has committed to the target table so far."""
        return self.store.table(self.spec).read_labelled(self.label + ID_BOUND_MARKER)

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their original values, outcome and reason."""
        return _get_rejected_rows_table(self.store, self.spec).read_commit(self.label)

    def refused_batches(self) -> DataFrame:
        """Return the rejected batches, each with the violations of its first invalid row."""
        return _get_rejected_batches_table(self.store, self.spec).read_commit(
            self.label
        )

    def _last_written_id(self) -> int | None:
        """Read the last written ID from commit labels, which later row changes don't affect."""
        prefix = self.label + ID_BOUND_MARKER
        labels = self.store.table(self.spec).labels(prefix)
        return max((int(label.removeprefix(prefix)) for label in labels), default=None)

    def _require_finished(self) -> None:
        """Raise if this load's ledger reserves IDs for rows that have not been written yet."""
        last_id = self.ledger().selectExpr("max(row_id)").collect()[0][0]
        if last_id != self._last_written_id() and last_id >= self.store.next_id(
            self.spec
        ):
            raise RuntimeError(
                f"Load {self.label} into {self.spec.name} must be finished first."
            )

    def _append(
        self,
        source_rows: DataFrame,
        is_resumed: bool,
        commits: int,
        stop_after: int | None,
    ) -> LoadCounts:
        ledger = self.ledger()
        count_exprs = [
            f"count_if(outcome = '{outcome}')"
            for outcome in ("bad", "skipped", "loaded")
        ]
        counts = LoadCounts(
            *ledger.selectExpr("count(*)", *count_exprs, "min(row_id)").collect()[0]
        )
        last_written_id = self._last_written_id() if is_resumed else None
        if last_written_id == counts.last_id:
            return counts

        next_id = counts.first_id if last_written_id is None else last_written_id + 1
        if is_resumed and self.store.next_id(self.spec) != next_id:
            raise RuntimeError(
                f"{self.spec.name} has changed since load {self.label} was stopped."
            )
        pending_ids = ledger.filter(f"row_id >= {next_id}").select("seq", "row_id")
        for last_id, seq_predicate in _plan_commit_ranges(pending_ids, counts, commits)[
            :stop_after
        ]:
            rows = join_validation_results(
                source_rows.filter(seq_predicate), pending_ids.filter(seq_predicate)
            )
            value_exprs = map(stored_value, self.spec.value_columns)
            rows = rows.selectExpr(f"row_id AS {self.spec.key}", *value_exprs)
            self.store.table(self.spec).append(
                rows, f"{self.label}{ID_BOUND_MARKER}{last_id}"
            )
        return counts

    def _keep_rejected(self, source_rows: DataFrame, on_error: OnError) -> None:
        rejected_entries = self.ledger().filter("row_id IS NULL")
        rejected_rows = join_validation_results(
            source_rows, rejected_entries.select("seq", "outcome", "reason")
        )
        _get_rejected_rows_table(self.store, self.spec).append(
            rejected_rows, self.label
        )
        if on_error is OnError.REFUSE_BATCH:
            rejected_batches = summarize_batches(rejected_entries).select(
                *_REJECTED_BATCH_SCHEMA.names
            )
            _get_rejected_batches_table(self.store, self.spec).append(
                rejected_batches, self.label
            )


def ledger_table(store: Store, spec: TableSpec) -> Table:
    """Return the side table that stores a table's ledgers, one commit per load."""
    return store.table(spec).side_table("ledger", LEDGER_SCHEMA)


def get_load_metadata_tables(store: Store, spec: TableSpec) -> list[Table]:
    """Return the side tables for ledgers, rejected rows and rejected batches."""
    return [
        get_table(store, spec)
        for get_table in (
            ledger_table,
            _get_rejected_rows_table,
            _get_rejected_batches_table,
        )
    ]


def load_store(
    store: Store,
    incoming_dir: str,
    now: datetime | None = EXPORT_TIME,
    delivery_name: str | None = None,
) -> dict[TableSpec, LoadCounts]:
    """Load the five deliveries in ``incoming_dir`` in dependency order, so foreign keys resolve.

    ``now`` is the default for missing timestamp columns; None uses the time the load first started.
    Deliveries are identified by a content fingerprint and loaded only once. To load identical rows
    as a separate delivery, pass a distinct ``delivery_name``.
    """
    spark = store.spark

    def load_table(spec: TableSpec) -> LoadCounts:
        label = fingerprint_delivery(spark, incoming_dir, spec) + (
            f"-{delivery_name}" if delivery_name else ""
        )
        source_rows = read_delivery_with_defaults(
            spark, incoming_dir, spec, now or store.first_time(spec, label)
        )
        return Load(store, spec, label).run(source_rows)

    counts = {}
    for level in DEPENDENCY_LEVELS:
        counts.update(zip(level, map_concurrently(spark, load_table, level)))
    return counts


def _get_rejected_batches_table(store: Store, spec: TableSpec) -> Table:
    return store.table(spec).side_table("refused_batches", _REJECTED_BATCH_SCHEMA)


def _get_rejected_rows_table(store: Store, spec: TableSpec) -> Table:
    schema = spec.delivery_schema.add("outcome", StringType()).add(
        "reason", StringType()
    )
    return store.table(spec).side_table("rejected", schema)


def _plan_commit_ranges(
    pending_ids: DataFrame, counts: LoadCounts, commits: int
) -> list[tuple[int, str]]:
    """Return each pending commit's last ID and a ``seq`` range predicate for data skipping."""
    if commits == 1:
        return [(counts.last_id, "true")]
    commit_index_expr = (
        f"(row_id - {counts.first_id}) * {commits} DIV {counts.loaded_rows}"
    )
    bounds = aggregate_by(
        pending_ids, [commit_index_expr], "max(row_id)", "min(seq)", "max(seq)"
    ).collect()
    return [
        (last_id, f"seq BETWEEN {min_seq} AND {max_seq}")
        for _, last_id, min_seq, max_seq in sorted(bounds)
    ]
