"""Helpers for replaying stored tables as streams and processing micro-batches exactly once."""

from __future__ import annotations

import math
import posixpath
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gablework.operators.frames import union_all
from gablework.operators.sizing import MEGABYTE, tasks_for
from gablework.operators.validation import join_validation_results
from gablework.session import ROCKSDB_STATE_CONF
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.table import Table

PORTIONS = 3

_start_lock = threading.Lock()


def build_batch_writer(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``batch_handler`` with each micro-batch and its label.

    A batch replayed after a restart gets the same label, so labelled writes are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, f"stream-{query_id}.{batch_id}")

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def deduplicate_across_batches(
    batch_df: DataFrame, label: str, *sinks: Table
) -> DataFrame:
    """Deduplicate a batch and drop rows that earlier batches of its stream wrote to ``sinks``.

    Duplicates are looked up in the sinks, so no streaming state accumulates. Sink files are
    skipped unless they overlap the batch's ``seq`` range.
    """
    label_prefix = label.rpartition(".")[0]
    min_seq, max_seq = batch_df.selectExpr(
        "coalesce(min(seq), 0)", "coalesce(max(seq), 0)"
    ).collect()[0]
    previous_df = union_all(
        table.read_labelled(label_prefix, except_label=label) for table in sinks
    )
    seen_df = previous_df.filter(f"seq BETWEEN {min_seq} AND {max_seq}").select("seq")
    return materialize(join_validation_results(batch_df, seen_df, "left_anti"))


def run_available_now(
    writer: DataStreamWriter, state_for: DataFrame | None = None
) -> None:
    """Process all currently available data, then stop.

    For a stateful query, ``state_for`` is the table used to estimate the size of the state.
    """
    with nullcontext() if state_for is None else _state_store_config(state_for):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replay_as_stream(
    table: DataFrame, landing_dir: str, n_batches: int = PORTIONS
) -> DataFrame:
    """Replay a stored table as a stream with the same schema, in about ``n_batches`` batches.

    A table with enough files in a single directory is streamed in place. Otherwise it is first
    repartitioned and written to ``landing_dir``.
    """
    spark, files = table.sparkSession, table.inputFiles()
    if (
        len(files) < max(n_batches, 2)
        or len({posixpath.dirname(file) for file in files}) > 1
    ):
        landing_table = Table(spark, landing_dir, table.schema)
        n_partitions = n_batches * math.ceil(tasks_for(table, MEGABYTE) / 2)
        landing_table.append(
            table.repartitionByRange(n_partitions, table.columns[0]), label="replay"
        )
        files = landing_table.read().inputFiles()
    reader = spark.readStream.schema(table.schema)
    reader = reader.option("maxFilesPerTrigger", math.ceil(len(files) / n_batches))
    return reader.parquet(unquote(posixpath.dirname(files[0])))


def replay_in_order(
    incoming_df: DataFrame,
    landing_dir: str,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
    n_batches: int = PORTIONS,
) -> None:
    """Write rows to ``landing_dir`` in ascending ``seq`` ranges, draining the stream after each."""
    spark = incoming_df.sparkSession
    min_seq, max_seq = incoming_df.selectExpr(
        "coalesce(min(seq), 0)", "coalesce(max(seq), 0)"
    ).collect()[0]
    range_size = (max_seq - min_seq) // n_batches + 1
    for start in range(min_seq, max_seq + 1, range_size):
        batch_df = incoming_df.filter(
            f"seq BETWEEN {start} AND {min(start + range_size - 1, max_seq)}"
        )
        Table(spark, landing_dir, incoming_df.schema).append(
            batch_df, label=f"from-{start}"
        )
        run_available_now(
            writer_factory(
                spark.readStream.schema(incoming_df.schema).parquet(f"{landing_dir}/*")
            )
        )


@contextmanager
def _state_store_config(table: DataFrame) -> Iterator[None]:
    """Temporarily configure the state store and size the shuffle partitions for ``table``.

    A query's state store and partition count are fixed permanently when it first starts.
    """
    conf = table.sparkSession.conf
    with _start_lock:
        settings = {
            name: conf.get(name, None) or value
            for name, value in ROCKSDB_STATE_CONF.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(tasks_for(table, 4 * MEGABYTE))
        original_settings = {name: conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
