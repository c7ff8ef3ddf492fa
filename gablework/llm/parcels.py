"""Shuffle many tiny records (e.g. one per word) as a few binary batches ("parcels"), not rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from gablework.llm.arrays import blocks, find_run_starts

PARCEL_SCHEMA = "address bigint, payload binary"


@dataclass(frozen=True)
class RecordPartitioner:
    """Partitions records with the given NumPy ``fields`` into ``buckets`` groups.

    Records in a parcel are byte-transposed (all first bytes, then all second bytes, and so on) so
    that low-entropy bytes compress well in the shuffle. A sender splits its records into at most
    ``fan_out`` parcels; with more buckets, extra shuffle stages are used to keep parcels large.
    Routing depends only on a record's bucket, and intermediate stages hold one block of parcels in
    memory at a time.
    """

    fields: dict[str, str]
    buckets: int
    fan_out: int = 1024

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes uniformly to buckets, using only the high 32 bits."""
        return ((hashes >> 32) * self.buckets) >> 32

    def pack(self, bucket: np.ndarray, **values: np.ndarray) -> pa.Table:
        """Serialize records into rows of ``PARCEL_SCHEMA``."""
        records = np.empty(len(bucket), self._layout)
        for name, column in {"bucket": bucket, **values}.items():
            records[name] = column
        return self._split(records, self._spans[0])

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Run any intermediate shuffle stages and return the parcels grouped by bucket."""
        for buckets_per_parcel in self._spans[1:]:
            parcels = self._relay(parcels, buckets_per_parcel)
        return parcels.groupBy("address")

    def unpack(self, parcels: pa.Table | pa.RecordBatch) -> np.ndarray:
        record_size = self._layout.itemsize
        payloads = [b"", *(payload.as_buffer() for payload in parcels["payload"])]
        byte_planes = np.hstack(
            [np.frombuffer(p, np.uint8).reshape(record_size, -1) for p in payloads]
        )
        return np.ascontiguousarray(byte_planes.T).ravel().view(self._layout)

    @property
    def _layout(self) -> np.dtype:
        return np.dtype([*self.fields.items(), ("bucket", "<u4")])

    @property
    def _spans(self) -> list[int]:
        """The number of buckets per parcel at each shuffle stage."""
        spans = [-(-self.buckets // self.fan_out)]
        while spans[-1] > 1:
            spans.append(-(-spans[-1] // self.fan_out))
        return spans

    def _relay(self, parcels: DataFrame, buckets_per_parcel: int) -> DataFrame:
        def repack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "payload"):
                yield from self._split(
                    self.unpack(block), buckets_per_parcel
                ).to_batches()

        partitioned = parcels.repartition("address").sortWithinPartitions("address")
        return partitioned.mapInArrow(repack_partition, PARCEL_SCHEMA)

    def _split(self, records: np.ndarray, buckets_per_parcel: int) -> pa.Table:
        """Serialize records into one parcel per ``buckets_per_parcel`` consecutive buckets."""
        address = (records["bucket"] // buckets_per_parcel).astype(
            np.min_scalar_type(self.buckets // buckets_per_parcel)
        )
        order = np.argsort(address, kind="stable")
        records = records.take(order)
        run_starts = find_run_starts(address[order])
        parcel_addresses = address[order[run_starts]].astype(np.int64)
        record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
        payloads = [
            chunk.T.tobytes() for chunk in np.split(record_bytes, run_starts)[1:]
        ]
        return pa.table(
            {"address": parcel_addresses, "payload": pa.array(payloads, pa.binary())}
        )
