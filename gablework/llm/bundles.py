"""Read and write bundles of keyed records in the Zstandard seekable format.

    frame | frame | ... | directory | seek table

Each frame holds a batch of complete records and is compressed independently. The directory stores
each record's frame index and its offset and length within that frame; the seek table stores the
frame sizes. Both are skippable frames, so any Zstandard decoder decompresses a bundle to just its
concatenated records.
"""

from __future__ import annotations

import io
import json
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Seekable format magic numbers for the seek table frame and the file footer.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
# The directory uses another of the 16 magic numbers reserved for skippable frames.
DIRECTORY_MAGIC = 0x184D2A50

# Skippable frame header (magic, size) or seek table entry (compressed size, decompressed size).
_UINT32_PAIR_FORMAT = "<II"
# Seek table footer: frame count, flags and magic number.
_FOOTER_FORMAT = "<IBI"


def pack_bundles(
    records: Iterable[tuple[tuple, bytes]], frame_bytes: int, bundle_bytes: int
) -> Iterator[bytes]:
    """Pack ``(key, data)`` records into bundles without splitting any record.

    A frame is flushed once it reaches ``frame_bytes`` of uncompressed data, and a bundle once it
    reaches ``bundle_bytes`` of compressed data.
    """
    compress = zstandard.ZstdCompressor(write_checksum=True).compress

    def serialize_bundle() -> bytes:
        directory_frame = _pack_skippable_frame(
            DIRECTORY_MAGIC, compress(json.dumps(directory).encode())
        )
        frame_sizes = zip(map(len, [*frames, directory_frame]), [*raw_sizes, 0])
        entries = [struct.pack(_UINT32_PAIR_FORMAT, *entry) for entry in frame_sizes]
        seek_table = b"".join(entries) + struct.pack(
            _FOOTER_FORMAT, len(entries), 0, SEEKABLE_MAGIC
        )
        return b"".join(
            [
                *frames,
                directory_frame,
                _pack_skippable_frame(SEEK_TABLE_MAGIC, seek_table),
            ]
        )

    frames, raw_sizes, directory, bundle_size = [], [], [], 0
    for batch in _batch_by_size(records, frame_bytes):
        offsets = accumulate((len(data) for _, data in batch), initial=0)
        directory += [
            (*key, len(frames), next(offsets), len(data)) for key, data in batch
        ]
        frames.append(compress(b"".join(data for _, data in batch)))
        raw_sizes.append(next(offsets))
        if (bundle_size := bundle_size + len(frames[-1])) >= bundle_bytes:
            yield serialize_bundle()
            frames, raw_sizes, directory, bundle_size = [], [], [], 0
    if frames:
        yield serialize_bundle()


class BundleReader:
    """Random-access bundle reader that loads only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        table_end = file.seek(0, io.SEEK_END) - footer_size
        n_frames, _, magic = struct.unpack(
            _FOOTER_FORMAT,
            self._read(max(table_end, 0), footer_size).ljust(footer_size),
        )
        table_start = table_end - n_frames * struct.calcsize(_UINT32_PAIR_FORMAT)
        if magic != SEEKABLE_MAGIC or table_start < 0:
            raise ValueError(
                "A bundle doesn't end in a seek table; it may have been cut off."
            )
        entries = struct.iter_unpack(
            _UINT32_PAIR_FORMAT, self._read(table_start, table_end - table_start)
        )
        self._starts = list(accumulate((size for size, _ in entries), initial=0))

    def directory(self) -> list[list]:
        """Return ``[*key, frame, offset, length]`` for each record, in file order."""
        payload = self._stored_frame(len(self._starts) - 2)[
            struct.calcsize(_UINT32_PAIR_FORMAT) :
        ]
        return json.loads(zstandard.decompress(payload))

    def records(self, locations: Iterable[tuple[int, int, int]]) -> Iterator[bytes]:
        """Yield the records at the given ``(frame, offset, length)`` locations, in file order."""
        cached_frame, data = None, b""
        for frame, offset, length in sorted(locations):
            if frame != cached_frame:
                cached_frame = frame
                data = zstandard.decompress(self._stored_frame(frame))
            yield data[offset : offset + length]

    def _stored_frame(self, index: int) -> bytes:
        return self._read(
            self._starts[index], self._starts[index + 1] - self._starts[index]
        )

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)


def _batch_by_size(
    records: Iterable[tuple[tuple, bytes]], target_bytes: int
) -> Iterator[list]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        if (size := size + len(record[1])) >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_UINT32_PAIR_FORMAT, magic, len(payload)) + payload
