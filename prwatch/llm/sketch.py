"""A count-min sketch of 64-bit keys, built in parts by tasks and merged by slices.

Each of the sketch's rows has ``2 ** width_bits`` cells. A task turns a bounded
chunk of keys into sparse pieces, one per slice of a row; the pieces meet by
slice, where their counts are added. What is kept of a merged cell is only
how many of the ``levels`` its count reaches, with one bit plane per binary
digit. Its size is therefore fixed by the parameters, whatever the corpus holds,
which is what makes it fit to broadcast. Counts are never too low. A sketch that is too
narrow for its corpus lets more keys through, but never loses one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

ROWS = 2
SLICE_BITS = 22
CHUNK_KEYS = 4_000_000
CELLS_PER_KEY = 6
PIECE_SCHEMA = pa.schema([("slice", pa.int32()), ("cells", pa.binary()), ("counts", pa.binary())])


def width_for(keys: int, max_width_bits: int, min_width_bits: int = 18) -> int:
    """Bits of row width for about six cells per key, within the two bounds."""
    return max(min_width_bits, min(max_width_bits, int(max(keys, 1) * CELLS_PER_KEY - 1).bit_length()))


def _cells(keys: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    return ((keys >> np.uint64(32 * row)) & np.uint64((1 << width_bits) - 1)).astype(np.uint32)


def _pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, as their high bytes are mostly zero."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pieces(keys: np.ndarray, width_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    slice_bits = min(SLICE_BITS, width_bits)
    slices = 1 << (width_bits - slice_bits)
    for row in range(ROWS):
        cells = np.sort(_cells(keys, row, width_bits))
        first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        counts = np.diff(np.append(first, len(cells)))
        cells = cells[first]
        edges = np.searchsorted(cells, (np.arange(slices + 1, dtype=np.uint64) << np.uint64(slice_bits)))
        for i in range(slices):
            a, b = edges[i], edges[i + 1]
            if a < b:
                local = cells[a:b] & np.uint32((1 << slice_bits) - 1)
                yield row * slices + i, _pack(np.diff(local, prepend=np.uint32(0))), _pack(counts[a:b])


def build(docs: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], width_bits: int,
          levels: tuple[int, ...] = (2,)) -> dict:
    """Sketch the keys that ``keys_of`` draws from the rows of ``docs`` and return it ready to broadcast.

    ``keys_of`` runs in the tasks and yields one array of distinct keys per
    document, so a cell counts documents. An empty table gives a sketch in
    which no key repeats.
    """
    slice_bits = min(SLICE_BITS, width_bits)
    digits = len(levels).bit_length()

    def sketch_part(batches):
        held: list[np.ndarray] = []
        size = 0

        def flush():
            columns = list(zip(*_pieces(np.concatenate(held), width_bits), strict=True))
            return pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, PIECE_SCHEMA, strict=True)],
                                   schema=PIECE_SCHEMA)

        for keys in keys_of(batches):
            if len(keys):
                held.append(keys)
                size += len(keys)
            if size >= CHUNK_KEYS:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    def merge(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, cells, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if i not in totals:
                    totals[i] = np.zeros(1 << slice_bits, np.uint32)
                totals[i][np.cumsum(_unpack(cells), dtype=np.uint32)] += _unpack(counts)
        for i, total in totals.items():
            reached = np.searchsorted(np.array(levels, np.uint32), total, side="right").astype(np.uint8)
            for digit in range(digits):
                bits = zstandard.ZstdCompressor(level=1).compress(np.packbits(reached >> digit & 1).tobytes())
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([digit], pa.int32()), pa.array([bits], pa.binary())],
                                      names=["slice", "digit", "bits"])

    slices = ROWS << (width_bits - slice_bits)
    merged = (docs.mapInArrow(sketch_part, "slice int, cells binary, counts binary")
              .repartition(min(slices, max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))), F.col("slice"))
              .mapInArrow(merge, "slice int, digit int, bits binary"))
    return {"width_bits": width_bits, "slice_bits": slice_bits, "digits": digits,
            "planes": {(r["slice"], r["digit"]): bytes(r["bits"]) for r in merged.collect()}}


def level_of(sketch: dict, keys: np.ndarray) -> np.ndarray:
    """How many of the levels each key's estimated count reaches (0: below the lowest)."""
    if "bits" not in sketch:
        sketch["bits"] = _expand(sketch)
    out = np.zeros(len(keys), np.uint8)
    left = np.arange(len(keys))
    for row in range(ROWS):
        cells = _cells(keys[left], row, sketch["width_bits"])
        byte, shift = cells >> np.uint32(3), np.uint8(7) - (cells & np.uint32(7)).astype(np.uint8)
        reached = np.zeros(len(left), np.uint8)
        for digit in range(sketch["digits"]):
            reached |= (sketch["bits"][digit, row][byte] >> shift & np.uint8(1)) << np.uint8(digit)
        out[left] = np.minimum(out[left], reached) if row else reached
        left = left[reached > 0]
    return out


def _expand(sketch: dict) -> np.ndarray:
    """Bit planes by level and row; done once per worker process, which keeps its copy of a broadcast."""
    slices = 1 << (sketch["width_bits"] - sketch["slice_bits"])
    bits = np.zeros((sketch["digits"], ROWS, slices, (1 << sketch["slice_bits"]) // 8), np.uint8)
    for (i, digit), data in sketch.pop("planes").items():
        bits[digit, i // slices, i % slices] = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return bits.reshape(sketch["digits"], ROWS, -1)
