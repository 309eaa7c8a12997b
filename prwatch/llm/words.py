"""Words, word hashes and n-gram hashes of texts, for code that runs inside Spark tasks.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``), which is exactly what ``bytes.split()`` returns on
UTF-8. Hashes are 64-bit and do not depend on the process, so tasks on
different machines agree.

A term is narrower: a maximal run of ASCII letters and digits and of all
non-ASCII characters, without case for A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

GRAM_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: What each byte of a text becomes in its terms: those between terms a space. Bytes from 0x80 on are parts of characters.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None, fold_ascii_case: bool = False) -> list[bytes]:
    """The text's words as UTF-8; a null text has none. Folding touches A-Z only."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    return (raw.lower() if fold_ascii_case else raw).split()


def terms_of(text: str | None) -> list[bytes]:
    """The text's terms as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in words), np.uint64, len(words))


def hash_grams(hashes: np.ndarray, n: int, factor: int = GRAM_FACTORS[0]) -> np.ndarray:
    """One hash per run of ``n`` consecutive words; empty when there are fewer than ``n``."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(size, np.uint64)
    mult = np.uint64(factor)
    for j in range(n):
        out *= mult
        out += hashes[j:j + size]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def column_rows(batches: Iterator[pa.RecordBatch], at_once: int = 256) -> Iterator[tuple]:
    """The rows of Arrow batches as plain tuples, in column order; only ``at_once`` rows are copied at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, at_once).columns), strict=True)


def batched(rows: Iterator[tuple], schema: pa.Schema, max_rows: int = 4096,
            max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Collect tuples into Arrow batches bounded by rows and by the bytes of their long values."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes, list, np.ndarray)))
        if len(held) >= max_rows or size >= max_bytes:
            yield _to_batch(held, schema)
            held, size = [], 0
    if held:
        yield _to_batch(held, schema)


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(list(c), type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
