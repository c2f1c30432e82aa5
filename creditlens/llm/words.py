"""Hashes of words and word n-grams for whole batches of texts at once.

A word is a run of bytes other than separators, with A-Z lower-cased. Separators
are ASCII white space or, if asked for, everything in ASCII but letters and digits.
Texts are joined into one buffer and hashed with array arithmetic, so a task
spends a few nanoseconds per byte and keeps one buffer of `BUFFER_BYTES` (or of
one longer text) in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BUFFER_BYTES = 1 << 19
# Rows of a batch that are taken out of Arrow at a time.
SLICE_ROWS = 1000

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([code < 0x80 and not chr(code).isalnum() for code in range(256)])
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, BUFFER_BYTES)
_INVERSES = _powers(_BASE_INVERSE, BUFFER_BYTES)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit code over the whole result."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def distinct(codes: np.ndarray) -> np.ndarray:
    """The codes in order, each once."""
    codes = np.sort(codes)
    return codes[np.append(True, codes[1:] != codes[:-1])] if len(codes) else codes


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `SLICE_ROWS`, which bounds a task's Python memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)
        pa.default_memory_pool().release_unused()


def buffers(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in runs of about `BUFFER_BYTES`, each with its first position."""
    first, held, size = 0, [], 0
    for position, text in enumerate(texts):
        encoded = (text or "").encode("utf-8", "replace")
        if held and size + len(encoded) >= BUFFER_BYTES:
            yield first, held
            first, held, size = position, [], 0
        held.append(encoded)
        size += len(encoded) + 1
    if held:
        yield first, held


def word_codes(
    texts: list[bytes], separators: np.ndarray = WHITE_SPACE, longest: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit code of every word, and the bounds of each text's words.

    The words of text i are `codes[bounds[i]:bounds[i + 1]]`. With `longest`, only
    the first so many bytes of each word count.
    """
    global _POWERS, _INVERSES
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if len(data) >= len(_POWERS):
        _POWERS, _INVERSES = _powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if longest:
        ends = np.minimum(ends, starts + longest)
    totals = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _POWERS[: len(data)], out=totals[1:])
    codes = mix((totals[ends] - totals[starts]) * _INVERSES[starts])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return codes, np.searchsorted(starts, text_starts)


def gram_codes(codes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Code of the words at `offsets` from each position that has them all.

    (0, 1, 2) gives trigrams, (0, 2) pairs with one word skipped.
    """
    count = max(0, len(codes) - max(offsets))
    total = np.full(count, len(offsets), np.uint64)
    for offset in offsets:
        total = total * _GRAM_BASE + codes[offset : offset + count]
    return mix(total)
