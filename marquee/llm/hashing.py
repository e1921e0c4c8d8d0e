"""Vectorised hashing of text inside Arrow batches.

All functions work on the UTF-8 bytes of many texts at once. ``slices`` cuts a
text column into pieces of bounded size, so the arrays derived from a batch stay
small; a single longer text forms a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Letters, digits and every byte of a multi-byte character; the rest separates words.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
WORD_BYTES[128:] = True


def slices(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive pieces of a text column; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    start, rows = 0, len(column)
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))])
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(sizes, sizes[start] + PIECE_BYTES, "right")) - 1)
        piece = column.slice(start, stop - start)
        piece = pa.concat_arrays([pc.utf8_lower(piece) if lower else piece])
        offsets = np.frombuffer(piece.buffers()[1], np.int64)[piece.offset : piece.offset + len(piece) + 1]
        data = np.frombuffer(piece.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        yield start, data, offsets - offsets[0]
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:size], _powers[1][:size]


class RangeHasher:
    """Hashes of any byte ranges of one buffer, each in constant time.

    Two ranges with equal bytes get equal values wherever they start.
    """

    def __init__(self, data: np.ndarray):
        power, self._inverse = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * self._inverse[starts] + (stops - starts).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the maximal runs of true bytes; a run never crosses two texts."""
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    before[offsets] = False
    starts = np.flatnonzero(after & ~before)
    before[1:] = inside
    after[offsets] = False
    return starts, np.flatnonzero(before & ~after)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text index, start, stop) of every word, in order."""
    starts, stops = runs(WORD_BYTES[data], offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    return RangeHasher(data)(starts, stops), owner, starts, stops


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every run of ``size`` words; a text with fewer words gives one run of all."""
    joined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        joined = (joined ^ hashes[k : k + len(joined)]) * np.uint64(_BASE) + np.uint64(k + 1)
    whole = owner[: len(joined)] == owner[size - 1 :] if len(joined) else np.zeros(0, bool)
    found, of = mix(joined[whole]), owner[: len(joined)][whole]
    texts, first, count = np.unique(owner, return_index=True, return_counts=True)
    short = [(t, i, n) for t, i, n in zip(texts[count < size], first[count < size], count[count < size], strict=True)]
    if short:
        values = []
        for _, i, n in short:
            value = np.zeros(1, np.uint64)
            for k in range(n):
                value = (value ^ hashes[i + k : i + k + 1]) * np.uint64(_BASE) + np.uint64(k + 1)
            values.append(mix(value + np.uint64(n)))
        found, of = np.concatenate([found, *values]), np.concatenate([of, [t for t, _, _ in short]])
        order = np.argsort(of, kind="stable")
        found, of = found[order], of[order]
    return found, of
