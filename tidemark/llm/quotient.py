"""Counting quotient filters: compact, lossless counters for many keys of one or two 64-bit numbers.

An invertible permutation scatters the keys evenly over all numbers.  The high
bits of a scattered key are its quotient, the rest its remainder.  Keys are
kept in order, so the quotients need only the number of keys that each slot
holds, and a remainder takes fewer bytes than the key.  Nothing is lost: slot
and remainder give back the key.  Filters are in order too, so those of several
shards merge like sorted lists.

The first bits of the quotient name a *part*.  Equal keys of all shards lie in
the same part, so parts are merged apart from each other.
"""

from __future__ import annotations

import numpy as np

_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_INVERSES = tuple(pow(f, -1, 1 << 64) for f in _FACTORS)
_HALF = np.uint64(32)

#: The columns of a stored filter, as Spark types.
SCHEMA = "part int, slot_bits int, held binary, remainders binary, second binary, repeated binary, counts binary"


def _mix(x: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * np.uint64(factors[0])
    x = (x ^ (x >> _HALF)) * np.uint64(factors[1])
    return x ^ (x >> _HALF)


def scatter(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The scattered form of ``first``.  Together with ``second`` it determines the key."""
    return _mix(first ^ _mix(second, _FACTORS), _FACTORS)


def restore(scattered: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The ``first`` that :func:`scatter` was given."""
    return _mix(scattered, _INVERSES[::-1]) ^ _mix(second, _FACTORS)


def _pack(values: np.ndarray) -> bytes:
    """Numbers in as many bytes as the largest needs; the first byte tells how many."""
    values = values.astype("<u8")
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if data[0]:
        out[:, :data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(n, data[0])
    return out.reshape(-1).view("<u8")


def count_keys(scattered: np.ndarray, second: np.ndarray, counts: np.ndarray | None = None):
    """Distinct keys in order, with how often each occurs or the sum of its ``counts``."""
    if not len(scattered):
        return scattered, second, np.zeros(0, np.int64)
    order = np.lexsort((second, scattered)) if second.any() else np.argsort(scattered, kind="stable")
    scattered, second = scattered[order], second[order]
    new = np.ones(len(scattered), bool)
    new[1:] = (scattered[1:] != scattered[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    sums = np.diff(np.append(starts, len(new))) if counts is None else np.add.reduceat(counts[order], starts)
    return scattered[starts], second[starts], sums


def encode(scattered: np.ndarray, second: np.ndarray, counts: np.ndarray, part_bits: int) -> list[tuple]:
    """Filters of the distinct keys that :func:`count_keys` gives, one for each part that has any."""
    filters = []
    parts = (scattered >> np.uint64(64 - part_bits)).astype(np.int64)
    bounds = np.searchsorted(parts, np.arange((1 << part_bits) + 1))
    for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b:
            slot_bits = int(b - a).bit_length()
            within = scattered[a:b] << np.uint64(part_bits)
            held = np.bincount((within >> np.uint64(64 - slot_bits)).astype(np.int64), minlength=1 << slot_bits)
            rest = (within << np.uint64(slot_bits)) >> np.uint64(part_bits + slot_bits)
            repeated = np.flatnonzero(counts[a:b] > 1)
            filters.append((part, slot_bits, _pack(held), _pack(rest), _pack(second[a:b]), _pack(repeated),
                            _pack(counts[a:b][repeated])))
    return filters


def decode(part: int, slot_bits: int, held: bytes, remainders: bytes, second: bytes, repeated: bytes, counts: bytes,
           part_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The scattered keys, their second numbers and the counts of one filter, in order."""
    slots = np.repeat(np.arange(1 << slot_bits, dtype=np.uint64), _unpack(held, 1 << slot_bits).astype(np.int64))
    rest = _unpack(remainders, len(slots))
    quotient = (np.uint64(part) << np.uint64(slot_bits)) | slots
    times = np.ones(len(slots), np.int64)
    n_repeated = (len(repeated) - 1) // repeated[0] if repeated[0] else int(len(counts) > 1)
    times[_unpack(repeated, n_repeated).astype(np.int64)] = _unpack(counts, n_repeated)
    return (quotient << np.uint64(64 - part_bits - slot_bits)) | rest, _unpack(second, len(slots)), times
