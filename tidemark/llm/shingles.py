"""Word shingles as 64-bit numbers."""

from __future__ import annotations

import numpy as np
import xxhash

_UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = bytes(b != 32 and not 9 <= b <= 13 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first 0 to 8 bytes of a number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Words of more bytes are hashed one by one.
_LONG_WORD = 64


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter numbers over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _FACTOR
    values = (values ^ (values >> np.uint64(29))) * _FACTOR
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None, fold: bool = True) -> np.ndarray:
    """A hash for each word of the text.  ``fold`` takes the letters A to Z in lower case.

    All words of the text are hashed together, eight bytes at a time.
    """
    data = (text or "").encode()
    if fold:
        data = data.translate(_UPPER_TO_LOWER)
    inside = np.frombuffer(b"\0" + data.translate(_IN_WORD) + b"\0", np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))  # the eight bytes from each place on
    out = mixed((eight[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _FACTOR)
    longer, done = np.flatnonzero(lengths > 8), 8
    while len(longer) and done < _LONG_WORD:
        more = eight[starts[longer] + done] & _FIRST_BYTES[np.minimum(lengths[longer] - done, 8)]
        out[longer] = mixed(out[longer] * _FACTOR + more)
        done += 8
        longer = longer[lengths[longer] > done]
    for i in longer:
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:starts[i] + lengths[i]])
    return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The shingle that starts at each word, in text order.  A text of fewer words is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = words[:n].copy()
    for j in range(1, size):
        out = (out ^ (out >> np.uint64(31))) * _FACTOR + words[j:j + n]
    return mixed(out + np.uint64(size))


def shingle_set(text: str | None, size: int, fold: bool = True) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    found = np.sort(shingles(word_hashes(text, fold), size))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found
