"""64-bit hashes of all words of a batch of texts, computed on whole byte buffers.

Word counting, shingling and language modelling only need to know which words are
equal.  Hashing the UTF-8 bytes of a batch in a few NumPy passes costs a few
nanoseconds a byte, where a Python string per word costs over a hundred a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C17  # odd, so that it has an inverse modulo 2**64
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


_VALUE = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _SLICE + 4096), base % (1 << 64), np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


_INVERSE = pow(_BASE, -1, 1 << 64)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null as empty), and each text's first byte, plus the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(
    texts: pa.Array, separators: np.ndarray = WHITE_SPACE, most_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin, plus the end.

    ``separators`` marks the bytes that separate words.  A word's hash depends on its
    bytes alone (A-Z lower-cased), or on its first ``most_bytes``.  Texts without
    words, empty texts and nulls have no hashes.
    """
    data, offsets = text_buffer(texts)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = separators[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < n]
    begins[inner] = ~space[inner]
    starts = np.flatnonzero(begins)
    last = ~space
    last[:-1] &= space[1:]
    inner = inner[inner > 0]
    last[inner - 1] = ~space[inner - 1]
    ends = np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # slices end between words, so their size is bounded by the longest word
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, first + _SLICE, side="right")))
        size = ends[upto - 1] - first
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUE[data[first: first + size]] * _powers_of(_BASE, size)[:size], out=sums[1:])
        a, b = starts[done:upto] - first, ends[done:upto] - first
        if most_bytes:
            b = np.minimum(b, a + most_bytes)
        out[done:upto] = (sums[b] - sums[a]) * _powers_of(_INVERSE, size)[a]
        done = upto
    return mix(out), np.searchsorted(starts, offsets)
