"""Word and shingle hashes of many texts at once, on their UTF-8 bytes.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Its hash is a polynomial over its bytes, read off one running sum over the
whole block, so the work is a few array operations a byte and no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers: of a byte's place in a word, and of a word's place in a shingle.
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
# Powers kept between calls (4 MB), enough for a block of texts.
_KEPT_POWERS = 1 << 18
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between calls unless a very long text needs them."""
    global _powers
    tables = _powers
    if len(tables[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        tables = ()
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables += (np.multiply.accumulate(steps),)
        if size <= _KEPT_POWERS:
            _powers = tables
    return tables


def text_blocks(texts: pa.Array, block_bytes: int = 250_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of texts of about ``block_bytes``; NULL counts as empty.

    A longer text is a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the places where the words begin."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    solid = (data != 32) & ((data < 9) | (data > 13))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < n]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    power, inverse = _powers_up_to(n + 1)
    lowered = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    terms = (lowered.astype(np.uint64) + np.uint64(1)) * power[:n]
    terms[~solid] = 0
    if len(starts):
        hashes = np.add.reduceat(terms, starts) * inverse[starts]
    else:
        hashes = np.empty(0, np.uint64)
    return mix(hashes), starts


def word_bytes(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The words that begin at ``starts``, A-Z lower-cased."""
    ends = np.union1d(np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13))), offsets[1:])
    ends = ends[np.searchsorted(ends, starts, "right")]
    whole = data.tobytes()
    return [whole[a:b].lower() for a, b in zip(starts.tolist(), ends.tolist())]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """For each text of a block the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes, starts = word_hashes(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    n = len(hashes) - width + 1
    place = [np.uint64(pow(_PLACE, k + 1, 1 << 64)) for k in range(width)]
    if n > 0:
        rolled = hashes[:n] * place[0]
        for k in range(1, width):
            rolled += hashes[k:n + k] * place[k]
        rolled = mix(rolled)
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= width:
            yield np.unique(rolled[low:high - width + 1])
        elif high > low:
            short = hashes[low:high] * np.array(place[:high - low], np.uint64)
            yield mix(np.array([short.sum(dtype=np.uint64) ^ np.uint64(high - low)], np.uint64))
        else:
            yield np.empty(0, np.uint64)
