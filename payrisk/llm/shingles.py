"""Word shingles of texts as 64-bit hashes, computed for a whole Arrow batch at once.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A text's
shingles are its sequences of ``SHINGLE`` words; a text with fewer words, but at least one, has
its whole sequence as the only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
# Odd 64-bit constants: the base of the word hash, its inverse, and the multipliers of the mixer.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Bytes handled at once, so that the working arrays stay small beside the text.
PIECE_BYTES = 1 << 17

_in_word = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


# Text bytes of a batch that one step works on; arrays of shingles are several times as large.
BATCH_BYTES = 1 << 22


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES of text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + BATCH_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


# A random-looking value per byte, so that word hashes don't follow the alphabet.
# Capital letters share the value of the small ones.
_byte_value = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(BASE))
_byte_value[65:91] = _byte_value[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0] = 1
    filled = 1
    while filled < n:
        step = min(filled, n - filled)
        out[filled:filled + step] = out[:step] * np.uint64(pow(base, filled, 1 << 64))
        filled += step
    return out


_up = _powers(BASE, PIECE_BYTES + 1)
_down = _powers(BASE_INVERSE, PIECE_BYTES + 1)


def _word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in a stretch of bytes; no word goes over a text's bound."""
    if len(raw) > PIECE_BYTES:  # one text beyond the prepared powers
        up, down = _powers(BASE, len(raw) + 1), _powers(BASE_INVERSE, len(raw) + 1)
    else:
        up, down = _up, _down
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _in_word[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_value[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the offsets at which each text's words begin.

    The offsets have one entry more than there are texts.  Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    hashes, counts, first = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PIECE_BYTES, "right")) - 1)
        own = bounds[first:last + 1] - bounds[first]
        found, starts = _word_hashes(raw[bounds[first]:bounds[last]], own)
        hashes.append(found)
        counts[first:last] = np.diff(np.searchsorted(starts, own))
        first = last
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts)])


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order of position, and the offsets of each text's."""
    word, bounds = words(texts)
    sizes = np.diff(bounds)
    counts = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    # Hash the words from every position on, then keep the positions that begin a shingle.
    padded = np.concatenate([word, np.zeros(SHINGLE, np.uint64)])
    rolling = np.zeros(len(word), np.uint64)
    for k in range(SHINGLE):
        rolling = rolling * np.uint64(BASE) + padded[k:k + len(word)]
    begins = np.ones(len(word), bool)
    for k in range(1, SHINGLE):
        begins[(bounds[1:] - k)[sizes > k]] = False
    for short in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        own = 0
        for value in word[bounds[short]:bounds[short + 1]].tolist():
            own = (own * BASE + value + 1) % (1 << 64)
        rolling[bounds[short]] = own
    return mix(rolling[begins]), offsets


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, and the offsets of each text's."""
    hashes, offsets = shingles(texts)
    for first, last in zip(offsets[:-1], offsets[1:]):
        hashes[first:last].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(hashes)]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]
