"""Hashed word shingles of many texts at once, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_powers = np.ones((2, 1), np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one-to-one (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, 2 * _powers.shape[1])), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first text's number, the bytes and the text offsets of runs of texts of about 1 MB."""
    texts = pa.concat_arrays([texts.fill_null("")]).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts), first + 30_000)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the words' offsets by text.

    A word's hash is its polynomial in the base, taken as a difference of
    running sums.
    """
    letter = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], letter))
    after = np.concatenate((letter, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    powers = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0, :len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers[1, starts]), np.searchsorted(starts, offsets)


def shingle_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct five-word shingles of each text: text number, hash of 48 bits, and count.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(bounds[1:], sizes) - np.arange(len(words))
    hashes = words * _PLACES[0]
    for k in range(1, SHINGLE_WORDS):
        hashes[:-k or None][left[:-k] > k] += (words[k:] * _PLACES[k])[left[:-k] > k]
    whole = (left >= SHINGLE_WORDS) | ((sizes < SHINGLE_WORDS)[text] & (left == sizes[text]))
    keyed = np.sort((text[whole].astype(np.uint64) << np.uint64(48)) | (mixed(hashes[whole]) >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate(([True], keyed[1:] != keyed[:-1]))) if len(keyed) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(keyed)))
    return (keyed[first] >> np.uint64(48)).astype(int), keyed[first] & np.uint64((1 << 48) - 1), counts
