"""Word shingles of many texts as sets of integers, and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stationflow.llm.words import mixed, scan, window_starts, windows

# A code has the text's place in the slice in its upper bits and the shingle's hash in the lower ones.
TEXT_BITS = 12
HASH_BITS = 64 - TEXT_BITS
MOST_TEXTS = 1 << TEXT_BITS


def shingle_codes(texts: pa.Array, size: int) -> np.ndarray:
    """Sorted distinct codes of all texts' shingles of ``size`` words, A-Z lower-cased.

    A text with fewer words has its whole sequence as one shingle, a text without words has none."""
    words = scan(texts)
    starts = window_starts(words, size)
    text_of = words.text_of()
    hashes, owners = [windows(words.key, size)[starts]], [text_of[starts]]
    counts = np.diff(words.first)
    for n in range(1, size):
        few = np.flatnonzero(counts == n)
        if len(few):
            hashes.append(windows(words.key, n)[words.first[few]])
            owners.append(few)
    hashes, owners = mixed(np.concatenate(hashes)), np.concatenate(owners).astype(np.uint64)
    codes = np.sort((owners << np.uint64(HASH_BITS)) | (hashes >> np.uint64(TEXT_BITS)))
    return codes[np.concatenate(([True], codes[1:] != codes[:-1]))] if len(codes) else codes


def text_borders(codes: np.ndarray, n_texts: int) -> np.ndarray:
    """Where each text's codes begin, closed by the end."""
    begins = np.searchsorted(codes, np.arange(n_texts, dtype=np.uint64) << np.uint64(HASH_BITS))
    return np.append(begins, len(codes))


def _donors(bins: int) -> np.ndarray:
    """For each bin, all bins in a random order that is the same everywhere."""
    return np.argsort(np.random.default_rng(20_170).random((bins, bins)), axis=1)


def signatures(codes: np.ndarray, n_texts: int, bins: int) -> np.ndarray:
    """One-permutation MinHash: a text's least hash in each of ``bins`` equal ranges.

    An empty bin takes the value of the first filled one in its own random order of bins (optimal
    densification), so two texts agree in a bin with the probability of their similarity.  Texts
    without shingles get zeros."""
    if bins & (bins - 1):
        raise ValueError("the number of bins must be a power of two")
    out = np.zeros((n_texts, bins), dtype=np.uint64)
    filled = np.zeros((n_texts, bins), dtype=bool)
    if len(codes):
        shift = np.uint64(HASH_BITS - bins.bit_length() + 1)
        place = codes >> shift  # text and bin; codes are sorted, so the first of each is the least
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        at = place[first].astype(np.int64)
        out.ravel()[at] = codes[first] & np.uint64((1 << HASH_BITS) - 1)
        filled.ravel()[at] = True
    order = _donors(bins)
    for k in range(0, n_texts, 256):
        some = filled[k : k + 256]
        donor = order[np.arange(bins), np.argmax(some[:, order], axis=2)]
        out[k : k + 256] = np.take_along_axis(out[k : k + 256], np.where(some, np.arange(bins), donor), axis=1)
    return out


def set_digests(codes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each text's set, equal for equal sets."""
    hashes = codes & np.uint64((1 << HASH_BITS) - 1)
    digests = []
    for salt in (0x243F6A8885A308D3, 0x13198A2E03707344):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(hashes ^ np.uint64(salt)), dtype=np.uint64)))
        digests.append((sums[borders[1:]] - sums[borders[:-1]]).view(np.int64))
    return digests[0], digests[1]

