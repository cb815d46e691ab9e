"""Hashing of fixed-size sliding word windows, ignoring sentence boundaries.

A window starts at every word, which is too many to group across a corpus. Each window is therefore given an anchor
(minimizer): the minimum hash of its shorter n-grams. Identical windows have the same anchor, as do most adjacent ones.
Consecutive windows sharing an anchor form a stretch, and only stretches with the same anchor can share a window.
"""

import re

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from steerline.llm.batches import lengths_to_offsets, mix_hashes

# A word plus trailing whitespace. Each Chinese or Japanese character is a word, as a duplicate may start at any of them.
_WORD = re.compile(r"(?:[^\s぀-ヿ一-鿿]+|\S)\s*")
_WINDOWS_PER_CHUNK = 1 << 14

HashedSpans = tuple[list[bytes], np.ndarray, np.ndarray]
"""The 128-bit hashes of text spans, with their start and end offsets."""


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive word hashes, and each word's start offset followed by the last word's end offset."""
    words = _WORD.findall(text)
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.rstrip().lower().encode()) for word in words],
        np.uint64,
    )
    offsets = lengths_to_offsets(list(map(len, words)))
    return hashes, offsets + len(text) - offsets[-1]


def stretches(text: str, size: int) -> HashedSpans:
    """Hash each stretch of ``size``-word windows as its anchor followed by a digest of all its words.

    The anchor is at a different position in each window of a stretch, so those windows are all distinct.
    """
    word_hashes, offsets = _words(text)
    if len(word_hashes) < size:
        return [], offsets[:0], offsets[:0]
    ngram_size = (size + 1) // 2
    prefix_sums = np.insert(np.cumsum(word_hashes), 0, 0)
    ngram_hashes = mix_hashes(prefix_sums[ngram_size:] - prefix_sums[:-ngram_size])
    candidates = sliding_window_view(ngram_hashes, size - ngram_size + 1)
    argmins = [
        candidates[start : start + _WINDOWS_PER_CHUNK].argmin(1)
        for start in range(0, len(candidates), _WINDOWS_PER_CHUNK)
    ]
    anchor_indices = np.concatenate(argmins) + np.arange(len(candidates))
    starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
    ends = np.append(starts[1:], len(candidates)) + size - 1
    spans = zip(
        ngram_hashes[anchor_indices[starts]].tolist(), starts.tolist(), ends.tolist()
    )
    hashes = [
        anchor.to_bytes(8) + xxhash.xxh3_64_digest(word_hashes[start:end])
        for anchor, start, end in spans
    ]
    return hashes, offsets[starts], offsets[ends]


def windows(text: str, ranges: list[dict], size: int) -> HashedSpans:
    """Hash every ``size``-word window within ``ranges``, which must be sorted and contain whole stretches."""
    hashes, starts, ends = [], [], []
    for span in ranges:
        word_hashes, offsets = _words(text[span["start"] : span["end"]])
        hashes += (
            xxhash.xxh3_128_digest(word_hashes[start : start + size])
            for start in range(len(word_hashes) - size + 1)
        )
        starts.append(offsets[:-size] + span["start"])
        ends.append(offsets[size:] + span["start"])
    return hashes, np.concatenate(starts), np.concatenate(ends)
