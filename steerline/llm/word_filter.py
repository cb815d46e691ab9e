"""A blocked Bloom filter sharded by word length, and hashing of word edits without building the edited strings."""

from collections.abc import Iterator

import numpy as np

from steerline.llm.batches import code_points, lengths_to_offsets, mix_hashes

# Words of this length and longer share the last shard.
LAST_SHARD = 32

# Longer words have more edits to distinguish, so shards are sized by letter count rather than word count.
_BITS_PER_LETTER = 4
_BITS_PER_WORD = 6


class EditHasher:
    """Hashes words stored as a flat letter array. Each hash is a sum over letters, so an edit updates it in O(1)."""

    def __init__(self, words: list[str]):
        self.letters = code_points("".join(words))
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.owners = np.repeat(np.arange(len(words)), self.lengths)
        self._bounds = lengths_to_offsets(self.lengths)
        self.places = np.arange(len(self.letters)) - self._bounds[self.owners]
        self._sums = self._running_sums(self.places)
        self.hashes = np.diff(self._sums[self._bounds])

    @staticmethod
    def _weights(positions: np.ndarray) -> np.ndarray:
        return mix_hashes(~positions.astype(np.uint64)) | np.uint64(1)

    @staticmethod
    def _values(letters: np.ndarray) -> np.ndarray:
        return mix_hashes(letters.astype(np.uint64) + np.uint64(1))

    def _running_sums(self, positions: np.ndarray) -> np.ndarray:
        return np.append(
            np.uint64(0),
            np.cumsum(self._weights(positions) * self._values(self.letters)),
        )

    def edits(
        self, alphabet: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each replacement, the letter indices it applies to, and the hashes and lengths of the edited words.

        Each pair of words one edit apart is generated in one direction only: by deleting the first letter in a run
        of identical letters (the empty replacement), or by substituting a letter with a lower code point.
        """
        starts = self._bounds[self.owners]
        stops = self._bounds[self.owners + 1]
        lengths = self.lengths[self.owners]
        shifted_sums = self._running_sums(self.places - 1)
        deletion_hashes = (
            self._sums[:-1]
            - self._sums[starts]
            + shifted_sums[stops]
            - shifted_sums[1:]
        )
        run_starts = np.flatnonzero(
            (self.places == 0) | (self.letters != np.roll(self.letters, 1))
        )
        yield "", run_starts, deletion_hashes[run_starts], lengths[run_starts] - 1

        sort_order = np.argsort(self.letters, kind="stable")
        partial_hashes = (self.hashes[self.owners] - np.diff(self._sums))[sort_order]
        weights = self._weights(self.places)[sort_order]
        lengths = lengths[sort_order]
        first_higher = np.searchsorted(self.letters[sort_order], alphabet, "right")
        for letter, value, first in zip(
            alphabet.tolist(), self._values(alphabet), first_higher
        ):
            yield chr(letter), sort_order[first:], partial_hashes[first:] + weights[
                first:
            ] * value, lengths[first:]


class BloomFilterLayout:
    """Maps words to filter bits. All bits for a word fall in one 64-bit block of the shard for its length."""

    def __init__(self, letters_by_length: dict[int, int]):
        letter_counts = np.array(
            [letters_by_length.get(length, 0) for length in range(LAST_SHARD + 1)]
        )
        self._sizes = letter_counts * _BITS_PER_LETTER // 64 + 1
        self._bounds = lengths_to_offsets(self._sizes)
        self.blocks = int(self._bounds[-1])

    def locate(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and bitmask for each word."""
        mixed_hashes = mix_hashes(hashes)
        shards = np.minimum(lengths, LAST_SHARD)
        blocks = self._bounds[shards] + (
            (mixed_hashes >> np.uint64(36)).view(np.int64) * self._sizes[shards] >> 28
        )
        bitmasks = np.zeros(len(mixed_hashes), np.uint64)
        for i in range(_BITS_PER_WORD):
            bitmasks |= np.uint64(1) << (
                mixed_hashes >> np.uint64(6 * i) & np.uint64(63)
            )
        return blocks, bitmasks.view(np.int64)
