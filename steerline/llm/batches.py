"""Arrow and NumPy helpers for processing batches of text."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_SLICE_BYTES = 2 << 20


def ship_to_executors(func: Callable) -> Callable:
    """Register this package to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return func


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to release unused memory to the OS when it finishes.

    Python workers are reused, so even idle ones would otherwise retain much of their peak memory.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(ctypes.c_size_t(0))

    return wrapper


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of a few megabytes to bound memory usage."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``make_transform`` once per task and applies the result to each slice of texts."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            yield pa.concat_arrays(
                [transform(texts[text_slice]) for text_slice in iter_text_slices(texts)]
            )

    udf = F.arrow_udf(ship_to_executors(releasing(run)), return_type)
    return lambda text: udf(sanitize_text(text))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in their original order."""

    distinct: pa.Array
    codes: np.ndarray
    """Index into ``distinct`` for each token."""
    counts: np.ndarray
    """Number of tokens in each text."""

    @property
    def owners(self) -> np.ndarray:
        """Index of the source text for each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the token values for each text, given one value per distinct token."""
        return np.bincount(self.owners, values[self.codes], len(self.counts))


def _dictionary_encode(tokens: pa.Array, counts: np.ndarray) -> TokenizedTexts:
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(tokens, "")
    text_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    return _dictionary_encode(
        tokens.filter(is_nonempty), np.bincount(text_indices, minlength=len(texts))
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the start offset of each text, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_token_start: np.ndarray
) -> TokenizedTexts:
    """Split the output of :func:`utf8_bytes` before each byte flagged in ``is_token_start``, preserving all bytes."""
    is_token_start = np.append(is_token_start, True)
    is_token_start[offsets] = True
    token_offsets = np.flatnonzero(is_token_start)
    tokens = pa.LargeStringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
    )
    return _dictionary_encode(tokens, np.diff(np.searchsorted(token_offsets, offsets)))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes unsigned 64-bit values uniformly."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))
