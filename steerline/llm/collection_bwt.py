"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

Each iteration extends the current suffix of every string by one symbol. One sequential pass over the previous
iteration's file computes the insertion positions and longest common prefix (LCP) lengths of the new suffixes, and a
second pass merges them into the next file. Each Spark task does this for the collections in its partition.

Based on Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP Construction for Very Large Collections of Strings" (2016).
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

END_MARKER = 0

_UNBOUNDED = np.iinfo(np.uint16).max


class SuffixRows(NamedTuple):
    """A contiguous block of the suffix array with its BWT and LCP values."""

    suffix: np.ndarray
    """Start offset of the suffix in the collection."""
    symbol: np.ndarray
    """BWT value: the symbol preceding the suffix."""
    common: np.ndarray
    """Length of the longest common prefix with the suffix in the previous row."""


class _RoundUpdate(NamedTuple):
    """Insertions and LCP updates for one iteration, sorted by row index in the output file."""

    rows: np.ndarray
    suffixes: np.ndarray
    updated_rows: np.ndarray
    updated_common: np.ndarray


class _RowFile:
    """A temporary Arrow IPC file of suffix rows, read and written sequentially in blocks."""

    def __init__(self, temp_dir_uri: str, block_rows: int):
        self._files, temp_dir = FileSystem.from_uri(temp_dir_uri)
        self._path = f"{temp_dir}/{uuid.uuid4().hex}.arrows"
        self._block_rows = block_rows
        self.write(())

    def write(self, blocks: Iterable[SuffixRows]) -> None:
        schema = pa.schema(
            zip(SuffixRows._fields, (pa.int32(), pa.int32(), pa.uint16()))
        )
        with self._files.open_output_stream(self._path) as stream, pa.ipc.new_stream(
            stream, schema
        ) as writer:
            for block in blocks:
                size = len(block.suffix)
                num_chunks = -(-size // self._block_rows)
                writer.write_table(
                    pa.table(list(block), schema=schema),
                    max_chunksize=-(-size // num_chunks),
                )

    def __iter__(self) -> Iterator[SuffixRows]:
        with self._files.open_input_stream(self._path) as stream:
            for batch in pa.ipc.open_stream(stream):
                yield SuffixRows(*(column.to_numpy() for column in batch.columns))

    def __enter__(self) -> "_RowFile":
        return self

    def __exit__(self, *_) -> None:
        self._files.delete_file(self._path)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty ranges, building a sparse table one level at a time."""
    levels = np.frexp(stops - starts)[1] - 1
    minima = np.empty(len(starts), values.dtype)
    for level in range(levels.max(initial=0) + 1):
        query_indices = np.flatnonzero(levels == level)
        width = 1 << level
        minima[query_indices] = np.minimum(
            values[starts[query_indices]], values[stops[query_indices] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima


def _between(sorted_values: np.ndarray, start: int, stop: int) -> slice:
    return slice(*np.searchsorted(sorted_values, [start, stop]))


def _compute_next_update(
    blocks: Iterable[SuffixRows],
    active_rows: np.ndarray,
    new_symbols: np.ndarray,
    bucket_starts: np.ndarray,
) -> _RoundUpdate:
    """Compute the insertions and LCP updates from prepending ``new_symbols`` to the suffixes in ``active_rows``.

    By the LF mapping, the k-th occurrence of a symbol in the BWT maps to the k-th suffix in that symbol's bucket.
    Its LCP with the previous suffix in the bucket is one plus the minimum LCP between the two occurrences.
    """
    alphabet = np.unique(new_symbols)
    symbol_to_code = np.full(len(bucket_starts), -1, np.min_scalar_type(-len(alphabet)))
    symbol_to_code[alphabet] = np.arange(len(alphabet))
    running_counts = np.zeros(len(alphabet), np.int64)
    running_min_lcp = np.zeros(len(alphabet), np.uint16)
    last_was_new = np.zeros(len(alphabet), bool)
    block_updates, start = [], 0
    for block in blocks:
        size, codes = len(block.symbol), symbol_to_code.take(block.symbol)
        positions = np.flatnonzero(codes >= 0)
        positions = positions[np.argsort(codes[positions], kind="stable")]
        codes = codes[positions].astype(np.int64)
        first_indices, last_indices = (
            np.flatnonzero(np.diff(codes, **{side: -1}))
            for side in ("prepend", "append")
        )
        block_codes = codes[first_indices]
        counts = last_indices - first_indices + 1

        interval_starts = np.roll(positions, 1) + 1
        interval_starts[first_indices] = 0
        range_starts = np.concatenate([interval_starts, positions[last_indices] + 1])
        range_stops = np.concatenate(
            [positions + 1, np.full(len(last_indices), size + 1)]
        )
        minima = _range_minima(
            np.append(block.common, np.uint16(_UNBOUNDED)), range_starts, range_stops
        )
        min_lcp, trailing_min_lcp = np.split(minima, [len(positions)])
        min_lcp[first_indices] = np.minimum(
            min_lcp[first_indices], running_min_lcp[block_codes]
        )

        is_new = np.isin(
            positions,
            active_rows[_between(active_rows, start, start + size)] - start,
            kind="table",
        )
        follows_new = np.roll(is_new, 1)
        follows_new[first_indices] = last_was_new[block_codes]
        ranks = np.arange(len(positions)) + np.repeat(
            running_counts[block_codes] - first_indices, counts
        )
        rows = bucket_starts[alphabet][codes] + ranks
        needs_update = is_new | follows_new
        lcp = np.where(ranks > 0, min_lcp + 1, 0)
        block_updates.append(
            (
                rows[is_new],
                block.suffix[positions[is_new]] - 1,
                rows[needs_update],
                lcp[needs_update],
            )
        )

        running_min_lcp = np.minimum(running_min_lcp, block.common.min())
        running_min_lcp[block_codes], last_was_new[block_codes] = (
            trailing_min_lcp,
            is_new[last_indices],
        )
        running_counts[block_codes] += counts
        start += size
    rows, suffixes, updated_rows, updated_lcp = map(np.concatenate, zip(*block_updates))
    insert_order = np.argsort(rows)
    update_order = np.argsort(updated_rows)
    return _RoundUpdate(
        rows[insert_order],
        suffixes[insert_order],
        updated_rows[update_order],
        updated_lcp[update_order],
    )


def _merge_update(
    blocks: Iterable[SuffixRows], update: _RoundUpdate, symbols: np.ndarray
) -> Iterator[SuffixRows]:
    """Yield the blocks with ``update`` applied. Empty suffixes sort first, so nothing is inserted at row 0."""
    new_rows = SuffixRows(
        update.suffixes,
        symbols[update.suffixes - 1],
        np.zeros(len(update.rows), np.uint16),
    )
    insert_positions = update.rows - np.arange(len(update.rows))
    rows_read = rows_written = 0
    for block in blocks:
        insert_slice = _between(
            insert_positions, rows_read + 1, rows_read + len(block.suffix) + 1
        )
        block = SuffixRows(
            *(
                np.insert(
                    old, insert_positions[insert_slice] - rows_read, new[insert_slice]
                )
                for old, new in zip(block, new_rows)
            )
        )
        update_slice = _between(
            update.updated_rows, rows_written, rows_written + len(block.suffix)
        )
        block.common[update.updated_rows[update_slice] - rows_written] = (
            update.updated_common[update_slice]
        )
        yield block
        rows_written += len(block.suffix)
        rows_read = rows_written - insert_slice.stop


def build_bwt(
    symbols: np.ndarray, temp_dir_uri: str, block_rows: int = 1 << 17
) -> SuffixRows:
    """Build the suffix array, BWT and LCP array for one or more concatenated strings.

    Each string in ``symbols`` consists of fewer than 65,535 small positive integers followed by :data:`END_MARKER`.
    Equal suffixes retain the order of their strings. Iterations alternate between two temporary files, which are
    created under ``temp_dir_uri`` and deleted afterwards.
    """
    symbols = symbols.astype(np.int32)
    suffixes = np.flatnonzero(symbols == END_MARKER).astype(np.int32)
    rows = np.arange(len(suffixes))
    bucket_sizes = np.bincount(symbols[suffixes], minlength=symbols.max() + 1)
    with _RowFile(temp_dir_uri, block_rows) as current_file, _RowFile(
        temp_dir_uri, block_rows
    ) as next_file:
        current_file.write(
            [
                SuffixRows(
                    suffixes, symbols[suffixes - 1], np.zeros(len(rows), np.uint16)
                )
            ]
        )
        while (is_active := symbols[suffixes - 1] != END_MARKER).any():
            new_symbols = symbols[suffixes[is_active] - 1]
            np.add.at(bucket_sizes, new_symbols, 1)
            update = _compute_next_update(
                current_file,
                rows[is_active],
                new_symbols,
                np.cumsum(bucket_sizes) - bucket_sizes,
            )
            next_file.write(_merge_update(current_file, update, symbols))
            current_file, next_file, rows, suffixes = (
                next_file,
                current_file,
                update.rows,
                update.suffixes,
            )
        return SuffixRows(*map(np.concatenate, zip(*current_file)))
