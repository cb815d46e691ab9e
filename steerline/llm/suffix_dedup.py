"""Exact substring deduplication using sorted suffixes and their longest common prefixes (LCP).

Column-wise Burrows-Wheeler transform (BWT) construction takes one iteration per symbol of the longest string, so it
works best on many short strings. Texts are therefore split into fragments and partitioned by anchor into bounded
collections, so that identical windows always share a collection. Each collection's BWT then identifies its duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.llm import collection_bwt
from steerline.llm.batches import lengths_to_offsets, ship_to_executors, utf8_bytes
from steerline.llm.fragments import ByteWindows
from steerline.llm.frames import (
    with_derived_columns,
    document_key,
    unique_column_name,
    select_keyed_texts,
    with_lookup_columns,
    store,
    materialize_result,
)
from steerline.llm.sieve import sieve
from steerline.operators.skew import salted_join
from steerline.storage.folders import Location, create_scratch_folder

# 16-byte symbols keep the iteration count low. They are aligned to the anchor, so equal windows have equal symbols.
_SYMBOL_BYTES = 16
_BANDS_PER_SPLIT = 4

_TEXT = ["doc_id", "version"]
_FRAGMENT = ["anchor", "digest"]
_SPANS_TYPE = "array<struct<start int, end int>>"


def _prefix_mask(num_bytes: int) -> np.ndarray:
    """Return a bitmask that selects the first ``num_bytes`` bytes of a symbol."""
    return np.frombuffer((b"\xff" * num_bytes).ljust(_SYMBOL_BYTES, b"\0"), np.uint64)


def _find_repeated_spans(
    strings: list[bytes], leads: np.ndarray, length: int, scratch_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """For each string, return the start of its first and the end of its last window repeated in this collection.

    A window consists of a symbol suffix, several full symbols and a symbol prefix. BWT rows that share the full
    symbols are adjacent and have a long common prefix, and the BWT gives each row's preceding symbol.
    """
    left_pads = -leads % _SYMBOL_BYTES
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    symbol_counts = -(-(left_pads + sizes) // _SYMBOL_BYTES) + 1
    widths = (symbol_counts * _SYMBOL_BYTES).tolist()
    bounds = lengths_to_offsets(symbol_counts)
    padded = (
        (bytes(pad) + string).ljust(width)
        for pad, string, width in zip(left_pads.tolist(), strings, widths)
    )
    content = pa.Array.from_buffers(
        pa.binary(_SYMBOL_BYTES), bounds[-1], [None, pa.py_buffer(b"".join(padded))]
    )
    encoded = content.dictionary_encode()
    alphabet = (
        utf8_bytes(encoded.dictionary)[0]
        .view(np.uint64)
        .reshape(len(encoded.dictionary), -1)
    )
    symbols = encoded.indices.to_numpy() + 1
    symbols[bounds[1:] - 1] = collection_bwt.END_MARKER
    bwt = collection_bwt.build_bwt(symbols, scratch_dir)

    string_ids = np.repeat(np.arange(len(strings)), symbol_counts)[bwt.suffix]
    offsets = (bwt.suffix - bounds[string_ids]) * _SYMBOL_BYTES - left_pads[string_ids]
    max_offsets = sizes[string_ids] - length
    starts, ends = sizes.copy(), np.zeros_like(sizes)
    for head_len in range(_SYMBOL_BYTES):
        full_symbols, tail_len = divmod(length - head_len, _SYMBOL_BYTES)
        matches = bwt.common >= full_symbols
        idx = np.flatnonzero(
            (matches | np.roll(matches, -1))
            & (offsets >= head_len)
            & (offsets - head_len <= max_offsets)
        )
        heads = alphabet[bwt.symbol[idx] - 1] & ~_prefix_mask(_SYMBOL_BYTES - head_len)
        tails = alphabet[symbols[bwt.suffix[idx] + full_symbols] - 1] & _prefix_mask(
            tail_len
        )
        windows = pd.DataFrame(
            np.column_stack([heads, np.cumsum(~matches, dtype=np.uint64)[idx], tails])
        )
        idx = idx[windows.duplicated(keep=False).to_numpy()]
        np.minimum.at(starts, string_ids[idx], offsets[idx] - head_len)
        np.maximum.at(ends, string_ids[idx], offsets[idx] - head_len + length)
    return starts, ends


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no anchor spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        if split_idx := np.searchsorted(anchors, anchors[-1]):
            yield batch[:split_idx]
        pending = [batch[split_idx:]]
    yield from pending


def _search(distinct: DataFrame, length: int) -> DataFrame:
    """Find repeated spans per collection. Duplicate fragments are added only twice, which is enough for an LCP match."""
    scratch_dir = Location(
        distinct.sparkSession,
        create_scratch_folder(distinct.sparkSession, "transforms"),
    ).uri()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _rebatch_by_anchor(batches):
            count = len(fragments)
            collection = fragments.take(
                np.append(
                    np.arange(count), np.flatnonzero(fragments["copies"].to_numpy() > 1)
                )
            )
            spans = _find_repeated_spans(
                collection["bytes"].to_pylist(),
                collection["lead"].to_numpy(),
                length,
                scratch_dir,
            )
            starts, ends = (bound[:count].astype(np.int32) for bound in spans)
            columns = {name: fragments[name] for name in (*_FRAGMENT, "copies")} | {
                "start": starts,
                "end": ends,
            }
            yield pa.record_batch(columns).filter(ends > 0)

    partitioned = distinct.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        ship_to_executors(search_partition),
        "anchor long, digest long, copies long, start int, end int",
    )


def _map_repeats_to_occurrences(
    places: DataFrame, repeats: DataFrame, *parent_cols: str
) -> DataFrame:
    """Join each fragment's repeated span to its occurrences in ``places``, shifted by their ``offset`` in the parent."""
    joined = salted_join(
        places.hint("merge"),
        repeats,
        _FRAGMENT,
        "copies",
        F.struct(*parent_cols, "offset"),
    )
    return joined.select(
        *parent_cols,
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _find_fragment_repeats(
    distinct: DataFrame, windows: ByteWindows, band_width: int, crowd: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of each distinct fragment's repeats: a single span, as its windows all overlap.

    Fragments of a skewed anchor (more than ``crowd`` fragments) are first split recursively into pieces with longer
    anchors. At a band width of 1, the anchor covers the whole window and has only one distinct piece.
    """
    skewed_anchors = store(
        distinct.groupBy("anchor").count().where(F.col("count") > crowd), "crowded"
    )
    if band_width == 1 or skewed_anchors.isEmpty():
        return store(_search(distinct, windows.length), "repeats")
    should_split = sieve(skewed_anchors, "anchor")(F.col("anchor"))
    band_width = max(band_width // _BANDS_PER_SPLIT, 1)
    pieces = windows.pieces(distinct.where(should_split), band_width)
    distinct_pieces = pieces.groupBy(*_FRAGMENT, "lead", "bytes").agg(
        F.sum("whole.copies").alias("copies")
    )
    piece_repeats = _find_fragment_repeats(
        store(distinct_pieces, "pieces"), windows, band_width, crowd
    )
    merged = (
        _map_repeats_to_occurrences(pieces, piece_repeats, "whole")
        .groupBy("whole")
        .agg(F.min("start"), F.max("end"))
    )
    split_repeats = merged.toDF("whole", "start", "end").select(
        "whole.*", "start", "end"
    )
    return store(
        _search(distinct.where(~should_split), windows.length).unionByName(
            split_repeats
        ),
        "repeats",
    )


def _deduplicate_fragments(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per fragment, with its number of ``copies`` and its ``bytes`` read from one occurrence."""
    occurrence_cols = (
        F.min_by(name, F.xxhash64(*_TEXT, "offset")).alias(name)
        for name in (*_TEXT, "offset")
    )
    distinct = places.groupBy(*_FRAGMENT, "size", "lead").agg(
        F.count("*").alias("copies"), *occurrence_cols
    )
    metadata = F.struct(*_FRAGMENT, "copies", "lead", "offset", "size")
    doc_fragments = store(
        distinct.groupBy(*_TEXT).agg(F.collect_list(metadata).alias("fragments")),
        "wanted",
    )
    source_docs = texts.where(sieve(doc_fragments, "doc_id")(F.col("doc_id"))).join(
        doc_fragments.hint("merge"), _TEXT
    )
    content = F.substring("text", F.col("offset") + 1, F.col("size"))
    return source_docs.select("text", F.inline("fragments")).select(
        *_FRAGMENT, "copies", "lead", content.alias("bytes")
    )


def _find_covered_spans(docs: DataFrame, windows: ByteWindows, crowd: int) -> DataFrame:
    """Return the repeated ``spans`` of each text that has any. Spans may overlap."""
    texts = select_keyed_texts(docs).withColumn(
        "text", F.coalesce("text", F.lit("")).cast("binary")
    )

    def find_shared_anchor_fragments() -> DataFrame:
        fragments = store(windows.fragments(texts), "fragments")
        shared_anchors = store(
            fragments.groupBy("anchor").count().where(F.col("count") > 1), "anchors"
        )
        return salted_join(
            fragments.hint("merge"),
            shared_anchors,
            ["anchor"],
            "count",
            F.struct("doc_id", "offset"),
        )

    occurrences = materialize_result(
        docs.sparkSession, "places", find_shared_anchor_fragments
    )
    repeats = _find_fragment_repeats(
        store(_deduplicate_fragments(occurrences, texts), "distinct"),
        windows,
        windows.leads,
        crowd,
    )
    return (
        _map_repeats_to_occurrences(occurrences, repeats, *_TEXT)
        .groupBy(*_TEXT)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the sorted ``spans`` from each text, and return the remaining bytes and the merged spans."""
    starts, ends = (bound.to_pylist() for bound in spans.flatten().flatten())
    offsets = lengths_to_offsets(spans.value_lengths().to_numpy()).tolist()
    results = []
    for text, lo, hi in zip(texts.to_pylist(), offsets, offsets[1:]):
        segments, merged_spans, cursor = [], [], 0
        for start, end in zip(starts[lo:hi], ends[lo:hi]):
            if not merged_spans or start > cursor:
                segments.append(text[cursor:start])
                merged_spans.append({"start": start})
            merged_spans[-1]["end"] = cursor = max(cursor, end)
        results.append(
            {"kept": b"".join([*segments, text[cursor:]]), "removed": merged_spans}
        )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"kept": pa.binary(), "removed": pa.list_(span_type)})
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, crowd: int = 500
) -> DataFrame:
    """Add ``kept``, each text's UTF-8 bytes without repeated substrings, and ``removed``, the removed byte spans.

    A substring of ``length`` bytes is repeated if it also occurs at any other position, in the same text or another,
    including overlaps. Every occurrence is removed, including the first, and substrings never cross text boundaries.
    Spans are maximal, with an exclusive ``end``. They can split a multi-byte character, so ``kept`` is binary.
    ``crowd`` limits the distinct fragments per anchor in a collection and does not affect the result. Fragments are
    treated as equal if both of their 64-bit hashes match.

    All rows are preserved, and existing ``kept`` or ``removed`` columns are overwritten. Null text is treated as
    empty. Rows with a null ID are excluded from matching and have nothing removed. Duplicate rows count as repeats
    of each other. Empty input produces empty output.
    """
    windows = ByteWindows(length)
    spans_col = unique_column_name(docs, "spans")
    repeated_spans = materialize_result(
        docs.sparkSession, "covered", lambda: _find_covered_spans(docs, windows, crowd)
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    empty_spans = F.array().cast(_SPANS_TYPE)
    is_candidate = F.col("doc_id").isNotNull() & sieve(repeated_spans, "doc_id")(
        F.col("doc_id").cast("long")
    )

    def get_sorted_spans(lookup_row: Column) -> dict[str, Column]:
        return {spans_col: F.sort_array(F.coalesce(lookup_row["spans"], empty_spans))}

    candidates = with_lookup_columns(
        docs.where(is_candidate),
        repeated_spans.hint("merge"),
        document_key(),
        get_sorted_spans,
    )
    removal_result = F.arrow_udf(
        ship_to_executors(_remove_spans), f"kept binary, removed {_SPANS_TYPE}"
    )(content, spans_col)
    deduplicated = with_derived_columns(
        candidates,
        removal_result,
        lambda result: {name: result[name] for name in ("kept", "removed")},
    )
    return deduplicated.drop(spans_col).union(
        docs.where(~is_candidate).withColumns({"kept": content, "removed": empty_spans})
    )
