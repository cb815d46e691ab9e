"""Deduplicate text across a corpus: spans of whole sentences, and long passages regardless of sentence boundaries.

A span starts at every sentence. All spans are hashed and grouped across the corpus. The first occurrence of each is
kept, and the sentences covered by any other occurrence are removed. Long passages are deduplicated the same way,
using a sliding window that starts at every word.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.llm.batches import (
    lengths_to_offsets,
    sanitize_text,
    ship_to_executors,
    iter_text_slices,
)
from steerline.llm.frames import (
    document_key,
    select_keyed_texts,
    with_lookup_columns,
    store,
    materialize_result,
)
from steerline.llm.sieve import sieve
from steerline.llm.word_windows import HashedSpans, stretches, windows

# A sentence ends at terminal punctuation or a line break. Pasted passages often follow the preceding text without
# either, so a word that begins with a Latin, Greek or Cyrillic capital also starts a sentence.
_SENTENCE_END = re.compile(
    r"""[.!?…]["'”’)\]]*\s+|[。！？\n]\s*| (?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я])"""
)
# Chinese and Japanese do not separate words with spaces, so every two characters count as one word.
_CJK_CHAR = re.compile(r"[぀-ヿ一-鿿]")

_SPAN_SCHEMA = "doc_id long, version int, high long, low long, start int, end int, repeats_own boolean"
_SPAN_POSITION_COLUMNS = ("doc_id", "version", "start", "end")


@dataclass(frozen=True)
class SpanRule:
    """A span has ``sentences`` sentences, extended to reach ``min_words`` or ended early once it has ``enough_words``.

    ``min_words`` keeps runs of stock phrases from counting as duplicates, and ``enough_words`` catches duplicates of
    long sentences. A repeated passage of at least ``passage_words`` words is a duplicate even if it contains no span.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    passage_words: int = 51

    def spans(self, text: str) -> HashedSpans:
        """Return the 128-bit hashes of a text's spans, ignoring case and spacing, and their start and end offsets."""
        boundaries = [0, *(match.end() for match in _SENTENCE_END.finditer(text))]
        if boundaries[-1] < len(text):
            boundaries.append(len(text))
        sentences = [
            " ".join(text[start:end].lower().split())
            for start, end in pairwise(boundaries)
        ]
        word_counts = [sentence.count(" ") + bool(sentence) for sentence in sentences]
        if not text.isascii() and _CJK_CHAR.search(text):
            word_counts = [
                count + len(_CJK_CHAR.findall(sentence)) // 2
                for count, sentence in zip(word_counts, sentences)
            ]
        word_offsets, starts = lengths_to_offsets(word_counts), np.flatnonzero(
            word_counts
        )
        min_ends, early_ends = (
            np.searchsorted(word_offsets, word_offsets[starts] + count)
            for count in (self.min_words, self.enough_words)
        )
        ends = np.maximum(min_ends, np.minimum(starts + self.sentences, early_ends))
        starts, ends = starts[ends < len(boundaries)], ends[ends < len(boundaries)]
        sentence_ranges = zip(starts.tolist(), ends.tolist())
        hashes = [
            xxhash.xxh3_128_digest(" ".join(sentences[start:end]).encode())
            for start, end in sentence_ranges
        ]
        return hashes, np.take(boundaries, starts), np.take(boundaries, ends)


def _build_span_batch(
    docs: pa.RecordBatch, extract_spans: Callable[..., HashedSpans]
) -> pa.RecordBatch:
    hashes = []
    starts = []
    ends = []
    repeated_in_doc = []
    span_counts = []
    for row in docs.drop_columns(["doc_id", "version"]).to_pylist():
        doc_hashes, doc_starts, doc_ends = extract_spans(**row)
        first_seen = {}
        repeated_in_doc += [
            first_seen.setdefault(digest, index) != index
            for index, digest in enumerate(doc_hashes)
        ]
        hashes += doc_hashes
        starts.append(doc_starts)
        ends.append(doc_ends)
        span_counts.append(len(doc_hashes))
    doc_indices = np.repeat(np.arange(len(docs)), span_counts)
    hash_halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "version": docs["version"].take(doc_indices),
            "high": hash_halves[:, 0],
            "low": hash_halves[:, 1],
            "start": np.concatenate(starts).astype(np.int32),
            "end": np.concatenate(ends).astype(np.int32),
            "repeats_own": np.array(repeated_in_doc, bool),
        }
    )


def _hash_spans(
    texts: DataFrame, extract_spans: Callable[..., HashedSpans]
) -> DataFrame:
    """Materialize one row per span of each text. Non-key columns are passed to ``extract_spans`` as keyword arguments."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_span_batch(batch[text_slice], extract_spans)
                for text_slice in iter_text_slices(batch["text"])
            )

    return store(texts.mapInArrow(ship_to_executors(hash_spans), _SPAN_SCHEMA), "spans")


def _flag_repeated_spans(spans: DataFrame) -> DataFrame:
    """Flag spans as ``repeated`` if they occur under a smaller ``doc_id`` or earlier in the same document."""
    origins = spans.groupBy("high", "low").agg(
        F.min("doc_id").alias("origin"), F.count("*").alias("uses")
    )
    origins = store(origins.filter(F.col("uses") > 1).drop("uses"), "origins")
    is_repeated = F.col("origin").isNotNull() & (
        (F.col("doc_id") > F.col("origin")) | F.col("repeats_own")
    )
    return spans.join(origins, ["high", "low"], "left").withColumn(
        "repeated", is_repeated
    )


def _merge_overlapping_ranges(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into disjoint ``ranges``."""
    # A document's spans are scattered across partitions after the join, so map-side aggregation would only add overhead.
    by_document = spans.repartition("doc_id", "version").groupBy("doc_id", "version")
    sorted_offsets = by_document.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    # With starts and ends sorted independently, there is a gap exactly where a start exceeds the previous end.
    starts = F.filter(
        "start",
        lambda start, index: start > F.coalesce(F.get("end", index - 1), F.lit(-1)),
    )
    ends = F.filter(
        "end",
        lambda end, index: F.coalesce(F.get("start", index + 1) > end, F.lit(True)),
    )
    ranges = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return sorted_offsets.select("doc_id", "version", ranges.alias("ranges"))


def _find_candidate_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the segments that are ``repeated`` or share their anchor with a different segment."""
    segments = _hash_spans(texts, lambda text: stretches(text, window_size))
    anchors = segments.groupBy("high").agg(
        (F.min("low") != F.max("low")).alias("varied"), F.count("*").alias("uses")
    )
    anchors = store(anchors.filter(F.col("uses") > 1).drop("uses"), "anchors")
    candidates = store(
        segments.filter(sieve(anchors, "high")(F.col("high"))).join(anchors, "high"),
        "shared",
    )
    return (
        _flag_repeated_spans(candidates)
        .filter(F.col("repeated") | F.col("varied"))
        .select(*_SPAN_POSITION_COLUMNS, "repeated")
    )


def _find_repeated_ranges(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the disjoint ``ranges`` covered by repeated spans or windows, for each document that has any."""

    def find_duplicates(
        texts: DataFrame, extract_spans: Callable[..., HashedSpans]
    ) -> DataFrame:
        def compute_ranges() -> DataFrame:
            return _merge_overlapping_ranges(
                _flag_repeated_spans(_hash_spans(texts, extract_spans)).filter(
                    "repeated"
                )
            )

        return materialize_result(spark, "ranges", compute_ranges).select(
            "doc_id", "version", F.inline("ranges")
        )

    spark = docs.sparkSession
    window_size = rule.passage_words
    texts = select_keyed_texts(docs).withColumn("text", sanitize_text("text"))
    sentence_ranges = find_duplicates(texts, rule.spans)
    candidates = materialize_result(
        spark, "stretches", lambda: _find_candidate_segments(texts, window_size)
    )
    # Repeated segments need no window check: all of their windows are duplicates, and none is a first occurrence.
    unresolved = store(
        _merge_overlapping_ranges(candidates.filter(~F.col("repeated"))), "unsure"
    )
    texts = texts.filter(sieve(unresolved, "doc_id")(F.col("doc_id"))).join(
        unresolved, ["doc_id", "version"]
    )
    passage_ranges = find_duplicates(
        texts, lambda text, ranges: windows(text, ranges, window_size)
    )
    return _merge_overlapping_ranges(
        sentence_ranges.unionByName(passage_ranges).unionByName(
            candidates.filter("repeated").select(*_SPAN_POSITION_COLUMNS)
        )
    )


def _remove_ranges(text: Column, ranges: Column) -> Column:
    keep_starts = F.concat(F.array(F.lit(0)), ranges["end"])
    keep_ends = F.concat(ranges["start"], F.array(F.length(text)))
    return F.array_join(
        F.zip_with(
            keep_starts,
            keep_ends,
            lambda start, end: F.substr(text, start + 1, end - start),
        ),
        "",
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove repeated spans and long passages from documents, listing their (``start``, ``end``) ranges in ``removed``.

    Text is repeated if it occurs in a document with a smaller ``doc_id`` or earlier in the same document. If a passage
    starts or ends mid-sentence, the rest of that sentence is kept. Offsets are in code points of the original text,
    and a sentence or word is removed together with its trailing whitespace. All rows are kept, even if their text
    becomes empty. Null texts, texts too short for a span and rows with a null id are unchanged. Rows that share an id
    are not deduplicated against each other, and duplicate rows get the same result. An existing ``removed`` column is
    overwritten. Empty input returns no rows.
    """
    repeated_ranges = materialize_result(
        docs.sparkSession, "repeats", lambda: _find_repeated_ranges(docs, rule)
    )
    join_key, text = document_key(), F.col("text")
    may_change = sieve(repeated_ranges, "doc_id")(join_key["doc_id"])
    deduplicated = with_lookup_columns(
        docs.filter(may_change),
        repeated_ranges,
        join_key,
        lambda matched: {
            "text": F.when(matched.isNull(), text).otherwise(
                _remove_ranges(text, matched["ranges"])
            ),
            "removed": F.coalesce(matched["ranges"], F.array()),
        },
    )
    return deduplicated.union(docs.filter(~may_change).withColumn("removed", F.array()))
