"""Group spelling variants by mapping each rare word to a much more frequent one at edit distance 1.

A word has hundreds of possible edits, and few of them are words. Tasks probe a Bloom filter of the vocabulary with
each edit's hash and build strings only for those that pass. Only these candidates are shuffled, and a join with the
vocabulary removes the false positives.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.llm.batches import sanitize_text, ship_to_executors, iter_text_slices
from steerline.llm.frames import store, materialize_result
from steerline.llm.word_filter import LAST_SHARD, BloomFilterLayout, EditHasher

LATIN_LETTERS = r"A-Za-zÀ-ÿ"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null and empty texts produce no words. Duplicate rows are not removed, so each contributes its words.
    """
    matches = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word"))
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", word
    )


def build_vocabulary(
    occurrences: DataFrame, min_length: int = 5, rarest: int = 3
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and ``rarest`` occurrences, and its count ``n``."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter((F.col("n") >= rarest) & (F.length("word") >= min_length))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["word"])
    )


def _build_bloom_filter(words: DataFrame, layout: BloomFilterLayout) -> np.ndarray:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            hasher = EditHasher(batch["word"].to_pylist())
            yield pa.record_batch(
                list(layout.locate(hasher.hashes, hasher.lengths)), ["block", "bits"]
            )

    bit_masks = words.select("word").mapInArrow(
        ship_to_executors(compute_bit_masks), "block long, bits long"
    )
    block_indices, bits = (
        bit_masks.groupBy("block").agg(F.bit_or("bits")).toArrow().columns
    )
    blocks = np.zeros(layout.blocks, np.int64)
    blocks[block_indices.to_numpy()] = bits.to_numpy()
    return blocks


def generate_candidate_edits(
    words: DataFrame, targets: DataFrame, layout: BloomFilterLayout
) -> DataFrame:
    """Return ``word``, ``n`` and each single-edit variant (``other``) that passes a Bloom filter of ``targets``."""
    letters = (
        targets.select(F.explode(F.regexp_extract_all("word", F.lit("(?s)."), 0)))
        .distinct()
        .collect()
    )
    alphabet = np.array(sorted(ord(letter) for (letter,) in letters), np.uint32)
    bloom_filter = words.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(targets, layout)
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            batch_words = batch["word"].to_pylist()
            hasher = EditHasher(batch_words)
            for replacement, positions, hashes, lengths in hasher.edits(alphabet):
                block_indices, bits = layout.locate(hashes, lengths)
                positions = positions[bloom_filter.value[block_indices] & bits == bits]
                if len(positions):
                    edits = zip(
                        hasher.owners[positions].tolist(),
                        hasher.places[positions].tolist(),
                    )
                    candidates = [
                        batch_words[index][:offset]
                        + replacement
                        + batch_words[index][offset + 1 :]
                        for index, offset in edits
                    ]
                    yield batch.take(hasher.owners[positions]).append_column(
                        "other", pa.array(candidates)
                    )

    return words.mapInArrow(
        ship_to_executors(probe_filter), "word string, n long, other string"
    )


def plan_filter_layout(
    words: DataFrame, filter_bytes: int
) -> tuple[BloomFilterLayout, int]:
    """Return a Bloom filter layout of at most roughly ``filter_bytes``, and the number of such filters the words need."""
    length = F.length("word")
    chars_by_shard = dict(
        words.groupBy(F.least(length, F.lit(LAST_SHARD))).agg(F.sum(length)).collect()
    )
    num_passes = -(-BloomFilterLayout(chars_by_shard).blocks * 8 // filter_bytes)
    return (
        BloomFilterLayout(
            {shard: count // num_passes for shard, count in chars_by_shard.items()}
        ),
        num_passes,
    )


def _find_single_edit_pairs(words: DataFrame, filter_bytes: int) -> DataFrame:
    """Return each pair at edit distance 1 once. There are no hot keys: word length and alphabet bound the neighbours."""
    layout, num_passes = plan_filter_layout(words, filter_bytes)

    def find_pairs_for_bucket(bucket: int) -> DataFrame:
        targets = words.filter(F.pmod(F.xxhash64("word"), F.lit(num_passes)) == bucket)
        return generate_candidate_edits(words, targets, layout).join(
            targets.toDF("other", "other_n").hint("merge"), "other"
        )

    return reduce(DataFrame.unionByName, map(find_pairs_for_bucket, range(num_passes)))


def _select_canonical_forms(
    words: DataFrame, min_count_ratio: int, filter_bytes: int
) -> DataFrame:
    def build_edge(
        word_col: str, count_col: str, other_col: str, other_count_col: str
    ) -> Column:
        neighbour = F.struct(
            (-F.col(other_count_col)).alias("rarity"), F.col(other_col).alias("word")
        )
        return F.struct(
            F.col(word_col).alias("word"),
            F.col(count_col).alias("n"),
            neighbour.alias("rival"),
        )

    symmetric_edges = F.array(
        build_edge("word", "n", "other", "other_n"),
        build_edge("other", "other_n", "word", "n"),
    )
    neighbours = (
        _find_single_edit_pairs(words, filter_bytes)
        .select(F.inline(symmetric_edges))
        .unionByName(words, allowMissingColumns=True)
    )
    top_neighbours = neighbours.groupBy("word", "n").agg(
        F.count("rival").alias("n_near"), F.min("rival").alias("rival")
    )
    form = F.when(
        -F.col("rival.rarity") >= min_count_ratio * F.col("n"), F.col("rival")
    )
    return top_neighbours.select(
        "word",
        form["word"].alias("form"),
        "n",
        "n_near",
        (-form["rarity"]).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Propagate roots down level by level, so that ``root`` is never a join key. Counts at least halve at each level."""
    levels = [forms.filter(F.col("form").isNull()).withColumn("root", F.col("word"))]
    while not levels[-1].isEmpty():
        parents = levels[-1].select(F.col("word").alias("form"), "root")
        levels.append(store(forms.join(parents, "form"), "level"))
    return reduce(DataFrame.unionByName, levels).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def group_variants(
    words: DataFrame, min_count_ratio: int = 2, filter_bytes: int = 32 << 20
) -> DataFrame:
    """Return each ``word`` and its count ``n`` with its canonical ``form``, ``root``, ``n_near`` and ``form_n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` counts them. A
    word's form is its most frequent neighbour (the first in code point order on ties) if that neighbour is at least
    ``min_count_ratio`` times as frequent, and null otherwise. ``form_n`` is the form's count. The root is the end of
    the chain of forms, or the word itself if it has no form.

    No broadcast exceeds ``filter_bytes``: a vocabulary that needs more is processed in multiple passes, with the same
    result. Counts of duplicate words are summed. Null words, words without a positive count and all other columns are
    dropped. Empty input returns no rows.
    """
    if min_count_ratio < 2:
        raise ValueError("a form must be at least twice as common as its variants")

    def compute_groups() -> DataFrame:
        valid_words = words.filter(F.col("word").isNotNull() & (F.col("n") > 0))
        word_counts = valid_words.groupBy(sanitize_text("word").alias("word")).agg(
            F.sum("n").cast("long").alias("n")
        )
        return _resolve_roots(
            store(
                _select_canonical_forms(
                    store(word_counts, "words"), min_count_ratio, filter_bytes
                ),
                "forms",
            )
        )

    return materialize_result(words.sparkSession, "variants", compute_groups)
