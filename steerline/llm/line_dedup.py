"""Near-duplicate line removal, implemented as an exact set-similarity join using only built-in Spark functions.

Each line is treated as a set of words, sorted by ascending frequency. Similar lines must share a word in a short
prefix of that order, so only prefix words are used as join keys. Length, positional and bitmap filters prune nearly
all candidate pairs, and the rest are verified against the actual word sets.

One earlier match is enough to remove a line, which avoids generating all pairs of a large near-duplicate cluster:

1. Exact duplicates are removed by hash, and only the first occurrence is compared with other lines.
2. A semi-join on rare words, which few lines share, rules out most lines without shuffling any text.
3. Each remaining line is a candidate, and is compared with the likeliest match among a few leaders (representatives).
4. Only unmatched candidates are joined to all earlier candidates, in a tiled join that keys short lines by word pairs.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.llm.frames import (
    document_key,
    unique_column_name,
    select_keyed_texts,
    with_lookup_columns,
    store,
    materialize_result,
)
from steerline.llm.overlap import JaccardThreshold
from steerline.llm.sieve import collect_dense_array, sieve
from steerline.operators.skew import salted_join, tiled_join

_HAS_WORD_PATTERN = r"[^ \t\r\n]"
# A word's rank is its log-scale frequency level, followed by this many bits of its hash code.
_CODE_BITS = 24
_LEVELS_PER_DOUBLING = 3
# Hash buckets that differ only in this many low bits are counted in one row, so far fewer rows are held and shuffled.
_BLOCK_BITS = 4
# A rare word occurs in fewer than this many lines.
_RARE_FREQUENCY_THRESHOLD = 2048
_FIRST_COMMON_RANK = (
    int(math.log2(_RARE_FREQUENCY_THRESHOLD)) * _LEVELS_PER_DOUBLING << _CODE_BITS
)
# Largest set sizes for which 64-bit and 128-bit bitmaps distinguish unrelated lines. Larger lines use 256 bits.
_NARROW_SIZE, _MEDIUM_SIZE = 80, 176
# Prefixes up to this length have few enough word pairs to use each pair as a join key.
_PAIRED_PREFIX = 6
_LEADERS_PER_WORD = 4
_BITMAPS = ("bits", "low_half", "lowest_quarter", "highest_quarter")
_SKETCH_COLUMNS = ("size", *_BITMAPS)


def _split(line: Column) -> Column:
    # Checking for a character is several times faster than replace(), even when there is nothing to replace.
    normalized = reduce(
        lambda text, separator: F.replace(text, F.lit(separator), F.lit(" ")),
        "\t\r",
        line,
    )
    return F.split(
        F.when(line.contains("\t") | line.contains("\r"), normalized).otherwise(line),
        " ",
    )


def _words(line: Column) -> Column:
    return F.array_remove(F.array_distinct(_split(line)), "")


def _lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per ``line``, identified by ``doc_id`` and ``within``.

    ``within`` packs the line number (high bits) and the text version (low bits). ``id`` is a hash of the line's text.
    """
    lines = select_keyed_texts(docs).select(
        "doc_id", "version", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    position_in_doc = (
        F.shiftleft(F.col("number").cast("long"), 32) + F.col("version") + 2**31
    )
    return lines.select(
        "doc_id",
        position_in_doc.alias("within"),
        F.xxhash64("line").alias("id"),
        "line",
    )


def _place() -> Column:
    return F.struct("doc_id", "within")


def _cell(code: Column, cell_bits: int) -> Column:
    return F.shiftrightunsigned(code, 32 - cell_bits) if cell_bits else F.lit(0)


def _frequency_levels(docs: DataFrame, cell_bits: int) -> Column:
    """Return an array with the frequency level of each hash bucket (cell), counting the words of all lines.

    Words that collide in a bucket appear more frequent than they are, which affects their order but not the result.
    """
    words = _lines(docs).select(F.explode(_split(F.col("line"))).alias("word"))
    cell = _cell(F.hash(F.xxhash64("word")), cell_bits)
    slots = words.select(
        F.shiftright(cell, _BLOCK_BITS).alias("block"),
        (cell % 2**_BLOCK_BITS).alias("slot"),
    )
    slot_counts = (F.count_if(F.col("slot") == slot) for slot in range(2**_BLOCK_BITS))
    blocks = slots.groupBy("block").agg(F.array(*slot_counts).alias("counts"))
    counts = blocks.select(
        "block", F.posexplode("counts").alias("slot", "count")
    ).filter(F.col("count") > 0)
    counts = counts.withColumn(
        "cell", F.shiftleft("block", _BLOCK_BITS) + F.col("slot")
    )
    level = F.least(
        F.floor(F.log2("count") * _LEVELS_PER_DOUBLING),
        F.lit(2 ** (31 - _CODE_BITS) - 1),
    )
    return collect_dense_array(
        counts.select("cell", level.alias("value")), cell_bits, "levels", "byte"
    )


def _word_codes(line: Column) -> Column:
    """Return a 32-bit hash code per distinct word. Colliding codes are all kept, so sizes and bounds stay correct."""
    hashes = F.array_distinct(F.transform(_split(line), lambda word: F.xxhash64(word)))
    return F.transform(
        F.array_remove(hashes, F.xxhash64(F.lit(""))),
        lambda word_hash: F.hash(word_hash),
    )


def _parity_bitmap(codes: Column) -> Column:
    """Build a 64-bit bitmap where each code toggles the bit given by its low six bits (shifts ignore the rest)."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        codes,
        F.lit(0).cast("long"),
        lambda acc, code: acc.bitwiseXOR(F.call_function("shiftleft", one, code)),
    )


def _with_sketches(
    lines: DataFrame,
    levels: Column,
    jaccard: JaccardThreshold,
    cell_bits: int,
    spare: int = 0,
) -> DataFrame:
    """Add each line's set ``size``, its ``prefix`` of sorted word ranks (extended by ``spare``) and its bitmaps.

    ``bits`` covers all words. Larger lines also get finer bitmaps, over one half and two quarters of the hash range.
    """

    def word_rank(code: Column) -> Column:
        # Arrays with non-nullable elements are sorted as primitives, which is several times faster.
        level = F.coalesce(F.get("levels", _cell(code, cell_bits)), F.lit(0))
        return F.shiftleft(level, _CODE_BITS).bitwiseOR(
            F.shiftrightunsigned(code, 32 - _CODE_BITS)
        )

    codes, size = F.col("codes"), F.size("codes")
    with_bitmaps = lines.withColumn("codes", _word_codes(F.col("line"))).select(
        "*",
        _parity_bitmap(codes).alias("bits"),
        F.when(
            size > _NARROW_SIZE, _parity_bitmap(F.filter(codes, lambda code: code < 0))
        ).alias("low_half"),
        F.when(
            size > _MEDIUM_SIZE,
            _parity_bitmap(F.filter(codes, lambda code: code < -(2**30))),
        ).alias("lowest_quarter"),
        F.when(
            size > _MEDIUM_SIZE,
            _parity_bitmap(F.filter(codes, lambda code: code >= 2**30)),
        ).alias("highest_quarter"),
    )
    prefix = F.slice(
        F.sort_array(F.transform(codes, word_rank)),
        1,
        jaccard.prefix_lengths(size) + spare,
    ).alias("prefix")
    # Add the levels array right before its only use. Any earlier, Spark would copy it into every row.
    return with_bitmaps.withColumn("levels", levels).select(
        *lines.columns, size.alias("size"), prefix, *_BITMAPS
    )


def _bitmap_xor(bitmap: str) -> Column:
    return F.col(f"a.{bitmap}").bitwiseXOR(F.col(f"b.{bitmap}"))


def _distance_lower_bound() -> Column:
    """Return the bitmap Hamming distance of join sides ``a`` and ``b``, a lower bound on their unshared words."""
    full, low, lowest, highest = map(_bitmap_xor, _BITMAPS)
    high = full.bitwiseXOR(low)
    quarters = (lowest, low.bitwiseXOR(lowest), high.bitwiseXOR(highest), highest)
    return F.coalesce(
        *(
            reduce(add, map(F.bit_count, parts))
            for parts in (quarters, (low, high), (full,))
        )
    )


def _may_match(jaccard: JaccardThreshold) -> Column:
    """Combine the bitmap, length and positional filters, with the most cost-effective one first."""
    sizes = F.col("a.size"), F.col("b.size")
    return (
        jaccard.distance_allows(F.bit_count(_bitmap_xor("bits")), *sizes)
        & jaccard.sizes_allow(*sizes)
        & jaccard.positions_allow(
            *map(F.col, ("a.size", "a.offset", "b.size", "b.offset"))
        )
        & jaccard.distance_allows(_distance_lower_bound(), *sizes)
    )


def _screen_candidate_lines(
    sketches: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the ``id`` of each line that may match a different line, and the ``first`` prefix offset where it may.

    Lines are joined only on rare words, to avoid hot keys. A common word cannot rule out a line, so its entry gets its
    own negative key and matches itself. This lets both sides of the join reuse one shuffle.
    """
    entries = sketches.select(
        "doc_id",
        "within",
        "id",
        *_SKETCH_COLUMNS,
        F.posexplode_outer("prefix").alias("offset", "word"),
    )
    word = F.col("word")
    self_match_key = F.hash("doc_id", "within", "offset").bitwiseOR(-(2**31))
    key = F.when(word < _FIRST_COMMON_RANK, word).otherwise(self_match_key)
    entries = entries.filter(word.isNotNull()).select(
        key.alias("key"), "id", "offset", *_SKETCH_COLUMNS
    )
    is_different_line = F.col("a.id") != F.col("b.id")
    join_condition = (F.col("a.key") == F.col("b.key")) & (
        (is_different_line & _may_match(jaccard)) | (F.col("a.key") < 0)
    )
    matched = entries.alias("a").join(
        entries.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return matched.groupBy("id").agg(F.min("offset").alias("first"))


def _with_digests(lines: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Return non-blank lines with a second hash, ``digest``. Only candidates and a few false positives keep text."""
    candidate_text = F.when(sieve(candidate_ids, "id")(F.col("id")), F.col("line"))
    non_blank = lines.filter(F.btrim("line", F.lit(" \t\r")) != "")
    return non_blank.withColumns(
        {"digest": F.xxhash64("id", "line"), "line": candidate_text}
    )


def _copies(hashed_lines: DataFrame) -> DataFrame:
    """Return the position (``place``) of each exact duplicate of an earlier line."""
    keys = ["id", "digest"]
    positions = hashed_lines.select(*keys, _place().alias("place"))
    first_occurrences = positions.groupBy(*keys).agg(
        F.min("place").alias("earliest"), F.count("*").alias("copies")
    )
    duplicate_groups = store(first_occurrences.filter(F.col("copies") > 1), "repeated")
    joined = salted_join(
        positions.hint("merge"), duplicate_groups, keys, "copies", F.col("place")
    )
    return joined.filter(F.col("place") > F.col("earliest")).select("place")


def _deduplicate_candidate_lines(
    hashed_lines: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """Return one row per distinct candidate line, with its occurrence count (``copies``) and earliest ``place``."""
    aggregations = (
        F.min(_place()).alias("place"),
        F.count("*").alias("copies"),
        F.min_by("line", _place()).alias("line"),
    )
    return (
        hashed_lines.filter(F.col("line").isNotNull())
        .groupBy("id")
        .agg(*aggregations)
        .join(candidate_ids.hint("merge"), "id")
    )


def _explode_prefix_words(suspects: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Explode each candidate into one row per prefix word, skipping words already known to have no match."""
    entries = suspects.select("*", F.posexplode("prefix").alias("offset", "key"))
    return entries.filter(
        F.col("offset").between(
            F.col("first"), jaccard.prefix_lengths(F.col("size")) - 1
        )
    )


def _explode_join_keys(suspects: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Explode each candidate into one row per join ``key``: a prefix word or a pair of common words.

    The second word that similar lines share is in their prefixes or just after. Short lines over a small vocabulary,
    as in logs and tables, share single words with much of the corpus, so word pairs are far more selective.
    """
    size = F.col("size").cast("long")
    offset = F.col("offset")
    max_match_size = F.call_function("div", size * jaccard.whole, F.lit(jaccard.shared))
    can_match_on_one_word = size * jaccard.shared <= jaccard.whole
    entries = _explode_prefix_words(suspects, jaccard)
    is_common = F.col("key") >= _FIRST_COMMON_RANK
    word_entries = entries.filter(
        ~is_common
        | (jaccard.prefix_lengths(max_match_size) > _PAIRED_PREFIX)
        | can_match_on_one_word
    )
    pair_entries = entries.filter(
        is_common & (jaccard.prefix_lengths(size) <= _PAIRED_PREFIX)
    )
    pair_entries = pair_entries.withColumn(
        "second", F.explode(F.slice("prefix", offset + 2, _PAIRED_PREFIX))
    )
    return word_entries.unionByName(
        pair_entries.withColumn("key", F.xxhash64("key", "second")).drop("second")
    )


def _side(entries: DataFrame, name: str, *columns: str) -> DataFrame:
    return entries.select(
        "key", *columns, F.struct("id", "place", "offset", *_SKETCH_COLUMNS).alias(name)
    )


def _filter_candidate_pairs(joined: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Keep the pairs that pass all filters and where line ``b`` (returned as ``other``) precedes line ``a``."""
    pairs = joined.filter(_may_match(jaccard) & (F.col("b.place") < F.col("a.place")))
    return pairs.select(
        "a.id", F.col("b.id").alias("other"), _distance_lower_bound().alias("distance")
    )


def _with_leaders(suspects: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Pair each candidate with its likeliest leader, joining on its common prefix words and the word at ``first``.

    Each word's lines are split into hash buckets. The earliest and the most duplicated line of a bucket are its
    leaders, since near-duplicates tend to derive from those.
    """
    is_leader_key = (F.col("offset") == F.col("first")) | (
        F.col("key") >= _FIRST_COMMON_RANK
    )
    entries = _explode_prefix_words(suspects, jaccard).filter(is_leader_key)
    buckets = _side(entries, "b", "copies").groupBy(
        "key", F.pmod("b.id", F.lit(_LEADERS_PER_WORD))
    )
    bucket_leaders = buckets.agg(
        F.array(
            F.min_by("b", "b.place"), F.max_by("b", F.struct("copies", "b.id"))
        ).alias("picks")
    )
    leaders = bucket_leaders.select(
        "key", F.explode(F.array_distinct("picks")).alias("b")
    )
    joined = salted_join(
        _side(entries, "a"),
        leaders,
        ["key"],
        "count",
        F.col("a.id"),
        weights=_count_by_key(entries, "key"),
    )
    return (
        _filter_candidate_pairs(joined, jaccard)
        .groupBy("id")
        .agg(F.min_by("other", "distance").alias("other"))
    )


def _pair_with_earlier_lines(
    lines: DataFrame, suspects: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Pair each of ``lines``, a subset of the candidates, with every earlier candidate that may be similar."""
    later = _side(_explode_join_keys(lines, jaccard), "a")
    earlier = _side(_explode_join_keys(suspects, jaccard), "b")
    return _filter_candidate_pairs(
        tiled_join(later, earlier, ["key"], F.col("a.id"), F.col("b.id")), jaccard
    ).drop("distance")


def _count_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count()


def _verified(
    pairs: DataFrame, suspects: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the ``id`` of each line whose exact Jaccard similarity to any paired ``other`` meets the threshold."""
    pairs = store(pairs, "pairs")
    other_lines = suspects.select(
        F.col("id").alias("other"), F.col("line").alias("other_line")
    )
    text_pairs = salted_join(
        pairs,
        other_lines,
        ["other"],
        "count",
        F.col("id"),
        weights=_count_by_key(pairs, "other"),
    )
    text_pairs = salted_join(
        text_pairs,
        suspects.select("id", "line"),
        ["id"],
        "count",
        F.col("other"),
        weights=_count_by_key(pairs, "id"),
    )
    # Tokenize in a projection: in a filter condition, each line would be split again for every use of its words.
    word_sets = text_pairs.select(
        "id", *(_words(F.col(name)).alias(name) for name in ("line", "other_line"))
    )
    match_flags = word_sets.groupBy("id").agg(
        F.bool_or(jaccard.holds(F.col("line"), F.col("other_line"))).alias("similar")
    )
    return store(match_flags.filter("similar").select("id"), "verified")


def _find_lines_to_remove(
    docs: DataFrame, jaccard: JaccardThreshold, cell_bits: int
) -> DataFrame:
    """Return the sorted line ``numbers`` to remove from each affected document."""
    lines = _lines(docs)
    levels = _frequency_levels(docs, cell_bits)
    candidate_ids = store(
        _screen_candidate_lines(
            _with_sketches(lines, levels, jaccard, cell_bits), jaccard
        ),
        "uncleared",
    )
    hashed_lines = store(_with_digests(lines, candidate_ids), "digested")
    candidates = store(
        _with_sketches(
            _deduplicate_candidate_lines(hashed_lines, candidate_ids),
            levels,
            jaccard,
            cell_bits,
            spare=1,
        ),
        "suspects",
    )

    leader_matches = _verified(_with_leaders(candidates, jaccard), candidates, jaccard)
    unmatched = store(
        candidates.drop("line").join(leader_matches, "id", "left_anti"), "open"
    )
    remaining_matches = _verified(
        _pair_with_earlier_lines(unmatched, candidates, jaccard).distinct(),
        candidates,
        jaccard,
    )
    near_duplicates = candidates.join(
        leader_matches.union(remaining_matches), "id", "left_semi"
    ).select("place")
    removed = _copies(hashed_lines).union(near_duplicates).select("place.*")

    version = (F.col("within") % 2**32 - 2**31).cast("int").alias("version")
    line_numbers = F.sort_array(F.collect_set(F.shiftright("within", 32).cast("int")))
    return removed.groupBy("doc_id", version).agg(line_numbers.alias("numbers"))


def _remove_lines_at(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: F.get(lines, number)), "\n"
        )

    # The single-element array binds the split text to a lambda variable, so it is not split again for every line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _rewrite_documents(
    docs: DataFrame, removed: str, threshold: float, cell_bits: int
) -> DataFrame:
    jaccard = JaccardThreshold(threshold)
    key = document_key()
    text = F.col("text")
    removals = materialize_result(
        docs.sparkSession,
        "removed-lines",
        lambda: _find_lines_to_remove(docs, jaccard, cell_bits),
    )
    may_change = sieve(removals, "doc_id")(key["doc_id"])

    def apply_removal(removal: Column) -> dict[str, Column]:
        cleaned = F.when(removal.isNull(), text).otherwise(
            _remove_lines_at(text, removal["numbers"])
        )
        return {"text": cleaned, removed: F.coalesce(removal["numbers"], F.array())}

    rewritten = with_lookup_columns(
        docs.filter(may_change), removals.hint("merge"), key, apply_removal
    )
    return rewritten.union(docs.filter(~may_change).withColumn(removed, F.array()))


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, cell_bits: int = 20
) -> DataFrame:
    """Remove lines that are similar to an earlier line, and record their line numbers in ``removed_lines``.

    Lines are split on line feeds, numbered from 0 and ordered by ``doc_id``, then line number. Words are case-sensitive
    and separated by spaces, tabs and carriage returns. Two lines are similar if the Jaccard similarity of their word
    sets is at least ``threshold``; the earlier line counts as a match even if it is itself removed. Word frequencies
    are stored in ``2 ** cell_bits`` one-byte hash buckets. Increase ``cell_bits`` (up to 24) for larger vocabularies;
    it only affects performance. Lines are treated as exact duplicates if both of their 64-bit hashes are equal.

    Every row is kept, even if its text becomes empty. Blank lines, null texts and rows with a null id are unchanged.
    Duplicate rows are treated as one document and get the same result. Lines of different texts with the same id are
    ordered by line number, with ties broken by a hash of the text. An existing ``removed_lines`` column is replaced.
    Empty input produces empty output.
    """
    return _rewrite_documents(docs, "removed_lines", threshold, cell_bits)


def drop_similar_lines(
    docs: DataFrame, threshold: float = 0.8, cell_bits: int = 20
) -> DataFrame:
    """Deduplicate like :func:`remove_similar_lines`, but add no column and drop documents that lose all their words."""
    removed_col = unique_column_name(docs, "removed_lines")
    rewritten = _rewrite_documents(docs, removed_col, threshold, cell_bits)
    return rewritten.filter(
        (F.size(removed_col) == 0) | F.col("text").rlike(_HAS_WORD_PATTERN)
    ).drop(removed_col)
