"""Exact Jaccard similarity self-join of documents on word shingles, using grouped prefix filtering.

Shingles are sorted by ascending frequency, and similar documents must share one in a short prefix of that order.
Shingles that occur in only one prefix are masked, so near-duplicates that differ only in those end up with the same
prefix. Documents with the same size and prefix form a group. Filters are applied to pairs of groups, and only the
pairs that pass are expanded into document pairs and verified against the full shingle sets.

In a large corpus most documents share some rare shingle by chance. Prefixes are therefore slightly extended at first,
so that similar documents must share multiple prefix shingles and documents that share too few can be pruned.

Based on Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012).
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steerline.llm.batches import (
    list_array,
    make_text_udf,
    sanitize_text,
    releasing,
    ship_to_executors,
    iter_text_slices,
)
from steerline.llm.frames import (
    unique_column_name,
    with_lookup_columns,
    store,
    materialize_result,
)
from steerline.llm.overlap import JaccardThreshold
from steerline.llm.shingles import estimate_shingle_frequencies, compute_shingle_sets
from steerline.llm.sieve import sieve
from steerline.operators.graph import connected_components
from steerline.operators.skew import salted_join

# Leader rounds repeat while the average number of comparisons per prefix entry exceeds this threshold.
_HOT_KEY_THRESHOLD = 8

# A prefix is extended by one shingle per this many shingles in the document.
_SHINGLES_PER_EXTRA = 20


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return list_array(np.concatenate(arrays), [len(array) for array in arrays])


def _prefixes(
    texts: DataFrame, width: int, jaccard: JaccardThreshold, cell_bits: int
) -> DataFrame:
    """Compute the ``size``, 128-bit ``digest`` and extended ``prefix`` of each document's shingle set."""
    frequencies_bc = texts.sparkSession.sparkContext.broadcast(
        estimate_shingle_frequencies(texts, width, cell_bits)
    )

    @releasing
    def build_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = frequencies_bc.value
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            sets = compute_shingle_sets(docs["text"], width)
            orders = (
                np.argsort(frequencies[hashes & (len(frequencies) - 1)], kind="stable")
                for hashes in sets
            )
            lengths = (
                jaccard.prefix_length(len(hashes)) + len(hashes) // _SHINGLES_PER_EXTRA
                for hashes in sets
            )
            prefixes = [
                hashes[order[:length]]
                for hashes, order, length in zip(sets, orders, lengths)
            ]
            digests = [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets]
            columns = [
                docs["doc_id"],
                [len(hashes) for hashes in sets],
                digests,
                _to_list_array(prefixes),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "digest", "prefix"])

    return texts.mapInArrow(
        ship_to_executors(build_prefixes),
        "doc_id long, size long, digest binary, prefix array<long>",
    )


def _group_candidates(
    distinct_prefixes: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the documents that may have a match, with their shared ``prefix`` shingles and ``group`` key."""
    entries = distinct_prefixes.select(
        "doc_id", "size", F.posexplode("prefix").alias("offset", "shingle")
    )
    shared = store(
        entries.groupBy("shingle").count().filter(F.col("count") > 1), "shared"
    )
    length = jaccard.prefix_lengths(F.col("size"))
    prefix = F.sort_array(
        F.collect_set(F.when(F.col("offset") < length, F.struct("offset", "shingle")))
    )
    prefiltered = entries.filter(sieve(shared, "shingle")(F.col("shingle"))).hint(
        "merge"
    )
    members = salted_join(
        prefiltered, shared, ["shingle"], "count", F.col("doc_id")
    ).groupBy("doc_id", "size")
    members = members.agg(prefix.alias("prefix"), F.count("*").alias("n_shared"))
    # Any match has at least this set size, which gives a lower bound on the extension of both prefixes.
    min_extension = F.floor((F.col("size") - length + 1) / _SHINGLES_PER_EXTRA)
    candidates = members.filter(
        (F.col("n_shared") > min_extension) & (F.size("prefix") > 0)
    )
    return candidates.select(
        "doc_id", "size", "prefix", F.xxhash64("size", "prefix").alias("group")
    )


def _explode_group_prefixes(members: DataFrame) -> DataFrame:
    """Return one row per prefix shingle of each ``unit``: group members with the same (possibly null) ``component``."""
    units = members.groupBy("unit", "component", "size").agg(
        F.min("doc_id").alias("head"),
        F.count("*").alias("members"),
        F.first("prefix").alias("prefix"),
    )
    return units.select(
        "unit", "component", "size", "head", "members", F.inline("prefix")
    )


def _find_unresolved_shingles(entries: DataFrame) -> DataFrame:
    """Find shingles whose ``members`` are not all connected, with the largest component's size and id as ``main``."""
    component_counts = entries.groupBy("shingle", "component").agg(
        F.sum("members").alias("members")
    )
    size = (
        F.when(F.col("component").isNotNull(), F.col("members"))
        .otherwise(0)
        .alias("size")
    )
    largest_component = F.max(F.struct(size, "component")).alias("main")
    shingle_stats = component_counts.groupBy("shingle").agg(
        largest_component, F.sum("members").alias("members")
    )
    return store(shingle_stats.filter(F.col("members") > F.col("main.size")), "crowds")


class JaccardJoin:
    """Find documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than ``width`` words yields one shingle. Null or blank text yields none and never matches. Rows with a null id
    are ignored, and rows that share an id form one node with the edges of all its texts. The frequency sketch has
    ``2 ** cell_bits`` cells (at least 256) and is copied to each task; raising ``cell_bits`` only affects performance.

    The constructor eagerly scans the corpus and materializes the intermediate tables that the methods need.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        cell_bits: int = 22,
    ):
        self._jaccard = JaccardThreshold(threshold)
        doc_id = F.col("doc_id").cast("long").alias("doc_id")
        texts = docs.filter(F.col("doc_id").isNotNull()).select(
            doc_id, sanitize_text("text").alias("text")
        )
        self._prefixes = store(
            _prefixes(texts, width, self._jaccard, cell_bits), "prefixes"
        )

        non_empty = self._prefixes.filter(F.col("size") > 0)
        digests = non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        )
        duplicates = non_empty.join(
            store(digests.filter(F.col("copies") > 1), "firsts"), "digest"
        )
        duplicates = duplicates.filter(
            F.col("doc_id") != F.col("representative")
        ).select("doc_id", "digest", "representative")
        self._copies = store(duplicates, "copies")
        maybe_duplicate = sieve(self._copies, "doc_id")(F.col("doc_id"))
        false_positives = non_empty.filter(maybe_duplicate).join(
            self._copies, ["doc_id", "digest"], "left_anti"
        )
        distinct_prefixes = non_empty.filter(~maybe_duplicate).unionByName(
            false_positives
        )
        self._members = store(
            _group_candidates(distinct_prefixes, self._jaccard), "members"
        )

        shingle_udf = make_text_udf(
            lambda: lambda batch: _to_list_array(compute_shingle_sets(batch, width)),
            "array<long>",
        )
        candidates = texts.filter(sieve(self._members, "doc_id")(F.col("doc_id"))).join(
            self._members, "doc_id", "left_semi"
        )
        self._sets = store(
            candidates.select("doc_id", shingle_udf("text").alias("shingles")), "sets"
        )

    def _may_match(self) -> Column:
        """Check that group entries ``a`` and ``b`` pass the length and positional filters and are not yet connected."""
        a_size, a_offset, b_size, b_offset = map(
            F.col, ("a.size", "a.offset", "b.size", "b.offset")
        )
        not_connected = F.coalesce(
            F.col("a.component") != F.col("b.component"), F.lit(True)
        )
        return (
            self._jaccard.positions_allow(a_size, a_offset, b_size, b_offset)
            & not_connected
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs, prefiltering the sets to reduce the shuffle and salting to avoid skew on leaders."""
        pairs = pairs.filter(F.col("a") != F.col("b"))
        pairs = store(
            pairs.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct(),
            "pairs",
        )
        joined = pairs
        for side, other in ("ab", "ba"):
            sets = self._sets.toDF(side, f"{side}_shingles").filter(
                sieve(pairs, side)(F.col(side))
            )
            key_counts = pairs.groupBy(side).count()
            joined = salted_join(
                joined.hint("merge"),
                sets,
                [side],
                "count",
                F.col(other),
                weights=key_counts,
            )
        return joined.filter(
            self._jaccard.holds(F.col("a_shingles"), F.col("b_shingles"))
        ).select("a", "b")

    def _with_units(self, components: DataFrame | None) -> DataFrame:
        members = self._members.withColumn("component", F.lit(None).cast("long"))
        if components is not None:
            members = self._members.join(components, "doc_id", "left")
        return members.withColumn(
            "unit", F.xxhash64("group", F.col("component").isNull(), "component")
        )

    def _all_links(
        self, members: DataFrame, probes: DataFrame, entries: DataFrame
    ) -> DataFrame:
        candidates = probes.alias("a").join(entries.alias("b"), "shingle")
        unit_pairs = candidates.filter(self._may_match()).select("a.unit", "b.unit")
        left, right = (
            members.select("unit", "doc_id").toDF(f"{side}_unit", side) for side in "ab"
        )
        return self._verified(
            unit_pairs.toDF("a_unit", "b_unit")
            .distinct()
            .join(left, "a_unit")
            .join(right, "b_unit")
        )

    def _leader_links(
        self, members: DataFrame, probes: DataFrame, entries: DataFrame, iteration: int
    ) -> DataFrame:
        """Compare each member with the document that is the leader for the most shingles in its group's prefix.

        In the first iteration a shingle's leader is the document with the lowest prefix offset; after that it is random.
        """
        rank = (
            F.struct("offset", -F.col("members"), "head")
            if iteration == 0
            else F.xxhash64(F.lit(iteration), "head")
        )
        leader = F.min_by(F.struct("size", "offset", "component", "head"), rank).alias(
            "b"
        )
        leaders = store(probes.groupBy("shingle").agg(leader), "leaders")
        packed = entries.select(
            "shingle",
            F.struct("size", "offset", "component", "head", "members", "unit").alias(
                "a"
            ),
        )
        key_counts = entries.groupBy("shingle").count()
        matched = salted_join(
            packed.hint("merge"),
            leaders,
            ["shingle"],
            "count",
            F.col("a.unit"),
            weights=key_counts,
        )
        not_self_pair = (F.col("a.head") != F.col("b.head")) | (F.col("a.members") > 1)
        votes = matched.filter(self._may_match() & not_self_pair).groupBy(
            "a.unit", "b.head"
        )
        matched = (
            votes.count()
            .groupBy("unit")
            .agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("b"))
        )
        return self._verified(
            matched.join(members.select("unit", F.col("doc_id").alias("a")), "unit")
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``representative`` for each document with the same shingle set as a smaller id."""
        return self._copies.select("doc_id", "representative").distinct()

    def pairs(self) -> DataFrame:
        """Return all similar pairs ``a`` < ``b`` of representatives. Output is quadratic in the size of each cluster."""
        members = self._with_units(None)
        entries = _explode_group_prefixes(members)
        return self._all_links(members, entries, entries).distinct()

    def _spanning_links(self) -> DataFrame:
        """Return edges with the same connected components as :meth:`pairs`, without enumerating all pairs in a cluster.

        A round of leader comparisons builds the initial components. For each shingle, members of its largest
        component need not be compared with each other. Rounds repeat while many comparisons remain and each round
        at least halves them. A final round verifies all remaining pairs.
        """
        members = self._with_units(None)
        entries = probes = store(_explode_group_prefixes(members), "entries")
        edges = members.select("doc_id", "doc_id").toDF("a", "b").limit(0)
        prev_comparisons = math.inf
        for iteration in count():
            new_edges = self._leader_links(members, probes, entries, iteration)
            edges = connected_components(edges.unionByName(new_edges)).toDF("a", "b")
            components = edges.union(edges.select("b", "b").distinct()).toDF(
                "doc_id", "component"
            )
            members = store(self._with_units(components), "units")
            entries = store(_explode_group_prefixes(members), "entries")
            unresolved = _find_unresolved_shingles(entries)
            outside_main = F.coalesce(
                F.col("component") != F.col("main.component"), F.lit(True)
            )
            probes = (
                entries.join(unresolved.select("shingle", "main"), "shingle")
                .filter(outside_main)
                .drop("main")
            )
            comparisons = (F.col("members") - F.col("main.size")).cast(
                "double"
            ) * F.col("members")
            n_comparisons, n_entries = unresolved.agg(
                F.sum(comparisons), F.sum("members")
            ).first()
            if (
                not n_comparisons
                or n_comparisons <= _HOT_KEY_THRESHOLD * n_entries
                or n_comparisons > prev_comparisons / 2
            ):
                return edges.unionByName(self._all_links(members, probes, entries))
            prev_comparisons = n_comparisons

    def components(self) -> DataFrame:
        """Return each id's ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        edges = self._spanning_links().unionByName(self.membership().toDF("a", "b"))
        sizes = self._prefixes.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
        joined = sizes.join(
            connected_components(edges).toDF("doc_id", "component"), "doc_id", "left"
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )


def find_near_duplicate_groups(docs: DataFrame, **settings) -> DataFrame:
    """Materialize :meth:`JaccardJoin.components` and delete the intermediate tables."""
    return materialize_result(
        docs.sparkSession, "groups", lambda: JaccardJoin(docs, **settings).components()
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Deduplicate each :class:`JaccardJoin` group to one row with its smallest id. Rows with a null id are all kept."""
    duplicates = find_near_duplicate_groups(docs, **settings).filter(
        F.col("doc_id") != F.col("component_id")
    )
    duplicate_col = unique_column_name(docs, "gone")
    rank_col = unique_column_name(docs, "turn")
    keyed = docs.filter(F.col("doc_id").isNotNull())
    flagged = with_lookup_columns(
        keyed,
        duplicates,
        {"doc_id": F.col("doc_id")},
        lambda group: {duplicate_col: group.isNotNull()},
    )
    ranked = flagged.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))),
    )
    deduplicated = ranked.filter(~F.col(duplicate_col) & (F.col(rank_col) == 1)).drop(
        duplicate_col, rank_col
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))
