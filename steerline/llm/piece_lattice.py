"""SentencePiece encoding as a join: a word's lattice is built by joining its substrings with the piece table.

Texts are stored in dictionary-encoded blocks, each holding its distinct words and compressed indices into them. Every
distinct word in the corpus is segmented once, in SQL, and its ids are joined back to the blocks that contain it. The
shuffle by word therefore scales with the vocabulary, and even a word as frequent as "the" is one row per block.
"""

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steerline.llm.batches import (
    TokenizedTexts,
    list_array,
    lengths_to_offsets,
    sanitize_text,
    ship_to_executors,
    iter_text_slices,
)
from steerline.llm.frames import store, materialize_result
from steerline.llm.piece_model import PieceModel

_BLOCK_WORDS = 8_000_000
_WORDS_PER_TASK = 40_000
_DECODE_BATCH_SIZE = 256
_BLOCK_SCHEMA = """
    block string, doc_ids array<long>, digests array<long>, sizes binary, codes binary, words array<string>
"""


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers. The shuffle helps because the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<i4")
        .ravel()
    )


def _hash_texts(texts: pa.Array) -> list[int]:
    return [
        xxhash.xxh3_64_intdigest(text) >> 1
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _build_lattice_edges(words: DataFrame, piece_table: pa.Table) -> DataFrame:
    """Return each ``word`` with its lattice ``edges``: the id of the longest piece ending at each offset, in order.

    All other pieces ending at that offset are its suffixes, so only one value per offset needs to be aggregated.
    """
    max_piece_length = max(map(len, piece_table["piece"].to_pylist()))
    stop, length = F.col("stop"), F.col("length")
    substrings = (
        words.withColumn("stop", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "length",
            F.explode(F.sequence(F.lit(1), F.least(stop, F.lit(max_piece_length)))),
        )
        .withColumn("piece", F.substr("word", stop - length + 1, length))
    )
    # Safe to broadcast: the size of the model's vocabulary does not depend on the data.
    lattice = substrings.join(
        F.broadcast(
            words.sparkSession.createDataFrame(piece_table.drop_columns("cost"))
        ),
        "piece",
    )
    longest_pieces = lattice.groupBy("word", "stop").agg(
        F.max_by("id", "length").alias("id")
    )
    edge = F.shiftleft(stop.cast("long"), 32) + F.col("id")
    return longest_pieces.groupBy("word").agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )


def _build_suffix_table(piece_table: pa.Table) -> pa.Table:
    """Build a single-cell table listing, by piece id, the ``length``, ``id`` and ``cost`` of each suffix piece."""
    pieces = {row.pop("piece"): row for row in piece_table.to_pylist()}
    suffixes_by_id = [[] for _ in range(pc.max(piece_table["id"]).as_py() + 1)]
    for piece, row in pieces.items():
        suffixes = (piece[start:] for start in range(len(piece)))
        suffixes_by_id[row["id"]] = [
            {"length": len(suffix), **pieces[suffix]}
            for suffix in suffixes
            if suffix in pieces
        ]
    suffix_type = pa.struct(
        [
            pa.field("length", pa.int32()),
            piece_table.field("id"),
            piece_table.field("cost"),
        ]
    )
    return pa.table(
        {"suffixes": pa.array([suffixes_by_id], pa.list_(pa.list_(suffix_type)))}
    )


def _viterbi_path(edges: Column, suffixes: Column, unigram: bool) -> Column:
    """Return the ids on the Viterbi path: pick the last piece of the lowest-cost path to each offset, then backtrack."""

    def forward_step(best: Column, edge: Column) -> Column:
        def score_candidate(piece: Column) -> Column:
            start = F.size(best) - piece["length"]
            piece_cost = piece["cost"]
            prefix_cost = F.get(best, start)["cost"]
            if unigram:
                cost = prefix_cost + piece_cost
            else:
                merges = F.sort_array(
                    F.aggregate(
                        piece_cost,
                        prefix_cost,
                        lambda keys, key: F.array_append(keys, key + start),
                    )
                )
                cost = F.when(piece["length"] == 1, prefix_cost).otherwise(merges)
            return F.struct(
                cost.alias("cost"), start.alias("start"), piece["id"].alias("id")
            )

        pieces = F.get(suffixes, edge.bitwiseAND(2**31 - 1).cast("int"))
        return F.array_append(best, F.array_min(F.transform(pieces, score_candidate)))

    def backtrack(best: Column) -> Column:
        def follow_backpointer(stops: Column, _: Column) -> Column:
            start = F.get(best, F.get(stops, 0))["start"]
            return F.when(start > 0, F.array_prepend(stops, start)).otherwise(stops)

        stops = F.aggregate(
            best, F.array(F.size(best) - 1).cast("array<int>"), follow_backpointer
        )
        return F.transform(stops, lambda stop: F.get(best, stop)["id"])

    # The sentinel key sorts after every merge, so a path with an extra merge sorts first.
    initial_cost, cost_type = (
        (F.lit(0.0), "double") if unigram else (F.array(F.lit(2**31 - 1)), "array<int>")
    )
    initial_state = F.array(F.struct(initial_cost, F.lit(0), F.lit(0))).cast(
        f"array<struct<cost {cost_type}, start int, id int>>"
    )
    return F.aggregate(edges, initial_state, forward_step, backtrack)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Segment each ``word`` into ``ids``. Words must be distinct and normalised, and every character must be a piece."""
    piece_table = model.table()
    suffixes = words.sparkSession.createDataFrame(
        _build_suffix_table(piece_table)
    ).scalar()
    # The fold references each column once, so Spark inlines them and does not copy the suffixes into every row.
    lattices = _build_lattice_edges(words, piece_table).withColumn("suffixes", suffixes)
    return lattices.select(
        "word",
        _viterbi_path(F.col("edges"), F.col("suffixes"), model.unigram).alias("ids"),
    )


def _byte_fallback_ids(word: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return F.array(F.lit(model.unknown_id))
    hex_bytes = F.regexp_extract_all(F.hex(word), F.lit(".."), 0)
    return F.transform(
        hex_bytes,
        lambda byte: F.get(
            F.lit(list(model.byte_ids)), F.conv(byte, 16, 10).cast("int")
        ),
    )


def _block_rows(slices: list[tuple[dict, TokenizedTexts]]) -> Iterator[dict]:
    """Yield one block's rows: its word dictionary by descending frequency, then each dictionary-encoded document slice."""
    block_id = uuid.uuid4().hex
    merged = pa.concat_arrays(
        [words.distinct for _, words in slices]
    ).dictionary_encode()
    indices_by_slice = np.split(
        merged.indices.to_numpy(),
        np.cumsum([len(words.distinct) for _, words in slices])[:-1],
    )
    frequencies = np.zeros(len(merged.dictionary), np.int64)
    for indices, (_, words) in zip(indices_by_slice, slices):
        frequencies[indices] += np.bincount(words.codes, minlength=len(indices))
    order = np.argsort(-frequencies, kind="stable")
    slots = order.argsort()
    yield {
        "block": block_id,
        "words": pa.scalar(
            merged.dictionary.take(order).to_pylist(), pa.list_(pa.string())
        ),
    }
    for indices, (docs, words) in zip(indices_by_slice, slices):
        yield {
            "block": block_id,
            "doc_ids": docs["doc_id"],
            "digests": docs["digest"],
            "sizes": _compress_ints(words.counts),
            "codes": _compress_ints(slots[indices][words.codes]),
        }


def _build_blocks(docs: DataFrame, model: PieceModel) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def iter_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pretokenize, buffer = None, []
        for docs in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            pretokenize = pretokenize or model.word_cutter()
            keys = {
                "doc_id": docs["doc_id"].to_pylist(),
                "digest": _hash_texts(docs["text"]),
            }
            buffer.append((keys, pretokenize(docs["text"])))
            if sum(len(words.codes) for _, words in buffer) >= _BLOCK_WORDS:
                yield from _block_rows(buffer)
                buffer = []
        if buffer:
            yield from _block_rows(buffer)

    def build_block_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([row], schema)
            for row in iter_block_rows(batches)
        )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    return texts.mapInArrow(ship_to_executors(build_block_batches), _BLOCK_SCHEMA)


def _pack_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack (``block``, ``slot``, ``ids``) rows, already sorted by block and slot, into a few compressed rows per block."""
    for batch in batches:
        block_ends = pc.run_end_encode(batch["block"]).run_ends.to_numpy()
        for start, stop in zip([0, *block_ends], block_ends):
            rows = batch[start:stop]
            slot_deltas = np.diff(rows["slot"].to_numpy(), prepend=0)
            ids = rows["ids"]
            columns = {
                "slots": slot_deltas,
                "sizes": ids.value_lengths().to_numpy(),
                "codes": ids.flatten().to_numpy(),
            }
            packed = {
                name: [_compress_ints(values)] for name, values in columns.items()
            }
            yield pa.record_batch({"block": rows["block"][:1], **packed})


def _encode_block_words(blocks: DataFrame, model: PieceModel) -> DataFrame:
    """Return the packed piece ids for the words in each block's dictionary."""
    entries = blocks.select("block", F.posexplode("words").alias("slot", "word"))
    words = store(entries.select("word").distinct(), "words")
    num_partitions = max(
        math.ceil(words.count() / _WORDS_PER_TASK),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    lexicon = store(
        segment_words(words.repartition(num_partitions, "word"), model), "lexicon"
    )
    ids = F.coalesce("ids", _byte_fallback_ids(F.col("word"), model))
    word_ids = entries.join(lexicon, "word", "left").select(
        "block", "slot", ids.alias("ids")
    )
    packed_schema = "block string, slots binary, sizes binary, codes binary"
    return word_ids.sortWithinPartitions("block", "slot").mapInArrow(
        ship_to_executors(_pack_word_ids), packed_schema
    )


def _expand_block(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Yield one block's documents with each word replaced by its piece ids. A block's word count is bounded."""
    rows = pa.Table.from_batches(list(batches))
    word_ids = rows.filter(pc.is_valid(rows["slots"]))
    slices = rows.filter(pc.is_null(rows["slots"]))
    slot_deltas, sizes, codes = (
        list(map(_decompress_ints, word_ids[name].to_pylist()))
        for name in ("slots", "sizes", "codes")
    )
    slots, sizes, codes = (
        np.concatenate([np.empty(0, np.int32), *chunks])
        for chunks in (map(np.cumsum, slot_deltas), sizes, codes)
    )
    lexicon = list_array(codes, sizes).take(slots.argsort())
    decoder = model.decoder()
    for index in range(len(slices)):
        row = slices.slice(index, 1).to_pylist()[0]
        words = lexicon.take(_decompress_ints(row["codes"]))
        ids = pa.ListArray.from_arrays(
            words.offsets.take(lengths_to_offsets(_decompress_ints(row["sizes"]))),
            words.values,
        )
        round_trip = np.array(_hash_texts(decoder(ids))) == np.array(row["digests"])
        yield pa.record_batch(
            [pa.array(row["doc_ids"], pa.int64()), ids, round_trip],
            ["doc_id", "ids", "round_trip"],
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``ids`` and ``round_trip`` (whether the ids decode back to it).

    Null text is treated as empty and has no ids. A character without a piece uses byte fallback, or the unknown piece
    if the model has no byte pieces. Duplicate rows and rows with a null id are encoded like any other. The ids match
    the SentencePiece library's, even for arbitrarily long unbroken runs. Empty input returns no rows.
    """
    blocks = store(_build_blocks(docs, model), "blocks")
    word_ids = materialize_result(
        docs.sparkSession, "answers", lambda: _encode_block_words(blocks, model)
    )
    rows = (
        blocks.where(F.col("codes").isNotNull())
        .drop("words")
        .unionByName(word_ids, allowMissingColumns=True)
    )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _expand_block(batches, model)

    return rows.groupBy("block").applyInArrow(
        ship_to_executors(expand), "doc_id long, ids array<int>, round_trip boolean"
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode a list of ids to text, returning null for a null list.

    Control ids, nulls and out-of-range ids are skipped, and invalid UTF-8 bytes become U+FFFD. As in the
    SentencePiece library, a "▁" in the original text decodes to a space.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = model.decoder()
        for id_lists in batches:
            starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
            yield pa.concat_arrays(
                [
                    decoder(id_lists[start : start + _DECODE_BATCH_SIZE])
                    for start in starts
                ]
            )

    return F.make_valid_utf8(
        F.arrow_udf(ship_to_executors(decode_batches), "binary")(ids).cast("string")
    )
