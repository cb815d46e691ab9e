"""A SentencePiece model represented as a table of pieces with additive path costs."""

import heapq
import math
import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from steerline.llm.batches import (
    TokenizedTexts,
    code_points,
    split_at_boundaries,
    lengths_to_offsets,
    utf8_bytes,
)
from steerline.llm.token_counts import read_tokenizer_file

SPACE_MARK = "▁"
# The Viterbi fold is quadratic in word length, so longer unbroken runs are split at piece boundaries.
MAX_WORD_LENGTH = 256


def _trace_bpe_merges(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece, each as ``rank * MAX_WORD_LENGTH + offset``, or None if unreachable."""
    symbols, merges, rank = list(piece), [], 0
    while len(symbols) > 1:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]
        if not candidates:
            return None
        merge_rank, index = min(candidates)
        rank = max(rank, merge_rank)
        merges.append(rank * MAX_WORD_LENGTH + sum(map(len, symbols[: index + 1])))
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return merges


def _bpe_piece_starts(word: str, scores: Mapping[str, float]) -> list[int]:
    """Return piece start offsets after repeatedly applying the best BPE merge, taking the leftmost on ties."""
    # For each offset, the end of the symbol that starts there and the start of the one that ends there; -1 if none.
    ends = [*range(1, len(word) + 1), -1]
    starts = list(range(-1, len(word)))
    queue = []

    def enqueue_merge(boundary: int) -> None:
        start, end = starts[boundary], ends[boundary]
        if start >= 0 and end >= 0 and word[start:end] in scores:
            heapq.heappush(queue, (-scores[word[start:end]], start, boundary, end))

    for boundary in range(len(word)):
        enqueue_merge(boundary)
    while queue:
        _, start, boundary, end = heapq.heappop(queue)
        if ends[start] == boundary and ends[boundary] == end:
            ends[start], ends[boundary], starts[end] = end, -1, start
            enqueue_merge(start)
            enqueue_merge(end)
    return [start for start, end in enumerate(ends) if end >= 0]


def _unigram_piece_starts(
    word: str, scores: Mapping[str, float], max_piece_length: int
) -> list[int]:
    """Return piece start offsets along the path with the highest total score."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = range(max(end - max_piece_length, 0), end)
        best.append(
            min(
                (best[start][0] - scores.get(word[start:end], -math.inf), start)
                for start in candidates
            )
        )
    starts = [best[-1][1]]
    while starts[-1]:
        starts.append(best[starts[-1]][1])
    return starts[::-1]


@dataclass(frozen=True)
class PieceModel:
    """A model's regular pieces and scores by id, along with its special ids and normaliser.

    A ``unigram`` model selects the path with the highest total score. Otherwise the scores are BPE merge ranks.
    Greedily applying the best merge yields the path whose sorted merges are lexicographically smallest. Adding the
    same merges to two paths preserves that ordering, so the same Viterbi pass works for both model types.
    """

    pieces: Mapping[int, tuple[str, float]]
    unigram: bool
    unknown_id: int = 0
    byte_ids: tuple[int, ...] = ()
    """The id of each of the 256 bytes, if the model uses byte fallback."""
    proto: bytes | None = None
    """The serialised model, used for its normaliser. If None, a space is prepended and spaces become ``SPACE_MARK``."""

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file. The model is treated as BPE if all of its scores are integers."""
        proto = read_tokenizer_file("piece_bpe_32k.model", path)
        model = SentencePieceProcessor(model_proto=proto)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            piece_id: (model.id_to_piece(piece_id), model.get_score(piece_id))
            for piece_id in ids
        }
        byte_ids = tuple(
            piece_id for piece_id in range(len(model)) if model.is_byte(piece_id)
        )
        unigram = not all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, unigram, model.unk_id(), byte_ids, proto)

    def _alphabet(self) -> set[str]:
        return {piece for piece, _ in self.pieces.values() if len(piece) == 1}

    def table(self) -> pa.Table:
        """Return a table of ``piece``, ``id`` and ``cost`` (the negated score, or the list of merges for BPE)."""
        alphabet = self._alphabet()
        scores = dict(self.pieces.values())
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        rows = (
            {
                "piece": piece,
                "id": piece_id,
                "cost": -score if self.unigram else _trace_bpe_merges(piece, ranks),
            }
            for piece_id, (piece, score) in self.pieces.items()
            if alphabet.issuperset(piece)
        )
        cost_type = pa.float64() if self.unigram else pa.list_(pa.int32())
        schema = pa.schema({"piece": pa.string(), "id": pa.int32(), "cost": cost_type})
        return pa.Table.from_pylist(
            [row for row in rows if row["cost"] is not None], schema
        )

    def _normaliser(self) -> Callable[[str], str]:
        if self.proto:
            return SentencePieceProcessor(model_proto=self.proto).normalize
        return lambda text: text and f" {text}".replace(" ", SPACE_MARK)

    def word_cutter(self) -> Callable[[pa.Array], TokenizedTexts]:
        """Return a pre-tokenizer that normalises texts and splits between characters that are not adjacent in any piece.

        A word that still exceeds ``MAX_WORD_LENGTH`` is segmented in full and split into its pieces, so splitting never
        changes the resulting ids.
        """
        normalise = self._normaliser()
        alphabet = self._alphabet()
        scores = dict(self.pieces.values())
        max_piece_length = max(map(len, scores))
        multi_char_pieces = [
            piece
            for piece, _ in self.pieces.values()
            if len(piece) > 1 and alphabet.issuperset(piece)
        ]
        bigrams = code_points(
            "".join(a + b for piece in multi_char_pieces for a, b in pairwise(piece))
        ).reshape(-1, 2)
        char_index = np.zeros(sys.maxunicode + 1, np.int32)
        char_index[np.unique(bigrams)] = np.arange(len(np.unique(bigrams))) + 1
        joinable = np.zeros((char_index.max() + 1, char_index.max() + 1), bool)
        joinable[char_index[bigrams[:, 0]], char_index[bigrams[:, 1]]] = True

        def pretokenize(texts: pa.Array) -> TokenizedTexts:
            normalised = [normalise(text) for text in texts.to_pylist()]
            joined = "".join(normalised)
            char_ids = char_index[code_points(joined + " ")]
            is_word_start = np.append(
                True, ~joinable.take(char_ids[:-1] * len(joinable) + char_ids[1:])
            )
            is_word_start[lengths_to_offsets([len(text) for text in normalised])] = True
            starts = np.flatnonzero(is_word_start)
            for word_index in np.flatnonzero(np.diff(starts) > MAX_WORD_LENGTH):
                word = joined[starts[word_index] : starts[word_index + 1]]
                piece_starts = (
                    _unigram_piece_starts(word, scores, max_piece_length)
                    if self.unigram
                    else _bpe_piece_starts(word, scores)
                )
                is_word_start[starts[word_index] + np.array(piece_starts)] = True
            content, offsets = utf8_bytes(pa.array(normalised, pa.large_string()))
            is_first_byte = (content & 0xC0) != 0x80
            is_first_byte[np.flatnonzero(is_first_byte)] = is_word_start[:-1]
            return split_at_boundaries(content, offsets, is_first_byte)

        return pretokenize

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes lists of ids to text bytes."""
        bytes_by_id = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece_id, (piece, _) in self.pieces.items()
        }
        bytes_by_id |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(self.byte_ids)
        }
        bytes_by_id[self.unknown_id] = " ⁇ ".encode()
        piece_bytes = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(max(bytes_by_id) + 2)]
        )
        adds_prefix_space = self._normaliser()("a").startswith(SPACE_MARK)

        def decode(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (0 <= ids) & (ids < len(piece_bytes)), ids, len(piece_bytes) - 1
            )
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            ).astype(np.int32)
            texts = pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, piece_bytes.take(ids), mask=id_lists.is_null()
                ),
                b"",
            )
            return (
                pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
                if adds_prefix_space
                else texts
            )

        return decode
