"""Split texts into overlapping fragments, so identical windows can be grouped without one row per window.

Each window of ``length`` bytes selects an *anchor* (a minimizer) based only on its content, so identical windows
have identical anchors at the same offset from the window start. That offset is the *lead*. Adjacent windows usually
share an anchor, and those that do form one fragment. Each window of a text belongs to exactly one fragment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerline.llm.batches import ship_to_executors, iter_text_slices, utf8_bytes

_WINDOW_BATCH_SIZE = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)


def _hash_fragments(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    view = memoryview(content)
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    hashes = (xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in bounds)
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 32 <= self.length <= 100_000:
            raise ValueError("a repeat must be from 32 to 100,000 bytes long")

    @property
    def leads(self) -> int:
        """Number of candidate anchor offsets: a power of two leaving at least a third of the window for the anchor."""
        return 1 << ((2 * self.length // 3).bit_length() - 1)

    def _anchors(self, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the anchor changes, and the corresponding anchor offsets.

        Each window is anchored at its minimum hash, with ties broken by the leftmost position.
        """
        starts, anchors = [], []
        for batch_start in range(0, len(content) - self.length + 1, _WINDOW_BATCH_SIZE):
            count = (
                min(_WINDOW_BATCH_SIZE, len(content) - self.length + 1 - batch_start)
                + self.leads
                - 1
            )
            byte_ngrams = np.ndarray(
                count, "<u8", content, offset=batch_start, strides=1
            )
            min_hashes = byte_ngrams * _ODD_MULTIPLIER & ~_POSITION_MASK | np.arange(
                count, dtype=np.uint64
            )
            for level in range(self.leads.bit_length() - 1):
                min_hashes = np.minimum(
                    min_hashes[: -(1 << level)], min_hashes[1 << level :]
                )
            anchor_changes = np.append(
                0, np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
            )
            starts.append(batch_start + anchor_changes)
            anchors.append(
                batch_start
                + (min_hashes[anchor_changes] & _POSITION_MASK).astype(np.int64)
            )
        anchors, first_indices = np.unique(np.concatenate(anchors), return_index=True)
        return np.concatenate(starts)[first_indices], anchors

    def _cut(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        content, offsets = utf8_bytes(docs["text"])
        if len(content) < self.length:
            return
        anchor_changes, anchors = self._anchors(content)
        window_start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        bounds = np.unique(
            np.concatenate([anchor_changes, offsets, window_start_limits])
        )
        doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        valid = bounds[:-1] < window_start_limits[doc_indices]
        starts = bounds[:-1][valid]
        sizes = np.diff(bounds)[valid] + self.length - 1
        doc_indices = doc_indices[valid]
        anchors = anchors[np.searchsorted(anchor_changes, starts, "right") - 1]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "version": docs["version"].take(doc_indices),
                "offset": (starts - offsets[doc_indices]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "lead": (anchors - starts).astype(np.int32),
                "anchor": _hash_fragments(
                    content, anchors, self.length - self.leads + 1
                ),
                "digest": _hash_fragments(content, starts, sizes),
            }
        )

    def fragments(self, texts: DataFrame) -> DataFrame:
        """Split each binary ``text`` into fragments and return their metadata, without the bytes.

        Each row has the source text's ``doc_id`` and ``version``, the fragment's ``offset`` and ``size`` in that
        text, the ``lead`` of its first window, a hash of its ``anchor`` and a ``digest`` of its content.
        """

        def extract_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_text_slices(batch["text"]):
                    yield from self._cut(batch[row_slice])

        schema = "doc_id long, version int, offset int, size int, lead int, anchor long, digest long"
        return texts.mapInArrow(ship_to_executors(extract_fragments), schema)

    def pieces(self, fragments: DataFrame, band_size: int) -> DataFrame:
        """Split fragments into one piece per band of ``band_size`` leads. Requires the ``bytes`` column.

        All windows in a band cover the same ``length - band_size + 1`` bytes, which become the piece's anchor. This
        longer anchor splits up skewed groups that share a short anchor, while keeping identical windows together.
        """
        lead, band_start = F.col("lead"), F.col("least")
        last_lead = lead - (F.length("bytes") - self.length)
        band_starts = F.sequence(
            last_lead - last_lead % band_size, lead, F.lit(band_size)
        )
        max_lead = F.least(lead, band_start + band_size - 1)
        min_lead = F.greatest(last_lead, band_start)
        content = F.substring(
            "bytes", lead - max_lead + 1, max_lead - min_lead + self.length
        )
        shared_bytes = F.substring(
            "bytes", lead - band_start + 1, F.lit(self.length - band_size + 1)
        )
        return fragments.withColumn("least", F.explode(band_starts)).select(
            F.struct("anchor", "digest", "copies").alias("whole"),
            (lead - max_lead).alias("offset"),
            max_lead.alias("lead"),
            F.xxhash64("anchor", band_start, shared_bytes).alias("anchor"),
            F.xxhash64(content).alias("digest"),
            content.alias("bytes"),
        )
