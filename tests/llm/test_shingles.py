"""Tests for shingle frequency estimation."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from steerline.llm.shingles import estimate_shingle_frequencies, compute_shingle_sets
from tests.llm.corpus import documents, generate_text


def test_peak_driver_memory_stays_close_to_frequency_table_size(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 200) for _ in range(20)] + [
        "one and the same text"
    ] * 300
    docs_df = documents(spark, list(enumerate(texts)))
    estimate_shingle_frequencies(docs_df, 4, cell_bits=8)

    tracemalloc.start()
    try:
        log_frequencies = estimate_shingle_frequencies(docs_df, 4, cell_bits=22)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    counts = np.bincount(
        np.concatenate(compute_shingle_sets(pa.array(texts), 4)) & (2**22 - 1),
        minlength=2**22,
    )
    assert np.array_equal(
        log_frequencies, (np.log2(1 + counts) * 1500).astype(np.uint16)
    )
    assert peak_bytes < 3 * log_frequencies.nbytes
