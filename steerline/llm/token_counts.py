"""Token counting with a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from steerline.llm.batches import split_at_boundaries, make_text_udf, utf8_bytes

# Pre-tokenization regex used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_WORD_CACHE_SIZE = 500_000


def read_tokenizer_file(name: str, path: str | None = None) -> bytes:
    """Read the file at ``path``, defaulting to ``name`` in the ``TOKENIZER_DIR`` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], name)).read_bytes()


def build_bpe_encoder(rank_data: bytes) -> tiktoken.Encoding:
    """Build an encoder from the contents of a rank file, with one base64 token and its rank per line."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_data.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _make_token_counter(rank_data: bytes) -> Callable[[pa.Array], pa.Array]:
    """Build a token counter that caches per word, since a space before non-whitespace always starts a new token."""
    encode = build_bpe_encoder(rank_data).encode_ordinary
    cache = {}

    def count_batch(texts: pa.Array) -> pa.Array:
        content, offsets = utf8_bytes(texts)
        is_word_start = content == ord(" ")
        is_word_start[:-1] &= ~_MAY_BEGIN_SPACE[content[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        words = split_at_boundaries(content, offsets, is_word_start)
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        counts = [
            cache.get(word) or cache.setdefault(word, len(encode(word)))
            for word in words.distinct.to_pylist()
        ]
        return pa.array(words.totals(np.array(counts, np.int64)).astype(np.int64))

    return count_batch


def count_tokens(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the exact token count of the full text, or 0 for null or empty text.

    ``rank_file`` is read on the driver and broadcast to the executors; it has a fixed size of about 1 MB. An existing
    ``n_tokens`` column is overwritten. Empty input produces empty output.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file("byte_bpe_50k.tiktoken", rank_file)
    )
    return docs.withColumn(
        "n_tokens",
        make_text_udf(lambda: _make_token_counter(broadcast_ranks.value), "long")(
            "text"
        ),
    )
