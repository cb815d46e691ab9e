"""A bag-of-subwords toxicity classifier.

Each text is represented as a bag of words and their character n-grams. The subword embeddings are averaged and fed
to a linear softmax layer, and both are trained jointly. An unseen misspelling of an insult shares most of its
n-grams with the original, so it gets a similar embedding.
"""

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steerline.llm.batches import (
    code_points,
    list_array,
    lengths_to_offsets,
    make_text_udf,
    sanitize_text,
    releasing,
    mix_hashes,
    ship_to_executors,
    split_words,
    iter_text_slices,
)
from steerline.llm.frames import with_derived_columns, store
from steerline.storage.folders import scratch_scope

_HASH_BITS = 22
_NGRAM_LENGTHS = range(3, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = "\"'.,;:!?()[]{}<>|*_-…“”‘’«»¿¡"
# Smoothing term added to each bag size, so that one spurious n-gram cannot dominate a very short text.
_BAG_PADDING = 200
# Scale factor for the averages, which brings the feature values of informative subwords close to 1.
_BAG_SCALE = 1000.0
_WORDS_PER_CHUNK = 1 << 14
_ENTRIES_PER_CHUNK = 1 << 16
_MODEL_SCHEMA = (
    "subwords array<int>, vectors array<float>, output array<float>, bias array<double>"
)


def _shares(bag_sizes: np.ndarray) -> np.ndarray:
    """Return the weight of a single subword in each text's average."""
    return _BAG_SCALE / (bag_sizes + _BAG_PADDING)


def _hash_subwords(words: pa.Array, word_offset: int) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    lengths = pc.utf8_length(normalized).to_numpy() + 2
    chars = code_points("".join(f"<{word}>" for word in normalized.to_pylist())).astype(
        np.uint64
    )
    offsets = lengths_to_offsets(lengths)
    word_ids = np.repeat(np.arange(len(normalized), dtype=np.int32), lengths)
    remaining_chars = offsets[1:][word_ids] - np.arange(len(chars))

    positional_hashes = mix_hashes(
        chars + (remaining_chars.astype(np.uint64) << np.uint64(32))
    )
    features = [
        (
            np.add.reduceat(positional_hashes, offsets[:-1]),
            np.arange(len(normalized), dtype=np.int32),
        )
    ]
    rolling_hashes = chars * _HASH_MULTIPLIER
    for length in range(2, _NGRAM_LENGTHS.stop):
        rolling_hashes = (rolling_hashes[:-1] + chars[length - 1 :]) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(remaining_chars >= length)
            features.append((rolling_hashes[valid_starts], word_ids[valid_starts]))
    hashes, word_ids = map(np.concatenate, zip(*features))
    return (hashes >> np.uint64(64 - _HASH_BITS)).astype(
        np.int32
    ), word_ids + word_offset


def _extract_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each subword and the index of the word it came from."""
    starts = range(0, max(len(words), 1), _WORDS_PER_CHUNK)
    chunks = (
        _hash_subwords(words[start : start + _WORDS_PER_CHUNK], start)
        for start in starts
    )
    return tuple(map(np.concatenate, zip(*chunks)))


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and a sparse document-term matrix as three rows: text index, word index and count."""
    vocabularies, entries = [], []
    for chunk in iter_text_slices(texts):
        words = split_words(texts[chunk])
        pairs, counts = np.unique(words.owners << 32 | words.codes, return_counts=True)
        word_ids = (pairs & 0xFFFFFFFF) + sum(map(len, vocabularies))
        entries.append(
            np.array([(pairs >> 32) + chunk.start, word_ids, counts], np.int32)
        )
        vocabularies.append(words.distinct)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    term_counts = np.concatenate(entries, axis=1)
    term_counts[1] = merged.indices.to_numpy()[term_counts[1]]
    return merged.dictionary, term_counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _make_scorer(
    subwords: np.ndarray, pulls: np.ndarray, bias: np.ndarray
) -> Callable[[pa.Array], pa.Array]:
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    weights[subwords] = pulls

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        buckets, word_ids = _extract_subwords(words.distinct)
        sums, sizes = (
            words.totals(np.bincount(word_ids, w, len(words.distinct)))
            for w in (weights[buckets], None)
        )
        margins = sums * _shares(sizes)
        return pa.array(_softmax(np.outer(margins, [0, 1]) + bias)[:, 1])

    return score_batch


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings of hashed ``subwords`` and a softmax layer over (non-toxic, toxic). Unseen subwords embed to zero."""

    subwords: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def direction(self) -> np.ndarray:
        """The direction in embedding space along which the toxicity score increases."""
        return self.output[:, 1] - self.output[:, 0]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic."""
        # Averaging and the output layer are both linear, so tasks only need each embedding's projection on `direction`.
        return make_text_udf(
            partial(
                _make_scorer, self.subwords, self.vectors @ self.direction, self.bias
            ),
            "double",
        )(text)


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Sum each ``values[sources[i]]`` into index ``targets[i]`` of a new array of length ``size``."""
    sums = np.zeros(size, values.dtype)
    for start in range(0, len(sources), _ENTRIES_PER_CHUNK):
        chunk = slice(start, start + _ENTRIES_PER_CHUNK)
        np.add.at(sums, targets[chunk].astype(np.intp), values.take(sources[chunk]))
    return sums


class TrainingSample:
    """Labelled texts held in memory as two sparse matrices: text-by-word and word-by-subword."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        words, (self._texts, self._words, counts) = _count_words(texts)
        buckets, self._holders = _extract_subwords(words)
        seen = np.zeros(1 << _HASH_BITS, bool)
        seen[buckets] = True
        self.toxic = labels
        self.subwords = np.flatnonzero(seen).astype(np.int32)
        self._columns = (np.cumsum(seen, dtype=np.int32) - 1)[buckets]
        self._distinct = len(words)
        bag_sizes = np.bincount(
            self._texts, counts * np.bincount(self._holders)[self._words], len(labels)
        )
        self._weights = (counts * _shares(bag_sizes)[self._texts]).astype(np.float32)

    def _per_subword(self, values: np.ndarray) -> np.ndarray:
        word_totals = np.bincount(self._words, values, self._distinct)
        return _scatter_add(
            word_totals, self._holders, self._columns, len(self.subwords)
        ).astype(np.float32)

    def evidence(self) -> np.ndarray:
        """Return each subword's log-likelihood ratio, or 0 unless it is several times more frequent in toxic texts."""
        observed = np.array(
            [self._per_subword(self.toxic[self._texts] == label) for label in (0, 1)]
        )
        toxic_rate = (observed[1].sum(dtype=float) + 1) / (
            observed.sum(dtype=float) + 2
        )
        expected = np.outer([1 - toxic_rate, toxic_rate], observed.sum(axis=0))
        is_indicative = (observed[1] >= 2) & (
            observed[1] * (1 - toxic_rate) >= 4 * toxic_rate * observed[0]
        )
        return (
            is_indicative
            * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
        ).astype(np.float32)

    def slopes(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cross-entropy gradients for each subword's toxicity weight, the output layer and the bias.

        The gradient for a subword's embedding is its weight gradient times ``model.direction``.
        """
        word_scores = _scatter_add(
            model.vectors @ model.direction,
            self._columns,
            self._holders,
            self._distinct,
        )
        margins = np.bincount(
            self._texts, self._weights * word_scores[self._words], len(self.toxic)
        )
        errors = _softmax(np.outer(margins, [0, 1]) + model.bias)[:, 1] - self.toxic
        subword_grad = self._per_subword(self._weights * errors[self._texts])
        return (
            subword_grad,
            np.outer(subword_grad @ model.vectors, [-1, 1]),
            errors.sum() * np.array([-1, 1]),
        )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    dimensions: int = 8,
    epochs: int = 80,
    learning_rate: float = 0.1,
    penalty: float = 100.0,
) -> ToxicityModel:
    """Jointly train the subword embeddings and the softmax layer, using Adam with cross-entropy loss.

    Subwords with less evidence get stronger weight decay, which prevents overfitting on a small sample. The decay is
    applied as shrinkage after each step, which is stable at any strength.
    """
    sample = TrainingSample(texts, labels)
    vectors = np.zeros((len(sample.subwords), dimensions), np.float32, order="F")
    output = (
        np.random.default_rng(0)
        .normal(0, dimensions**-0.5, (dimensions, 2))
        .astype(np.float32)
    )
    bias = np.log(np.bincount(labels, minlength=2) + [1.0, 0.5])
    model = ToxicityModel(sample.subwords, vectors, output, bias)
    weight_decay = penalty * np.maximum(sample.evidence() / 5, 0.3) ** -4
    moments = [
        (np.zeros_like(template), np.zeros_like(template))
        for template in (weight_decay, output, bias)
    ]
    for epoch in range(1, epochs + 1 if len(vectors) else 0):
        subword_grad, output_grad, bias_grad = sample.slopes(model)
        step_sizes, updates = [], []
        for gradient, (first_moment, second_moment) in zip(
            (subword_grad, output_grad + output, bias_grad), moments
        ):
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            step_sizes.append(
                learning_rate / (np.sqrt(second_moment / (1 - 0.95**epoch)) + 1e-8)
            )
            updates.append(step_sizes[-1] * first_moment / (1 - 0.8**epoch))
        shrinkage = 1 / (1 + step_sizes[0] * weight_decay)
        for component, coefficient in zip(vectors.T, model.direction):
            component[:] = (component - coefficient * updates[0]) * shrinkage
        output -= updates[1]
        bias -= updates[2]
    return model


def _limit_sample(sample: DataFrame, max_per_class: int, characters: int) -> DataFrame:
    """Keep each class's shortest texts, untruncated, up to ``max_per_class`` rows and ``characters`` in total."""
    sample = store(
        sample.withColumns({"length": F.length("text"), "draw": F.xxhash64("text")}),
        "sample",
    )
    window = Window.partitionBy("toxic").orderBy("length", "draw")
    within_limits = (F.sum("length").over(window) <= characters) & (
        F.count("*").over(window) <= max_per_class
    )
    selected = store(
        sample.join(
            sample.select("draw", within_limits.alias("fits")).filter("fits"),
            "draw",
            "left_semi",
        ),
        "taken",
    )
    if (
        not sample.select("toxic")
        .subtract(selected.select("toxic").distinct())
        .isEmpty()
    ):
        warnings.warn(
            f"one class is not learned: each of its texts has over {characters} characters",
            stacklevel=3,
        )
    return selected


@releasing
def _fit_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit a model on the batches and yield its weights in rows of up to ``_WORDS_PER_CHUNK`` subwords."""
    sample = pa.Table.from_batches(list(batches)).sort_by("draw")
    model = fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    for start in range(0, max(len(model.subwords), 1), _WORDS_PER_CHUNK):
        chunk = slice(start, start + _WORDS_PER_CHUNK)
        weights = vars(model) | {
            "subwords": model.subwords[chunk],
            "vectors": model.vectors[chunk],
        }
        yield pa.record_batch(
            {
                name: list_array(values.ravel(), [values.size])
                for name, values in weights.items()
            }
        )


def _fit_on_executor(sample: DataFrame) -> ToxicityModel:
    """Fit a bounded sample on a single executor, so that the driver only needs memory for the model."""
    if sample.isEmpty():
        return fit(pa.array([], pa.string()), np.empty(0, np.int64))
    model_table = (
        sample.select("draw", "text", "toxic")
        .coalesce(1)
        .mapInArrow(ship_to_executors(_fit_from_batches), _MODEL_SCHEMA)
        .toArrow()
    )
    subwords, vectors, output, bias = (
        column.combine_chunks() for column in model_table.columns
    )
    output = output[0].values.to_numpy().reshape(-1, 2)
    vectors = vectors.flatten().to_numpy().reshape(-1, len(output))
    return ToxicityModel(
        subwords.flatten().to_numpy(), vectors, output, bias[0].values.to_numpy()
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3000,
    characters: int = 7_000_000,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Up to ``max_per_class`` documents per class are sampled by ID hash. If a class's total length exceeds
    ``characters``, its longest texts are dropped, with a warning if none remain. Labels other than 0 and 1 are
    ignored, conflicting labels resolve to toxic, and texts are deduplicated. With no valid labels, every text
    scores 1/3.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample = (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(non_toxic.unionByName(toxic)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scratch_scope():
        return _fit_on_executor(_limit_sample(sample, max_per_class, characters))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Scores depend only on the full text and require no shuffle. Null and empty texts are scored as an empty bag, and
    duplicate rows get the same score. Existing ``score`` or ``predicted`` columns are overwritten. Empty input
    produces empty output.
    """
    return with_derived_columns(
        docs,
        model.score("text"),
        lambda score: {"score": score, "predicted": (score >= 0.5).cast("int")},
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the documents that score below 0.5, without adding columns."""
    return docs.filter(model.score("text") < 0.5)
