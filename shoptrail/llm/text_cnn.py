"""A convolutional text classifier in NumPy.

A word's embedding is the sum of the hash bucket vectors for the word and its stem. Convolution
filters of several widths are applied to the full text, followed by global max pooling and a
logistic output layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
Only the buckets selected during training are stored and all others are zero, so the hash space
can be large enough to avoid collisions between benign and toxic words.
"""

from __future__ import annotations

import io
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.batches import (
    SLICE_BYTES,
    build_binary_array,
    unpack_binary_array,
    split_by_budget,
)
from shoptrail.llm.words import EncodedWords, hash_words, split_lowercase_words

STEM_LENGTH = 5

_UNICODE_PUNCTUATION = "«»‹›„“”‚‘’¡¿…–—。、，！？"
_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[list(string.punctuation.encode())] = ord(" ")
_WINDOWS_PER_BATCH = 1 << 14

# Noisy-OR parameters: the strength cap stops one bucket from fully explaining a text, and the leak
# probability allows for positive texts with no observed cause.
_ATTRIBUTION_ROUNDS = 30
_MAX_STRENGTH = 0.3
_LEAK_PROBABILITY = 0.01

# Expected number of buckets that pass the significance test by chance.
_EXPECTED_FALSE_POSITIVE_BUCKETS = 0.1


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters.

    ``min_credit`` is the number of positive texts that must be attributed to a bucket for it to
    get an embedding.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    dimensions: int = 8
    max_buckets: int = 1 << 14
    min_credit: float = 0.3
    steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


@dataclass
class TextCnn:
    """A text CNN over hashed word embeddings.

    ``embeddings[1 + i]`` corresponds to ``buckets[i]``; all other buckets map to the zero vector in
    row 0. ``kernels`` holds one filter per row, zero-padded beyond the filter's width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> TextCnn:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @property
    def span(self) -> int:
        """The maximum filter width."""
        return self.kernels.shape[1] // self.embeddings.shape[1]

    @property
    def is_trained(self) -> bool:
        return bool(self.weights.any())

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text, without truncating it."""
        words, hashes = _extract_features(texts)
        vectors = self.embeddings[self._rows(hashes)].sum(1)
        return self.chances(
            vectors[words.codes[start:stop]] for start, stop in pairwise(words.offsets)
        )

    def chances(self, embedded_texts: Iterable[np.ndarray]) -> np.ndarray:
        """Like :meth:`score`, for texts given as arrays of word embeddings."""
        return self._output(
            np.array([self._pool(vectors)[0] for vectors in embedded_texts])
        )

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        indices = (
            pc.index_in(hashes.ravel(), pa.array(self.buckets)).fill_null(-1).to_numpy()
        )
        return (
            (indices + 1)
            .astype(np.min_scalar_type(len(self.buckets)))
            .reshape(hashes.shape)
        )

    def _pool(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and its argmax window index."""
        dimensions = self.embeddings.shape[1]
        filters = np.arange(len(self.kernels))
        flat = self._padded(vectors).ravel()
        windows = sliding_window_view(flat, self.kernels.shape[1])[::dimensions]
        maxima = np.full(len(filters), -np.inf, np.float32)
        argmax = np.zeros(len(filters), int)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            responses = (
                self.kernels @ windows[start : start + _WINDOWS_PER_BATCH].copy().T
            )
            batch_argmax = responses.argmax(1)
            argmax = np.where(
                responses[filters, batch_argmax] > maxima, start + batch_argmax, argmax
            )
            maxima = np.maximum(maxima, responses[filters, batch_argmax])
        return np.maximum(maxima + self.kernel_bias, 0), argmax

    def _padded(self, words: np.ndarray) -> np.ndarray:
        padding = np.zeros((self.span, words.shape[1]), words.dtype)
        return np.concatenate([padding, words, padding])

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled.astype(np.float64) * self.weights).sum(1) + self.bias
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def gradients(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the mean log loss gradients for texts given as per-word embedding row indices."""
        pooled, argmax_rows = [], []
        for rows in examples:
            activations, argmax = self._pool(self.embeddings[rows].sum(1))
            pooled.append(activations)
            argmax_rows.append(
                self._padded(rows)[argmax[:, None] + np.arange(self.span)]
            )
        pooled = np.array(pooled)
        argmax_rows = np.array(argmax_rows)
        logit_grads = (self._output(pooled) - labels) / len(labels)
        # Gradients flow only through the argmax window. Axes: [text, filter, tap, dimension].
        conv_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        windows = self.embeddings[argmax_rows].sum(3)
        window_grads = conv_grads[:, :, None, None] * self.kernels.reshape(
            windows.shape[1:]
        )
        embedding_grads = np.zeros_like(self.embeddings)
        np.add.at(
            embedding_grads,
            argmax_rows,
            window_grads[:, :, :, None].astype(embedding_grads.dtype),
        )
        embedding_grads[0] = 0
        return {
            "embeddings": embedding_grads,
            "kernels": np.einsum("tf,tfwd->fwd", conv_grads, windows).reshape(
                self.kernels.shape
            ),
            "kernel_bias": conv_grads.sum(0),
            "weights": logit_grads @ pooled,
            "bias": logit_grads.sum(keepdims=True),
        }


def train_cnn(
    texts: pa.Array,
    labels: np.ndarray,
    odds: float,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train with AdamW on balanced batches, then correct the bias for the positive-class ``odds``.

    If either class has no examples, training is skipped and every text scores 0.5.
    """
    rng = np.random.default_rng(settings.seed)
    class_indices = np.flatnonzero(labels), np.flatnonzero(~labels)
    model, kernel_mask = _initialize_model(
        *_select_informative_buckets(texts, labels, settings), settings, rng
    )
    if not all(map(len, class_indices)):
        model.weights[:], model.bias[:] = 0, 0
        return model
    examples = [
        rows[words.codes[start:stop]]
        for words, hashes in _iter_feature_batches(texts)
        for rows in [model._rows(hashes)]
        for start, stop in pairwise(words.offsets)
    ]
    first_moments, second_moments = {}, {}
    for step in range(1, settings.steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, settings.batch_size // 2) for indices in class_indices]
        )
        lr = settings.learning_rate * min(1, 2 * (1 - step / (settings.steps + 1)))
        for name, grad in model.gradients(
            [examples[i] for i in batch], labels[batch]
        ).items():
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * grad
            second_moments[name] = 0.999 * second_moments.get(name, 0) + 0.001 * grad**2
            scale = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-4
            getattr(model, name)[:] -= (
                lr * first_moments[name] / (1 - 0.9**step) / scale
            )
        model.embeddings *= 1 - lr * settings.weight_decay
        model.kernels *= kernel_mask
    model.bias += np.log(odds)
    return model


def _extract_features(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Split texts into words, ignoring punctuation, and hash each distinct word and its stem."""
    data, offsets = unpack_binary_array(texts)
    words = split_lowercase_words(
        build_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    trimmed = pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION)
    stems = pc.utf8_slice_codeunits(trimmed, 0, STEM_LENGTH)
    return words, np.stack([hash_words(trimmed), hash_words(stems, STEM_LENGTH)], 1)


def _iter_feature_batches(texts: pa.Array) -> Iterator[tuple[EncodedWords, np.ndarray]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        _extract_features(texts[start:stop])
        for start, stop in split_by_budget(sizes, SLICE_BYTES)
    )


def _iter_bucket_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for words, hashes in _iter_feature_batches(texts):
        for start, stop in pairwise(words.offsets):
            yield pc.unique(hashes[words.codes[start:stop]].ravel()).to_numpy()


def _select_informative_buckets(
    texts: pa.Array, labels: np.ndarray, settings: CnnSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select the buckets to embed and return them with their purity (smoothed positive rate).

    Max pooling would overfit to any rare word in a positive text. To prevent this, a noisy-OR model
    fitted by expectation maximisation attributes positive texts to buckets. A bucket that only
    co-occurs with stronger features is dropped unless its class skew is statistically significant.
    """
    positive_sets = list(_iter_bucket_sets(texts.filter(labels)))
    positive_hashes = np.concatenate([np.empty(0, np.uint64), *positive_sets])
    buckets, positive_counts = np.unique(positive_hashes, return_counts=True)
    buckets, positive_counts = (
        buckets[positive_counts > 1],
        positive_counts[positive_counts > 1],
    )
    if not len(buckets):
        return buckets, np.empty(0)

    def find_bucket_indices(bucket_set: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(buckets[:-1], bucket_set).astype(np.int32)
        return indices[buckets[indices] == bucket_set]

    doc_counts = positive_counts.copy()
    occurrences = len(positive_hashes) + 1
    for bucket_set in _iter_bucket_sets(texts.filter(~labels)):
        doc_counts[find_bucket_indices(bucket_set)] += 1
        occurrences += len(bucket_set)
    purity = positive_counts / (doc_counts + 1)
    base_rate = len(positive_hashes) / occurrences
    is_candidate = purity > (1 + base_rate) / 2
    candidates = [
        indices[is_candidate[indices]]
        for indices in map(find_bucket_indices, positive_sets)
    ]
    text_idx = np.repeat(np.arange(len(candidates)), list(map(len, candidates)))
    bucket_idx = np.concatenate(candidates)
    strength = max_strength = _MAX_STRENGTH * purity
    for _ in range(_ATTRIBUTION_ROUNDS):
        positive_prob = 1 - (1 - _LEAK_PROBABILITY) * np.exp(
            np.bincount(text_idx, np.log1p(-strength[bucket_idx]))
        )
        credit = strength * np.bincount(
            bucket_idx, 1 / positive_prob[text_idx], len(buckets)
        )
        strength = np.clip(
            (credit - settings.min_credit) / (doc_counts + 1), 0, max_strength
        )
    is_significant = _log_likelihood_ratio(
        positive_counts, doc_counts, base_rate
    ) > np.log(len(buckets) / _EXPECTED_FALSE_POSITIVE_BUCKETS)
    selected = np.flatnonzero((strength > 0) | (is_candidate & is_significant))
    selected = selected[
        np.argsort(-positive_counts[selected], kind="stable")[: settings.max_buckets]
    ]
    return buckets[selected], purity[selected]


def _log_likelihood_ratio(
    positives: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log likelihood ratio of each bucket's positive rate against ``base_rate``."""
    observed = np.array([positives, totals - positives])
    expected = np.outer([base_rate, 1 - base_rate], totals)
    return (observed * np.log(np.maximum(observed, 1) / expected)).sum(0)


def _initialize_model(
    buckets: np.ndarray,
    purity: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> tuple[TextCnn, np.ndarray]:
    """Return a model initialised to respond to informative words, and its kernel width mask.

    The first dimension of each embedding is initialised from its purity, as in Li et al.,
    "Initializing Convolutional Filters with Semantic Features for Text Classification", 2017.
    """
    dimensions = settings.dimensions
    widths = np.repeat(settings.widths, settings.filters_per_width)
    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, dimensions)).astype(np.float32)
    embeddings[1:, 0], embeddings[0] = purity**2, 0
    kernel_mask = np.arange(widths.max() * dimensions) < widths[:, None] * dimensions
    kernels = rng.normal(0, 0.1, kernel_mask.shape).astype(np.float32)
    kernels[:, ::dimensions] += 1
    weights = np.full(len(widths), 4 / len(widths))
    bias = np.array([-weights.sum() / 2])
    return (
        TextCnn(
            buckets,
            embeddings,
            kernels * kernel_mask,
            np.zeros(len(widths)),
            weights,
            bias,
        ),
        kernel_mask,
    )
