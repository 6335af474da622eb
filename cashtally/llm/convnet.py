"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

Filters of several widths are convolved with a text's embeddings, max-pooled and fed to a logistic
output layer. Max pooling lets a single discriminative phrase count regardless of text length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh32_intdigest

from cashtally.llm.arrays import sizes_to_offsets
from cashtally.llm.words import NOT_ALPHANUMERIC, split_words

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Prefix lengths used as stems. A word's embedding is concatenated with those of its stems, so rare
# forms of a word share parameters with its other forms.
STEM_LENGTHS = (5,)
EMBEDDING_DIM = 6

_HASHES_PER_WORD = 1 + len(STEM_LENGTHS)
_MAX_WINDOW_HASHES = max(KERNEL_WIDTHS) * _HASHES_PER_WORD
_WINDOW_BATCH_SIZE = 1 << 15
_MIN_TEXTS_PER_WORD = 2
# Smoothing prior: the number of pseudo-texts added for each word, favouring neither class.
_PRIOR_TEXTS = 20
_STEPS, _BATCH_TEXTS = 400, 32
_RATE, _EMBEDDING_RATE = 0.1, 0.05
_INIT_SCALE = 0.3


def hash_words(texts: pa.Array) -> pa.ListArray:
    """Return each text's 32-bit hashes: every lowercased word, then its `STEM_LENGTHS` prefixes."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    lowercased = pc.utf8_lower(words.vocabulary)
    word_forms = [
        lowercased,
        *(pc.utf8_slice_codeunits(lowercased, 0, length) for length in STEM_LENGTHS),
    ]
    hashes = np.column_stack(list(map(_hash_strings, word_forms))).take(
        words.ids, axis=0
    )
    return pa.ListArray.from_arrays(words.bounds * _HASHES_PER_WORD, hashes.ravel())


def _hash_strings(values: pa.StringArray) -> np.ndarray:
    encoded = values.cast(pa.binary()).dictionary_encode()
    hashes = map(xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint32).view(np.int32)[encoded.indices.to_numpy()]


@dataclass
class ConvNet:
    """A convolutional binary classifier and its parameters.

    Only the sorted hashes in `buckets` have a row in `embeddings`. The last row is zero and is used
    for out-of-vocabulary hashes and padding. Narrow filters are zero-padded to the maximum width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(cls, texts: pa.ListArray, labels: np.ndarray, seed: int = 0) -> "ConvNet":
        """Minimise log loss with AdaGrad on class-balanced mini-batches."""
        rng = np.random.default_rng(seed)
        buckets, doc_freqs, log_ratios = _compute_word_log_ratios(texts, labels)
        widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH) * _HASHES_PER_WORD
        filter_mask = (
            np.arange(_MAX_WINDOW_HASHES * EMBEDDING_DIM)
            < EMBEDDING_DIM * widths[:, None]
        )

        # Max pooling propagates gradients only to the argmax window. With random initialisation
        # that window seldom holds the rare discriminative word, such as an insult, so one dimension
        # is initialised to each word's log-count ratio (Li et al., 2017). The other dimensions
        # distinguish words, with a larger scale for the frequent ones that make up phrases.
        init_std = _INIT_SCALE * np.sqrt(doc_freqs / max(len(texts), 1))
        embeddings = np.zeros((len(buckets) + 1, EMBEDDING_DIM), np.float32)
        embeddings[:-1] = (
            rng.normal(size=(len(buckets), EMBEDDING_DIM)) * init_std[:, None]
        )
        embeddings[:-1, 0] = log_ratios
        filters = rng.normal(0, 0.1, filter_mask.shape)
        filters[:, ::EMBEDDING_DIM] += 1 / np.sqrt(widths[:, None])
        model = cls(
            buckets,
            embeddings,
            (filters * filter_mask).astype(np.float32),
            biases=-rng.uniform(0, 0.5, len(widths)),
            weights=np.zeros(len(widths)),
            intercept=np.zeros(1),
        )

        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            model.intercept += np.log(
                (len(class_indices[1]) + 1) / (len(class_indices[0]) + 2)
            )
            return model
        windows = model._windows(texts)
        dense_params = (model.filters, model.biases, model.weights, model.intercept)
        accumulators = [np.full(param.shape, 1e-3) for param in dense_params]
        for _ in range(_STEPS):
            batch = np.concatenate(
                [rng.choice(indices, _BATCH_TEXTS // 2) for indices in class_indices]
            )
            argmax_windows = np.array([model._strongest(windows[row]) for row in batch])
            input_grad, filter_grad, *other_grads = model._gradients(
                argmax_windows, labels[batch]
            )
            np.subtract.at(
                model.embeddings, argmax_windows, _EMBEDDING_RATE * input_grad
            )
            model.embeddings[-1] = 0
            for param, accumulator, grad in zip(
                dense_params, accumulators, (filter_grad * filter_mask, *other_grads)
            ):
                accumulator += grad**2
                param -= _RATE * grad / np.sqrt(accumulator)
        return model

    def scores(self, texts: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each list of word hashes."""
        return self._forward(
            np.array([self._strongest(windows) for windows in self._windows(texts)])
        )[-1]

    def _windows(self, texts: pa.ListArray) -> list[np.ndarray]:
        """Return the padded sliding windows of embedding indices for each text."""
        indices = (
            pc.index_in(texts.flatten(), pa.array(self.buckets))
            .fill_null(-1)
            .to_numpy()
        )
        offsets = sizes_to_offsets(texts.value_lengths().to_numpy())
        padding = _MAX_WINDOW_HASHES - _HASHES_PER_WORD
        windows = sliding_window_view(
            np.insert(indices, np.repeat(offsets, padding), -1), _MAX_WINDOW_HASHES
        )
        starts = offsets + padding * np.arange(len(offsets))
        return [windows[start:end:_HASHES_PER_WORD] for start, end in pairwise(starts)]

    def _strongest(self, windows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool, returning the window with the highest activation per filter."""
        if len(windows) > _WINDOW_BATCH_SIZE:
            windows = np.vstack(
                [self._strongest(half) for half in np.array_split(windows, 2)]
            )
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        return windows[(self.filters @ inputs.T).argmax(axis=1)]

    def _forward(
        self, argmax_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = self.embeddings[argmax_windows].reshape(
            len(argmax_windows), *self.filters.shape
        )
        pooled = np.maximum((inputs * self.filters).sum(axis=2) + self.biases, 0)
        logits = (pooled * self.weights).sum(axis=1) + self.intercept
        return inputs, pooled, 0.5 + 0.5 * np.tanh(logits / 2)

    def _gradients(
        self, argmax_windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return mean-loss gradients for input embeddings, filters, biases, weights, intercept."""
        inputs, pooled, scores = self._forward(argmax_windows)
        logit_grad = (scores - labels) / len(labels)
        conv_grad = logit_grad[:, None] * self.weights * (pooled > 0)
        return (
            (conv_grad[:, :, None] * self.filters).reshape(
                *argmax_windows.shape, EMBEDDING_DIM
            ),
            (conv_grad[:, :, None] * inputs).sum(axis=0),
            conv_grad.sum(axis=0),
            logit_grad @ pooled,
            logit_grad.sum(keepdims=True),
        )


def _compute_word_log_ratios(
    texts: pa.ListArray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return word hashes, their document frequencies and their smoothed class log-count ratios.

    Hashes that occur in fewer than `_MIN_TEXTS_PER_WORD` texts are dropped.
    """
    unique_hashes = [np.unique(text.values.to_numpy()) for text in texts]
    hashes = np.concatenate([np.empty(0, np.int32), *unique_hashes])
    is_positive = np.repeat(labels == 1, list(map(len, unique_hashes)))
    buckets, doc_freqs = np.unique(hashes, return_counts=True)
    pos_counts = np.bincount(
        np.searchsorted(buckets, hashes[is_positive]), minlength=len(buckets)
    )
    prior = (is_positive.sum() + 1) / (len(hashes) + 2)
    odds = (pos_counts + _PRIOR_TEXTS * prior) / (
        doc_freqs - pos_counts + _PRIOR_TEXTS * (1 - prior)
    )
    log_ratios = np.maximum(np.log(odds * (1 - prior) / prior), 0)
    is_common = doc_freqs >= _MIN_TEXTS_PER_WORD
    return (
        buckets[is_common],
        doc_freqs[is_common],
        log_ratios[is_common] / log_ratios[is_common].max(initial=1),
    )
