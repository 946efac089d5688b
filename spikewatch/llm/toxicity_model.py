"""The toxicity model: word and character embeddings that feed a recurrent network.

Each word is represented by its own embedding concatenated with the sum of its stem and character
n-gram embeddings, so unseen forms of a known word are still recognised. The network scores
overlapping windows of a text, and the text takes the maximum score. Labels apply to whole texts, so
training alternates between selecting each text's highest-scoring window and fitting the network to
those windows (multiple-instance learning).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spikewatch.llm import ragged
from spikewatch.llm.recurrent import Adam, Network, sigmoid
from spikewatch.llm.words import NOT_ALPHANUMERIC, Words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
GRAM_BYTES = 5
STEM_BYTES = (3, 4, 5, 6, 7, 8)
EMBEDDING_SIZE = 4
HIDDEN_SIZE = 8

_WINDOWS_PER_PASS = 1024
_MARKER_PRIOR_ODDS = 1e-5
_MARKER_LEAK_RATE = 0.06
_FULL_WEIGHT_WORDS = 200
_MAX_PER_TEXT = 3
_EPOCHS = 2
_STEPS_PER_EPOCH = 120
_WINDOWS_PER_CLASS = 32
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Row ``i`` of ``embeddings`` corresponds to ``features[i]``. The last row is all zeros and is
    used for padding and out-of-vocabulary features.
    """

    features: np.ndarray
    embeddings: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. ``texts`` must not contain nulls."""
        windows = _Windows.of(texts)
        logits = self.window_logits(windows, self.rows_of(windows))
        max_logits = np.maximum.reduceat(
            logits, ragged.lengths_to_offsets(windows.per_text)[:-1]
        )
        return sigmoid(max_logits.astype(np.float64))

    def rows_of(self, windows: _Windows) -> np.ndarray:
        """Return the ``embeddings`` row index of each feature in ``windows``."""
        indices = pc.index_in(windows.features, pa.array(self.features))
        return indices.fill_null(len(self.features)).to_numpy()

    def word_vectors(
        self, embedding_rows: np.ndarray, feature_counts: np.ndarray
    ) -> np.ndarray:
        """Return each word's embedding concatenated with the sum of its subword embeddings.

        Word ``i`` has ``feature_counts[i]`` consecutive ``embedding_rows``, starting with its own.
        """
        embedded = self.embeddings.take(embedding_rows, axis=0)
        offsets = ragged.lengths_to_offsets(feature_counts)[:-1]
        word_embeddings = embedded[offsets]
        return np.hstack(
            [word_embeddings, np.add.reduceat(embedded, offsets) - word_embeddings]
        )

    def window_logits(
        self, windows: _Windows, embedding_rows: np.ndarray
    ) -> np.ndarray:
        """Return the network's logit for each window."""
        vectors = self.word_vectors(embedding_rows, windows.feature_counts)
        batches = np.array_split(
            windows.words, -(-len(windows.words) // _WINDOWS_PER_PASS)
        )
        return np.concatenate(
            [self.network.logits(_embed_windows(vectors, batch)) for batch in batches]
        )


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model for training data that doesn't contain both classes."""

    score: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the same score for all ``texts``."""
        return np.full(len(texts), self.score)


def fit(
    texts: pa.Array, is_toxic: np.ndarray, toxic_fraction: float, seed: int = 0
) -> ToxicityModel | ConstantModel:
    """Train on labelled ``texts``, weighting the classes to match the prior ``toxic_fraction``."""
    if is_toxic.all() or not is_toxic.any():
        return ConstantModel(toxic_fraction)
    rng = np.random.default_rng(seed)
    windows = _Windows.of(texts)
    features, marker_probs = _warm_start(windows, is_toxic)
    embeddings = rng.normal(0, 0.01, (len(features) + 1, EMBEDDING_SIZE)).astype(
        np.float32
    )
    embeddings[:-1, 0], embeddings[-1] = marker_probs, 0
    network = Network.random(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    model = ToxicityModel(features, embeddings, network)
    optimiser = Adam(network, _NETWORK_LEARNING_RATE)

    embedding_rows = model.rows_of(windows)
    text_indices = ragged.sequence_indices(windows.per_text)
    labels = np.repeat(np.float32([0, 1]), _WINDOWS_PER_CLASS)
    weights = (
        np.where(labels, toxic_fraction, 1 - toxic_fraction).astype(np.float32)
        / _WINDOWS_PER_CLASS
    )
    word_scores = np.bincount(
        ragged.sequence_indices(windows.feature_counts), embeddings[embedding_rows, 0]
    )
    window_scores = word_scores[windows.words].sum(axis=1)
    for remaining_epochs in reversed(range(_EPOCHS)):
        top_windows = np.lexsort((window_scores, text_indices))[
            np.cumsum(windows.per_text) - 1
        ]
        windows_by_class = (top_windows[~is_toxic], top_windows[is_toxic])
        for _ in range(_STEPS_PER_EPOCH):
            batch = np.concatenate(
                [rng.choice(c, _WINDOWS_PER_CLASS) for c in windows_by_class]
            )
            optimiser.step(
                _learn(model, windows, embedding_rows, batch, labels, weights)
            )
        if remaining_epochs:
            window_scores = model.window_logits(windows, embedding_rows)
    return model


@dataclass(frozen=True)
class _Windows:
    """Texts as sliding windows of word ids. A padding word fills short windows and empty texts.

    Attributes:
        words: One row of word ids per window.
        per_text: The number of windows in each text; at least one.
        features: Each distinct word's hash, followed by its stems and character n-grams.
        feature_counts: The number of features of each distinct word.
    """

    words: np.ndarray
    per_text: np.ndarray
    features: np.ndarray
    feature_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Windows:
        word_ids, window_counts, vocabulary = _split_into_windows(texts)
        return cls(word_ids, window_counts, *_extract_features(Words.of(vocabulary)))

    def features_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the indices into ``features`` for ``word_ids``, concatenated in word order."""
        return ragged.concat_ranges(
            self._first_features[word_ids], self.feature_counts[word_ids]
        )

    @cached_property
    def _first_features(self) -> np.ndarray:
        return ragged.lengths_to_offsets(self.feature_counts)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the windows of word ids, the window count of each text, and the vocabulary."""
    words = Words.of(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    dict_encoded = words.strings().dictionary_encode()
    word_ids = np.append(
        dict_encoded.indices.to_numpy(), np.zeros(WINDOW_WORDS, np.int32)
    )
    window_counts = 1 - np.minimum(WINDOW_WORDS - words.counts, 0) // WINDOW_STRIDE
    text_indices = ragged.sequence_indices(window_counts)
    window_starts = (
        words.bounds[text_indices]
        + ragged.concat_ranges(0, window_counts) * WINDOW_STRIDE
    )
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, WINDOW_WORDS)[
        window_starts
    ]
    remaining_words = words.bounds[text_indices + 1] - window_starts
    windows[np.arange(WINDOW_WORDS) >= remaining_words[:, None]] = len(
        dict_encoded.dictionary
    )
    return windows, window_counts, dict_encoded.dictionary


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated features (hash, stems, n-grams) and each word's feature count.

    A final zero feature represents the padding word. An n-gram is encoded as its bytes read as an
    integer, and may include the space on either side of the word. A stem is encoded as the bitwise
    complement of the word's leading bytes.
    """
    joined, word_offsets = words.spaced()
    uint64_view = np.ndarray(len(joined), "<u8", b" " + joined + bytes(8), strides=(1,))
    lengths = words.ends - words.starts
    stem_counts = np.searchsorted(STEM_BYTES, lengths, "right")
    ngram_counts = np.maximum(lengths + 3 - GRAM_BYTES, 0)
    feature_counts = np.append(1 + stem_counts + ngram_counts, 1)
    features = np.zeros(feature_counts.sum(), np.uint64)
    feature_offsets = ragged.lengths_to_offsets(feature_counts)[:-2]

    stem_masks = np.array([2 ** (8 * size) - 1 for size in STEM_BYTES], np.uint64)
    prefixes = (
        np.repeat(uint64_view[word_offsets[:-1] + 1], stem_counts)
        & stem_masks[ragged.concat_ranges(0, stem_counts)]
    )
    ngrams = uint64_view[ragged.concat_ranges(word_offsets[:-1], ngram_counts)] & (
        2 ** (8 * GRAM_BYTES) - 1
    )
    features[feature_offsets] = words.hashes()
    features[ragged.concat_ranges(feature_offsets + 1, stem_counts)] = ~prefixes
    features[ragged.concat_ranges(feature_offsets + 1 + stem_counts, ngram_counts)] = (
        ngrams
    )
    return features, feature_counts


def _embed_windows(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return vectors.take(windows.T, axis=0).mT


def _warm_start(
    windows: _Windows, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features found in at least two texts and the probability that each marks toxicity.

    The probability is the posterior of "occurs almost only in toxic texts" versus "occurs
    regardless of class". Long texts are down-weighted and repeats within a text are capped, so no
    single text can create a marker. Initialising one embedding dimension with it makes a few dozen
    toxic examples sufficient, whereas random initialisation would overfit to their rare words.
    """
    features, feature_ids = np.unique(windows.features, return_inverse=True)
    doc_freq = np.zeros(len(features))
    class_counts = np.zeros((2, len(features)))
    for text_windows, label in zip(
        np.split(windows.words, np.cumsum(windows.per_text)), is_toxic
    ):
        word_ids = np.unique_counts(text_windows).values
        text_feature_ids, occurrences = np.unique_counts(
            feature_ids[windows.features_of(word_ids)]
        )
        doc_freq[text_feature_ids] += 1
        length_weight = min(1, _FULL_WEIGHT_WORDS / len(word_ids))
        class_counts[int(label), text_feature_ids] += np.minimum(
            length_weight * occurrences, _MAX_PER_TEXT
        )

    (clean_counts, toxic_counts), base_rate = (
        class_counts,
        class_counts[1].sum() / class_counts.sum(),
    )
    marker_precision = 1 - (1 - base_rate) * _MARKER_LEAK_RATE
    log_odds = (
        np.log(_MARKER_PRIOR_ODDS)
        + toxic_counts * np.log(marker_precision / base_rate)
        + clean_counts * np.log(_MARKER_LEAK_RATE)
    )
    in_vocabulary = (doc_freq > 1) & (features != 0)
    return features[in_vocabulary], sigmoid(log_odds[in_vocabulary])


def _learn(
    model: ToxicityModel,
    windows: _Windows,
    embedding_rows: np.ndarray,
    batch: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> Network:
    """Update the batch's embeddings in place with one SGD step and return the network gradients."""
    word_ids, inverse_indices = np.unique(windows.words[batch], return_inverse=True)
    embedding_rows = embedding_rows[windows.features_of(word_ids)]
    feature_counts = windows.feature_counts[word_ids]
    vectors = model.word_vectors(embedding_rows, feature_counts)
    gradients, d_inputs = model.network.gradients(
        _embed_windows(vectors, inverse_indices), labels, weights
    )

    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, inverse_indices.T, d_inputs.mT)
    d_embeddings = np.repeat(d_vectors[:, EMBEDDING_SIZE:], feature_counts, axis=0)
    d_embeddings[ragged.lengths_to_offsets(feature_counts)[:-1]] = d_vectors[
        :, :EMBEDDING_SIZE
    ]
    np.subtract.at(
        model.embeddings, embedding_rows, _EMBEDDING_LEARNING_RATE * d_embeddings
    )
    model.embeddings[-1] = 0
    return gradients
