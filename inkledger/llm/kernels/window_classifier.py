"""A text classifier that scores overlapping windows of words and pools the top-k window scores of each text.

Each word has two input representations: a word embedding, and the sum of its character n-gram embeddings, which
also covers out-of-vocabulary words. Labels apply to whole texts, so training backpropagates through each text's
highest-scoring windows (multiple-instance learning).
"""

from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkledger.llm.kernels import gru
from inkledger.llm.kernels.hashing import hash_byte_ranges, rolling_hashes
from inkledger.llm.kernels.ragged import (
    iter_batch_ranges,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from inkledger.llm.kernels.texts import ALPHANUMERIC, Texts, window_starts

WINDOW, STRIDE = 32, 24
EMBEDDING, HIDDEN = 4, 8
NGRAM_LENGTHS = (4, 5)

# A text's logit is the mean over this many top windows, so one suspicious word counts for less than several.
TOP_K_WINDOWS = 3

# Each feature type keeps this many of its most frequent features, plus up to as many of its most discriminative ones.
VOCABULARY_SIZE = 2048

_BYTES_AT_A_TIME = 1 << 20
_WINDOWS_AT_A_TIME = 1024
_BATCH_SIZE = 32
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.02
_MIN_LOG_RATIO = 1.5

# Assumed fraction of texts labeled positive without evidence in their content. Training avoids fitting these labels.
_LABEL_NOISE = 0.05


class Tokens(NamedTuple):
    """Dictionary-encoded words of a batch of texts: ``numbers`` holds word IDs into the lowercase ``spellings``."""

    numbers: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        chunks, lengths = [], []
        for start, end in iter_batch_ranges(texts.bounds, _BYTES_AT_A_TIME):
            words = texts.between(start, end).lowered().words(ALPHANUMERIC)
            chunks.append(pc.dictionary_encode(words.to_arrow()))
            lengths.append(np.diff(words.bounds))
        encoded = pa.concat_arrays(chunks)
        vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        return cls(
            encoded.indices.to_numpy(),
            lengths_to_offsets(np.concatenate(lengths)),
            vocabulary,
        )

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``(word IDs, feature hashes)`` for whole words and then for character n-grams."""
        delimited = Texts.of(pc.binary_join_element_wise("<", self.spellings, ">", ""))
        word_ids = np.arange(delimited.n_texts, dtype=np.int32)
        word_hashes = hash_byte_ranges(
            delimited.data, delimited.bounds[:-1], delimited.bounds[1:]
        )
        lengths = pc.utf8_length(self.spellings).to_numpy() + 2
        ngram_word_ids = [word_ids[:0]]
        ngram_hashes = [word_hashes[:0]]
        for start, end in iter_batch_ranges(delimited.bounds, _BYTES_AT_A_TIME // 8):
            utf32 = (
                delimited.between(start, end)
                .data.tobytes()
                .decode()
                .encode("utf-32-le")
            )
            code_points = np.frombuffer(utf32, "<u4").astype(np.uint64)
            offsets = lengths_to_offsets(lengths[start:end])
            for n in NGRAM_LENGTHS:
                ngram_word_ids.append(
                    np.repeat(
                        word_ids[start:end], np.maximum(lengths[start:end] - n + 1, 0)
                    )
                )
                ngram_hashes.append(
                    rolling_hashes(code_points, n)[window_starts(offsets, n)]
                )
        return [
            (word_ids, word_hashes),
            (np.concatenate(ngram_word_ids), np.concatenate(ngram_hashes)),
        ]

    def window_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one ``(window start, text end)`` column per window, and each text's offsets into the windows."""
        starts, ends = self.bounds[:-1], self.bounds[1:]
        max_offsets = np.maximum(ends - starts - WINDOW, 0)
        counts = -(-max_offsets // STRIDE) + 1
        offsets = np.minimum(
            STRIDE * concat_ranges(0, counts), np.repeat(max_offsets, counts)
        )
        return np.stack(
            [np.repeat(starts, counts) + offsets, np.repeat(ends, counts)]
        ), lengths_to_offsets(counts)

    def windows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one column of word IDs per window. Short texts are padded with -1."""
        positions = starts + np.arange(WINDOW)[:, None]
        if not len(self.numbers):
            return np.full(positions.shape, -1)
        return np.where(positions < ends, self.numbers.take(positions, mode="clip"), -1)


class Embedding(NamedTuple):
    """Embedding table with one column of ``vectors`` per ``known`` feature hash. Unknown features are ignored."""

    known: np.ndarray
    vectors: np.ndarray

    @classmethod
    def initial(
        cls, word_ids: np.ndarray, hashes: np.ndarray, counts: np.ndarray
    ) -> "Embedding":
        """Initialize from each feature's log-count ratio (Wang and Manning, 2012), where statistically significant.

        Otherwise the few discriminative words in a long text are drowned out by the many that the network could memorize.
        """
        encoded = pc.dictionary_encode(hashes)
        unique_hashes = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        observed = np.zeros((2, len(unique_hashes)), np.int32)
        for feature_counts, word_counts in zip(observed, counts.astype(np.int32)):
            np.add.at(feature_counts, inverse, word_counts[word_ids])
        priors = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
        log_likelihood_ratio = (
            observed * np.log(np.maximum(observed, 1) / (priors * observed.sum(axis=0)))
        ).sum(axis=0)
        log_count_ratio = np.diff(np.log(observed / priors + 2), axis=0)[0]
        scores = log_count_ratio * (
            (log_likelihood_ratio > np.log(len(unique_hashes) + 1))
            & (log_count_ratio > _MIN_LOG_RATIO)
        )
        discriminative = np.argsort(-scores, kind="stable")[
            : min(VOCABULARY_SIZE, np.count_nonzero(scores))
        ]
        selected = np.union1d(
            discriminative,
            np.argsort(-observed.sum(axis=0), kind="stable")[:VOCABULARY_SIZE],
        )
        vectors = np.zeros((EMBEDDING, len(selected)), np.float32)
        vectors[0] = scores[selected] / 4
        return cls(unique_hashes[selected], vectors)

    def find(
        self, word_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ID and embedding column of each known feature, dropping unknown features."""
        columns = pc.index_in(hashes, pa.array(self.known)).fill_null(-1).to_numpy()
        return word_ids[columns >= 0], columns[columns >= 0]


def _sum_columns_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, row, num_groups) for row in values], np.float32
    )


class WindowClassifier(NamedTuple):
    embeddings: list[Embedding]
    weights: gru.Weights

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy archive."""
        archive = BytesIO()
        np.savez(archive, *self.embeddings[0], *self.embeddings[1], **self.weights)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "WindowClassifier":
        arrays = dict(np.load(BytesIO(archive)))
        return cls(
            [
                Embedding(arrays.pop(f"arr_{i}"), arrays.pop(f"arr_{i + 1}"))
                for i in (0, 2)
            ],
            arrays,
        )

    def _word_vectors(
        self, features: list[tuple[np.ndarray, np.ndarray]], num_words: int
    ) -> np.ndarray:
        """Return one input column for each of ``num_words`` word IDs, plus a final zero column for padding."""
        pairs = zip(self.embeddings, features)
        return np.concatenate(
            [
                _sum_columns_by_group(
                    embedding.vectors[:, columns], word_ids, num_words + 1
                )
                for embedding, (word_ids, columns) in pairs
            ]
        )

    def _forward(
        self, vectors: np.ndarray, windows: np.ndarray, keep_steps: bool = False
    ) -> gru.ForwardTrace:
        return gru.forward(
            self.weights, vectors.take(windows, axis=1).swapaxes(0, 1), keep_steps
        )

    def _worst_windows(
        self, vectors: np.ndarray, tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and spans of each text's top-k windows. A text with fewer repeats its lowest-scoring one."""
        spans, offsets = tokens.window_spans()
        batches = np.array_split(spans, offsets[-1] // _WINDOWS_AT_A_TIME + 1, axis=1)
        logits = np.concatenate(
            [self._forward(vectors, tokens.windows(*batch)).logits for batch in batches]
        )
        ranked = np.lexsort([-logits, segment_ids(np.diff(offsets))])
        top_k = ranked[
            np.minimum(
                offsets[:-1, None] + np.arange(TOP_K_WINDOWS), offsets[1:, None] - 1
            )
        ]
        return logits[top_k], spans[:, top_k.ravel()]

    def score(self, texts: Texts) -> np.ndarray:
        """Return each text's positive-class probability, or 0 for a text with no words."""
        tokens = Tokens.of(texts)
        features = [
            embedding.find(*feature_set)
            for embedding, feature_set in zip(self.embeddings, tokens.features())
        ]
        logits, _ = self._worst_windows(
            self._word_vectors(features, len(tokens.spellings)), tokens
        )
        return gru.sigmoid(logits.mean(axis=1, dtype=float)) * (
            np.diff(tokens.bounds) > 0
        )

    def _learn(
        self,
        tokens: Tokens,
        features: list,
        labels: np.ndarray,
        optimizer: gru.Adam,
        pace: float,
    ) -> None:
        """Run one gradient descent step on each text's top-k windows, scaling the learning rates by ``pace``."""
        num_words = len(tokens.spellings)
        vectors = self._word_vectors(features, num_words)
        logits, spans = self._worst_windows(vectors, tokens)
        windows = tokens.windows(*spans)
        probs = gru.sigmoid(logits.mean(axis=1))
        posteriors = probs / (probs + _LABEL_NOISE * (1 - probs))
        logit_grads = (
            np.repeat(probs - np.where(labels, posteriors, 0), TOP_K_WINDOWS)
            / logits.size
        )
        weight_grads, input_grads = gru.backward(
            self.weights, self._forward(vectors, windows, keep_steps=True), logit_grads
        )
        optimizer.step(weight_grads, pace * _NETWORK_RATE)
        word_grads = _sum_columns_by_group(
            input_grads.swapaxes(0, 1).reshape(len(vectors), -1),
            windows.ravel() % (num_words + 1),
            num_words,
        )
        for embedding, (word_ids, columns), grad in zip(
            self.embeddings, features, np.split(word_grads, len(features))
        ):
            feature_grads = _sum_columns_by_group(
                grad[:, word_ids], columns, len(embedding.known)
            )
            embedding.vectors[:] -= pace * _EMBEDDING_RATE * feature_grads


def _count_distinct_contexts(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Count each word's distinct contexts per class, so that duplicate texts count only once."""
    counts = []
    for label in (0, 1):
        word_ids = tokens.numbers[
            np.repeat(labels == label, np.diff(tokens.bounds))
        ].astype(np.int64)
        contexts = np.sort(
            word_ids << 32
            | (np.roll(word_ids, 1) * 65_537 + np.roll(word_ids, -1)) % (1 << 32)
        )
        distinct = contexts[np.diff(contexts, prepend=-1) > 0]
        counts.append(np.bincount(distinct >> 32, minlength=len(tokens.spellings)))
    return np.array(counts)


def _warm_start_weights(rng: np.random.Generator) -> gru.Weights:
    """Initialize weights randomly, except for one path that passes the embeddings' log-count ratios to the output."""
    weights = gru.init_weights(2 * EMBEDDING, HIDDEN, rng)
    weights["input"][:, 2 * HIDDEN, ::EMBEDDING] = 1
    weights["attention"][0, ::HIDDEN] = weights["output"][0, ::HIDDEN] = 6
    weights["gate_bias"][:] = 0
    weights["output_bias"][:] = -3
    return weights


def _build_minibatch(
    tokens: Tokens, features: list, text_indices: np.ndarray
) -> tuple[Tokens, list]:
    """Select texts and their known features, reindexing the word IDs. ``features`` must be sorted by word ID."""
    lengths = np.diff(tokens.bounds)[text_indices]
    used_ids, word_ids = np.unique(
        tokens.numbers[concat_ranges(tokens.bounds[text_indices], lengths)],
        return_inverse=True,
    )
    batch_features = []
    for offsets, columns in features:
        counts = offsets[used_ids + 1] - offsets[used_ids]
        batch_features.append(
            (segment_ids(counts), columns[concat_ranges(offsets[used_ids], counts)])
        )
    return (
        Tokens(word_ids, lengths_to_offsets(lengths), tokens.spellings.take(used_ids)),
        batch_features,
    )


def train(texts: Texts, labels: np.ndarray, steps: int, seed: int) -> WindowClassifier:
    """Train on texts labeled 0 or 1. If either class is missing, return an untrained model that scores every text low."""
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        empty_embedding = Embedding(
            np.zeros(0, np.uint64), np.zeros((EMBEDDING, 0), np.float32)
        )
        return WindowClassifier(
            [empty_embedding, empty_embedding], _warm_start_weights(rng)
        )
    tokens = Tokens.of(texts)
    # Arrow's memory pool retains freed memory, which NumPy cannot reuse until it is released.
    pa.default_memory_pool().release_unused()
    counts = _count_distinct_contexts(tokens, labels)
    embeddings = []
    features = []
    for feature_set in tokens.features():
        embeddings.append(Embedding.initial(*feature_set, counts))
        word_ids, columns = embeddings[-1].find(*feature_set)
        features_per_word = np.bincount(word_ids, minlength=len(tokens.spellings))
        features.append(
            (
                lengths_to_offsets(features_per_word),
                columns[np.argsort(word_ids, kind="stable")],
            )
        )
    pa.default_memory_pool().release_unused()
    model = WindowClassifier(embeddings, _warm_start_weights(rng))
    optimizer = gru.Adam(model.weights)
    for step in range(steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        model._learn(
            *_build_minibatch(tokens, features, batch_indices),
            labels[batch_indices],
            optimizer,
            pace=1 - step / steps,
        )
    return model
