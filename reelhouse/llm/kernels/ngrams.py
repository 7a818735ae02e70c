"""Hashed character n-gram features and a linear classifier over their counts."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelhouse.llm.kernels.arrays import GOLDEN_GAMMA, hash_windows
from reelhouse.llm.kernels.descent import optimize_adam

MAX_NGRAM_LENGTH = 8
HASH_BITS = 22
# Densities are counts per this many bytes, smoothed by adding the same amount to the text length.
DENSITY_BYTES = 2_000

_CHARS_PER_CHUNK = 1 << 16
_MINHASH_SHINGLE_BYTES = 16
_STEPS, _BATCH_EXAMPLES = 500, 256
# Normalize ASCII whitespace and punctuation to a space so that n-grams capture word boundaries.
_ASCII_NORMALIZATION_TABLE = np.array(
    [code if chr(code).isalnum() else ord(" ") for code in range(128)], np.uint32
)


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Hash the character n-grams of length 3 to ``MAX_NGRAM_LENGTH`` in each space-padded word.

    Long texts are processed in chunks, each yielding an array of bounded size.
    """
    text = f" {text} "
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        chunk = text[start : start + _CHARS_PER_CHUNK + MAX_NGRAM_LENGTH - 1]
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        codes = np.where(
            codes < 128, _ASCII_NORMALIZATION_TABLE.take(codes, mode="clip"), codes
        ).astype(np.uint64)
        hashes = (codes[:-1] * GOLDEN_GAMMA ^ codes[1:]) * GOLDEN_GAMMA
        ngram_hashes = []
        in_word = codes != ord(" ")
        is_valid = np.arange(len(hashes)) < _CHARS_PER_CHUNK
        for length in range(3, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] ^ codes[length - 1 :]) * GOLDEN_GAMMA
            is_valid = is_valid[:-1] & in_word[length - 2 : -1]
            ngram_hashes.append(hashes.compress(is_valid))
        yield (np.concatenate(ngram_hashes) >> (64 - HASH_BITS)).view(np.int64)


def _to_lowercase(texts: pa.Array) -> Iterator[str]:
    return (text.as_py() for text in pc.utf8_lower(texts.fill_null("")))


def compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text. Near-duplicates usually get the same value."""
    minhashes = []
    for text in _to_lowercase(texts):
        data = np.frombuffer(text.encode().ljust(_MINHASH_SHINGLE_BYTES), np.uint8)
        minhashes.append(
            hash_windows(
                data,
                slice(len(data) - _MINHASH_SHINGLE_BYTES + 1),
                _MINHASH_SHINGLE_BYTES,
            ).min()
        )
    return pa.array(np.array(minhashes, np.uint64).view(np.int64))


def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency per label within one partition."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    last_seen_in = np.zeros(1 << HASH_BITS, np.int32)
    example_id = 0
    for batch in batches:
        for text, label in zip(
            _to_lowercase(batch["text"]), batch["label"].to_pylist()
        ):
            example_id += 1
            for hashes in hash_ngrams(text):
                unseen = hashes[last_seen_in[hashes] != example_id]
                last_seen_in[unseen] = example_id
                counts[label][unseen] += 1
    present = np.flatnonzero(counts.any(axis=0))
    negative, positive = counts[:, present]
    yield pa.record_batch(
        {"ngram": present, "negative": negative, "positive": positive}
    )


@dataclass(frozen=True)
class NgramFeatures:
    """The vocabulary of hashed n-grams that a classifier uses as features."""

    ngrams: np.ndarray

    def packed_counts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.compress(counts, 1) for counts in self._counts(texts)], pa.binary()
        )

    def unpacked_counts(self, packed: pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros((len(packed), len(self.ngrams)), np.uint8)
        for row, compressed in zip(matrix, packed.to_pylist()):
            row[:] = np.frombuffer(zlib.decompress(compressed), np.uint8)
        return matrix

    def probabilities(
        self, texts: pa.Array, weights: np.ndarray, bias: float
    ) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_pylist()
        logits = []
        for size, counts in zip(sizes, self._counts(texts)):
            present = np.flatnonzero(counts != 0)
            logits.append(
                bias
                + (
                    weights[:, present] * _compute_feature_values(counts[present], size)
                ).sum()
            )
        return pa.array(_sigmoid(np.array(logits)))

    def _counts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's n-gram counts, capped at 255 because higher counts add no signal."""
        # Out-of-vocabulary hashes map to the sentinel index ``vocab_size``.
        vocab_size = len(self.ngrams)
        hash_to_index = np.full(
            1 << HASH_BITS, vocab_size, np.min_scalar_type(vocab_size)
        )
        hash_to_index[self.ngrams] = np.arange(vocab_size)
        for text in _to_lowercase(texts):
            index_chunks = (hash_to_index.take(hashes) for hashes in hash_ngrams(text))
            counts = sum(
                np.bincount(idx[idx != vocab_size], minlength=vocab_size)
                for idx in index_chunks
            )
            yield np.minimum(counts, 255).astype(np.uint8)


def _compute_feature_values(
    counts: np.ndarray, sizes: np.ndarray | float
) -> np.ndarray:
    """Return log count and log density: some n-grams predict by presence, others by density."""
    return np.log1p([counts * 1.0, counts * (DENSITY_BYTES / (DENSITY_BYTES + sizes))])


def fit_logistic(
    counts: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    ratios: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on n-gram features, each scaled by its n-gram's ratio.

    Returns each feature's log-odds weight and the bias. Coefficients are regularized towards their
    mean, so with few examples the model stays close to naive Bayes, where they are all equal.
    """
    rng = np.random.default_rng(0)
    coef_offsets = np.zeros((2, len(ratios)))
    coef_mean = np.zeros((2, 1))
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    # A word has many n-grams whose coefficients add up, so scale down their updates.
    scale = 0.1

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.permutation(len(labels))[:_BATCH_EXAMPLES]
        row, column = np.divmod(np.flatnonzero(counts[batch] != 0), len(ratios))
        features = (
            scale
            * ratios[column]
            * _compute_feature_values(counts[batch[row], column], sizes[batch[row]])
        )
        logits = np.bincount(
            row,
            (features * (coef_offsets + coef_mean)[:, column]).sum(axis=0),
            len(batch),
        )
        errors = (_sigmoid(logits + bias) - labels[batch]) / len(batch)
        grad = np.array(
            [
                np.bincount(column, feature * errors[row], len(ratios))
                for feature in features
            ]
        )
        decay = scale * scale * l2_penalty / len(labels)
        return [
            grad + decay * coef_offsets,
            grad.sum(axis=1, keepdims=True) + decay * coef_mean,
            errors.sum(),
        ]

    optimize_adam(
        [coef_offsets, coef_mean, bias],
        compute_gradients,
        _STEPS if len(ratios) else 0,
        rate=0.1,
    )
    return scale * (coef_offsets + coef_mean) * ratios, float(bias[0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
