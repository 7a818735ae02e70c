"""Parity sketches of shingle sets.

Every shingle flips one bit of a sketch, so the shingles that two sets share cancel out, and the
Hamming distance between two sketches is at most the size of the sets' symmetric difference (the
odd sketch of Mitzenmacher, Pagh and Pham, 2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelhouse.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    expand_indices,
    mix64,
    slices,
    start_offsets,
)

Batches = Iterable[pa.RecordBatch]

RARITY_SLOTS = 1 << 22
MAX_RARITY = 1 << 15
_BYTES_PER_CHUNK = 4 << 20
_MAX_SKETCH_WORDS = 64


@dataclass(frozen=True)
class ShingleSketcher:
    """Kernels for a Jaccard join on ``words``-word shingle sets with a ``percent`` threshold."""

    words: int
    percent: int

    def common_shingles(self, documents: Batches) -> Iterator[pa.RecordBatch]:
        """Count the shingles that occur in at least three documents within a chunk of a few MB."""
        for _, sets in self._shingled(documents):
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            slots = (shingles[counts > 2] % RARITY_SLOTS).astype(np.int32)
            yield pa.record_batch({"slot": slots, "documents": counts[counts > 2]})

    def profiles(
        self, documents: Batches, rarity: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the size, digest and join keys of each document's shingle set."""
        for doc_ids, sets in self._shingled(documents):
            keys = [
                self.join_keys(shingles, rarity).view(np.int64) for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    def shingle_sets(self, documents: Batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in self._shingled(documents):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shingles": [shingles.tobytes() for shingles in sets],
                }
            )

    def join_keys(self, shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """Return join keys such that any two sufficiently similar sets share at least one.

        Two sets are joined in the smaller set's size band, where their sketches are split into the
        same number of blocks. Sets that differ in at most ``d`` shingles differ in at most ``d``
        blocks. So if blocks are ordered by content alone, the first matching block is among the
        first ``d + 1`` of both sets (prefix filtering). Blocks with many rare shingles sort first,
        because unrelated documents match on empty and boilerplate-only blocks.

        The sketch is too wide to materialize, so a block's key is the XOR of one random code per
        flipped bit.
        """
        keys = [np.empty(0, np.uint64)]
        if max_diff := self._most_differences(len(shingles)):
            min_match_size = -(-len(shingles) * self.percent // 100)
            codes = mix64(shingles)
            weights = rarity[shingles % RARITY_SLOTS]
            for band in range(
                min_match_size.bit_length(), len(shingles).bit_length() + 1
            ):
                n_blocks = 3 * (self._most_differences(1 << band) + 1) // 2
                block_idx = ((shingles >> 32) * n_blocks >> 32).view(np.int64)
                block_keys = mix64(
                    np.arange(n_blocks, dtype=np.uint64) | np.uint64(band << 48)
                )
                np.bitwise_xor.at(block_keys, block_idx, codes)
                order = np.argsort(
                    -np.bincount(block_idx, weights, n_blocks), kind="stable"
                )
                keys.append(block_keys[order[: max_diff + 1]])
        return np.concatenate(keys)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Merge the ``component`` labels of similar documents within a tile.

        Already connected documents are not compared, and only one edge is emitted per merged label,
        so a large cluster of near-duplicates costs little more than a scan.
        """
        old_labels = tile["component"].to_numpy()
        labels = old_labels.copy()
        for pair in self._links(tile, labels):
            low, high = np.sort(labels[pair])
            labels[labels == high] = low
        _, first_rows = np.unique(old_labels, return_index=True)
        merged_rows = first_rows[old_labels[first_rows] != labels[first_rows]]
        return pa.table({"a": old_labels[merged_rows], "b": labels[merged_rows]})

    def count_tile(self, tile: pa.Table) -> pa.Table:
        """For each document in a tile, sum the ``copies`` of its matches on another ``side``."""
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        for pair in self._links(tile, tile["side"].to_numpy()):
            link_counts[pair] += copies[pair[::-1]]
        return pa.table({"node": tile["doc_id"], "links": link_counts})

    def _links(self, tile: pa.Table, labels: np.ndarray) -> Iterator[list[int]]:
        """Yield similar row pairs whose labels differ. Callers may merge labels while iterating."""
        sets = [
            np.frombuffer(buffer, np.uint64) for buffer in tile["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        n_exclusive, residuals, sketches = _reduce_sets(sets, sizes)
        for i in range(len(sets) - 1):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            max_diffs = (
                (sizes[i] + sizes[candidates])
                * (100 - self.percent)
                // (100 + self.percent)
            )
            max_diffs -= n_exclusive[i] + n_exclusive[candidates]
            within_bound = (
                np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
                <= max_diffs
            )
            for j, max_diff in zip(candidates[within_bound], max_diffs[within_bound]):
                if (
                    labels[j] != labels[i]
                    and _symmetric_difference_size(residuals[i], residuals[j])
                    <= max_diff
                ):
                    yield [i, j]

    def _most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    def _shingled(
        self, documents: Batches
    ) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        """Yield chunks of document ids with each document's sorted, distinct shingle hashes."""
        for batch in documents:
            texts = batch["text"].fill_null("")
            for chunk in slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_CHUNK):
                word_hashes = _hash_words(texts[chunk])
                yield batch["doc_id"][chunk], [
                    self._shingles(hashes) for hashes in word_hashes
                ]

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_nonempty).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    counts = np.bincount(
        word_lists.value_parent_indices().filter(is_nonempty), minlength=len(texts)
    )
    return np.split(hashes[encoded.indices.to_numpy()], start_offsets(counts)[1:])


def _reduce_sets(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Shrink sets while preserving their differences, so that short sketches give tight bounds.

    Returns, for each set, the number of shingles exclusive to it, its residual (the other shingles
    on which it differs from the majority of sets), and a parity sketch of that residual.
    """
    set_idx, _ = expand_indices(sizes)
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    n_exclusive = np.bincount(set_idx[~is_shared], minlength=len(sets))
    majority = np.flatnonzero((2 * counts > len(sets)) & (counts > 1))
    baseline = (np.arange(len(sets))[:, None] << 32 | majority).ravel()
    residuals = np.setxor1d(
        set_idx[is_shared] << 32 | shingle_ids[is_shared], baseline, assume_unique=True
    )
    set_idx = residuals >> 32
    shingle_ids = residuals & 0xFFFFFFFF

    n_words = min(_MAX_SKETCH_WORDS, 1 + len(residuals) // (2 * len(sets)))
    bits = mix64(shingle_ids.view(np.uint64)) % np.uint64(64 * n_words)
    sketches = np.zeros((len(sets), n_words), np.uint64)
    np.bitwise_xor.at(sketches, (set_idx, bits >> 6), np.uint64(1) << (bits & 63))
    return (
        n_exclusive,
        np.split(shingle_ids, np.searchsorted(set_idx, np.arange(1, len(sets)))),
        sketches,
    )


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.setxor1d(left, right, assume_unique=True))
