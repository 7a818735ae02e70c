"""Partition a corpus's suffixes into buckets, co-locating those with a long common prefix.

A *window* is the first ``span`` bytes of a suffix, and its *anchor* is its ``anchor_bytes``-long
substring with the lowest hash (a minimizer; Roberts et al., 2004). Equal windows have equal
anchors. So do most adjacent windows, which are shuffled together as one *piece*.

If a window occurs many times in one document, only one *proxy* is shuffled (``kernels.removal``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from reelhouse.llm.kernels.arrays import (
    expand_indices,
    hash_windows,
    flatten_bytes,
    group_indices,
    mix64,
    slices,
    start_offsets,
)
from reelhouse.llm.kernels.suffixes import longest_previous_factors, build_suffix_array

Batches = Iterable[pa.RecordBatch]

PAYLOAD_SCHEMA = "bucket int, headers binary, text binary"
SORT_CHUNK_SIZE = 1 << 17
PROXY_THRESHOLD = 16
_HASH_CHUNK_SIZE = 1 << 16
_PARTITION_CHUNK_SIZE = 8 << 20

# ``start`` is the piece's offset in its document, ``at`` is its offset in the current text buffer,
# and ``anchor`` is the anchor's offset within the piece.
_PIECE_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("at", "<i8"),
        ("start", "<i4"),
        ("windows", "<i2"),
        ("anchor", "<i2"),
    ]
)
# Sentinel anchor value: the piece is a known duplicate and is shuffled without its text.
_RESOLVED = -1


@dataclass(frozen=True)
class WindowPartitioner:
    """Duplicate search kernels. Windows with a hot anchor (``crowded``) partition by window hash."""

    span: int
    anchor_bytes: int
    buckets: int = 1
    crowded: np.ndarray | tuple = ()

    def anchors_of(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the anchor hash of each ``window``."""
        offsets = np.arange(self.span - self.anchor_bytes + 1)
        for batch in batches:
            text, sizes = flatten_bytes(batch["window"])
            hashes = hash_windows(
                text, start_offsets(sizes)[:, None] + offsets, self.anchor_bytes
            )
            yield pa.record_batch({"anchor": hashes.min(axis=1).view(np.int64)})

    def deal(self, segments: Batches, reach: int) -> Iterator[pa.RecordBatch]:
        """Split texts into pieces and serialize one payload per range of ``reach`` buckets."""
        for batch in segments:
            text, sizes = flatten_bytes(batch["text"])
            text = np.pad(text, (0, 2 * self.span))
            rows = np.zeros(len(sizes), _PIECE_DTYPE)
            rows["doc"], rows["start"] = batch["doc_id"], batch["start"]
            rows["at"] = start_offsets(sizes)
            for chunk in slices(sizes, _PARTITION_CHUNK_SIZE):
                parts = slices(sizes[chunk], _HASH_CHUNK_SIZE)
                piece_arrays = (
                    self._cut(text, rows[chunk][part], sizes[chunk][part])
                    for part in parts
                )
                pieces = self._thinned(text, np.concatenate(list(piece_arrays)))
                yield from self._parcels(text, pieces, reach)

    def forward(self, payloads: Batches, reach: int) -> Iterator[pa.RecordBatch]:
        """Repartition the payloads of a wide bucket range into narrower ranges."""
        return self._parcels(*self._unpacked(payloads), reach)

    def find_repeats(self, payloads: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the byte ranges in one bucket whose windows also occur in an earlier document.

        An empty range marks the start of a proxy.
        """
        text, pieces = self._unpacked(payloads)
        is_resolved = pieces["anchor"] == _RESOLVED
        candidates = self._with_shared_flank(text, pieces.compress(~is_resolved))
        is_full_duplicate = self._wholly_repeated(text, candidates)
        remaining = self._with_shared_flank(
            text, candidates.compress(~is_full_duplicate)
        )
        n_shards = np.uint64(remaining["windows"].sum() // SORT_CHUNK_SIZE + 1)
        shards = group_indices(mix64(self._routes(text, remaining)) % n_shards)
        duplicate_runs = [
            self._judged(text, remaining.take(indices))[1] for indices in shards
        ]
        duplicates = np.concatenate(
            [
                pieces.compress(is_resolved),
                candidates.compress(is_full_duplicate),
                *duplicate_runs,
            ]
        )
        ends = duplicates["start"] + duplicates["windows"] + (self.span - 1)
        yield pa.record_batch(
            {"doc_id": duplicates["doc"], "start": duplicates["start"], "end": ends}
        )

    def _cut(self, text: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        base_offset = rows["at"][0]
        total_size = sizes.sum()
        n_positions = total_size - self.anchor_bytes + 1
        # Store the position in the low bits so that hash ties resolve to the leftmost anchor.
        minimizers = (
            hash_windows(text[base_offset:], slice(n_positions), self.anchor_bytes)
            >> 24
            << 24
        )
        minimizers |= np.arange(n_positions, dtype=np.uint64)
        while (excess := len(minimizers) - (total_size - self.span + 1)) > 0:
            step = min(excess, n_positions - len(minimizers) + 1)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        row_starts = rows["at"] - base_offset
        row_ends = row_starts + sizes - self.span + 1
        is_boundary = np.pad(minimizers[1:] != minimizers[:-1], 1)
        is_boundary[row_starts] = is_boundary[row_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        row_idx = np.searchsorted(row_starts, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < row_ends[row_idx]
        starts = boundaries[:-1][in_bounds]
        row_idx = row_idx[in_bounds]
        pieces = _narrow_pieces(
            rows.take(row_idx),
            starts - row_starts[row_idx],
            np.diff(boundaries)[in_bounds],
        )
        pieces["anchor"] = (minimizers[starts] & 0xFFFFFF).astype(np.int64) - starts
        return pieces

    def _thinned(self, text: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Resolve duplicates in hot-anchor pieces map-side and emit the rest as single windows."""
        anchors = self._anchors(text, pieces)
        is_hot = np.isin(anchors, self.crowded)
        results = [pieces.compress(~is_hot)]
        hot_indices = np.flatnonzero(is_hot)[np.argsort(anchors[is_hot], kind="stable")]
        # An anchor may span shards, because duplicates missed here are found after the shuffle.
        for shard in slices(pieces["windows"][hot_indices], SORT_CHUNK_SIZE):
            first_seen, duplicates = self._judged(text, pieces.take(hot_indices[shard]))
            duplicates["anchor"] = _RESOLVED
            results += [self._by_proxy(text, first_seen), duplicates]
        return np.concatenate(results)

    def _by_proxy(self, text: np.ndarray, first_seen: np.ndarray) -> np.ndarray:
        """Replace ``PROXY_THRESHOLD`` or more equal windows with one proxy and its marker.

        No input window matches one in an earlier document, so equal windows share a document.
        """
        order, lcp = build_suffix_array(text, first_seen["at"], self.span)
        group_starts = np.flatnonzero(np.pad(lcp, (1, 0))[: len(order)] < self.span)
        counts = np.diff(group_starts, append=len(order))
        proxies = first_seen.take(order[group_starts[counts >= PROXY_THRESHOLD]])
        markers = proxies.copy()
        markers["anchor"], markers["windows"] = _RESOLVED, 1 - self.span
        infrequent = np.sort(order[np.repeat(counts < PROXY_THRESHOLD, counts)])
        return np.concatenate([first_seen.take(infrequent), proxies, markers])

    def _wholly_repeated(self, text: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Flag fully duplicated pieces, using a sparse suffix array of only their first suffixes.

        This covers the interior of a long duplicated passage, so only its ends need a full suffix
        sort. Each piece gets its own length-prefixed row so that no match runs past its end.
        """
        is_duplicate = np.zeros(len(pieces), bool)
        columns = self._columns
        n_shards = np.uint64(4 * len(pieces) // SORT_CHUNK_SIZE + 1)
        for indices in group_indices(mix64(self._routes(text, pieces)) % n_shards):
            shard = pieces.take(indices)
            sizes = self._sizes(shard).astype(np.int16)[:, None]
            content = sliding_window_view(text, len(columns))[shard["at"]] * (
                columns < sizes
            )
            rows = np.hstack([sizes.view(np.uint8), content])
            width = rows.shape[1]
            starts = np.arange(0, rows.size, width)
            buffer = np.pad(rows.ravel(), (0, 8))
            match_lengths = longest_previous_factors(
                buffer, starts, shard["doc"], width, at_least=width
            )
            is_duplicate[indices] = match_lengths > 0
        return is_duplicate

    def _judged(
        self, text: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split pieces into single windows with no earlier-document match and duplicate runs."""
        piece_idx, offsets = expand_indices(pieces["windows"])
        starts = pieces["at"][piece_idx] + offsets
        doc_ids = pieces["doc"][piece_idx]
        is_duplicate = (
            longest_previous_factors(text, starts, doc_ids, self.span, self.span) > 0
        )
        continues_run = is_duplicate & np.roll(is_duplicate, 1) & (offsets > 0)
        run_starts = np.flatnonzero(is_duplicate & ~continues_run)
        run_ends = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1))
        return (
            _narrow_pieces(
                pieces.take(piece_idx[~is_duplicate]), offsets[~is_duplicate], 1
            ),
            _narrow_pieces(
                pieces.take(piece_idx[run_starts]),
                offsets[run_starts],
                run_ends - run_starts + 1,
            ),
        )

    def _with_shared_flank(self, text: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Filter out pieces that cannot match, to keep the suffix arrays small.

        At least half of a window's non-anchor bytes lie on one side of the anchor, so two pieces
        that share a window must match on the anchor plus that flank.
        """
        flank_size = (self.span - self.anchor_bytes + 1) // 2
        length = self.anchor_bytes + flank_size
        is_candidate = np.zeros(len(pieces), bool)
        for offset in (pieces["anchor"] - flank_size, pieces["anchor"]):
            in_bounds = np.flatnonzero(
                (offset >= 0) & (offset + length <= self._sizes(pieces))
            )
            hashes = hash_windows(
                text, pieces["at"][in_bounds] + offset[in_bounds], length
            )
            is_candidate[in_bounds[_find_duplicate_hashes(hashes)]] = True
        return pieces.compress(is_candidate)

    @property
    def _columns(self) -> np.ndarray:
        """The byte offsets within the longest possible piece."""
        return np.arange(2 * self.span - self.anchor_bytes, dtype=np.int16)

    def _sizes(self, pieces: np.ndarray) -> np.ndarray:
        return np.where(
            pieces["anchor"] == _RESOLVED, 0, pieces["windows"] + (self.span - 1)
        )

    def _anchors(self, text: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return hash_windows(
            text, pieces["at"] + pieces["anchor"].clip(0), self.anchor_bytes
        )

    def _routes(self, text: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's partition key. Pieces that share a window get the same key."""
        keys = self._anchors(text, pieces)
        is_hot = np.isin(keys, self.crowded)
        is_resolved = pieces["anchor"] == _RESOLVED
        keys[is_hot] = hash_windows(text, pieces["at"][is_hot], self.span)
        keys[is_resolved] = pieces["doc"][is_resolved] ^ pieces["start"][is_resolved]
        return mix64(keys)

    def _parcels(
        self, text: np.ndarray, pieces: np.ndarray, reach: int
    ) -> Iterator[pa.RecordBatch]:
        keys = self._routes(text, pieces)
        range_starts = (keys % self.buckets).astype(np.int32) // reach * reach
        columns = self._columns
        text_view = sliding_window_view(text, len(columns))
        compress = zstandard.ZstdCompressor(level=1).compress
        for indices in group_indices(range_starts):
            first_bucket = int(range_starts[indices[0]])
            group = pieces.take(indices)
            bucket_offset = int(keys[indices].sum()) % min(
                reach, self.buckets - first_bucket
            )
            content = text_view[group["at"]][columns < self._sizes(group)[:, None]]
            group["at"], group["doc"] = 0, np.diff(group["doc"], prepend=0)
            # Byte-transposed headers are mostly runs of zeros, which compress well.
            headers = group.view(np.uint8).reshape(len(group), -1).T.tobytes()
            yield pa.record_batch(
                {
                    "bucket": pa.array([first_bucket + bucket_offset], pa.int32()),
                    "headers": [compress(headers)],
                    "text": [compress(content)],
                }
            )

    def _unpacked(self, payloads: Batches) -> tuple[np.ndarray, np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        text = bytearray()
        parts = [np.empty(0, _PIECE_DTYPE)]
        for batch in payloads:
            for headers, content in zip(batch["headers"], batch["text"]):
                transposed = np.frombuffer(decompress(headers.as_py()), np.uint8)
                parts.append(
                    transposed.reshape(_PIECE_DTYPE.itemsize, -1)
                    .T.flatten()
                    .view(_PIECE_DTYPE)
                )
                parts[-1]["doc"] = np.cumsum(parts[-1]["doc"])
                text += decompress(content.as_py())
        text += bytes(2 * self.span)
        pieces = np.concatenate(parts)
        pieces["at"] = start_offsets(self._sizes(pieces))
        return np.frombuffer(text, np.uint8), pieces


def _find_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes with duplicate high bits. The low bits store the index."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicates = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0)
    return (
        sorted_keys[np.append(duplicates, duplicates + 1)] & (1 << index_bits) - 1
    ).view(np.int64)


def _narrow_pieces(
    pieces: np.ndarray, offsets: np.ndarray, n_windows: np.ndarray | int
) -> np.ndarray:
    """Narrow pieces in place to ``n_windows`` windows, starting ``offsets`` bytes later."""
    pieces["at"] += offsets
    pieces["start"] += offsets
    pieces["anchor"] -= offsets
    pieces["windows"] = n_windows
    return pieces
