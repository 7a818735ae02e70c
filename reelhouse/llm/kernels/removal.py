"""Remove the duplicate spans found in each bucket from their source documents.

To prevent bucket skew, a window that occurs many times in one document is shuffled as a single
proxy. If the proxy turns out to be a duplicate, all windows equal to it are located here.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelhouse.llm.kernels.arrays import flatten_bytes, start_offsets
from reelhouse.llm.kernels.pieces import SORT_CHUNK_SIZE, Batches
from reelhouse.llm.kernels.suffixes import longest_previous_factors


def remove_spans(documents: Batches, span: int) -> Iterator[pa.RecordBatch]:
    """Merge each document's ``repeats``, packed as ``start << 32 | end``, and remove them."""
    for batch in documents:
        text, sizes = flatten_bytes(batch["text"])
        doc_offsets = start_offsets(sizes)
        row_idx = batch["repeats"].value_parent_indices().to_numpy()
        repeats = batch["repeats"].flatten().to_numpy()
        row_idx, repeats = _resolve_proxies(text, sizes, row_idx, repeats, span)
        order = np.argsort(doc_offsets[row_idx] + (repeats >> 32))
        row_idx = row_idx[order]
        starts = repeats[order] >> 32
        ends = repeats[order] & 0xFFFFFFFF
        ends = np.maximum.accumulate(doc_offsets[row_idx] + ends) - doc_offsets[row_idx]
        is_new_span = (np.diff(row_idx, prepend=-1) > 0) | (starts > np.roll(ends, 1))
        row_idx = row_idx[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]

        boundaries = np.stack(
            [doc_offsets[row_idx] + starts, doc_offsets[row_idx] + ends], axis=1
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(text))
        deduped_text = text[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        deduped_sizes = sizes - np.bincount(row_idx, ends - starts, len(sizes)).astype(
            np.int64
        )
        buffers = [
            None,
            pa.py_buffer(_to_offsets(deduped_sizes)),
            pa.py_buffer(deduped_text),
        ]
        n_spans = np.bincount(row_idx, minlength=len(sizes))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "removed": pa.ListArray.from_arrays(_to_offsets(n_spans), spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
            }
        )


def _resolve_proxies(
    text: np.ndarray,
    sizes: np.ndarray,
    row_idx: np.ndarray,
    repeats: np.ndarray,
    span: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop proxy markers and expand each duplicated proxy into the windows it represents."""
    doc_offsets = start_offsets(sizes)
    is_marker = repeats >> 32 == repeats & 0xFFFFFFFF
    row_parts = [row_idx[~is_marker]]
    repeat_parts = [repeats[~is_marker]]
    for row in np.unique(row_idx[is_marker]):
        row_slice = slice(*np.searchsorted(row_idx, [row, row + 1]))
        proxy_starts = (
            np.intersect1d(
                repeats[row_slice][is_marker[row_slice]] + span, repeats[row_slice]
            )
            >> 32
        )
        if len(proxy_starts):
            for occurrences in _find_occurrences(
                text[doc_offsets[row] :], sizes[row], proxy_starts, span
            ):
                row_parts.append(np.full(len(occurrences), row))
                repeat_parts.append(occurrences)
    return np.concatenate(row_parts), np.concatenate(repeat_parts)


def _find_occurrences(
    text: np.ndarray, size: int, proxy_starts: np.ndarray, span: int
) -> Iterator[np.ndarray]:
    """Yield, in chunks, the packed byte ranges of the runs of windows that match a proxy."""
    n_windows = size - span + 1
    chunk_size = max(SORT_CHUNK_SIZE, len(proxy_starts))
    for chunk_start in range(0, n_windows, chunk_size):
        starts = np.append(
            proxy_starts,
            np.arange(chunk_start, min(chunk_start + chunk_size, n_windows)),
        )
        is_candidate = np.arange(len(starts)) >= len(proxy_starts)
        is_match = (
            longest_previous_factors(text, starts, is_candidate, span, span)[
                is_candidate
            ]
            > 0
        )
        boundaries = chunk_start + np.flatnonzero(np.diff(np.pad(is_match, 1)))
        yield boundaries[::2] << 32 | boundaries[1::2] + (span - 1)


def _to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.pad(np.cumsum(sizes, dtype=np.int32), (1, 0))
