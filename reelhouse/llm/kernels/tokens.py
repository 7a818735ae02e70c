"""Tokenize texts into sequences of token ids with a byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from reelhouse.llm.kernels.arrays import (
    expand_indices,
    flatten_bytes,
    slices,
    start_offsets,
)

_BYTES_PER_CHUNK = 4 << 20
# Limit the chunk length because BPE merging is superlinear in the length of a word.
_CHARS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by its merge ranks and pre-tokenization pattern.

    The pattern must end a word wherever a space follows a visible character, as standard ones do.
    """

    ranks: dict[bytes, int]
    pattern: str

    @cached_property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        """The storage dtype of token ids, for use with ``numpy.frombuffer``."""
        return "<u2" if self.end_of_text < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def sequences(
        self, documents: Iterable[pa.RecordBatch], max_length: int
    ) -> Iterator[pa.RecordBatch]:
        """Replace each ``text`` with rows of ``part``, ``n_tokens`` and ``tokens``."""
        encode = self._word_encoder()
        eot_bytes = np.array(self.end_of_text, self.dtype).tobytes()
        for batch in documents:
            texts = batch["text"].fill_null("")
            for row_slice in slices(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_CHUNK
            ):
                ids, sizes = flatten_bytes(
                    _encode_texts(texts[row_slice], encode, eot_bytes)
                )
                part_bytes = max_length * len(eot_bytes)
                row, part = expand_indices(-(-sizes // part_bytes))
                offsets = np.append(
                    start_offsets(sizes)[row] + part * part_bytes, sizes.sum()
                )
                yield (
                    batch.drop_columns("text")
                    .take(row_slice.start + row)
                    .append_column("part", pa.array(part, pa.int32()))
                    .append_column(
                        "n_tokens",
                        pa.array(np.diff(offsets) // len(eot_bytes), pa.int32()),
                    )
                    .append_column("tokens", _cut(ids, offsets))
                )

    def _word_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes words to serialized ids, batching them to reduce calls."""
        encode = self.encoding().encode_to_numpy
        dtype = np.dtype(self.dtype)
        token_sizes = np.zeros(self.end_of_text, np.int64)
        token_sizes[list(self.ranks.values())] = list(map(len, self.ranks))

        def encode_words(words: pa.Array) -> pa.Array:
            data, sizes = flatten_bytes(words)
            offsets = _to_offsets(sizes)
            half_chunk = _CHARS_PER_CHUNK // 2
            # Put each long word in its own run so that its ids do not depend on adjacent words.
            is_split = (np.diff(offsets // half_chunk, prepend=-1) > 0) | np.append(
                sizes > half_chunk, True
            )
            runs = _cut(
                data, offsets[is_split | ~_find_word_breaks(data)[offsets]]
            ).view(pa.string())
            encoded = (
                encode(chunk)
                for run in runs.to_pylist()
                for chunk in _split_into_chunks(run)
            )
            ids = np.concatenate([np.empty(0, dtype), *encoded], dtype=dtype)
            token_offsets = np.searchsorted(
                np.cumsum(token_sizes[ids]), offsets, "right"
            )
            return _cut(ids, token_offsets * dtype.itemsize)

        return encode_words


def _encode_texts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array], eot_bytes: bytes
) -> pa.Array:
    """Return each text's token ids followed by ``eot_bytes``, encoding each distinct word once."""
    data, sizes = flatten_bytes(texts)
    text_offsets = _to_offsets(sizes)
    is_boundary = _find_word_breaks(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = _cut(data, word_offsets).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    ids_by_text = pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), ids
    )
    return pc.binary_join_element_wise(pc.binary_join(ids_by_text, b""), eot_bytes, b"")


def _find_word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a visible ASCII character."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    return np.pad(is_visible[:-1] & (data[1:] == ord(" ")), (1, 0))


def _to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.pad(np.cumsum(sizes), (1, 0))


def _cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split a long text into chunks, before a space if possible since no token spans that point."""
    start = 0
    while (limit := start + _CHARS_PER_CHUNK) < len(text):
        last_space = text.rfind(" ", start + 1, limit)
        end = last_space if last_space > start else limit
        yield text[start:end]
        start = end
    yield text[start:]
