"""Batch token sequences by length bucket to minimize padding.

A trainer pads each batch to one of a few fixed lengths. Spark computes a histogram of sequence
lengths, dynamic programming over that histogram finds the bucket lengths that minimize padding, and
the sequences in each bucket are then assigned to batches with a fixed token budget.
"""

import os
from base64 import b64decode
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelhouse.functions import named
from reelhouse.llm.frames import (
    has_duplicates,
    limit_arrow_batches,
    get_shuffle_partitions,
    checkpoint,
)
from reelhouse.llm.kernels.tokens import Tokenizer
from reelhouse.operators.skew import with_preceding_totals

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE vocabularies like the default one.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
COPIES_PER_ROW = 1_000


def load_tokenizer(path: str | None = None, pattern: str = WORD_PATTERN) -> Tokenizer:
    """Load a tokenizer from a BPE ranks file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The vocabulary is serialized into the task closure, so executors do not need the file.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, vocab_path.read_bytes().splitlines())
    return Tokenizer({b64decode(token): int(rank) for token, rank in entries}, pattern)


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2_048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into batches of at most ``batch_tokens``, including padding.

    Requires ``doc_id`` and ``text``. Each text is terminated with an end-of-text token and split
    into parts of up to ``max_length`` tokens, so nothing is truncated. Returns one row per part:

    - ``doc_id``, ``copy`` and ``part`` identify the sequence.
    - ``tokens`` holds its ``n_tokens`` token ids, serialized as ``tokenizer.dtype``.
    - ``bucket_length`` is the padded length, and ``padding`` is the number of pad tokens needed.
    - ``batch_id`` is consecutive from 0, and ``slot`` is the row index within the batch.

    Sequences in a bucket are shuffled deterministically by ``seed``, and all of the bucket's
    batches except the last are full.

    A null or empty text yields only the end-of-text token. Ids may be null or duplicated: duplicate
    rows are all packed, numbered by ``copy`` and shuffled independently. Other columns are ignored,
    and empty input returns no rows.
    """
    if n_buckets < 1 or not 0 < max_length <= batch_tokens:
        raise ValueError("Expected n_buckets >= 1 and 0 < max_length <= batch_tokens.")
    limit_arrow_batches(documents.sparkSession)
    sequences = checkpoint(
        _with_copy_index(
            documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        ).mapInArrow(
            partial(tokenizer.sequences, max_length=max_length),
            "doc_id bigint, copy bigint, part int, n_tokens int, tokens binary",
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_lengths = find_optimal_bucket_lengths(histogram, n_buckets) or [max_length]
    bucket_by_length = np.searchsorted(bucket_lengths, np.arange(max_length + 1))
    bucket_sizes = np.bincount(
        bucket_by_length[list(histogram)], list(histogram.values()), len(bucket_lengths)
    )
    batch_counts = np.ceil(
        bucket_sizes / (batch_tokens // np.array(bucket_lengths))
    ).astype(np.int64)

    bucket = lit(bucket_by_length.tolist())[col("n_tokens")]
    ranked = _assign_shuffled_ranks(sequences.withColumn("bucket", bucket), seed)
    bucket_length = lit(bucket_lengths)[col("bucket")]
    first_batch = lit((np.cumsum(batch_counts) - batch_counts).tolist())[col("bucket")]
    return ranked.withColumns(
        {"bucket_length": bucket_length, "first_batch": first_batch}
    ).selectExpr(
        *sequences.columns,
        "bucket_length",
        "bucket_length - n_tokens AS padding",
        f"first_batch + rank DIV ({batch_tokens} DIV bucket_length) AS batch_id",
        f"int(rank % ({batch_tokens} DIV bucket_length)) AS slot",
    )


def find_optimal_bucket_lengths(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return at most ``n_buckets`` bucket lengths that minimize total padding.

    ``histogram`` maps sequence length to count. Each sequence is padded to the smallest bucket that
    fits it. Ties resolve to the shorter buckets.
    """
    lengths = sorted(histogram)
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[b, i]: minimum tokens, including padding, to fit the first i lengths in b buckets.
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    cost[:, 0] = 0
    best_split = np.zeros(cost.shape, int)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        cost[1:, end], best_split[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)

    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(lengths[end - 1])
        end = best_split[n_buckets - len(bucket_lengths) + 1, end]
    return bucket_lengths[::-1]


def _with_copy_index(texts: DataFrame) -> DataFrame:
    """Add a ``copy`` index that distinguishes duplicate rows.

    Duplicates are aggregated to a count and re-expanded across many tasks to avoid skew.
    """
    if not has_duplicates(texts, "doc_id"):
        return texts.select("*", *named(copy="0L"))
    copy_expr = f"explode(sequence(first, least(first + {COPIES_PER_ROW}, count) - 1))"
    return (
        texts.groupBy("doc_id", "text")
        .count()
        .select("*", *named(first=f"explode(sequence(0, count - 1, {COPIES_PER_ROW}))"))
        .repartition(
            get_shuffle_partitions(texts.sparkSession), "doc_id", "text", "first"
        )
        .select("doc_id", "text", *named(copy=copy_expr))
    )


def _assign_shuffled_ranks(sequences: DataFrame, seed: int) -> DataFrame:
    """Assign a shuffled zero-based rank within each bucket, sharding buckets across all tasks."""
    hashed = sequences.select(
        "*", *named(draw=f"xxhash64({seed}, doc_id, copy, part, n_tokens)")
    )
    shard = f"pmod(draw, {4 * get_shuffle_partitions(sequences.sparkSession)})"
    return with_preceding_totals(
        hashed, ["bucket"], ["draw", "tokens"], shard, rank=("sum", "1")
    )
