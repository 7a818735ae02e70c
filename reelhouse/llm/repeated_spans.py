"""Remove repeated spans across documents using suffix arrays and longest previous factors (LPF).

A corpus-wide suffix array does not fit on one machine, but only suffixes that share their first
``span`` bytes need to be compared. Suffixes are therefore partitioned into fixed-size buckets that
colocate them (``kernels.pieces``). Each bucket is sorted, and a suffix's LPF is computed from the
nearest suffix of an earlier document on either side (``kernels.suffixes``). Hashes are used only
for partitioning; matching compares the actual bytes.
"""

from dataclasses import replace
from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from reelhouse.functions import named
from reelhouse.llm.frames import (
    limit_arrow_batches,
    deduplicate_by_id,
    get_shuffle_partitions,
    checkpoint,
    checkpoint_with_metrics,
)
from reelhouse.llm.kernels.pieces import PAYLOAD_SCHEMA, WindowPartitioner
from reelhouse.llm.kernels.removal import remove_spans

SUFFIXES_PER_BUCKET = 6_000_000
CROWDED_SUFFIXES = 500_000
MAX_HOT_ANCHORS = 200_000
SAMPLING_STEP = 4_093
SEGMENT_BYTES = 1 << 18
FAN_OUT = 1_024

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"


def remove_repeated_spans(
    documents: DataFrame, span: int = 50, anchor_bytes: int = 16
) -> DataFrame:
    """Remove every ``span``-byte window that also occurs in a document with a lower id.

    Expects ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes`` (the UTF-8 length of the text),
    ``removed`` (maximal byte ranges from ``start`` up to ``end``) and ``kept`` (the remaining
    bytes). A range boundary can split a multi-byte character. Matching runs against the original
    input, so the first occurrence is preserved.

    ``anchor_bytes`` does not affect the result. Longer anchors increase shuffle volume but
    partition a very large corpus more evenly.

    Null text is treated as empty, and texts shorter than ``span`` are unchanged. Repeats within a
    document are ignored. Texts of any length, however repetitive, are processed in overlapping
    segments. Rows with a null id are dropped, and duplicate ids keep their maximum text. Other
    columns are ignored. Empty input returns no rows.
    """
    if not 8 <= anchor_bytes <= span <= 10_000:
        raise ValueError("Expected 8 <= anchor_bytes <= span <= 10000.")
    limit_arrow_batches(documents.sparkSession)
    texts = deduplicate_by_id(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(nvl(text, '')) AS text"
        ),
        "doc_id",
    )
    repeats = _find_repeated_spans(
        _split_into_segments(texts, span), WindowPartitioner(span, anchor_bytes)
    )
    packed_range_expr = "shiftleft(bigint(start), 32) | `end`"
    aggregations = named(repeats=f"collect_list({packed_range_expr})")
    repeats_by_document = checkpoint(repeats.groupBy("doc_id").agg(*aggregations))
    with_repeats = texts.join(repeats_by_document, "doc_id", "left")
    return with_repeats.mapInArrow(partial(remove_spans, span=span), _RESULT_SCHEMA)


def _split_into_segments(texts: DataFrame, span: int) -> DataFrame:
    """Split texts into bounded segments so that each ``span``-byte window is in exactly one."""
    start_offsets = f"explode(sequence(0, length(text) - {span}, {SEGMENT_BYTES}))"
    return (
        texts.filter(f"length(text) >= {span}")
        .select("*", *named(start=start_offsets))
        .withColumn(
            "text", expr(f"substring(text, start + 1, {SEGMENT_BYTES + span - 1})")
        )
    )


def _find_repeated_spans(
    segments: DataFrame, partitioner: WindowPartitioner
) -> DataFrame:
    """Return overlapping ranges (``doc_id, start, end``) that also occur in an earlier document.

    Each task sends payloads to at most ``FAN_OUT`` partitions, which keeps the payloads large
    enough to compress. Larger bucket counts use a multi-stage shuffle.
    """
    partitioner = _tune_partitioner(partitioner, segments)
    stride = 1
    while stride * FAN_OUT < partitioner.buckets:
        stride *= FAN_OUT
    # Sort so that a retried task emits identical payloads.
    sorted_segments = segments.sortWithinPartitions("doc_id", "start")
    payloads = sorted_segments.mapInArrow(
        partial(partitioner.deal, reach=stride), PAYLOAD_SCHEMA
    )
    while stride := stride // FAN_OUT:
        shuffled = payloads.repartitionById(partitioner.buckets, "bucket")
        payloads = shuffled.mapInArrow(
            partial(partitioner.forward, reach=stride), PAYLOAD_SCHEMA
        )
    buckets = payloads.repartitionById(partitioner.buckets, "bucket")
    return buckets.mapInArrow(
        partitioner.find_repeats, "doc_id bigint, start int, end int"
    )


def _tune_partitioner(
    partitioner: WindowPartitioner, segments: DataFrame
) -> WindowPartitioner:
    """Choose the bucket count and the hot anchors to split. Neither affects the result."""
    first_offset = f"int(pmod(xxhash64(doc_id, start), {SAMPLING_STEP}))"
    anchors = (
        segments.select(
            "text",
            *named(first=first_offset, last=f"length(text) - {partitioner.span}"),
        )
        .filter("first <= last")
        .selectExpr("text", f"explode(sequence(first, last, {SAMPLING_STEP})) AS place")
        .selectExpr(f"substring(text, place + 1, {partitioner.span}) AS window")
        .mapInArrow(partitioner.anchors_of, "anchor bigint")
    )
    suffix_counts, metrics = checkpoint_with_metrics(
        anchors.groupBy("anchor").agg(*named(suffixes=f"count(*) * {SAMPLING_STEP}")),
        suffixes="nvl(sum(suffixes), 0)",
    )
    hot_anchors = suffix_counts.filter(f"suffixes >= {CROWDED_SUFFIXES}").orderBy(
        desc("suffixes"), "anchor"
    )
    min_buckets = ceil(metrics["suffixes"] / SUFFIXES_PER_BUCKET)
    return replace(
        partitioner,
        buckets=max(min_buckets, get_shuffle_partitions(segments.sparkSession)),
        crowded=hot_anchors.limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64),
    )
