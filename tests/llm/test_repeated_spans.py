import re
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import queries, repeated_spans
from reelhouse.llm.kernels.pieces import WindowPartitioner
from reelhouse.llm.kernels.removal import remove_spans
from reelhouse.llm.kernels.suffixes import longest_previous_factors, build_suffix_array
from reelhouse.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    random_text,
    make_dataframe,
    with_conflicting_columns,
)


def brute_force_span_removal(
    texts: dict[int, str | None], span: int
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        windows = [text[start : start + span] for start in range(len(text) - span + 1)]
        removal_mask = bytearray(len(text))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + span] = b"x" * span
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(text),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return results


def collect_results(documents, **options) -> dict[int, tuple]:
    rows = remove_repeated_spans(documents, **options).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=80),
    st.integers(1, 20),
    st.integers(1, 9),
)
def test_suffix_array_and_longest_previous_factors_match_brute_force(
    byte_values, depth, document_size
):
    text = bytes(byte_values) + bytes(depth + 7)
    starts = np.arange(len(byte_values))
    suffixes = [text[i : i + depth] for i in starts]
    doc_ids = starts // document_size
    suffix_array, _ = build_suffix_array(np.frombuffer(text, np.uint8), starts, depth)
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)
    expected = [
        max(
            len(commonprefix([suffix, other]))
            for other in [b"", *suffixes[: doc_id * document_size]]
        )
        for suffix, doc_id in zip(suffixes, doc_ids)
    ]
    factors = longest_previous_factors(
        np.frombuffer(text, np.uint8), starts, doc_ids, depth
    )
    assert factors.tolist() == expected


def test_sample_corpus_matches_brute_force(spark, data_dir):
    texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, removed_spans, kept_bytes) in brute_force_span_removal(
            texts, 50
        ).items()
    ]
    assert sorted(queries.repeated_span_report(spark, data_dir).collect()) == expected


@pytest.mark.parametrize(("span", "anchor_bytes"), [(50, 16), (13, 8), (9, 9)])
def test_handles_hot_anchors_short_segments_and_multi_hop_shuffle(
    spark, monkeypatch, span, anchor_bytes
):
    overrides = {
        "CROWDED_SUFFIXES": 150,
        "SAMPLING_STEP": 13,
        "SEGMENT_BYTES": 97,
        "FAN_OUT": 2,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(repeated_spans, name, value)
    random = Random(span)
    passage = random_text(random, 30)
    texts = [
        random.choice(
            [
                "",
                "é",
                random_text(random, 9),
                "".join(random.choices("ab", k=200)),
                "a" * 70,
            ]
        )
        + passage[random.randrange(60) : random.randrange(40, 240)]
        + random.choice(["", "ü", random_text(random, 9)])
        for _ in range(400)
    ]
    actual = collect_results(
        make_documents(spark, texts), span=span, anchor_bytes=anchor_bytes
    )
    assert actual == brute_force_span_removal(dict(enumerate(texts)), span)


def partition_with_hot_anchors(
    texts: list[bytes], span: int
) -> tuple[WindowPartitioner, list[pa.RecordBatch]]:
    """Partition texts into one bucket, marking every anchor in their first 1,000 windows as hot."""
    windows = [
        t[i : i + span] for t in texts for i in range(min(1_000, len(t) - span + 1))
    ]
    (anchors,) = WindowPartitioner(span, 8).anchors_of(
        [pa.record_batch({"window": windows})]
    )
    partitioner = WindowPartitioner(
        span, 8, crowded=np.unique(anchors["anchor"].to_numpy().view(np.uint64))
    )
    segments = {
        "doc_id": np.arange(len(texts)),
        "start": [0] * len(texts),
        "text": texts,
    }
    return partitioner, list(partitioner.deal([pa.record_batch(segments)], reach=1))


@pytest.mark.parametrize("unit", [b"z", b"word "])
def test_repetitive_text_produces_small_shuffle_payload(unit):
    _, shuffle_batches = partition_with_hot_anchors(
        [unit * (1_000_000 // len(unit))], span=50
    )
    assert (
        sum(
            len(zstandard.decompress(batch["text"][0].as_py()))
            for batch in shuffle_batches
        )
        < 10_000
    )


REPEATED_PATTERNS = st.tuples(
    st.text("abc", min_size=1, max_size=4), st.integers(12, 60)
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(REPEATED_PATTERNS, min_size=1, max_size=4), min_size=1, max_size=5
    )
)
def test_windows_inherit_duplicate_status_from_their_representative(patterns_per_text):
    texts = [
        "".join(unit * count for unit, count in patterns)
        for patterns in patterns_per_text
    ]
    encoded = [text.encode() for text in texts]
    partitioner, shuffle_batches = partition_with_hot_anchors(encoded, span=12)
    (repeats_batch,) = partitioner.find_repeats(shuffle_batches)
    repeats = [[] for _ in texts]
    for interval in repeats_batch.to_pylist():
        repeats[interval["doc_id"]].append(interval["start"] << 32 | interval["end"])
    repeats_array = pa.array(repeats, pa.list_(pa.int64()))
    batch = pa.record_batch(
        {"doc_id": np.arange(len(texts)), "text": encoded, "repeats": repeats_array}
    )
    (output_batch,) = remove_spans([batch], span=12)
    results = {
        row["doc_id"]: (
            row["n_bytes"],
            [(*run.values(),) for run in row["removed"]],
            row["kept"],
        )
        for row in output_batch.to_pylist()
    }
    assert results == brute_force_span_removal(dict(enumerate(texts)), 12)


def test_handles_long_repetitive_texts(spark):
    texts = [
        "la " * 300_000,
        "z" * 50,
        "z" * 700_000 + " la" * 20,
        "na " * 300_000 + "z" * 49,
    ]
    assert collect_results(make_documents(spark, texts)) == brute_force_span_removal(
        dict(enumerate(texts)), 50
    )


def test_handles_edge_case_rows(spark):
    random = Random(0)
    passage = random_text(random, 40)
    long_text = random_text(random, 100_000)
    texts = {
        -(2**63): passage[:30],
        -5: passage[30:60],
        1: passage + passage,
        2: None,
        3: "",
        4: passage[:49],
        5: passage[:50],
        6: long_text,
        7: "z" * 300_000,
        8: "z" * 60,
        2**63 - 1: "€" + long_text[200_000:] + "€",
    }
    rows = [*texts.items(), (5, passage[:50]), (8, "a lesser text"), (None, passage)]
    assert collect_results(
        with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    ) == brute_force_span_removal(texts, 50)


def test_handles_empty_input(spark):
    assert collect_results(make_documents(spark, [])) == {}
