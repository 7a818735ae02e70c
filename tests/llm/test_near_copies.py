import re
from collections import Counter
from itertools import chain, combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import near_copies
from reelhouse.llm.kernels.parity import RARITY_SLOTS, ShingleSketcher
from reelhouse.llm.near_copies import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    reference_components,
    random_text,
    make_dataframe,
    with_conflicting_columns,
    words,
)

RARITY = np.random.default_rng(0).integers(1, 4, RARITY_SLOTS, np.uint16)


def brute_force_clusters(
    texts: dict[int, str | None], width: int, percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= percent * (len(x) + len(y) - overlap)
    ]
    components = reference_components(shingles, edges)
    degrees = Counter(chain.from_iterable(edges))
    return [
        (node, len(shingles[node]), component_id, degrees[node])
        for node, component_id in components.items()
    ]


def apply_random_edits(rng: Random, tokens: list[str], num_edits: int) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = words(rng, rng.randint(1, 2))
    return tokens


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([30, 80, 90]),
    st.integers(0, 99),
)
def test_sets_at_jaccard_threshold_share_join_key(overlap, split_ratio, percent, seed):
    num_differences = overlap * (100 - percent) // percent
    rng = np.random.default_rng(seed)
    shingles = rng.integers(2**64, size=overlap + num_differences, dtype=np.uint64)
    split_index = int(split_ratio * num_differences)
    left_keys, right_keys = (
        set(ShingleSketcher(3, percent).join_keys(subset, RARITY))
        for subset in (shingles[: split_index + overlap], shingles[split_index:])
    )
    assert left_keys & right_keys or not num_differences


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_dense_clusters_and_chains_near_threshold_with_small_tiles(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(near_copies, "TILE_LOAD", 10_000)
    monkeypatch.setattr(near_copies, "LARGE_COMPONENT", 5)
    rng = Random(percent)
    original = words(rng, 110)
    passage = words(rng, 60)
    revisions = [words(rng, 70)]
    for _ in range(60):
        revisions.append(apply_random_edits(rng, revisions[-1], 1))
    texts = [
        apply_random_edits(rng, original, rng.randrange(5)) for _ in range(300)
    ] + revisions
    texts += [words(rng, rng.randrange(14)) + passage for _ in range(150)]
    texts += [passage[:size] for size in range(1, 50)]
    rng.shuffle(texts)
    texts = [" ".join(tokens) for tokens in texts]
    assert_same_rows(
        find_near_duplicate_components(
            make_documents(spark, texts), width, percent, True
        ).collect(),
        brute_force_clusters(dict(enumerate(texts)), width, percent),
    )


def test_handles_edge_cases(spark):
    rng = Random(0)
    long_text = random_text(rng, 150_000)
    twelve_words = words(rng, 12)
    texts = [None, None, "", " \t\n", "Two words", "two\vWORDS ", "two"]
    texts += ["É", "é", "a b", "a b"]
    texts += [
        "la " * 3,
        "la " * 9_000,
        " ".join(twelve_words),
        " ".join(twelve_words[1:]),
    ]
    texts += [long_text, long_text[5_000:], long_text[:500_000]]
    rows = [*enumerate(texts), (4, "Two words"), (6, "a lesser text"), (None, "two")]
    documents_df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows)
    )
    assert_same_rows(
        find_near_duplicate_components(documents_df, 3, 90, count_links=True).collect(),
        brute_force_clusters(dict(enumerate(texts)), 3, 90),
    )


def test_deduplication_keeps_first_document_and_all_columns(spark):
    rows = [
        (2, "a b", "en"),
        *[(1, "A B", "fr")] * 2,
        (3, None),
        (4, None),
        (None, "a b"),
    ]
    documents_df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(1, "fr"), (3, None), (4, None), (None, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "lang").collect(), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicate_components(make_documents(spark, [])).collect() == []
