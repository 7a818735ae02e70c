import re
from collections import Counter
from itertools import cycle
from math import ceil, floor

import pytest
from pyspark.sql.functions import col

from reelhouse.llm import queries
from reelhouse.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    word_count,
)
from tests.llm.corpus import make_dataframe, with_conflicting_columns

INPUT_SCHEMA = "doc_id bigint, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_follows_targets(plan: list, texts: list[tuple]) -> None:
    sizes = Counter()
    for source, text in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(sizes)
    )
    for row in plan:
        rate = row.target / row.source_size if row.source_size else 0
        assert floor(rate) <= row.copies <= min(ceil(rate), 3)


def test_sample_corpus_matches_targets_without_python_udfs(spark, data_dir, capsys):
    plan_df = queries.source_mix(spark, data_dir)
    plan_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    texts = (
        queries.read(spark, data_dir, "documents").select("source", "text").collect()
    )
    assert_follows_targets(plan_df.collect(), texts)


def test_mix_approximates_targets_regardless_of_partitioning(spark):
    documents_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 10 < 7, 'web', IF(id % 10 < 9, 'books', 'code')) AS source",
        "id % 7 AS n",
    )
    weights_df = make_dataframe(
        spark, WEIGHT_SCHEMA, [("web", 1.0), ("books", 2.0), ("code", 7.0)]
    )
    mixes = [
        Counter(
            mix_sources(
                documents_df.repartition(num_partitions), weights_df, col("n")
            ).collect()
        )
        for num_partitions in (1, 5)
    ]
    assert mixes[0] == mixes[1]
    sampled_sizes = Counter()
    for row, copies in mixes[0].items():
        sampled_sizes[row.source] += row.n * copies
    assert sampled_sizes == pytest.approx(
        {"code": 27_000, "books": 42_000, "web": 21_000}, rel=0.03
    )


def test_handles_edge_cases(spark):
    rows = [
        (1, "Z", "one"),
        (2, "a", "word " * 200_000),
        (3, "", "no\u00a0break\tand\vmore"),
        (4, "\uffee", None),
        (5, "\U0001f600", " "),
        (None, None, "two words " * 500),
        *[(6, "é", "the same row " * 9_000)] * 2,
    ]
    documents_df = with_conflicting_columns(make_dataframe(spark, INPUT_SCHEMA, rows))
    weights_df = assign_cyclic_weights(documents_df, (5, 2, 1))
    plan = plan_mix(documents_df, weights_df, word_count("text")).collect()
    assert_follows_targets(plan, [row[1:] for row in rows])

    mixed_df = mix_sources(documents_df, weights_df, word_count("text"))
    assert mixed_df.columns == documents_df.columns
    assert Counter(mixed_df.select("doc_id", "copies").collect()) == sum(
        (Counter({(row.doc_id, "extra"): row.copies}) for row in plan), Counter()
    )


def test_unreachable_budget_upsamples_weighted_sources_to_cap(spark):
    documents_df = make_dataframe(
        spark, INPUT_SCHEMA, [(1, "a", "x y"), (2, "b", "x"), (3, "unlisted", "x")]
    )
    weights_df = make_dataframe(
        spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", 1.0), ("absent", 5.0)]
    )
    plan_df = plan_mix(documents_df, weights_df, word_count("text"), budget=10)
    assert dict(plan_df.select("doc_id", "copies").collect()) == {1: 3, 2: 3, 3: 0}


def test_handles_empty_input(spark):
    documents_df = make_dataframe(spark, INPUT_SCHEMA, [])
    weights_df = assign_cyclic_weights(documents_df, [1])
    assert mix_sources(documents_df, weights_df, word_count("text")).collect() == []
