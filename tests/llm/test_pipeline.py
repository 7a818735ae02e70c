from collections import Counter
from random import Random

import corpus_pipeline
from reelhouse.llm.frames import checkpoint
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    random_text,
    make_dataframe,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, tmp_path):
    random = Random(0)
    clean_texts = [random_text(random, 80) for _ in range(200)]
    # "grumpf" is a made-up placeholder for an insult.
    texts = [f"{text}\nAll rights reserved." for text in clean_texts]
    texts += [f"{random_text(random, 30)} grumpf" for _ in range(200, 240)]
    texts += [
        "All rights reserved.",
        f"{clean_texts[2]} again",
        None,
        "",
        random_text(random, 50_000),
    ]
    rows = [
        (n, text, "xx", f"site {n % 12}", len(text or ""))
        for n, text in enumerate(texts)
    ]
    rows += [rows[1], (None, random_text(random, 20))]
    labels = [(n, int(n >= 200)) for n in range(0, 240, 2)]
    make_dataframe(spark, LABEL_SCHEMA, labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    current_df = input_df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows)
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_df.dtypes
        current_df = checkpoint(stage(spark, current_df, str(tmp_path)))
        results[name] = current_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == Counter(
        range(200, 240)
    )
    assert id_counts["toxicity"] - id_counts["line_dedup"] == Counter([240])
    deduplicated = {
        row.doc_id: (row.text, row.n_chars) for row in results["line_dedup"]
    }
    expected = [texts[0], *clean_texts[1:]]
    assert [deduplicated[n] for n in range(200)] == [
        (text, len(text)) for text in expected
    ]
    assert id_counts["line_dedup"] - id_counts["jaccard_join"] == Counter([1, 241])
    assert (
        id_counts["mixing"].keys() < id_counts["jaccard_join"].keys()
        and max(id_counts["mixing"].values()) == 3
    )
    assert (
        Counter(row.doc_id for row in results["packing"] if row.part == 0)
        == id_counts["mixing"]
    )


def test_handles_empty_tables(spark, tmp_path):
    for name, schema in {"documents": DOCUMENT_SCHEMA, "labels": LABEL_SCHEMA}.items():
        make_dataframe(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
