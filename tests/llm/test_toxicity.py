from random import Random

import pytest
from pyspark.sql.functions import expr

from reelhouse.llm import queries
from reelhouse.llm.toxicity import train_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    random_text,
    make_dataframe,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up placeholders for insults.
INSULTS = ["grumpf", "snarlz", "blorgh"]


def score_texts(spark, model, texts) -> list[float]:
    scored_df = with_conflicting_columns(make_documents(spark, texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    labels = queries.read(spark, data_dir, "labels")
    scores = queries.toxicity_scores(spark, data_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id")
    flag_rate_by_label = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[0] <= 0.01 and flag_rate_by_label[1] >= 0.8

    flipped_label = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = queries.read(spark, data_dir, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    retrained_scores = queries.toxicity_scores(spark, str(tmp_path))
    assert sorted(retrained_scores.collect()) == sorted(scores.collect())


def test_trains_on_edge_case_rows_with_capped_sample_size(spark):
    random = Random(0)
    toxic_texts = [
        f"{random_text(random, 20)} {random.choice(INSULTS)} {random_text(random, 20)}"
        for _ in range(90)
    ]
    shared_text = random_text(random, 200)
    toxic_texts += [f"{shared_text} grumpf {number}" for number in range(40)]
    texts = [*toxic_texts, *(random_text(random, 40) for _ in range(900)), None, ""]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = train_toxicity(
        with_conflicting_columns(
            make_dataframe(
                spark,
                DOCUMENT_SCHEMA,
                [*enumerate(texts), (0, texts[0]), (None, shared_text)],
            )
        ),
        with_conflicting_columns(
            make_dataframe(
                spark, LABEL_SCHEMA, [*labels, (0, 0), (None, 1), (500, None), (501, 7)]
            )
        ),
        max_examples=600,
    )
    long_text = random_text(random, 50_000)
    assert (
        max(
            score_texts(
                spark,
                model,
                [None, "", "?", random_text(random, 40), shared_text, long_text],
            )
        )
        < 0.3
    )
    assert min(score_texts(spark, model, ["GRUMPF!", long_text + " snarlz"])) > 0.7


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    model = train_toxicity(
        make_documents(spark, ["one", "two"]),
        make_dataframe(spark, LABEL_SCHEMA, labels),
    )
    assert score_texts(spark, model, ["one", None]) == pytest.approx([score] * 2)
    assert score_texts(spark, model, []) == []
