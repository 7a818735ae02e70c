from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from reelhouse.llm import queries
from reelhouse.llm.kernels.convnet import (
    NUM_FILTERS,
    FILTER_WIDTHS,
    WINDOW_BYTES,
    ByteConvNet,
)
from reelhouse.llm.language import train_language_id
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    random_text,
    make_dataframe,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, lang string"
# Synthetic languages. The first two use the same letters in a different order.
LANGUAGES = {
    "open": SYLLABLES,
    "closed": [syllable[::-1] for syllable in SYLLABLES],
    "rare": ["ска", "мир", "до", "ну"],
}


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = with_conflicting_columns(make_documents(spark, texts)).select(
        "doc_id", model.identify("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    documents_df = queries.read(spark, data_dir, "documents")
    predictions_df = queries.document_languages(spark, data_dir)
    held_out_df = predictions_df.filter("held_out AND lang_pred <> 'und'").join(
        documents_df, "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.95

    masked_label = expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    masked_df = documents_df.withColumn("lang", masked_label).repartition(3)
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_df = queries.document_languages(spark, str(tmp_path))
    assert sorted(rerun_df.collect()) == sorted(predictions_df.collect())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 257, NUM_FILTERS)) for width in FILTER_WIDTHS]
    network = ByteConvNet(
        filters, rng.normal(0, 0.1, (len(FILTER_WIDTHS) * NUM_FILTERS, 3)), np.zeros(3)
    )
    windows = rng.integers(257, size=(WINDOW_BYTES, 6))
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    gradients = network.gradients(windows, labels)
    for weights, gradient in zip([*filters, network.output, network.bias], gradients):
        delta = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_handles_edge_cases(spark):
    rng = Random(0)
    rows = [
        (random_text(rng, 60, LANGUAGES[lang]), lang)
        for lang in ["open"] * 300 + ["closed"] * 100 + ["rare"] * 3
    ]
    rows += [rows[0], (None, "open"), ("", "blank"), ("123", "digits"), ("words", None)]
    model = train_language_id(
        with_conflicting_columns(make_dataframe(spark, EXAMPLE_SCHEMA, rows)),
        900,
        steps=150,
    )
    assert model.languages == sorted(LANGUAGES)

    mixed_text = random_text(rng, 20_000) + random_text(
        rng, 60_000, LANGUAGES["closed"]
    )
    texts = [
        *(random_text(rng, 12, syllables) for syllables in LANGUAGES.values()),
        mixed_text,
    ]
    predictions = predict_languages(spark, model, [*texts, None, "", "12 + 3 € \n"])
    assert [language for language, _ in predictions[:4]] == [*LANGUAGES, "closed"]
    assert predictions[3][1] == pytest.approx(0.75, abs=0.03)
    assert predictions[4:] == [("und", 0.0)] * 3
    assert predict_languages(spark, model, []) == []


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_id(make_dataframe(spark, EXAMPLE_SCHEMA, []))
    assert predict_languages(spark, model, ["words"]) == [("und", 0.0)]
