"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Follows Wang and Manning (2012). Spark counts n-grams per class, computes each n-gram's log-count
ratio, and selects the discriminative ones as features. Each example is then reduced to a count
vector over those features, on which the regression is fitted. Scoring is a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, log

from reelhouse.functions import named
from reelhouse.llm.frames import (
    limit_arrow_batches,
    join_lookup,
    checkpoint,
    checkpoint_with_metrics,
    deterministic_uniform,
)
from reelhouse.llm.kernels import ngrams
from reelhouse.scratch import scratch_scope

# Critical value of the G statistic at p = 0.001.
CHI_SQUARED_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of the log-odds that a text is toxic, with one weight per selected n-gram."""

    features: ngrams.NgramFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating long texts.

        Scoring is case-insensitive. Null or empty text scores the same as text that contains none
        of the selected n-grams.
        """
        features = self.features
        weights = self.weights
        bias = self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return features.probabilities(texts, weights, bias)

        return toxicity(text)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4_096,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Uses the full text of at most ``max_examples`` labelled documents. They are sampled by hash,
    with balanced classes where there are enough examples, and the bias is corrected for the
    sampling. Fitting holds ``max_examples`` * ``max_features`` bytes in memory. ``penalty`` is the
    L2 regularization strength.

    Labels other than 0 and 1, and rows with a null id, are ignored. A document with both labels is
    treated as toxic. Duplicate rows and near-duplicates count once, and null text is treated as
    empty. With no examples every score is 0.5; with no significant n-grams it is the smoothed
    fraction of toxic examples. Other columns are ignored.
    """
    limit_arrow_batches(documents.sparkSession)
    with scratch_scope(documents.sparkSession):
        sample, bias_correction = _sample_labels(labels, max_examples)
        model = _fit_model(
            _build_training_examples(documents, sample), max_features, penalty
        )
    return replace(model, bias=model.bias + bias_correction)


def _fit_model(examples: DataFrame, max_features: int, penalty: float) -> ToxicityModel:
    selected_ngrams = _select_significant_ngrams(examples).limit(max_features).toArrow()
    features = ngrams.NgramFeatures(selected_ngrams["ngram"].to_numpy())

    @arrow_udf("binary")
    def compute_packed_counts(texts: pa.Array) -> pa.Array:
        return features.packed_counts(texts)

    featurized = examples.withColumn("counts", compute_packed_counts("text"))
    training_df = featurized.selectExpr(
        "family", "label", "counts", "nvl(octet_length(text), 0) AS size"
    )
    table = training_df.toArrow().sort_by(
        [("family", "ascending"), ("label", "ascending")]
    )
    weights, bias = ngrams.fit_logistic(
        features.unpacked_counts(table["counts"]),
        table["size"].to_numpy(),
        table["label"].to_numpy(),
        selected_ngrams["ratio"].to_numpy(),
        penalty,
    )
    return ToxicityModel(features, weights, bias)


def _sample_labels(labels: DataFrame, max_examples: int) -> tuple[DataFrame, float]:
    """Return a bounded, stratified label sample and the log-odds correction for its class ratio."""
    labelled = checkpoint(
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(label="int(max(toxic))"))
    )
    class_counts = np.array(
        labelled.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    quotas = np.maximum(max_examples / 2, max_examples - class_counts[::-1])
    fractions = np.minimum(1.0, quotas / np.maximum(class_counts, 1))
    sample_key = deterministic_uniform("doc_id") / lit(fractions.tolist())[col("label")]
    sample = (
        labelled.filter(sample_key < 1)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return sample, float(np.log(fractions[0] / fractions[1]))


def _build_training_examples(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Deduplicate the sampled texts by id, then by near-duplicate cluster and label.

    Otherwise a large cluster would make all of its n-grams appear significant.
    """
    texts = join_lookup(documents.select("doc_id", "text"), sample, "doc_id")
    return checkpoint(
        texts.groupBy("doc_id", "label")
        .agg(*named(text="max(text)"))
        .withColumn("family", arrow_udf(ngrams.compute_minhashes, "long")("text"))
        .groupBy("family", "label")
        .agg(*named(text="min_by(text, doc_id)"))
    )


def _select_significant_ngrams(examples: DataFrame) -> DataFrame:
    """Return n-grams that pass a G-test, most significant first, with their log-count ratios."""
    counts, totals = checkpoint_with_metrics(
        examples.mapInArrow(
            ngrams.count_ngrams, "ngram bigint, negative int, positive int"
        )
        .groupBy("ngram")
        .agg(*named(negative="sum(negative)", positive="sum(positive)")),
        negative="1 + nvl(sum(negative), 0)",
        positive="1 + nvl(sum(positive), 0)",
    )
    combined_count = col("negative") + col("positive")
    g_statistic = lit(0.0)
    log_counts = {}
    for label, total in totals.items():
        count = col(label)
        class_share = total / sum(totals.values())
        g_statistic += (
            2 * count * log(greatest(count, lit(1)) / (combined_count * class_share))
        )
        # Smooth with two pseudocounts, split between the classes by their share of all n-grams.
        log_counts[label] = log(count / class_share + 2)
    return (
        counts.filter(g_statistic >= CHI_SQUARED_THRESHOLD)
        .orderBy(g_statistic.desc(), "ngram")
        .select(
            "ngram", (log_counts["positive"] - log_counts["negative"]).alias("ratio")
        )
    )
