"""Language identification with a small byte-level convolutional network.

Spark draws a bounded sample of windows from the labelled texts, and the network is trained on them
with NumPy. It has about 40,000 weights and is serialized into the task closure, where it runs batch
inference on every window of every text. Only the sample is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    regexp_like,
    struct,
    when,
)

from reelhouse.functions import named
from reelhouse.llm.frames import limit_arrow_batches, checkpoint, deterministic_uniform
from reelhouse.llm.kernels.convnet import WINDOW_BYTES, ByteConvNet

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
WINDOWS_PER_TEXT = 16

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained network and its class labels. ``network`` is None if there was no training data."""

    languages: list[str]
    network: ByteConvNet | None

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's predicted ``language`` and its probability, ``score``.

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if
        the model has no languages. Ties resolve to the first language in code point order.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("language"), lit(0.0).alias("score")
        )
        network, languages = self.network, self.languages
        if network is None:
            return undetermined

        @arrow_udf("language string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            probs = network.classify(texts)
            predicted = pa.array(languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predicted, probs.max(axis=1)], ["language", "score"]
            )

        return when(regexp_like(text, lit(_LETTER_PATTERN)), predict(text)).otherwise(
            undetermined
        )


def train_language_id(
    examples: DataFrame, max_windows: int = 60_000, steps: int = 800
) -> LanguageIdModel:
    """Train a model on the ``text`` and ``lang`` columns for ``steps`` gradient descent steps.

    Training uses at most ``max_windows`` windows, stratified equally by language so that rare
    languages are represented. Windows are sampled by hash from anywhere in the texts, with at most
    ``WINDOWS_PER_TEXT`` per text so that very long texts do not dominate.

    Rows with a null language or no letters are ignored, as are all other columns. Duplicate texts
    count once. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    limit_arrow_batches(examples.sparkSession)
    valid_df = examples.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).selectExpr(
        "lang",
        "binary(text) AS text",
        "xxhash64(text) AS seed",
        f"least(ceil(octet_length(text) / {WINDOW_BYTES}), {WINDOWS_PER_TEXT}) AS offered",
    )
    window_counts = dict(
        valid_df.groupBy("lang").sum("offered").orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not window_counts:
        return LanguageIdModel([], None)
    sample = _sample_windows(valid_df, window_counts, max_windows).toArrow()
    windows = sample["window"].combine_chunks()
    labels = sample["label"].to_numpy()
    network = ByteConvNet.trained(
        windows, labels, len(window_counts), steps if len(sample) else 0
    )
    return LanguageIdModel(list(window_counts), network)


def _sample_windows(
    examples: DataFrame, window_counts: dict[str, int], max_windows: int
) -> DataFrame:
    fractions = [
        min(1.0, max_windows / len(window_counts) / count)
        for count in window_counts.values()
    ]
    start_expr = f"1 + pmod(xxhash64(number, seed), greatest(1, length(text) - {WINDOW_BYTES} + 1))"
    sampled_df = (
        examples.withColumn(
            "label", array_position(lit(list(window_counts)), col("lang")) - 1
        )
        .select("*", *named(number="explode(sequence(1, offered))"))
        .withColumn(
            "draw",
            deterministic_uniform("seed", "number") / lit(fractions)[col("label")],
        )
        .filter("draw < 1")
        .selectExpr(
            "draw", "label", f"substring(text, {start_expr}, {WINDOW_BYTES}) AS window"
        )
        .distinct()
    )
    return checkpoint(sampled_df).orderBy("draw", "label", "window").limit(max_windows)
