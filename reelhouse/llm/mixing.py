"""Resample sources to target mixture weights using only DataFrame operations.

Each source's sampling rate is its target token count divided by its total size. A document is
emitted floor(rate) times, plus once more if its hash falls below the fractional part of the rate.
The documents themselves are never grouped, so a source can be arbitrarily large.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    least,
    lit,
    nvl,
    regexp_count,
    try_divide,
    when,
)

from reelhouse.llm.frames import (
    wrap_rows,
    join_lookup,
    with_global_position,
    checkpoint,
    checkpoint_with_metrics,
    unwrap_rows,
    deterministic_uniform,
)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return nvl(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""
    sources = checkpoint(
        documents.selectExpr("source IS NULL AS last", "source").distinct()
    )
    weight_index = col("position") % len(weights)
    weight = lit([float(weight) for weight in weights])[weight_index]
    return with_global_position(sources, "last", "source").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns, and ``size`` is a document's token count.
    ``budget`` times the total token count is allocated to the sources by weight. Each source is
    capped at ``max_rate`` times its own size, and the excess is redistributed among the others
    until none exceeds its cap.

    Requires ``doc_id`` and ``source``. Returns every input row and column, plus ``size``,
    ``source_size``, ``target``, ``rate`` and ``copies``, which overwrite input columns of the same
    names. The random draw depends only on the seed and the document's id, source and size.

    A null source is treated as a regular source, and a null size as 0. Sources with no tokens or no
    positive weight get no copies; duplicate weight entries are summed. Ids may be null or
    duplicated: duplicate rows all count and get the same number of copies. Empty input returns no
    rows.
    """
    rows = wrap_rows(
        documents,
        source=_source_key(),
        size=nvl(size, lit(0)).cast("long"),
        doc_id=col("doc_id"),
    )
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    grouped_weights = weights.filter("weight > 0").groupBy(
        _source_key().alias("source")
    )
    sources = source_sizes.join(
        grouped_weights.agg(F.sum("weight").alias("weight")), "source", "left"
    )
    rate = least(nvl(try_divide("target", "source_size"), lit(0.0)), lit(max_rate))
    has_extra_copy = deterministic_uniform(
        lit(seed), "doc_id", "source", "size"
    ) < rate - floor(rate)
    return unwrap_rows(
        join_lookup(rows, _compute_token_targets(sources, budget, max_rate), "source"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        rate=rate,
        copies=floor(rate) + has_extra_copy.cast("long"),
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, size: Column, **options
) -> DataFrame:
    """Resample the documents by the copy counts from ``plan_mix``, preserving the input columns."""
    rows = wrap_rows(documents, doc_id=col("doc_id"), source=col("source"), size=size)
    plan = plan_mix(rows, weights, col("size"), **options)
    return unwrap_rows(plan.selectExpr("row", "explode(array_repeat(0, int(copies)))"))


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return expr("nvl('=' || source, '')")


def _compute_token_targets(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Allocate tokens by water-filling: raise tokens per unit weight until no new source is capped."""
    sources, metrics = checkpoint_with_metrics(sources, size="nvl(sum(source_size), 0)")
    weight = nvl(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_rate)
    tokens_per_weight = 0.0
    while tokens_per_weight < inf:
        is_capped = cap <= weight * tokens_per_weight
        capped_tokens, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(
                F.sum(when(is_capped, cap).otherwise(0.0)),
                F.sum(when(~is_capped, weight)),
            )
            .first()
        )
        next_estimate = (
            (budget * metrics["size"] - capped_tokens) / uncapped_weight
            if uncapped_weight
            else inf
        )
        if next_estimate <= tokens_per_weight:
            break
        tokens_per_weight = next_estimate
    target = when(weight > 0, least(cap, weight * tokens_per_weight)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))
