"""Validate and deduplicate embedding tables."""

from pyspark.sql import DataFrame

from reelhouse.llm.frames import deduplicate_by_id

_ALL_FINITE = "forall(embedding, x -> nvl(abs(double(x)) < double('inf'), false))"


def to_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with its ``embedding`` cast to a ``vector`` of doubles.

    The vector is null if the embedding is null or has a null or non-finite component.
    """
    vector_expr = f"IF({_ALL_FINITE}, CAST(embedding AS array<double>), NULL)"
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"{vector_expr} AS vector"
    )
    return deduplicate_by_id(vectors, "vec_id")
