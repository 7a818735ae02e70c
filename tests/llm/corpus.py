"""Builders for small corpora. All words, texts and vectors are synthetic test data."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelhouse.sources.tables import create_small_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    """row key salt site line lines removed n_lines size target rate copies copy part
    label score family window seed host path rule verdict token page vector node block table
    component_id n_tokens count first _salt _rows a.b""".split()
)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples; missing trailing columns are null."""
    names = [column.split()[0] for column in schema.split(", ")]
    return create_small_table(spark, [dict(zip(names, row)) for row in rows], schema)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(spark, DOCUMENT_SCHEMA, enumerate(texts))


def make_embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_dataframe(spark, "vec_id bigint, embedding array<double>", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def words(rng: Random, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: Random, count: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(words(rng, count, syllables))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
