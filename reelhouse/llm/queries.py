"""Queries that run each corpus operator on its full table with production settings.

Each query takes a SparkSession and the directory containing the ``documents``, ``labels``,
``embeddings`` and ``pages`` tables, and returns a DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelhouse.llm.boilerplate import remove_boilerplate
from reelhouse.llm.language import train_language_id
from reelhouse.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from reelhouse.llm.near_copies import find_near_duplicate_components
from reelhouse.llm.near_vectors import find_similar_vector_components
from reelhouse.llm.packing import load_tokenizer, pack_documents
from reelhouse.llm.repeated_spans import remove_repeated_spans
from reelhouse.llm.top_k import find_top_inner_products
from reelhouse.llm.toxicity import train_toxicity
from reelhouse.llm.url_rules import apply_url_rules
from reelhouse.sources.tables import create_small_table, table_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    return remove_boilerplate(
        read(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    documents = read(spark, data_dir, "documents")
    plan = plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), word_count("text")
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings seen in an earlier document."""
    return remove_repeated_spans(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    documents = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = train_toxicity(
        documents, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = model.score("text").alias("score")
    scores = documents.select("doc_id", is_held_out.alias("held_out"), score)
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 90% on three-word shingles."""
    documents = read(spark, data_dir, "documents")
    return find_near_duplicate_components(documents, shingle_words=3, min_percent=90)


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9."""
    return find_similar_vector_components(read(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of them held out."""
    documents = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    prediction = train_language_id(documents.filter(~is_held_out)).identify("text")
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.language AS lang_pred", "found.score")


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and batch the sequences using sixteen length buckets."""
    return pack_documents(read(spark, data_dir, "documents"), load_tokenizer())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the URL rules. Pages are allowed by default."""
    rule_rows = [
        {"rule": rule, "verdict": verdict} for rule, verdict in URL_RULES.items()
    ]
    rules = create_small_table(spark, rule_rows, "rule string, verdict string")
    return apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def top_k_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten other embeddings by inner product for every hundredth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_top_inner_products(embeddings.filter("vec_id % 100 = 0"), embeddings)


def _assign_fold(n_folds: int) -> Column:
    """Return a document's hash-based fold for holdout splits, or null if ``doc_id`` is null."""
    return expr(f"crc32(string(doc_id)) % {n_folds}")
