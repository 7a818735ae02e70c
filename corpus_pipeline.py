"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes a session, the output of the previous stage, and the directory of the input
tables. All stages but the last preserve the input columns. Handling of nulls, duplicate rows and
similar cases is defined by each stage's operator, and empty input produces empty output.

To run it as a job: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from reelhouse.llm.boilerplate import remove_boilerplate
from reelhouse.llm.frames import wrap_rows, checkpoint, unwrap_rows
from reelhouse.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from reelhouse.llm.near_copies import drop_near_duplicates
from reelhouse.llm.packing import load_tokenizer, pack_documents
from reelhouse.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, read
from reelhouse.llm.toxicity import train_toxicity
from reelhouse.session import build_session


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Train a toxicity model on the labeled documents and drop all documents scored as toxic."""
    model = train_toxicity(docs, read(spark, input_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def strip_boilerplate(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate lines shared by many sources, and drop documents left blank as a result."""
    required_columns = {name: col(name) for name in ("doc_id", "source", "text")}
    cleaned = remove_boilerplate(wrap_rows(docs, **required_columns), keep_first=True)
    filtered = cleaned.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return unwrap_rows(filtered, text=col("text"), n_chars=length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def resample_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def tokenize_and_batch(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Tokenize the documents and pack them into batches."""
    return pack_documents(docs, load_tokenizer())


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate_documents),
    ("mixing", resample_sources),
    ("packing", tokenize_and_batch),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the stages on ``documents``, saving each result to the shared checkpoint directory."""
    docs = read(spark, input_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, input_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training batches.")
    parser.add_argument(
        "input", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the batches")
    locations = parser.parse_args()
    run(build_session(), locations.input).write.parquet(locations.output)
