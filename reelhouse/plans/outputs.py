"""Scratch table stores for the output of the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import CATALOG_TABLES
from reelhouse.scratch import new_scratch_path
from reelhouse.sources.store import TableStore
from reelhouse.sources.tables import open_table


def create_scratch_store(spark: SparkSession, prefix: str) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, prefix))


def publish_and_read(table_name: str, df: DataFrame) -> DataFrame:
    """Publish a DataFrame as a table in a new scratch store and read it back."""
    return (
        create_scratch_store(df.sparkSession, table_name)
        .replace({table_name: df})
        .table(table_name)
    )


def copy_catalog(
    spark: SparkSession, data_dir: str, table_names: tuple[str, ...] = CATALOG_TABLES
) -> TableStore:
    """Copy the stored catalog to a new scratch store that a job can safely modify."""
    store = create_scratch_store(spark, "catalog")
    store.replace({name: open_table(spark, data_dir, name) for name in table_names})
    return store
