"""Export and read tables as JSON Lines, with one object per row keyed by column name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions import named
from reelhouse.session import run_concurrently
from reelhouse.sources.tables import Catalog


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON in a single ``record`` column, keeping null fields."""
    return df.select(
        *named(record="to_json(struct(*), map('ignoreNullFields', 'false'))")
    )


def export_catalog(catalog: Catalog, location: str) -> None:
    """Write one JSON Lines directory per table. Fails rather than overwrite an existing export."""
    writes = {
        name: partial(to_json_records(df).write.text, f"{location}/table_name={name}")
        for name, df in catalog.tables().items()
    }
    run_concurrently(catalog.movies.sparkSession, writes)


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Return each exported record with its table name, id, field count and null field count."""
    lines_df = spark.read.schema("value string, table_name string").text(location)
    return lines_df.select(
        "*", *named(fields="from_json(value, 'map<string,string>')")
    ).select(
        "table_name",
        *named(
            id="bigint(fields['id'])",
            record="value",
            field_count="size(fields)",
            null_fields="size(fields) - size(array_compact(map_values(fields)))",
        ),
    )
