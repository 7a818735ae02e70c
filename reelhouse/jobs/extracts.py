"""Small, deterministic table extracts for dashboards."""

from pyspark.sql import SparkSession

from reelhouse.sources.json_records import to_json_records
from reelhouse.sources.tables import open_table

DEFAULT_ROW_LIMIT = 100

# Release dates are stored as strings, so they sort lexicographically, nulls first.
_SORT_KEYS = {
    "movies": ("release_date", "id"),
    "movie_cast": ("id",),
    "movie_crew": ("id",),
}


def extract_json(
    spark: SparkSession,
    catalog_location: str,
    table: str,
    limit: int = DEFAULT_ROW_LIMIT,
) -> str:
    """Return the first ``limit`` rows in sort order as a JSON array of objects with explicit nulls.

    Each task keeps only its own top rows, which avoids a full sort or shuffle of the table.
    """
    df = (
        open_table(spark, catalog_location, table)
        .orderBy(*_SORT_KEYS[table])
        .limit(limit)
    )
    return f"[{','.join(row.record for row in to_json_records(df).collect())}]"
