"""Builders for small input tables. All names, titles and responses are synthetic test data."""

import json
import os
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.schemas import SCHEMAS
from reelhouse.sources.tables import Catalog, create_small_table, table_path

START = datetime(2025, 2, 3)


def timestamp_at(hours: float = 0, microseconds: int = 0) -> datetime:
    return START + timedelta(hours=hours, microseconds=microseconds)


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema; omitted columns are null."""
    return create_small_table(spark, rows, SCHEMAS[name])


def write_tables(data_dir: Path | str, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        temp_file = path / f".{uuid4().hex}"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_file)
        temp_file.rename(path / f"{uuid4().hex}.parquet")
    return str(data_dir)


def backdate_files(directory: str, days: int) -> None:
    """Backdate the timestamps of all files in the directory to simulate a restore from backup."""
    timestamp = time.time() - days * 86_400
    for file in Path(directory).rglob("*"):
        os.utime(file, (timestamp, timestamp))


def make_credits(*names: str) -> dict:
    """Build a credits payload with the given actors and one director."""
    return {
        "cast": [
            {"cast_id": 1, "name": name, "character": "Self", "order": 0}
            for name in names
        ],
        "crew": [{"department": "Directing", "job": "Director", "name": "Noor Penn"}],
    }


def make_pull_tables(
    feed: Sequence[tuple[int | dict, dict | None]],
    run_id: int = 1,
    finished: bool = True,
    page_size: int = 3,
) -> dict[str, list[dict]]:
    """Build the landing tables for one pull from ``(movie or id, credits)`` entries.

    Credits of None simulate a failed request.
    """
    movies = [movie if isinstance(movie, dict) else {"id": movie} for movie, _ in feed]
    defaults = {"run_id": run_id, "status": 200, "fetched_at": START}
    page_responses = [
        {
            **defaults,
            "page": page,
            "body": json.dumps({"results": movies[start : start + page_size]}),
        }
        for page, start in enumerate(range(0, len(feed), page_size), start=1)
    ]
    credit_responses = [
        {
            **defaults,
            "page": index // page_size + 1,
            "pos": index % page_size,
            "id": movies[index].get("id"),
            "status": 429 if credits is None else 200,
            "body": json.dumps(credits),
        }
        for index, (_, credits) in enumerate(feed)
    ]
    run = {
        "run_id": run_id,
        "started_at": START,
        "finished_at": timestamp_at(1) if finished else None,
    }
    return {
        "page_responses": page_responses,
        "credit_responses": credit_responses,
        "pull_runs": [run],
    }


def make_catalog(
    spark: SparkSession,
    casts: Mapping[int, Iterable[str]],
    directors: Mapping[int, Iterable[str]] | None = None,
    years: Mapping[int, int] | None = None,
) -> Catalog:
    """Build a catalog from actors, and optionally directors and years, keyed by movie id."""
    directors, years = directors or {}, years or {}
    movies = [
        {
            "id": movie_id,
            "title": f"Film {movie_id}",
            "release_date": f"{years.get(movie_id, 2000)}-06-01",
        }
        for movie_id in {**casts, **directors}
    ]
    cast = [
        {"movie_id": movie_id, "name": name, "cast_order": order}
        for movie_id, names in casts.items()
        for order, name in enumerate(names)
    ]
    crew = [
        {
            "movie_id": movie_id,
            "name": name,
            "department": "Directing",
            "job": "Director",
        }
        for movie_id, names in directors.items()
        for name in names
    ]
    return Catalog(
        table(spark, "movies", movies),
        table(spark, "movie_cast", assign_ids(cast)),
        table(spark, "movie_crew", assign_ids(crew)),
    )


def assign_ids(rows: Iterable[Mapping], column: str = "id") -> list[dict]:
    """Return the rows with increasing, non-consecutive ids."""
    return [{**row, column: 3 * index + 1} for index, row in enumerate(rows)]
