"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. To control the output location, use ``reelhouse.jobs`` directly.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import (
    analysis,
    ingest,
    merges,
    quality,
    repeats,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]
