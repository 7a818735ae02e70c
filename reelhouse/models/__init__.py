"""Models trained on the catalog or the feed and evaluated on held-out rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ModelRun:
    """A model's predictions and a summary report of its evaluation metrics."""

    predictions: DataFrame
    report: DataFrame
