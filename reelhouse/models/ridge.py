"""Ridge regression from sufficient statistics that Spark aggregates in one pass.

The statistics are additive across groups of rows, so one pass also supports a series of
expanding-window models, each trained on the days before its cutoff.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from reelhouse.functions import named


def compute_moment_matrices(
    df: DataFrame, features: Sequence[str], target: str, group_by: str = "0"
) -> dict[Any, np.ndarray]:
    """Return the Gram matrix of the intercept, features and target for each ``group_by`` value.

    Results are collected to the driver, so ``group_by`` must have low cardinality.
    """
    terms = ["1D", *features, target]
    products = ", ".join(
        f"sum({x} * {y})" for x, y in combinations_with_replacement(terms, 2)
    )
    upper_indices = np.triu_indices(len(terms))
    matrices = {}
    grouped = df.select("*", *named(part=group_by)).groupBy("part")
    for key, sums in grouped.agg(*named(sums=f"array({products})")).collect():
        matrices[key] = np.zeros((len(terms), len(terms)))
        matrices[key][upper_indices] = matrices[key].T[upper_indices] = sums
    return matrices


def fit_ridge_expression(
    moments: Sequence[np.ndarray], features: Sequence[str], penalty: float
) -> str:
    """Fit the model and return its prediction as a SQL expression, or 0 without training data."""
    if not moments:
        return "0D"
    gram = np.sum(moments, axis=0)
    regularization = np.diag([0.0] + [penalty] * len(features))
    weights = np.linalg.solve(gram[:-1, :-1] + regularization, gram[:-1, -1]).tolist()
    return " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights, ["1", *features])
    )
