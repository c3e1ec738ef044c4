"""Linear regression on a small number of features, computed in a single aggregation."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame


def fit_linear(
    df: DataFrame, label_sql: str, prior: Mapping[str, float]
) -> dict[str, float]:
    """Fit weights for the feature columns in ``prior`` to predict the expression ``label_sql``.

    Uses ridge regression towards the prior weights, with a penalty equivalent to one row, so a
    solution exists even for empty input. Spark sums the pairwise column products in one pass, and
    only those sums are collected to the driver.
    """
    features, n_features = list(prior), len(prior)
    columns = [*features, "_label"]
    upper_idx = np.triu_indices(n_features, m=n_features + 1)
    sums_sql = ", ".join(
        f"coalesce(sum({columns[i]} * {columns[j]}), 0)" for i, j in zip(*upper_idx)
    )
    products = np.zeros((n_features, n_features + 1))
    labelled_df = df.selectExpr(*features, f"{label_sql} AS _label")
    products[upper_idx] = labelled_df.selectExpr(f"array({sums_sql})").first()[0]

    gram = products[:, :n_features] + np.triu(products[:, :n_features], 1).T
    weights = np.linalg.solve(
        gram + np.eye(n_features), products[:, n_features] + list(prior.values())
    )
    return dict(zip(features, weights.tolist()))
