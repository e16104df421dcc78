"""Outlier-robust least absolute deviations (LAD) regression, which Spark ML does not provide."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prediction(coefficients: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named feature columns."""
    return F.expr(
        " + ".join(f"{coef:.17e} * {name}" for name, coef in coefficients.items())
    )


def fit_lad_regression(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    small_error: float,
    max_iter: int = 5,
) -> dict[str, float]:
    """Fit one coefficient per feature using iteratively reweighted least squares (IRLS).

    ``examples`` should be materialized. If it is empty, all coefficients are zero.

    The first iteration is ordinary least squares. Later iterations weight each row by the inverse
    of its absolute residual, with the residual floored at ``small_error``. Spark aggregates the
    normal equations, whose size depends only on the number of features.
    """
    sum_exprs = ", ".join(
        f"sum(trust * {a} * {b})" for a in features for b in [*features, target]
    )
    row_weight = F.lit(1.0)
    for _ in range(max_iter):
        sums = (
            examples.withColumn("trust", row_weight)
            .selectExpr(f"array({sum_exprs})")
            .first()[0]
        )
        system = np.nan_to_num(np.array(sums, dtype=float)).reshape(len(features), -1)
        solution, *_ = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-9)
        coefficients = dict(zip(features, solution))
        row_weight = 1 / F.greatest(
            F.abs(F.col(target) - prediction(coefficients)), F.lit(small_error)
        )
    return coefficients
