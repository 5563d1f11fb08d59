"""Logistic regression on counted combinations of a few coded factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(x: np.ndarray, n: np.ndarray, cases: np.ndarray, tolerance: float = 1e-12, max_steps: int = 200) -> np.ndarray:
    """Intercept and coefficients for rows of ``x`` that hold ``n`` people, ``cases`` of them cases.

    Maximises the log-likelihood minus half the sum of squared coefficients (the intercept
    is free) by Newton's method. Steps are halved until they improve the fit.
    """
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float(n @ np.logaddexp(0, z) - cases @ z + penalty @ (b * b) / 2)

    b = np.zeros(x.shape[1])
    for _ in range(max_steps):
        p = 1 / (1 + np.exp(-(x @ b)))
        slope = x.T @ (n * p - cases) + penalty * b
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        if np.abs(step).max() < tolerance:
            return b - step
        size = 1.0
        while loss(b - size * step) > loss(b) and size > 1e-6:
            size /= 2
        b = b - size * step
    return b


def logistic_odds_ratios(counts: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """(term, odds_ratio, people, cases) from a table of people and cases per combination.

    ``counts`` has one row for each combination of factor codes with the columns people and
    cases, so the code book bounds it and it is fitted on the driver. ``people`` and ``cases``
    of a term are those for whom it isn't 0. No rows if all outcomes are equal.
    """
    spark, schema = counts.sparkSession, "term string, odds_ratio double, people long, cases long"
    rows = counts.select("people", "cases", *[c.cast("double").alias(name) for name, c in terms.items()]).collect()
    table = np.array(rows, dtype=float).reshape(-1, 2 + len(terms))
    n, cases, x = table[:, 0], table[:, 1], table[:, 2:]
    if not 0 < cases.sum() < n.sum():
        return spark.createDataFrame([], schema)
    ratios = np.exp(fit_logistic(x, n, cases)[1:])
    applies = x != 0
    return spark.createDataFrame(
        [(t, float(r), int(n[a].sum()), int(cases[a].sum())) for t, r, a in zip(terms, ratios, applies.T, strict=True)], schema
    )
