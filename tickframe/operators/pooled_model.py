"""Ridge regression, pooled across all symbols, that predicts a bar's return from the preceding bars."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tickframe.operators.indicators import symbol_date_window, with_indicators
from tickframe.schemas import BAR_KEY
from tickframe.session import create_small_df

FEATURES = ("constant", "return_1", "return_2", "return_3", "strength")

# Stock splits and data errors look like huge returns; clipping keeps these outliers from dominating the fit.
_CLIP_LIMIT = 0.15
# Features are scaled to roughly the size of a daily return so that they can share one L2 penalty.
_TYPICAL_RETURN = 0.02
# Regularization strength, expressed as an equivalent number of bars with zero effect.
_PRIOR_BARS = 200


def _clip(value: Column) -> Column:
    return least(
        greatest(coalesce(value, lit(0.0)), lit(-_CLIP_LIMIT)), lit(_CLIP_LIMIT)
    )


def build_examples(bars: DataFrame) -> DataFrame:
    """Build one example per bar with an ``actual_return``, using only features known at the previous close."""
    features = {
        "constant": lit(_TYPICAL_RETURN),
        **{
            f"return_{lag}": _clip(F.lag("pct_change", lag).over(symbol_date_window()))
            for lag in (1, 2, 3)
        },
        "strength": (F.lag("rsi_14").over(symbol_date_window()) - 50)
        / 50
        * _TYPICAL_RETURN,
    }
    examples = (
        with_indicators(bars).withColumns(features).where(col("pct_change").isNotNull())
    )
    return examples.select(
        *BAR_KEY, col("pct_change").alias("actual_return"), *FEATURES
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit the model and return it as a DataFrame of ``feature`` and ``weight``.

    A single aggregation computes the sums for the normal equations, whose size depends only on the number of
    features. The weights are rounded so that they do not depend on task completion order.
    """
    terms = [*map(col, FEATURES), _clip(col("actual_return"))]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = examples.agg(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).first()
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = total or 0.0
    penalty = _PRIOR_BARS * _TYPICAL_RETURN**2 * np.eye(len(FEATURES))
    weights = np.linalg.solve(moments[:-1, :-1] + penalty, moments[:-1, -1]).round(7)
    model = zip(FEATURES, weights.tolist(), strict=True)
    return create_small_df(
        examples.sparkSession, model, "feature string, weight double"
    )


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``actual_return`` and the model's ``predicted_return`` for each example."""
    weights = dict(model.where(col("feature").isin(*FEATURES)).collect())
    prediction = sum(col(feature) * weights[feature] for feature in FEATURES)
    return examples.select(
        *BAR_KEY, "actual_return", prediction.alias("predicted_return")
    )
