"""Logistic link and log loss as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A probability of exactly 0 or 1 is moved this far inward before taking logs.
LOSS_EPSILON = 1e-11
# Margins are clamped to [-MARGIN_BOUND, MARGIN_BOUND] when scoring.
MARGIN_BOUND = 20.0


def clamped_sigmoid(margin: Column) -> Column:
    """1 / (1 + e^-m) with m clamped to [-20, 20]; a NULL margin stays NULL."""
    m = F.greatest(F.least(margin, F.lit(MARGIN_BOUND)), F.lit(-MARGIN_BOUND))
    return F.when(margin.isNull(), F.lit(None).cast("double")).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.exp(-m)))


def log_loss(p: Column, y: Column) -> Column:
    """-ln p for label 1, -ln(1 - p) for label 0, 0 for any other label.

    A ``p`` of exactly 0 or 1 moves ``LOSS_EPSILON`` inward; a ``p`` outside
    [0, 1] fails the query.
    """
    inward = (F.when(p == 1.0, F.lit(1.0 - LOSS_EPSILON))
              .when(p == 0.0, F.lit(LOSS_EPSILON))
              .otherwise(p))
    return (F.when(p.isNull() | y.isNull(), F.lit(None).cast("double"))
            .when((p < 0.0) | (p > 1.0) | F.isnan(p),
                  F.raise_error(F.concat(F.lit("probability outside [0, 1]: "),
                                         p.cast("string"))).cast("double"))
            .when(y == 1.0, -F.ln(inward))
            .when(y == 0.0, -F.ln(F.lit(1.0) - inward))
            .otherwise(F.lit(0.0)))
