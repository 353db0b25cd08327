"""Numeric clean-up expressions.

Clipping is written with ``when`` rather than ``least``/``greatest`` because
``greatest(NULL, 0)`` is 0, which would turn a missing value into a real one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400.0
# Probability clip used by log loss: machine epsilon of a double.
EPSILON = 2.220446049250313e-16


def clip(c: Column, low: float, high: float) -> Column:
    """Clip into [low, high]; NULL stays NULL."""
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def clip_listening_seconds(c: Column) -> Column:
    return clip(c.cast("double"), 0.0, SECONDS_PER_DAY)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def log_loss_term(label: Column, p: Column) -> Column:
    """Binary cross-entropy of one row, with p clipped into [eps, 1 - eps]."""
    pc = clip(p, EPSILON, 1.0 - EPSILON)
    y = label.cast("double")
    return -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))
