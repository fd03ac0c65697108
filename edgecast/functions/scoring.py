"""Forecast scoring, binning and fee expressions on whole columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgecast.config import ANALYSIS_LOG_LOSS_EPS, TAKER_FEE_RATE


def finite_or_null(col: Column) -> Column:
    """NaN and infinities become null; other values pass."""
    x = col.cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def to_double(col: Column) -> Column:
    """Parse text (or any value) to a finite double; bad text gives null."""
    return finite_or_null(col.cast("string").try_cast("double"))


def brier(p: Column, y: Column) -> Column:
    """Squared error of a probability against a 0/1 outcome."""
    return F.pow(p - y, 2)


def clip_probability(p: Column, eps: float) -> Column:
    """Clip a probability into [eps, 1 - eps]; null stays null."""
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))


def log_loss(p: Column, y: Column, eps: float = ANALYSIS_LOG_LOSS_EPS) -> Column:
    """Binary log loss with the probability clipped to [eps, 1 - eps]."""
    q = clip_probability(p, eps)
    return -(y * F.log(q) + (F.lit(1) - y) * F.log(F.lit(1.0) - q))


def correct_prediction(p: Column, y: Column) -> Column:
    """1 when the forecast side (p >= 0.5) agrees with the outcome, else 0."""
    return F.when(p.isNull() | y.isNull(), F.lit(None).cast("int")).otherwise(
        F.when((p >= 0.5) == (y == 1), 1).otherwise(0)
    )


def probability_bin(p: Column, bins: int = 10) -> Column:
    """Right-closed equal-width bin of a probability; 0 joins the first bin.

    Counts the inner edges ``i / bins`` (as doubles ``i * (1 / bins)``) strictly
    below ``p``, which reproduces interval binning on floating-point edges.
    """
    width = 1.0 / bins
    count = F.lit(0)
    for i in range(1, bins):
        count = count + F.when(p > F.lit(i * width), 1).otherwise(0)
    return F.when(p.isNotNull(), count.cast("int"))


def probability_bin_label(b: Column, bins: int = 10) -> Column:
    """Interval label of a probability bin: '(-0.001, 0.1]', '(0.1, 0.2]', ..."""
    labels = []
    for i in range(bins):
        lo = "-0.001" if i == 0 else _edge_text(i, bins)
        labels.append(f"({lo}, {_edge_text(i + 1, bins)}]")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), b + 1)


def _edge_text(i: int, bins: int) -> str:
    return f"{i / bins:.1f}" if bins <= 10 else f"{i / bins:.3g}"


def taker_fee(price: Column, contracts: Column | float = 1, rate: float = TAKER_FEE_RATE) -> Column:
    """Exchange taker fee in dollars, rounded up to the cent.

    ``ceil(rate * contracts * price * (1 - price) * 100 - 1e-12) / 100``, in
    doubles and in this operand order. A price outside [0, 1], negative
    contracts or a negative rate raise an error when evaluated.
    """
    c = contracts if isinstance(contracts, Column) else F.lit(float(contracts))
    raw = F.lit(float(rate)) * c.cast("double") * price * (F.lit(1.0) - price) * F.lit(100.0)
    fee = F.ceil(raw - F.lit(1e-12)).cast("double") / F.lit(100.0)
    bad = (price < 0) | (price > 1) | (c < 0) | F.lit(rate < 0)
    return F.when(bad, F.raise_error(F.lit("taker fee needs price in [0, 1] and non-negative inputs"))).otherwise(fee)
