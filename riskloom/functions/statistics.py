"""Closed-form expressions for model quality and drift metrics."""

from __future__ import annotations

from riskloom.functions.numeric import clip
from riskloom.functions.syntax import sql_literal

MACHINE_EPSILON = 2.0**-52
MIN_P_VALUE = 1e-300

# Population stability index (PSI): the fallback proportion for empty bins, and the status thresholds.
EMPTY_BIN_PROPORTION = 1e-6
PSI_WARNING = 0.10
PSI_CRITICAL = 0.25


def log_loss_term(prob: str) -> str:
    """Compute the log loss from the true-class probability ``prob``, clipped to keep the loss finite."""
    return f"(-ln({clip(prob, MACHINE_EPSILON, 1 - MACHINE_EPSILON)}))"


def psi_term(baseline_proportion: str, batch_proportion: str) -> str:
    """Compute one bin's contribution to the population stability index."""
    expected, actual = (
        f"if({proportion} > 0, {proportion}, {sql_literal(EMPTY_BIN_PROPORTION)})"
        for proportion in (baseline_proportion, batch_proportion)
    )
    return f"(({actual} - {expected}) * ln({actual} / {expected}))"


def drift_status(psi: str) -> str:
    """Classify an unrounded PSI value as ``STABLE``, ``WARNING`` or ``CRITICAL``."""
    return (
        f"CASE WHEN {psi} > {sql_literal(PSI_CRITICAL)} THEN 'CRITICAL' "
        f"WHEN {psi} > {sql_literal(PSI_WARNING)} THEN 'WARNING' ELSE 'STABLE' END"
    )


def ks_p_value(statistic: str, n1: str, n2: str) -> str:
    """Compute the asymptotic two-sided Kolmogorov-Smirnov p-value for two samples of sizes ``n1`` and ``n2``.

    For fast convergence, the tail probability uses one series when the scaled statistic is below 1 and
    another otherwise. Five terms of either are enough for double precision.
    """
    terms = range(1, 6)
    large_x_series = " + ".join(
        f"{2 * (-1) ** (k - 1)} * exp({-2 * k * k} * _x * _x)" for k in terms
    )
    small_x_series = " + ".join(
        f"exp(-pow({2 * k - 1} * pi() / _x, 2) / 8)" for k in terms
    )
    tail_prob = (
        f"CASE WHEN _x = 0 THEN 1 WHEN _x < 1 THEN 1 - sqrt(2 * pi()) / _x * ({small_x_series}) "
        f"WHEN {large_x_series} < {sql_literal(MIN_P_VALUE)} THEN 0 ELSE {large_x_series} END"
    )
    effective_size = f"try_divide(double({n1}) * {n2}, {n1} + {n2})"
    return (
        f"transform(array({statistic} * sqrt({effective_size})), _x -> {tail_prob})[0]"
    )
