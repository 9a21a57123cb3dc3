"""Isotonic and Platt calibration of probabilities. Inputs have the columns ``prob`` and ``label``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.numeric import logit, sigmoid
from riskloom.functions.syntax import constant_array, sql_literal, quote_identifier
from riskloom.operators.frames import (
    aggregate,
    materialize_summary,
    project,
    with_columns,
)
from riskloom.operators.joins import BROADCAST_ROWS, null_safe_join, salted_left_join
from riskloom.operators.metrics import score_histogram
from riskloom.operators.ordered import search_sorted
from riskloom.operators.params import HasFitRows, PipelineStage
from riskloom.session import checkpoint, row_count

# Convergence tolerance: Newton's method converges quadratically, so it can stop after a step this small.
FINAL_STEP = 1e-6
LONGEST_STEP = 4.0
MAX_NEWTON_STEPS = 100
FIRST_GUESS = {
    "slope": 1.0,
    "intercept": 0.0,
    "slope_step": 0.0,
    "intercept_step": 0.0,
    "lowest_loss": 1e300,
}

# Limit the number of knots because they are embedded in the query plan as literals.
MAX_KNOTS = 200_000


@dataclass(frozen=True)
class IsotonicMap:
    """A non-decreasing, piecewise-linear curve that is constant outside the range of its knots."""

    knot_x: Sequence[float] = ()
    knot_y: Sequence[float] = ()

    @classmethod
    def fit(cls, scores: DataFrame, max_knots: int = MAX_KNOTS) -> IsotonicMap:
        """Fit by least squares after pooling tied probabilities. Empty input produces no knots.

        Only the endpoints of constant segments become knots; their number grows as the cube root of the row count.
        """
        histogram = score_histogram(scores)
        if not row_count(histogram):
            return cls()
        count_expr = "double(positives + negatives)"
        points = project(
            histogram, ["score"], weight=count_expr, rate=f"positives / {count_expr}"
        )
        model = IsotonicRegression(
            featuresCol="score", labelCol="rate", weightCol="weight"
        ).fit(points)
        knot_x = model.boundaries.toArray().tolist()
        if len(knot_x) > max_knots:
            raise ValueError(
                f"The isotonic curve has {len(knot_x)} knots; round the scores or raise max_knots."
            )
        return cls(knot_x, model.predictions.toArray().tolist())

    def transform(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add the curve's value at ``column`` as ``output``; null if the input is null or the curve has no knots."""
        if not self.knot_x:
            return with_columns(df, **{output: "double(NULL)"})
        knots = list(zip(self.knot_x, self.knot_y))
        segments = [
            {
                "x": x,
                "y": y,
                "slope": (next_y - y) / (next_x - x) if next_y > y else 0.0,
                "top": next_y,
            }
            for (x, y), (next_x, next_y) in zip([knots[0], *knots], [*knots, knots[-1]])
        ]
        segment_array = constant_array(
            segments, "struct<x: double, y: double, slope: double, top: double>"
        )
        indexed = search_sorted(df, column, self.knot_x, "_stretch", side="right")
        interpolated = f"_line.y + _line.slope * ({quote_identifier(column)} - _line.x)"
        return project(
            with_columns(indexed, _line=f"{segment_array}[_stretch]"),
            df.columns,
            **{output: f"if({interpolated} > _line.top, _line.top, {interpolated})"},
        )

    def improves(self, scores: DataFrame) -> bool:
        """Return whether the curve strictly lowers the Brier score on the given training or held-out rows."""
        calibrated = self.transform(scores, "prob", "mapped")
        return bool(
            calibrated.selectExpr(
                "avg(pow(mapped - label, 2)) < avg(pow(prob - label, 2))"
            ).first()[0]
        )


class IsotonicCalibrator(
    PipelineStage, Estimator, HasInputCol, HasOutputCol, HasLabelCol, HasFitRows
):
    """Fits an :class:`IsotonicMap` to the ``fitRows`` and enables it if it strictly lowers their Brier score."""

    def _fit(self, dataset: DataFrame) -> IsotonicCalibratorModel:
        label = quote_identifier(self.getLabelCol())
        labelled = self._rows_to_fit(dataset).where(f"{label} IN (0, 1)")
        scores = checkpoint(
            project(
                labelled,
                [],
                label=f"int({label})",
                prob=quote_identifier(self.getInputCol()),
            )
        )
        curve = IsotonicMap.fit(scores)
        return self._copyValues(
            IsotonicCalibratorModel.of(curve, curve.improves(scores))
        )


class IsotonicCalibratorModel(PipelineStage, Model, HasInputCol, HasOutputCol):
    """Adds the final probability: the calibrated value if ``useCurve`` is true, otherwise the raw value."""

    knotX = Param(
        Params._dummy(),
        "knotX",
        "the raw probability of each knot",
        TypeConverters.toListFloat,
    )
    knotY = Param(
        Params._dummy(),
        "knotY",
        "the calibrated probability of each knot",
        TypeConverters.toListFloat,
    )
    useCurve = Param(
        Params._dummy(),
        "useCurve",
        "whether the curve is applied",
        TypeConverters.toBoolean,
    )

    @classmethod
    def of(
        cls, curve: IsotonicMap, use_curve: bool, **params: object
    ) -> IsotonicCalibratorModel:
        """Create a model from an already fitted curve."""
        return cls(knotX=curve.knot_x, knotY=curve.knot_y, useCurve=use_curve, **params)

    @property
    def curve(self) -> IsotonicMap:
        return IsotonicMap(self.getOrDefault(self.knotX), self.getOrDefault(self.knotY))

    @property
    def is_used(self) -> bool:
        return self.getOrDefault(self.useCurve)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.is_used:
            return with_columns(
                dataset, **{self.getOutputCol(): quote_identifier(self.getInputCol())}
            )
        calibrated = self.curve.transform(dataset, self.getInputCol(), "_on_curve")
        return with_columns(calibrated, **{self.getOutputCol(): "_on_curve"}).drop(
            "_on_curve"
        )


@dataclass(frozen=True)
class PlattScaling:
    """Logistic calibration on the log-odds of a raw probability."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: DataFrame) -> PlattScaling:
        """Fit a single curve to all rows, with one aggregation per Newton step. Both classes must be present."""
        points, state = _build_calibration_points(scores, []), FIRST_GUESS
        for _ in range(MAX_NEWTON_STEPS):
            points_with_state = with_columns(
                points, **{name: sql_literal(value) for name, value in state.items()}
            )
            updated_rows = _newton_step(points_with_state, list(state)).collect()
            if not updated_rows or updated_rows[0].slope is None:
                raise ValueError(
                    "Platt calibration needs validation rows of both classes."
                )
            state = updated_rows[0].asDict()
            if (
                max(abs(state["slope_step"]), abs(state["intercept_step"]))
                <= FINAL_STEP
            ):
                return cls(state["slope"], state["intercept"])
        raise RuntimeError(
            f"Platt calibration did not settle within {MAX_NEWTON_STEPS} steps."
        )

    def probability(self, raw_prob: str) -> str:
        """Return a SQL expression for the calibrated probability."""
        return platt_probability(
            raw_prob, sql_literal(self.slope), sql_literal(self.intercept)
        )


def platt_probability(
    raw_prob: str, slope: str = "slope", intercept: str = "intercept"
) -> str:
    """Return a SQL expression that applies Platt scaling to a probability."""
    return sigmoid(f"{slope} * {logit(raw_prob)} + {intercept}")


def fit_platt(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a ``slope`` and an ``intercept`` per group; both are null for groups missing a class.

    Minimises the summed log loss plus an L2 penalty of half the squared slope. Each Newton step
    updates all groups in a single aggregation, so even large groups are distributed across tasks.
    """
    points = _build_calibration_points(scores, by)
    initial_state = {name: sql_literal(value) for name, value in FIRST_GUESS.items()}
    fits = aggregate(
        points, by, row_count="sum(n)", positives="sum(hits)", **initial_state
    )
    can_broadcast = fits.count() <= BROADCAST_ROWS
    not_converged = (
        f"greatest(abs(slope_step), abs(intercept_step)) > {sql_literal(FINAL_STEP)}"
    )
    for _ in range(MAX_NEWTON_STEPS):
        if can_broadcast:
            fits = materialize_summary(
                _newton_step(null_safe_join(points, broadcast(fits), by), fits.columns)
            )
        else:
            fits = checkpoint(
                _newton_step(
                    salted_left_join(points, fits, by, spread=["x"]), fits.columns
                )
            )
        if fits.where(not_converged).isEmpty():
            return fits.drop("slope_step", "intercept_step", "lowest_loss")
    raise RuntimeError(
        f"Platt calibration did not settle within {MAX_NEWTON_STEPS} steps."
    )


def _build_calibration_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return project(
        score_histogram(scores, by),
        by,
        hits="positives",
        n="positives + negatives",
        x=logit("score"),
    )


def _newton_step(
    points_with_state: DataFrame, state_columns: Sequence[str]
) -> DataFrame:
    """Apply one Newton step per group, or backtrack by half the previous step if it increased the loss.

    Groups missing a class get null coefficients.
    """
    z = "(slope * x + intercept)"
    residual = f"(n * {sigmoid(z)} - hits)"
    curvature = f"n * {sigmoid(z)} * {sigmoid(f'-{z}')}"
    derivatives = aggregate(
        points_with_state,
        state_columns,
        loss=f"sum(n * (greatest({z}, 0) + log1p(exp(-abs({z})))) - hits * {z}) + slope * slope / 2",
        g_slope=f"sum({residual} * x) + slope",
        g_intercept=f"sum({residual})",
        h_slope=f"sum({curvature} * x * x) + 1",
        h_mixed=f"sum({curvature} * x)",
        h_intercept=f"sum({curvature})",
        has_both_classes="sum(hits) BETWEEN 1 AND sum(n) - 1",
    )
    directions = project(
        derivatives,
        [*state_columns, "loss"],
        slope_pull="if(has_both_classes, h_mixed * g_intercept - h_intercept * g_slope, NULL)",
        intercept_pull="if(has_both_classes, h_mixed * g_slope - h_slope * g_intercept, NULL)",
        determinant="h_slope * h_intercept - h_mixed * h_mixed",
    )
    step_divisor = f"greatest(determinant, hypot(slope_pull, intercept_pull) / {sql_literal(LONGEST_STEP)})"
    loss_increased = "loss > lowest_loss * (1 + 1e-9)"
    updates = {"lowest_loss": "least(loss, lowest_loss)"}
    for name in ("slope", "intercept"):
        updates[name] = (
            f"{name} + if({loss_increased}, -{name}_step / 2, {name}_pull / {step_divisor})"
        )
        updates[f"{name}_step"] = (
            f"if({loss_increased}, {name}_step / 2, {name}_pull / {step_divisor})"
        )
    return project(
        directions,
        [],
        **{name: updates.get(name, quote_identifier(name)) for name in state_columns},
    )
