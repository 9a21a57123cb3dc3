"""Batch and streaming model scoring. Runs row by row in the JVM, without a shuffle or Python workers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.syntax import quote_identifier
from riskloom.models.bundle import FINAL_PROB, MARGIN, RAW_PROB, ModelBundle
from riskloom.operators.frames import stack, with_columns

# Maps each score name to its output column suffix.
SCORE_SUFFIXES = {"margin": "margin", "raw_prob": "raw_prob", "final_prob": "prob"}
PIPELINE_SCORES = (MARGIN, RAW_PROB, FINAL_PROB)


def score(df: DataFrame, bundles: Sequence[ModelBundle]) -> DataFrame:
    """Add ``<outcome>_margin``, ``<outcome>_raw_prob`` and the final ``<outcome>_prob`` per model.

    The final probability is calibrated if training enabled the model's calibration curve. Only the
    features that the trees split on are read from storage, and missing values in ``df`` are preserved.
    """
    for bundle in bundles:
        output_columns = (
            f"{bundle.outcome}_{suffix}" for suffix in SCORE_SUFFIXES.values()
        )
        df = with_columns(
            bundle.with_scores(df), **dict(zip(output_columns, PIPELINE_SCORES))
        ).drop(*PIPELINE_SCORES)
    return df


def score_by_outcome(
    df: DataFrame,
    bundles: Sequence[ModelBundle],
    keep: Sequence[str],
    labelled: bool = True,
) -> DataFrame:
    """Return one row per input row and ``outcome``, with ``label``, ``margin``, ``raw_prob`` and ``final_prob``."""
    exprs_by_outcome = {}
    for bundle in bundles:
        label = (
            {"label": f"int({quote_identifier(bundle.target_column)})"}
            if labelled
            else {}
        )
        scores = {
            name: quote_identifier(f"{bundle.outcome}_{suffix}")
            for name, suffix in SCORE_SUFFIXES.items()
        }
        exprs_by_outcome[bundle.outcome] = label | scores
    return stack(score(df, bundles), keep, "outcome", exprs_by_outcome)
