"""Jobs that detect feature and prediction drift relative to the training data.

Every check compares the training split with the batch ``test``, the cohort's test split, which
should show no drift. If a feed is given, it is compared as a second batch, ``drifted``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from riskloom.columns import COHORT_ROLES, get_row_key_columns
from riskloom.functions.numeric import round_half_even
from riskloom.functions.syntax import sql_literal
from riskloom.models.bundle import ModelBundle
from riskloom.models.explain import attribution_shift
from riskloom.models.scoring import score
from riskloom.models.store import load_model, load_models
from riskloom.operators.cleaning import deduplicate_feed, filter_split
from riskloom.operators.drift import compare_tables, drift_verdict, prediction_drift
from riskloom.operators.frames import (
    materialize_summary,
    project,
    require_columns,
    union_all,
    with_columns,
)
from riskloom.session import concurrently
from riskloom.sources.tables import OutputFolder, read_table, report_name

MEASURES = (
    "batch_rows",
    "baseline_mean",
    "batch_mean",
    "psi",
    "ks_stat",
    "ks_pvalue",
    "status",
)


class _Comparison(NamedTuple):
    """Drift metrics (``MEASURES``) for each batch and compared column."""

    batches: list[str]
    rows: DataFrame

    def where(self, condition: str) -> _Comparison:
        return self._replace(rows=self.rows.where(condition))


def _compare(
    cohort: DataFrame,
    feed_path: str | None,
    features: Sequence[str],
    bundles: Sequence[ModelBundle] = (),
) -> _Comparison:
    """Compute feature and prediction drift together, reading and scoring each row only once."""
    columns = [*features, *(f"{bundle.outcome}_prob" for bundle in bundles)]

    def score_and_select(df: DataFrame) -> DataFrame:
        require_columns(df, features, "The drift check")
        return project(score(df, bundles), [*get_row_key_columns(df), *columns])

    batches = {"test": score_and_select(filter_split(cohort, "test"))}
    if feed_path is not None:
        batches["drifted"] = deduplicate_feed(
            score_and_select(read_table(cohort.sparkSession, feed_path)), columns
        )
    drift = compare_tables(
        score_and_select(filter_split(cohort, "train")), batches, columns
    )
    return _Comparison(
        list(batches), materialize_summary(drift.select("batch", "feature", *MEASURES))
    )


def _write_feature_reports(feature_drift: _Comparison, out: OutputFolder) -> DataFrame:
    with_rounded_pvalue = with_columns(
        feature_drift.rows, ks_pvalue=round_half_even("ks_pvalue", 6)
    )
    drift = with_rounded_pvalue.select(
        "batch", "feature", "psi", "ks_stat", "ks_pvalue", "status"
    )

    def write_batch_report(batch: str) -> None:
        batch_drift = drift.where(f"batch = {sql_literal(batch)}").drop("batch")
        rounded = with_columns(
            batch_drift,
            **{name: round_half_even(name, 4) for name in ("psi", "ks_stat")},
        )
        out.write_report(
            report_name("feature drift", batch), rounded, desc("psi"), "feature"
        )

    concurrently(
        drift.sparkSession,
        [partial(write_batch_report, batch) for batch in feature_drift.batches],
    )
    return drift


def _write_prediction_report(score_drift: _Comparison, out: OutputFolder) -> DataFrame:
    return out.write_report(
        "prediction_drift_summary",
        prediction_drift(score_drift.rows, score_drift.batches),
    )


def report_feature_drift(
    spark: SparkSession, cohort_path: str, output_dir: str, feed_path: str | None = None
) -> DataFrame:
    """Measure the drift of every feature in the test split and the optional feed.

    Writes the reports ``feature_drift_<batch>``, sorted by descending PSI, with PSI and KS statistic
    rounded to four decimals. Returns all batches in one DataFrame with those two metrics unrounded.
    """
    cohort = read_table(spark, cohort_path)
    return _write_feature_reports(
        _compare(cohort, feed_path, COHORT_ROLES.features(cohort)),
        OutputFolder(output_dir),
    )


def report_prediction_drift(
    spark: SparkSession,
    cohort_path: str,
    model_dir: str,
    output_dir: str,
    feed_path: str | None = None,
    outcome: str = "future",
) -> DataFrame:
    """Compare a saved model's scores on each batch with its training scores.

    Writes and returns the report ``prediction_drift_summary``.
    """
    score_drift = _compare(
        read_table(spark, cohort_path),
        feed_path,
        [],
        [load_model(spark, model_dir, outcome)],
    )
    return _write_prediction_report(score_drift, OutputFolder(output_dir))


def check_drift(
    spark: SparkSession,
    cohort_path: str,
    model_dir: str,
    output_dir: str,
    feed_path: str | None = None,
    outcome: str = "future",
) -> DataFrame:
    """Run the full drift check on a saved model's features and scores.

    Writes the feature reports and the prediction summary, and writes and returns the report
    ``drift_verdict`` with one row per batch. Without a feed, only the test split is checked.
    """
    out = OutputFolder(output_dir)
    bundle = load_model(spark, model_dir, outcome)
    comparison = _compare(
        read_table(spark, cohort_path), feed_path, bundle.features, [bundle]
    )
    is_score = f"feature = {sql_literal(f'{outcome}_prob')}"
    feature_drift = comparison.where(f"NOT {is_score}")
    score_drift = comparison.where(is_score)
    # Every row has a score, so the score count equals the batch size.
    verdict = score_drift.rows.select("batch", "batch_rows").join(
        drift_verdict(feature_drift.rows), "batch"
    )
    verdict_report, _, _ = concurrently(
        spark,
        [
            lambda: out.write_report("drift_verdict", verdict, "batch"),
            lambda: _write_feature_reports(feature_drift, out),
            lambda: _write_prediction_report(score_drift, out),
        ],
    )
    return verdict_report


def explain_drift(
    spark: SparkSession,
    cohort_path: str,
    feed_path: str,
    model_dirs: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Attribute each saved model's score drift between the training data and the feed to its features.

    A feature can drift heavily without affecting any score, so its shift in mean Shapley value is reported
    alongside its PSI. Writes and returns the report ``drift_explanation``.
    """
    cohort = read_table(spark, cohort_path)
    bundles = load_models(spark, *model_dirs)
    features = list(
        dict.fromkeys(name for bundle in bundles for name in bundle.features)
    )
    psi = (
        _compare(cohort, feed_path, features)
        .rows.where("batch = 'drifted'")
        .select("feature", "psi")
    )
    train = filter_split(cohort, "train")
    feed = deduplicate_feed(read_table(spark, feed_path), features)
    shifts = union_all(attribution_shift(train, feed, bundle) for bundle in bundles)
    explanation = shifts.join(broadcast(psi), "feature").select(*shifts.columns, "psi")
    return OutputFolder(output_dir).write_report(
        "drift_explanation", explanation, "outcome", "shift_rank"
    )
