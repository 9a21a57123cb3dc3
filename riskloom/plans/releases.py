"""Jobs that release, recalibrate, compare and roll back model versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import get_row_key_columns
from riskloom.functions.risk import PROBABILITY, risk_band
from riskloom.functions.syntax import quote_identifier
from riskloom.models.scoring import score
from riskloom.models.store import ModelStore, load_models
from riskloom.models.training import recalibrated
from riskloom.operators.frames import aggregate, stack, with_columns
from riskloom.session import concurrently
from riskloom.sources.tables import OutputFolder, read_table


def list_versions(spark: SparkSession, model_dir: str, output_dir: str) -> DataFrame:
    """List the models in every version of a model folder. Writes and returns the report ``model_versions``."""
    history = ModelStore(spark, model_dir).history()
    return OutputFolder(output_dir).write_report(
        "model_versions", history, "version", "outcome"
    )


def release_models(
    spark: SparkSession, model_dirs: Sequence[str], output_dir: str
) -> DataFrame:
    """Publish the models in ``model_dirs`` together as the next active version in ``output_dir``.

    Also accepts the two model tables exported by an external trainer. Returns the version history.
    """
    store = ModelStore(spark, output_dir)
    store.save(load_models(spark, *model_dirs))
    return store.history()


def recalibrate_models(
    spark: SparkSession, cohort_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Refit the isotonic calibrators of saved models on a cohort's validation split.

    The result is saved as the next version in ``output_dir``, which may equal ``model_dir``. Trees and
    medians are unchanged, so Platt calibrators remain valid. Returns the version history.
    """
    store = ModelStore(spark, output_dir)
    cohort = read_table(spark, cohort_path)
    store.save(
        concurrently(
            spark,
            [
                partial(recalibrated, bundle, cohort)
                for bundle in load_models(spark, model_dir)
            ],
        )
    )
    return store.history()


def roll_back(spark: SparkSession, version: int, output_dir: str) -> DataFrame:
    """Restore an earlier model version in ``output_dir``. Returns the version history."""
    store = ModelStore(spark, output_dir)
    store.restore(version)
    return store.history()


def compare_models(
    spark: SparkSession,
    feed_path: str,
    before_dir: str,
    after_dir: str,
    output_dir: str,
) -> DataFrame:
    """Score a feed with two model versions and compare their predictions.

    Specify a version as ``<folder>@v2``. Writes and returns ``score_changes``, with both final probabilities
    for each row and each outcome that both versions predict, and writes the report ``level_changes``.
    """
    before = load_models(spark, before_dir)
    after = load_models(spark, after_dir)
    outcomes = sorted(
        {bundle.outcome for bundle in before} & {bundle.outcome for bundle in after}
    )
    if not outcomes:
        raise ValueError(f"{before_dir} and {after_dir} have no outcome in common.")
    out = OutputFolder(output_dir)
    feed = read_table(spark, feed_path)
    keys = get_row_key_columns(feed)
    exprs_by_outcome = {outcome: {} for outcome in outcomes}
    for prob_column, bundles in (("prob_before", before), ("prob_after", after)):
        scored = score(
            feed, [bundle for bundle in bundles if bundle.outcome in outcomes]
        )
        feed = scored.withColumnsRenamed(
            {f"{outcome}_prob": f"{outcome}_{prob_column}" for outcome in outcomes}
        )
        for outcome in outcomes:
            exprs_by_outcome[outcome][prob_column] = quote_identifier(
                f"{outcome}_{prob_column}"
            )
    unpivoted = stack(feed, keys, "outcome", exprs_by_outcome)
    changes = out.write_table(
        "score_changes",
        unpivoted.dropDuplicates([*keys, "outcome"]) if keys else unpivoted,
    )

    level_exprs = {
        f"level_{suffix}": risk_band(f"prob_{suffix}", PROBABILITY)
        for suffix in ("before", "after")
    }
    transitions = aggregate(
        with_columns(changes, **level_exprs),
        ["outcome", *level_exprs],
        row_count="count(*)",
    )
    out.write_report("level_changes", transitions, "outcome", *level_exprs)
    return changes
