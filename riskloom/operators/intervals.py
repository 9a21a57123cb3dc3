"""Bootstrap confidence intervals for the ROC AUC."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.syntax import column_list, sql_literal
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.metrics import score_histogram
from riskloom.operators.ordered import with_segments

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resample_segment(
    segment_pdf: pd.DataFrame, num_resamples: int, seed: int
) -> pd.DataFrame:
    """Count classes and concordant pairs per resample of a score segment; resample 0 is the observed data."""
    sorted_pdf = segment_pdf.sort_values("score")
    observed_counts = (
        sorted_pdf[["positives", "negatives"]].to_numpy(dtype=np.float64).T
    )
    rng = np.random.default_rng(
        [seed, int(sorted_pdf["score"].to_numpy().view(np.uint64)[0])]
    )
    rows = []
    for resample_id in range(num_resamples + 1):
        positives, negatives = (
            rng.poisson(observed_counts) if resample_id else observed_counts
        )
        concordant_pairs = np.sum(positives * (np.cumsum(negatives) - negatives / 2))
        rows.append(
            (
                resample_id,
                float(positives.sum()),
                float(negatives.sum()),
                float(concordant_pairs),
            )
        )
    return pd.DataFrame(rows, columns=["resample", "positives", "negatives", "wins"])


def bootstrap_auc_interval(
    scores: DataFrame,
    by: Sequence[str],
    num_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each group's exact ROC AUC and a percentile confidence interval using a Poisson bootstrap.

    Each row gets a Poisson(1) weight in each resample, so tied rows can be sampled together and
    each segment of the sorted scores can be resampled independently. The rows are shuffled once, not
    once per resample. Resamples missing either class are skipped.
    """
    segments = with_segments(score_histogram(scores, by), by, ["score"])
    keys = [*by, "segment"]

    def resample_group(key, segment_pdf):
        return _resample_segment(segment_pdf, num_resamples, seed).assign(
            **dict(zip(keys, key))
        )

    counts_schema = "resample int, positives double, negatives double, wins double"
    segment_counts = segments.groupBy(*keys).applyInPandas(
        resample_group, f"{segments.select(*keys).schema.toDDL()}, {counts_schema}"
    )
    window = f"OVER (PARTITION BY {column_list([*by, 'resample'])} ORDER BY segment)"
    resample_aucs = aggregate(
        with_columns(
            segment_counts, lower_negatives=f"sum(negatives) {window} - negatives"
        ),
        [*by, "resample"],
        n="bigint(sum(positives + negatives))",
        auc="try_divide(sum(wins + positives * lower_negatives), sum(positives) * sum(negatives))",
    )
    tail_prob = (1 - confidence_level) / 2
    return aggregate(
        resample_aucs,
        by,
        row_count="max(if(resample = 0, n, NULL))",
        roc_auc="max(if(resample = 0, auc, NULL))",
        auc_low=f"percentile(if(resample > 0, auc, NULL), {sql_literal(tail_prob)})",
        auc_high=f"percentile(if(resample > 0, auc, NULL), {sql_literal(1 - tail_prob)})",
    )
