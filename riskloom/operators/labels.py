"""Join risk ratings to snapshots.

The join is null-safe and uses only the patient id as its key, so snapshots fan out when a patient
has several ratings. Any existing ``label`` column on the snapshots is stale and is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import ROW_KEY_COLUMNS
from riskloom.functions.syntax import column_list, sql_literal
from riskloom.operators.frames import aggregate, project, require_columns, with_columns
from riskloom.operators.joins import salted_left_join
from riskloom.session import checkpoint

# The rating scale, and the ratings that indicate a critical current risk. Matched as exact strings.
RATINGS = ("Very Low", "Low", "Moderate", "High", "Very High")
HIGH_RATINGS = ("High", "Very High")

PATIENT = ("patient_id",)

# Duplicate ratings are numbered in blocks of this size, so that blocks can be processed in parallel.
COPIES_PER_BLOCK = 10_000


def binarize_label(label: str, positives: Sequence[str] = HIGH_RATINGS) -> str:
    """Return a SQL expression that is 1 if the rating is in ``positives`` and 0 otherwise, including for null."""
    return f"if({label} IN ({', '.join(map(sql_literal, positives))}), 1, 0)"


def _rating_counts(ratings: DataFrame, on: Sequence[str]) -> DataFrame:
    require_columns(ratings, [*on, "label"], "The rating join")
    return aggregate(ratings, [*on, "label"], copies="count(*)")


def _join_ratings(
    snapshots: DataFrame, ratings: DataFrame, on: Sequence[str]
) -> DataFrame:
    require_columns(snapshots, on, "The rating join")
    return salted_left_join(
        snapshots.drop("label"), checkpoint(ratings), on, spread=ROW_KEY_COLUMNS
    )


def attach_labels(
    snapshots: DataFrame, ratings: DataFrame, on: Sequence[str] = PATIENT
) -> DataFrame:
    """Return one row per snapshot and rating, with ``label``, ``current_risk`` and ``rating_no``.

    ``rating_no`` numbers a patient's ratings from 1 and is 0 for an unrated patient. It is part of
    the row key, so rows produced by duplicate ratings still get independent random draws.
    """
    window_spec = f"PARTITION BY {column_list(on)} ORDER BY label"
    rating_counts = with_columns(
        _rating_counts(ratings, on), _last=f"sum(copies) OVER ({window_spec})"
    )
    blocks = with_columns(
        rating_counts,
        _first=f"explode(sequence(_last - copies + 1, _last, {COPIES_PER_BLOCK}))",
    )
    numbered_ratings = project(
        blocks.repartition(*on, "_first"),
        [*on, "label"],
        rating_no=f"explode(sequence(_first, least(_first + {COPIES_PER_BLOCK - 1}, _last)))",
    )
    return with_columns(
        _join_ratings(snapshots, numbered_ratings, on),
        rating_no="coalesce(rating_no, 0)",
        current_risk=binarize_label("label"),
    )


def attach_weighted_labels(
    snapshots: DataFrame, ratings: DataFrame, on: Sequence[str] = PATIENT
) -> DataFrame:
    """Join deduplicated ratings to snapshots, with ``copies`` as a frequency weight for statistics."""
    joined = _join_ratings(snapshots, _rating_counts(ratings, on), on)
    return with_columns(joined, copies="coalesce(copies, 1)")


def audit_label_join(
    snapshots: DataFrame, ratings: DataFrame, on: Sequence[str] = PATIENT
) -> DataFrame:
    """Report patients with no snapshot, no rating, conflicting ratings or multiple ratings."""
    combined = project(snapshots, on, _high="int(NULL)").unionByName(
        project(ratings, on, _high=binarize_label("label"))
    )
    patient_counts = aggregate(
        combined,
        on,
        snapshot_rows="count_if(isnull(_high))",
        label_rows="count(_high)",
        high="sum(_high)",
    )
    return project(
        patient_counts,
        on,
        finding="""CASE WHEN snapshot_rows = 0 THEN 'no_snapshot'
                        WHEN label_rows = 0 THEN 'no_label'
                        WHEN high > 0 AND high < label_rows THEN 'conflicting'
                        WHEN label_rows > 1 THEN 'repeated' END""",
        snapshot_rows="snapshot_rows",
        label_rows="label_rows",
        joined_rows="snapshot_rows * greatest(label_rows, 1)",
    ).where("isnotnull(finding)")
