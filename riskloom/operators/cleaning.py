"""Row filtering, deduplication and handling of missing values (null, NaN or infinite)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.columns import OUTCOME_LABELS, get_row_key_columns
from riskloom.functions.numeric import finite_or_null, probability
from riskloom.functions.syntax import double_array, sql_literal, quote_identifier
from riskloom.operators.frames import project, require_columns, with_columns


def filter_split(
    df: DataFrame,
    *split_names: str,
    ignore_case: bool = False,
    column: str = "data_split",
) -> DataFrame:
    """Filter to rows in the given data splits."""
    split_expr = (
        f"lower({quote_identifier(column)})"
        if ignore_case
        else quote_identifier(column)
    )
    split_literals = (
        sql_literal(name.lower() if ignore_case else name) for name in split_names
    )
    return df.where(f"{split_expr} IN ({', '.join(split_literals)})")


def deduplicate_feed(df: DataFrame, features: Sequence[str] = ()) -> DataFrame:
    """Deduplicate an at-least-once feed by row key, assuming rows with the same key are identical.

    Without a row key, duplicates can't be identified and all rows are kept. The ``features`` are packed
    into one array for the shuffle, which is much cheaper than shuffling dozens of separate columns, and
    are returned as doubles.
    """
    require_columns(df, features, "Dropping redelivered rows")
    if not features:
        return (
            df.dropDuplicates(get_row_key_columns(df))
            if get_row_key_columns(df)
            else df
        )
    non_feature_columns = [name for name in df.columns if name not in features]
    packed_df = deduplicate_feed(
        project(df, non_feature_columns, _features=double_array(features))
    )
    unpack_exprs = {name: f"_features[{i}]" for i, name in enumerate(features)}
    return project(
        packed_df,
        [],
        **{name: unpack_exprs.get(name, quote_identifier(name)) for name in df.columns},
    )


def valid_value_exprs(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Return a SQL expression for each column that replaces NaN and infinite values with null."""
    dtypes = dict(df.dtypes)
    return {
        name: (
            finite_or_null(quote_identifier(name))
            if dtypes[name] in ("float", "double")
            else quote_identifier(name)
        )
        for name in columns
    }


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns``. Only float and double columns are affected."""
    return with_columns(df, **valid_value_exprs(df, columns))


def nullify_invalid_probabilities(
    df: DataFrame, outcomes: Iterable[str] = tuple(OUTCOME_LABELS)
) -> DataFrame:
    """Replace ``<outcome>_prob`` values outside [0, 1] with null."""
    prob_columns = [f"{outcome}_prob" for outcome in outcomes]
    return with_columns(
        df, **{name: probability(quote_identifier(name)) for name in prob_columns}
    )
