"""Cross-tabulations of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import ratio_or_zero
from riskloom.functions.syntax import array_of, constant_array, quote_identifier
from riskloom.operators.encoding import OneHotEncoder
from riskloom.operators.frames import aggregate, project, require_columns, with_columns
from riskloom.session import checkpoint

# Default limit on the number of levels, since the pivot creates one column per level.
MAX_COLUMNS = 1000


def crosstab_share(
    df: DataFrame,
    row_columns: Sequence[str],
    pivot_column: str,
    levels: Sequence[object] | None = None,
    weight: str = "1L",
    drop_null: bool = True,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Group by ``row_columns`` and return ``row_count`` and the share of each level of ``pivot_column``.

    Share columns follow the one-hot naming convention, ``<column>_<level>``, and empty cells are 0.
    Levels are matched as exact strings. By default they are inferred from the data and sorted by value; passing
    ``levels`` fixes the output columns and saves a pass. Unlisted levels then count only towards ``row_count``.

    Rows with a null in any grouping or pivot column are dropped. With ``drop_null=False``, a null in
    ``row_columns`` forms its own group, and a null in ``pivot_column`` is treated as an unlisted level.
    ``weight`` is a SQL expression for each row's frequency weight. Cells are partially aggregated before the
    shuffle, so frequent values do not cause skew.
    """
    require_columns(df, [*row_columns, pivot_column], "A cross-tabulation")
    if pivot_column in row_columns:
        raise ValueError(f"{pivot_column} cannot label both the rows and the columns.")
    if drop_null:
        df = df.dropna(
            subset=[quote_identifier(name) for name in (*row_columns, pivot_column)]
        )
    cell_counts = aggregate(df, [*row_columns, pivot_column], _cell=f"sum({weight})")
    if levels is None:
        cell_counts = checkpoint(cell_counts)
        values = (
            project(cell_counts, [], value=quote_identifier(pivot_column))
            .dropna()
            .distinct()
            .orderBy("value")
        )
        levels = [
            level
            for [level] in values.limit(max_columns + 1)
            .selectExpr("string(value)")
            .collect()
        ]
    if len(levels) > max_columns:
        raise ValueError(
            f"{pivot_column} has more than {max_columns} levels; put it on the rows instead."
        )

    level_names = list(dict.fromkeys(map(str, levels)))
    share_columns = OneHotEncoder.of(
        [pivot_column],
        [(pivot_column, level) for level in level_names],
        [*row_columns, "row_count"],
    ).columns
    # Pivot by index, since levels are case-sensitive but column names are not. Index 0 holds unlisted levels.
    count_columns = [f"_count_{i}" for i in range(len(level_names) + 1)]
    level_index = f"coalesce(array_position({constant_array(level_names, 'string')}, string({quote_identifier(pivot_column)})), 0)"
    indexed = with_columns(cell_counts, _level=f"concat('_count_', {level_index})")
    pivoted = (
        indexed.groupBy(*map(quote_identifier, row_columns))
        .pivot("_level", count_columns)
        .agg(F.sum("_cell"))
    )
    total_expr = f"aggregate({array_of(count_columns)}, 0L, (_sum, _count) -> _sum + coalesce(_count, 0))"
    share_exprs = {
        name: ratio_or_zero(count, "row_count")
        for name, count in zip(share_columns, count_columns[1:])
    }
    return project(
        with_columns(pivoted, row_count=total_expr),
        [*row_columns, "row_count"],
        **share_exprs,
    )
