"""A Spark ML estimator that imputes missing values with exact medians.

MLlib's own ``Imputer`` takes the lower of the two middle values and leaves infinities in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numeric import is_finite
from riskloom.functions.syntax import constant_array, sql_literal
from riskloom.operators.cleaning import valid_value_exprs
from riskloom.operators.distributions import column_name_expr, unpivot_columns, medians
from riskloom.operators.frames import (
    project,
    require_columns,
    create_literal_df,
    with_columns,
)
from riskloom.operators.params import HasFitRows, PipelineStage


def _float_or_none(value: object) -> float | None:
    return None if value is None else TypeConverters.toFloat(value)


class _ImputerColumns(HasInputCols, HasOutputCols):
    @property
    def features(self) -> list[str]:
        return self.getInputCols()

    @property
    def outputs(self) -> dict[str, str]:
        """Mapping of input to output columns. Columns are imputed in place if ``outputCols`` is unset."""
        output_columns = (
            self.getOutputCols() if self.isSet(self.outputCols) else self.features
        )
        if (
            not len(self.features)
            == len(set(self.features))
            == len(output_columns)
            == len(set(output_columns))
        ):
            raise ValueError(
                "An imputer needs distinct input columns, and as many distinct output columns."
            )
        return dict(zip(self.features, output_columns))


class MedianImputer(PipelineStage, Estimator, _ImputerColumns, HasFitRows):
    """Computes the median of each of ``inputCols`` over the ``fitRows`` in one pre-aggregated shuffle.

    Null, NaN and infinite values are ignored. For an even count, the two middle values are averaged. A column
    with no valid values uses ``fallback``, or stays null if that is ``None``.
    """

    fallback = Param(
        Params._dummy(),
        "fallback",
        "the median of a column without values",
        _float_or_none,
    )

    DEFAULTS = {"fallback": 0.0}

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        require_columns(dataset, self.outputs, "Learning medians")
        fitted_medians = medians(self._rows_to_fit(dataset), self.features)
        fallback = self.getOrDefault(self.fallback)
        fill_values = [
            fallback if median is None else median for median in fitted_medians.values()
        ]
        return self._copyValues(MedianImputerModel(fillValues=fill_values))


class MedianImputerModel(PipelineStage, Model, _ImputerColumns):
    """Imputes missing values in a batch or streaming DataFrame with the fitted medians. Outputs are doubles."""

    fillValues = Param(
        Params._dummy(),
        "fillValues",
        "the median of each input column",
        TypeConverters.toList,
    )

    @classmethod
    def of(
        cls, medians: Mapping[str, float | None], **params: object
    ) -> MedianImputerModel:
        """Create a model from precomputed medians."""
        return cls(inputCols=list(medians), fillValues=list(medians.values()), **params)

    @property
    def medians(self) -> dict[str, float | None]:
        return dict(zip(self.features, self.getOrDefault(self.fillValues), strict=True))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        medians, outputs = self.medians, self.outputs
        require_columns(dataset, medians, "Filling with medians")
        imputed_exprs = {
            outputs[name]: f"coalesce(double({value}), {sql_literal(medians[name])})"
            for name, value in valid_value_exprs(dataset, medians).items()
        }
        return with_columns(dataset, **imputed_exprs)

    def replaced_cells(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return one row per cell that :meth:`transform` imputes, with the reason and the fill value."""
        return project(
            unpivot_columns(df, self.features).where(
                f"{is_finite('_value')} IS NOT TRUE"
            ),
            keep_columns,
            feature=column_name_expr(self.features),
            reason="if(isnull(_value), 'null', if(isnan(_value), 'nan', 'infinite'))",
            filled_value=f"{constant_array(self.medians.values(), 'double')}[_position]",
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the medians as a DataFrame, in feature order."""
        rows = [
            (i, name, median) for i, (name, median) in enumerate(self.medians.items())
        ]
        return create_literal_df(
            spark, rows, "position int, feature string, median double"
        )


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute each column with its median over all rows. A column with no valid values stays null."""
    return MedianImputer(inputCols=columns, fallback=None).fit(df).transform(df)
