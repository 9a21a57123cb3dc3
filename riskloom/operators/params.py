"""Shared base class and parameter mixin for the library's Spark ML estimators and models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import ClassVar

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


class PipelineStage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose parameters are passed as keyword arguments and persisted on save."""

    DEFAULTS: ClassVar[Mapping[str, object]] = {}

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)


class HasFitRows(Params):
    """Mixin for the ``fitRows`` filter, which lets pipeline stages fit on different splits of one table."""

    fitRows = Param(
        Params._dummy(),
        "fitRows",
        "SQL condition for the rows to learn from",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(fitRows="true")

    def _rows_to_fit(self, df: DataFrame) -> DataFrame:
        return df.where(self.getOrDefault(self.fitRows))
