"""A Spark ML pipeline stage for boosted trees, which MLlib evaluates in the executor JVMs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReader, MLWriter
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numeric import sigmoid
from riskloom.functions.syntax import constant_array, sql_literal, quote_identifier
from riskloom.models.tree_files import read_trees, build_regressor
from riskloom.models.trees import Forest, Node
from riskloom.operators.frames import project, with_columns
from riskloom.operators.params import PipelineStage

# MLlib does not support empty ensembles, so use a placeholder tree that always predicts 0.
ZERO_FOREST = Forest([[Node(None, None, None, None, 0.0, 1.0)]])


class BoostedTreesColumnParams(HasFeaturesCol, HasProbabilityCol):
    """Params for the feature vector column, the feature names, and the margin and probability output columns."""

    featureNames = Param(
        Params._dummy(),
        "featureNames",
        "the name of each slot",
        TypeConverters.toListString,
    )
    marginCol = Param(
        Params._dummy(),
        "marginCol",
        "the column for the log-odds",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(marginCol="margin")

    @property
    def features(self) -> list[str]:
        return self.getOrDefault(self.featureNames)


class BoostedTreesModel(PipelineStage, Model, BoostedTreesColumnParams):
    """Adds a forest's log-odds and positive-class probability as double columns."""

    def __init__(self, forest: Forest = Forest(()), **params: object):
        super().__init__(**params)
        self.forest = forest

    def regressor(self, spark: SparkSession) -> GBTRegressionModel:
        """Return the MLlib model that sums the leaf values, excluding the forest's base margin."""
        return build_regressor(
            spark,
            self.forest if self.forest.trees else ZERO_FOREST,
            tuple(self.features),
        )

    def first_rounds(self, rounds: int) -> BoostedTreesModel:
        """Return a copy of the model truncated to the first ``rounds`` boosting rounds."""
        truncated = self.copy()
        truncated.forest = replace(self.forest, trees=self.forest.trees[:rounds])
        return truncated

    def _walk(
        self, df: DataFrame, sum_column: str = "", leaves_column: str = ""
    ) -> DataFrame:
        regressor = self.regressor(df.sparkSession)
        output_params = {
            regressor.predictionCol: sum_column,
            regressor.leafCol: leaves_column,
        }
        return regressor.transform(
            df, {regressor.featuresCol: self.getFeaturesCol(), **output_params}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin_col = self.getOrDefault(self.marginCol)
        # The explode generator stops Spark from re-evaluating the trees for every filter on a score.
        margin_expr = (
            f"explode(array({sql_literal(self.forest.base_margin)} + _leaf_sum))"
        )
        margins = with_columns(
            self._walk(dataset, sum_column="_leaf_sum"), **{margin_col: margin_expr}
        ).drop("_leaf_sum")
        return with_columns(
            margins, **{self.getProbabilityCol(): sigmoid(quote_identifier(margin_col))}
        )

    def leaves_reached(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``_leaves``, an array of the row's left-to-right leaf index in each tree."""
        leaves = self._walk(df, leaves_column="_leaves").withColumn(
            "_leaves", vector_to_array("_leaves", "float32")
        )
        return project(leaves, [*keep, "_leaves"])

    def margins_by_round(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per input row and ``round_no``, with the ``keep`` columns and the cumulative ``margin``."""
        leaves = with_columns(
            self.leaves_reached(df, keep), _row="monotonically_increasing_id()"
        )
        # Repartition before exploding so that the running sum needs no additional shuffle.
        exploded = leaves.repartition("_row").selectExpr(
            "*", "posexplode(_leaves) AS (_tree, _leaf)"
        )
        leaf_value = f"{constant_array(self.forest.leaf_values, 'array<double>')}[_tree][int(_leaf)]"
        running_sum = f"sum({leaf_value}) OVER (PARTITION BY _row ORDER BY _tree ROWS UNBOUNDED PRECEDING)"
        return project(
            exploded,
            keep,
            round_no="_tree + 1",
            margin=f"{sql_literal(self.forest.base_margin)} + {running_sum}",
        )

    def write(self) -> MLWriter:
        return _BoostedTreesModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BoostedTreesModelReader()


class _BoostedTreesModelWriter(DefaultParamsWriter):
    """Saves the params as metadata and the trees as a standard ``GBTRegressionModel`` in a subdirectory."""

    def saveImpl(self, path: str) -> None:
        forest = self.instance.forest
        forest_metadata = {
            "baseMargin": forest.base_margin,
            "numTrees": len(forest.trees),
        }
        self.saveMetadata(self.instance, path, self.sparkSession, forest_metadata)
        if forest.trees:
            self.instance.regressor(self.sparkSession).save(f"{path}/trees")


class _BoostedTreesModelReader(MLReader):
    def load(self, path: str) -> BoostedTreesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = BoostedTreesModel()._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        tree_weights = [1.0] * metadata["numTrees"]
        trees = (
            read_trees(self.sparkSession, f"{path}/trees", model.features, tree_weights)
            if tree_weights
            else []
        )
        model.forest = Forest(trees, metadata["baseMargin"])
        return model
