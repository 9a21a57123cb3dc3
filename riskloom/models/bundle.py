"""A Spark ML pipeline containing everything needed to score one outcome.

Its four stages are median imputation, vector assembly, boosted-tree prediction and probability
calibration. The stages pass data through the intermediate columns defined here and leave all
other columns unchanged.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from riskloom.models.calibration import IsotonicCalibratorModel, IsotonicMap
from riskloom.models.ensemble import BoostedTreesModel
from riskloom.models.trees import Forest
from riskloom.operators.frames import require_columns, with_columns
from riskloom.operators.imputation import MedianImputerModel

VECTOR_COLUMN = "_vector"
MARGIN = "_margin"
RAW_PROB = "_raw_prob"
FINAL_PROB = "_final_prob"

TREE_COLUMNS = {
    "featuresCol": VECTOR_COLUMN,
    "marginCol": MARGIN,
    "probabilityCol": RAW_PROB,
}
CALIBRATOR_COLUMNS = {"inputCol": RAW_PROB, "outputCol": FINAL_PROB}


def imputed_column_names(features: Sequence[str]) -> list[str]:
    """Return the imputer's output column names, numbered because MLlib does not support arbitrary names."""
    return [f"_filled_{index}" for index in range(len(features))]


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=imputed_column_names(features), outputCol=VECTOR_COLUMN
    )


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """A fitted pipeline, with the outcome that it predicts and that outcome's label column."""

    outcome: str
    target_column: str
    pipeline: PipelineModel

    @classmethod
    def of(
        cls,
        outcome: str,
        target_column: str,
        medians: Mapping[str, float],
        forest: Forest,
        isotonic: IsotonicMap = IsotonicMap(),
        use_calibrated: bool = False,
    ) -> ModelBundle:
        """Build a bundle from already fitted components. ``medians`` must be in feature order."""
        features = list(medians)
        stages = [
            MedianImputerModel.of(medians, outputCols=imputed_column_names(features)),
            build_assembler(features),
            BoostedTreesModel(forest, featureNames=features, **TREE_COLUMNS),
            IsotonicCalibratorModel.of(isotonic, use_calibrated, **CALIBRATOR_COLUMNS),
        ]
        return cls(outcome, target_column, PipelineModel(stages))

    @property
    def medians(self) -> dict[str, float]:
        return self.pipeline.stages[0].medians

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    @property
    def trees(self) -> BoostedTreesModel:
        return self.pipeline.stages[2]

    @property
    def forest(self) -> Forest:
        return self.trees.forest

    @property
    def isotonic(self) -> IsotonicMap:
        return self.pipeline.stages[3].curve

    @property
    def use_calibrated(self) -> bool:
        return self.pipeline.stages[3].is_used

    @property
    def fingerprint(self) -> str:
        """A hash of the parameters that determine the raw probability. A calibration is valid only if it matches."""
        nodes = [
            sorted(
                (node.feature or "", float(node.threshold or node.leaf_value or 0))
                for node in tree
            )
            for tree in self.forest.trees
        ]
        return hashlib.sha256(
            json.dumps([self.medians, self.forest.base_margin, nodes]).encode()
        ).hexdigest()[:16]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector. Features that no tree splits on are set to 0 to allow column pruning."""
        require_columns(df, self.features, f"The {self.outcome} model")
        imputer, assembler = self.pipeline.stages[:2]
        used_features = self.forest.used_features
        zeroed_columns = {
            output: "0D"
            for feature, output in imputer.outputs.items()
            if feature not in used_features
        }
        return assembler.transform(
            with_columns(imputer.transform(df), **zeroed_columns)
        ).drop(*imputer.outputs.values())

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add the margin, raw probability and final probability, dropping intermediate columns."""
        return (
            PipelineModel(self.pipeline.stages[2:])
            .transform(self.with_vector(df))
            .drop(VECTOR_COLUMN)
        )

    def __eq__(self, other: object) -> bool:
        attrs = (
            "outcome",
            "target_column",
            "features",
            "medians",
            "forest",
            "isotonic",
            "use_calibrated",
        )
        return isinstance(other, ModelBundle) and all(
            getattr(self, name) == getattr(other, name) for name in attrs
        )
