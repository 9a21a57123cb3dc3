"""Versioned model store for Spark ML pipelines, with atomic commits.

::

    <folder>/models/releases/<id>/manifest.json   metadata for the models in the release
    <folder>/models/releases/<id>/<n>/            PipelineModel for manifest entry n
    <folder>/models/versions/<number>-<id>        empty commit marker mapping a version to a release

Each release is immutable and written to its own directory. It is committed by creating an empty marker
file, which is atomic on both file systems and object stores and requires no rename. An interrupted save
therefore leaves the previous version active, and readers never see a mix of two versions.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.bundle import ModelBundle
from riskloom.models.tables import read_model_tables
from riskloom.operators.frames import create_literal_df
from riskloom.session import concurrently
from riskloom.sources import files
from riskloom.sources.tables import table_path

# Default limit on trees per version, since models are shipped to every executor.
MAX_TREES = 20_000

# Schema of a manifest entry (one per model).
MANIFEST_FIELDS = {
    "outcome": "string",
    "target_column": "string",
    "n_features": "int",
    "n_trees": "int",
    "use_calibrated": "boolean",
    "fingerprint": "string",
}


@dataclass(frozen=True)
class ModelStore:
    """Manages the versions in a model folder. Each version contains models for one or more outcomes."""

    spark: SparkSession
    folder: str

    def versions(self) -> dict[int, str]:
        """Map versions to release IDs, oldest first. If concurrent commits share a version, only one is kept."""
        names = (
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, f"{self.folder}/models/versions/*")
        )
        return {
            int(match[1]): match[2]
            for name in names
            if (match := re.fullmatch(r"(\d+)-([0-9a-f]{32})", name))
        }

    def save(self, bundles: Sequence[ModelBundle]) -> int:
        """Atomically commit the models as a new version and return its number. Earlier versions are retained."""
        if not bundles or len({bundle.outcome for bundle in bundles}) < len(bundles):
            raise ValueError(
                "A version needs at least one model, and no more than one for an outcome."
            )
        release_id = uuid.uuid4().hex
        path = self._release_path(release_id)
        try:
            save_tasks = [
                partial(bundle.pipeline.save, f"{path}/{i}")
                for i, bundle in enumerate(bundles)
            ]
            concurrently(self.spark, save_tasks)
            files.write_note(
                self.spark,
                f"{path}/manifest.json",
                json.dumps(list(map(_build_manifest_entry, bundles)), indent=2),
            )
        except Exception:
            files.remove_folder(self.spark, path)
            raise
        return self._commit(release_id)

    def restore(self, version: int) -> int:
        """Recommit an earlier version's release as a new version and return its number. No data is copied."""
        return self._commit(self._release_of(version))

    def load(
        self, version: int | None = None, max_trees: int = MAX_TREES
    ) -> list[ModelBundle]:
        """Load a version's models. Defaults to the latest version, or to the model tables if there is none."""
        if version is None and (version := max(self.versions(), default=None)) is None:
            if not files.exists(self.spark, table_path(self.folder, "model_trees")):
                raise FileNotFoundError(
                    f"{self.folder} holds neither a saved model version nor the table model_trees."
                )
            return read_model_tables(self.spark, self.folder, max_trees)

        release_id = self._release_of(version)
        manifest = self._manifest(release_id)
        if sum(entry["n_trees"] for entry in manifest) > max_trees:
            raise ValueError(
                f"{self.folder} has more than {max_trees} trees, too many to send to executors."
            )

        def load_bundle(index: int, entry: dict) -> ModelBundle:
            path = f"{self._release_path(release_id)}/{index}"
            bundle = ModelBundle(
                entry["outcome"], entry["target_column"], PipelineModel.load(path)
            )
            if _build_manifest_entry(bundle) != entry:
                raise ValueError(f"{path} was changed after it was saved.")
            return bundle

        return concurrently(
            self.spark,
            [
                partial(load_bundle, *indexed_entry)
                for indexed_entry in enumerate(manifest)
            ],
        )

    def history(self) -> DataFrame:
        """Return one row per model and ``version``, read from the manifests without loading any models."""
        versions = self.versions()
        rows = [
            (
                version,
                version == max(versions),
                release_id,
                *map(entry.get, MANIFEST_FIELDS),
            )
            for version, release_id in versions.items()
            for entry in self._manifest(release_id)
        ]
        manifest_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in MANIFEST_FIELDS.items()
        )
        return create_literal_df(
            self.spark,
            rows,
            f"version int, in_force boolean, release string, {manifest_ddl}",
        )

    def _release_path(self, release_id: str) -> str:
        return f"{self.folder}/models/releases/{release_id}"

    def _manifest(self, release_id: str) -> list[dict]:
        return json.loads(
            files.read_text_file(
                self.spark, f"{self._release_path(release_id)}/manifest.json"
            )
        )

    def _release_of(self, version: int) -> str:
        versions = self.versions()
        if version not in versions:
            raise LookupError(f"{self.folder} has no model version {version}.")
        return versions[version]

    def _commit(self, release_id: str) -> int:
        version = max(self.versions(), default=0) + 1
        files.write_note(
            self.spark, f"{self.folder}/models/versions/{version:09d}-{release_id}", ""
        )
        return version


def _build_manifest_entry(bundle: ModelBundle) -> dict:
    sizes = len(bundle.features), len(bundle.forest.trees)
    values = (
        bundle.outcome,
        bundle.target_column,
        *sizes,
        bundle.use_calibrated,
        bundle.fingerprint,
    )
    return dict(zip(MANIFEST_FIELDS, values, strict=True))


def format_versioned_path(folder: str, version: int) -> str:
    """Return the version-pinned path ``<folder>@v<version>``, which every job accepts in place of a model folder."""
    return f"{folder}@v{version}"


def save_models(
    spark: SparkSession, bundles: Sequence[ModelBundle], folder: str
) -> int:
    """Save the models as the folder's new active version and return the version number."""
    return ModelStore(spark, folder).save(bundles)


def load_models(
    spark: SparkSession, *folders: str, max_trees: int = MAX_TREES
) -> list[ModelBundle]:
    """Load models from all folders, sorted by outcome. Later folders take precedence for the same outcome.

    Use ``<folder>@v3`` to load version 3 instead of the latest.
    """
    bundles = {}
    for model_path in folders:
        folder, version = re.fullmatch(r"(.*?)(?:@v(\d+))?", str(model_path)).groups()
        loaded = ModelStore(spark, folder).load(
            None if version is None else int(version), max_trees
        )
        bundles |= {bundle.outcome: bundle for bundle in loaded}
    return [bundles[outcome] for outcome in sorted(bundles)]


def load_model(
    spark: SparkSession, folder: str, outcome: str, max_trees: int = MAX_TREES
) -> ModelBundle:
    """Load the saved model for the given outcome."""
    for bundle in load_models(spark, folder, max_trees=max_trees):
        if bundle.outcome == outcome:
            return bundle
    raise LookupError(f"{folder} holds no saved model for the outcome {outcome}.")
