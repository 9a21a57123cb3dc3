"""Tests for model store versioning and the atomicity of interrupted saves."""

import json
import shutil
from dataclasses import replace
from functools import partial

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel

from riskloom.models.bundle import FINAL_PROB, ModelBundle
from riskloom.models.calibration import IsotonicCalibratorModel, IsotonicMap
from riskloom.models.store import ModelStore, load_models, format_versioned_path
from riskloom.models.trees import Forest, Node
from riskloom.operators.frames import create_literal_df
from riskloom.plans import releases
from riskloom.session import concurrently
from riskloom.sources import files
from tests.helpers import read_report, rows


def _make_model(variant, outcome="future"):
    """Build a bundle whose components all depend on ``variant``. Risk is ``0.1 * variant`` if ``visits <= variant``."""
    tree = [
        Node("visits", variant + 0.5, 1, 2, None, 3.0),
        *(Node(*[None] * 4, value, 1.5) for value in (-9.0, 9.0)),
    ]
    calibrator = IsotonicMap([0.25, 0.75], [0.1 * variant, 0.9])
    return ModelBundle.of(
        outcome,
        "y",
        {"visits": float(variant)},
        Forest([tree] * variant, 0.1 * variant),
        calibrator,
        True,
    )


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "model"))


def test_versions_increment_and_can_be_pinned_and_restored(spark, store, tmp_path):
    v1_bundles = [_make_model(1)]
    v2_bundles = [_make_model(2, "current"), _make_model(3)]
    assert (store.save(v1_bundles), store.save(v2_bundles)) == (1, 2)
    assert load_models(spark, store.folder) == v2_bundles
    assert load_models(spark, store.folder, format_versioned_path(store.folder, 1)) == [
        v2_bundles[0],
        *v1_bundles,
    ]

    releases.roll_back(spark, 1, store.folder)
    assert store.load() == v1_bundles
    releases.list_versions(spark, store.folder, str(tmp_path))
    history = read_report(tmp_path, "model_versions")
    assert history[["version", "in_force", "outcome", "n_trees"]].values.tolist() == [
        [1, False, "future", 1],
        [2, False, "current", 2],
        [2, False, "future", 3],
        [3, True, "future", 1],
    ]
    assert history.release.nunique() == 2
    with pytest.raises(LookupError, match="no model version 4"):
        store.restore(4)
    with pytest.raises(ValueError, match="more than 4 trees"):
        store.load(2, max_trees=4)


def test_save_interrupted_before_commit_keeps_previous_version_active(
    spark, store, tmp_path, monkeypatch
):
    old_bundles = [_make_model(1)]
    new_bundles = [_make_model(2, "current"), _make_model(3)]
    model_dir = tmp_path / "model"
    store.save(old_bundles)
    interrupted_store = ModelStore(
        spark, str(shutil.copytree(model_dir, tmp_path / "killed"))
    )
    old_files = set(model_dir.rglob("*"))
    old_versions = store.versions()
    pre_commit_paths = set()
    original_write_note = files.write_note

    def capture_pre_commit_paths(session, path, text):
        if "/versions/" in path:
            assert text == ""
            pre_commit_paths.update(model_dir.rglob("*"))
        original_write_note(session, path, text)

    monkeypatch.setattr(files, "write_note", capture_pre_commit_paths)
    store.save(new_bundles)

    def replay_write(path):
        target_path = tmp_path / "killed" / path.relative_to(model_dir)
        target_path.parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(path, target_path)

    written_files = [path for path in pre_commit_paths - old_files if path.is_file()]
    assert len(written_files) > 20
    for path in written_files:
        replay_write(path)
        assert interrupted_store.versions() == old_versions
    assert interrupted_store.load() == store.load(1) == old_bundles

    [commit_marker] = (
        path
        for path in set(model_dir.rglob("*")) - pre_commit_paths
        if path.suffix != ".crc"
    )
    replay_write(commit_marker)
    assert interrupted_store.load() == new_bundles


def test_failed_calibrator_write_leaves_store_unchanged_and_can_be_retried(
    store, tmp_path, monkeypatch
):
    store.save([_make_model(1)])
    files_before = set(tmp_path.rglob("*"))

    def raise_disk_full(stage):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(IsotonicCalibratorModel, "write", raise_disk_full)
        store.save([_make_model(2)])
    assert set(tmp_path.rglob("*")) == files_before
    assert store.load() == [_make_model(1)]
    assert store.save([_make_model(2)]) == 2 and store.load() == [_make_model(2)]


def test_concurrent_saves_do_not_mix_models(spark, store):
    bundles_per_writer = [
        [_make_model(variant, "current"), _make_model(variant)] for variant in (1, 2)
    ]
    concurrently(
        spark, [partial(store.save, bundles) for bundles in bundles_per_writer]
    )
    assert store.load() in bundles_per_writer


def test_saved_pipeline_and_trees_load_with_spark_ml_api(spark, store, tmp_path):
    store.save([_make_model(2)])
    [pipeline_path] = tmp_path.glob("model/models/releases/*/0")
    visits_df = create_literal_df(spark, zip([None, 2, 3]), "visits int")
    scored_df = PipelineModel.load(str(pipeline_path)).transform(visits_df)
    assert rows(scored_df.select("visits", FINAL_PROB)) == [
        (None, 0.2),
        (2, 0.2),
        (3, 0.9),
    ]
    [trees_path] = pipeline_path.glob("stages/*/trees")
    assert GBTRegressionModel.load(str(trees_path)).predict(Vectors.dense([3])) == 18

    manifest = json.loads((pipeline_path.parent / "manifest.json").read_text())
    files.write_note(
        spark,
        f"{pipeline_path.parent}/manifest.json",
        json.dumps([manifest[0] | {"fingerprint": "another"}]),
    )
    with pytest.raises(ValueError, match="changed after it was saved"):
        store.load()


def test_version_requires_exactly_one_model_per_outcome(store):
    for bundles in ([], [_make_model(1), _make_model(2)]):
        with pytest.raises(ValueError, match="A version needs"):
            store.save(bundles)


def test_compares_two_versions_row_by_row(spark, store, tmp_path):
    store.save([_make_model(1)])
    store.save([_make_model(3), replace(_make_model(3), outcome="only here")])
    create_literal_df(
        spark, [(1, 0), (2, 2), (2, 2), (3, 9)], "row_id long, visits int"
    ).write.parquet(f"{tmp_path}/feed")
    changes_df = releases.compare_models(
        spark,
        f"{tmp_path}/feed",
        format_versioned_path(store.folder, 1),
        store.folder,
        str(tmp_path),
    )
    assert rows(changes_df) == [
        (1, "future", 0.1, 0.1 * 3),
        (2, "future", 0.9, 0.1 * 3),
        (3, "future", 0.9, 0.9),
    ]
    assert read_report(tmp_path, "level_changes").values[:, 1:].tolist() == [
        ["VERY HIGH", "LOW", 1],
        ["VERY HIGH", "VERY HIGH", 1],
        ["VERY LOW", "LOW", 1],
    ]
