"""Tests for cleanup of intermediate tables staged in the shared directory."""

import pytest

from riskloom.session import concurrently, staging_scope, stage
from riskloom.sources import files


def _staged_file(spark):
    return stage(spark.range(3, numPartitions=1)).inputFiles()[0]


def test_staging_scope_deletes_only_files_staged_within_it(spark):
    unscoped_path = _staged_file(spark)
    with staging_scope(spark):
        outer_path = _staged_file(spark)
        with staging_scope(spark):
            inner_paths = [
                _staged_file(spark),
                *concurrently(spark, [lambda: _staged_file(spark)] * 2),
            ]
        assert files.exists(spark, outer_path) and not any(
            files.exists(spark, path) for path in inner_paths
        )
    assert files.exists(spark, unscoped_path) and not files.exists(spark, outer_path)


def test_staging_scope_cleans_up_on_error(spark):
    with pytest.raises(KeyError), staging_scope(spark):
        path = _staged_file(spark)
        raise KeyError(path)
    assert not files.exists(spark, path)
