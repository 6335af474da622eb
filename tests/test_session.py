"""Test the storage location and cleanup of materialized intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cashtally.session import (
    materialize,
    materialize_all,
    scratch_space,
    get_shared_dir,
)


def list_input_files(*dfs):
    return [Path(uri.removeprefix("file:")) for df in dfs for uri in df.inputFiles()]


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    retained_files = list_input_files(materialize(spark.range(3)))
    with scratch_space(spark):
        scratch_files = list_input_files(
            *materialize_all(spark.range(3), spark.range(4))
        )
        assert scratch_files and all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)
    assert all(path.exists() for path in retained_files)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir) for path in retained_files + scratch_files
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
