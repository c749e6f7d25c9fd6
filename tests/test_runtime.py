from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from towerlake.runtime import (
    SHARED_FOLDER_SETTING,
    materialise,
    materialised,
    clone_session_with_defaults,
    get_shared_folder,
)
from towerlake.sources.blobs import extract_path


def test_cluster_session_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "/shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_local_session_creates_default_shared_folder_once():
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=spark_context)
    assert get_shared_folder(session) == get_shared_folder(session)
    assert len(checkpoint_dirs) == 2 and Path(checkpoint_dirs[-1]).is_dir()


def test_materialise_truncates_lineage_by_writing_to_shared_folder(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        extract_path(uri).startswith(extract_path(get_shared_folder(spark)))
        for uri in files
    )


def test_materialised_cleans_up_intermediate_files_on_success_and_failure(spark):
    @materialised
    def _double_rows(df, times):
        doubled_df = materialise(df.union(df), "halfway")
        return _double_rows(doubled_df, times - 1) if times > 1 else doubled_df

    shared_dir = Path(extract_path(get_shared_folder(spark)))
    numbers_df = materialise(spark.range(3), "numbers")
    paths_before = set(shared_dir.iterdir())
    with pytest.raises(TypeError):
        _double_rows(numbers_df, times=None)
    assert set(shared_dir.iterdir()) == paths_before
    assert _double_rows(numbers_df, times=3).count() == 24
    assert (
        len(set(shared_dir.iterdir()) - paths_before) == 1 and numbers_df.count() == 3
    )


def test_cloned_session_applies_defaults_without_modifying_original(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    session = clone_session_with_defaults(spark, {configured_key: 3, unset_key: 5})
    assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
        spark.conf.get(configured_key),
        "5",
    )
    assert unset_key not in spark.conf.getAll


def test_cloned_session_preserves_storage_options(spark):
    original = spark.newSession()
    original.conf.set("fs.example.option", "kept")
    assert (
        clone_session_with_defaults(original, {}).conf.get("fs.example.option")
        == "kept"
    )
