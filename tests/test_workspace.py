from pathlib import Path
from types import SimpleNamespace

import pytest

from sparkprep.filesystem import get_absolute_path
from sparkprep.session import set_default_arrow_batch_size
from sparkprep.workspace import discard, materialize, scratch, shared_folder


def make_fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs://names/shared/"})
        )
        == "hdfs://names/shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {}))


def test_materialized_result_reads_only_from_shared_folder(spark):
    materialized_df = materialize(
        spark.range(10).selectExpr("id % 3 AS `odd name.`").distinct()
    )
    assert materialized_df.count() == 3
    assert all(
        get_absolute_path(uri).startswith(get_absolute_path(shared_folder(spark)))
        for uri in materialized_df.inputFiles()
    )


def get_input_files(df):
    return [Path(get_absolute_path(uri)) for uri in df.inputFiles()]


def test_nested_scratch_retains_only_kept_results_until_outer_scope_exits(spark):
    with scratch():
        with scratch() as keep:
            intermediate_df = materialize(spark.range(4))
            result_df = keep(intermediate_df.filter("id > 1"))
        assert not any(path.exists() for path in get_input_files(intermediate_df))
        assert result_df.count() == 2
    assert not any(path.exists() for path in get_input_files(result_df))


def test_scratch_cleans_up_on_exception(spark):
    with pytest.raises(KeyError), scratch():
        intermediate_df = materialize(spark.range(4))
        raise KeyError
    assert not any(path.exists() for path in get_input_files(intermediate_df))


def test_discard_does_not_delete_unmanaged_directory(tmp_path):
    discard(str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize(
    "location",
    ["/a/b c", "/a/x/../b c/", "file:/a/b c", "file:///a/b c", "s3a://bucket/a/b c/"],
)
def test_get_absolute_path_normalizes_paths_and_uris(location):
    assert get_absolute_path(location) == "/a/b c"


def test_default_arrow_batch_size_does_not_override_explicit_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "1000")
    for session in (default_session, configured_session):
        set_default_arrow_batch_size(session)
    assert (
        default_session.conf.get(config_key),
        configured_session.conf.get(config_key),
    ) == ("4194304", "1000")
