from pathlib import Path

import pytest

from sparkprep.llm.resuming import get_or_compute_checkpoint
from sparkprep.workspace import materialize, write_and_reload
from tests.support import collect_values


@pytest.fixture
def numbers(spark, tmp_path):
    return write_and_reload(spark.range(3), f"{tmp_path}/numbers")


@pytest.mark.parametrize("rows", [0, 3])
def test_completed_checkpoint_is_not_recomputed(spark, tmp_path, rows):
    numbers = write_and_reload(spark.range(rows), f"{tmp_path}/numbers")
    checkpoint_path = get_or_compute_checkpoint(
        lambda: numbers, [numbers], f"{tmp_path}/work"
    )
    assert (
        get_or_compute_checkpoint(pytest.fail, [numbers], f"{tmp_path}/work")
        == checkpoint_path
    )
    assert collect_values(spark.read.parquet(checkpoint_path), "id") == list(
        range(rows)
    )


def test_incomplete_checkpoint_is_not_reused_or_modified(spark, tmp_path, numbers):
    incomplete_path = get_or_compute_checkpoint(
        lambda: numbers.filter("id = 0"), [numbers], f"{tmp_path}/work"
    )
    Path(incomplete_path, "_SUCCESS").unlink()
    checkpoint_path = get_or_compute_checkpoint(
        lambda: numbers, [numbers], f"{tmp_path}/work"
    )
    assert collect_values(spark.read.parquet(checkpoint_path), "id") == [0, 1, 2]
    assert collect_values(spark.read.parquet(incomplete_path), "id") == [0]


def test_appending_to_input_invalidates_checkpoint(spark, tmp_path, numbers):
    get_or_compute_checkpoint(lambda: numbers, [numbers], f"{tmp_path}/work")
    spark.range(3, 5).write.parquet(f"{tmp_path}/numbers", "append")
    updated_df = spark.read.parquet(f"{tmp_path}/numbers")
    checkpoint_path = get_or_compute_checkpoint(
        lambda: updated_df, [updated_df], f"{tmp_path}/work"
    )
    assert collect_values(spark.read.parquet(checkpoint_path), "id") == [0, 1, 2, 3, 4]


def test_failed_attempt_cleans_up_intermediate_data(tmp_path, numbers, leftovers):
    def materialize_then_fail():
        materialize(numbers)
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        get_or_compute_checkpoint(materialize_then_fail, [numbers], f"{tmp_path}/work")
    assert not leftovers()
