"""Verify that retrying partially completed tasks, such as after executor loss, does not change results."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sparkprep.operators.ordering import record_id
from sparkprep.operators.skew import skew_safe_join
from sparkprep.sinks import tables
from sparkprep.sinks.files import read_exported_csv, write_csv
from sparkprep.workspace import materialize
from tests.support import collect_rows, collect_values

ROW_COUNT = 120


def fail_first_attempt(df):
    """Pass rows through unchanged, but fail each task's first attempt after its first batch."""

    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")

    return df.mapInArrow(fail_after_first_batch, df.schema)


@pytest.fixture
def numbers(spark, as_if_huge, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    return spark.range(ROW_COUNT, numPartitions=3).withColumn(
        "key", F.least("id", F.lit(5))
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark, numbers):
    joined = skew_safe_join(
        fail_first_attempt(numbers), spark.range(6).toDF("key"), ["key"]
    )
    assert collect_values(materialize(fail_first_attempt(joined)), "id") == list(
        range(ROW_COUNT)
    )


def test_record_ids_stay_consecutive(numbers):
    assert collect_values(
        record_id(fail_first_attempt(numbers), ["key"]), "record_id"
    ) == list(range(1, ROW_COUNT + 1))


def test_partially_written_files_are_not_committed(spark, schema, numbers, tmp_path):
    spec = tables.TableSpec(
        "id bigint, key bigint, day date", "Numbers.", partition_by=["day"]
    )
    tables.create_table_if_not_exists(spark, f"{schema}.t", spec)
    tables.replace_partitions(
        fail_first_attempt(numbers.withColumn("day", F.lit(date(2024, 3, 1)))),
        f"{schema}.t",
    )
    write_csv(fail_first_attempt(numbers), str(tmp_path))
    assert collect_rows(spark.table(f"{schema}.t").drop("day")) == collect_rows(numbers)
    assert collect_rows(
        read_exported_csv(spark, str(tmp_path), numbers.schema)
    ) == collect_rows(numbers)
