import pytest

from sparkprep.llm.storing import make_compact_materializer
from tests.support import collect_values


@pytest.mark.parametrize(("rows", "files"), [(1_000, 1), (10**9, 32)])
def test_compacts_only_small_tables(spark, as_if_huge, configure, rows, files):
    configure({"spark.sql.shuffle.partitions": "32"})
    materialized_df = make_compact_materializer(rows)(
        spark.range(1_000).repartition("id"), "ids"
    )
    assert len(materialized_df.inputFiles()) == files
    assert collect_values(materialized_df, "id") == list(range(1_000))
