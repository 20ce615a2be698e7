import itertools
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sparkprep.filesystem import get_absolute_path
from sparkprep.sinks import tables
from sparkprep.sinks.fan_out import fan_out
from sparkprep.sinks.files import read_exported_csv, write_csv
from sparkprep.sinks.merge import merge_into, upsert
from sparkprep.sinks.workbooks import SheetFormat, write_reports
from sparkprep.sinks.xlsx import write_workbook
from sparkprep.sources.workbooks import read_workbooks
from sparkprep.workspace import shared_folder
from tests import brute_force
from tests.support import assert_rows, collect_rows, collect_values

# Synthetic edge cases for writers: quotes, delimiters, line breaks, markup and common null markers.
EDGE_CASE_TEXTS = [
    "",
    None,
    " a ",
    "007",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\t",
    "é😀",
    "\\N",
    "#",
    "<&>",
]

DAILY_SPEC = tables.TableSpec(
    "day date, `n.o` int", "It's daily.", {"n.o": "A number."}, ["day"], ["n.o"]
)


def march_date(day):
    return date(2024, 3, day)


def get_table_location(spark, name):
    return Path(get_absolute_path(tables.describe_table(spark, name)["Location"]))


def inject_failure(df):
    return df.filter(F.assert_true(F.spark_partition_id() < 0).isNull())


def test_create_table_is_idempotent_and_preserves_comments(spark, schema, table):
    name = f"{schema}.daily"
    tables.write_clustered(
        table([(march_date(1), 1)], DAILY_SPEC.schema), name, DAILY_SPEC
    )
    tables.create_table_if_not_exists(spark, name, DAILY_SPEC)
    assert spark.table(name).count() == 1
    assert tables.describe_table(spark, name)["Comment"] == "It's daily."
    assert spark.table(name).schema["n.o"].metadata["comment"] == "A number."


def test_write_table_overwrites_rows_and_schema_or_appends(spark, schema, table):
    name = f"{schema}.t"
    tables.write_table(spark.range(5), name)
    for mode in ("overwrite", "append"):
        stored = tables.write_table(
            table([("x",)], "`Gestor(a)` string"),
            name,
            mode,
            "Why.",
            {"Gestor(a)": "Who."},
        )
    assert collect_rows(stored) == [("x",), ("x",)]
    assert (
        spark.catalog.getTable(name).description == "Why."
        and stored.schema[0].metadata["comment"] == "Who."
    )


def test_write_clustered_writes_one_sorted_file_per_partition(spark, schema):
    df = spark.range(300).selectExpr(
        "nullif(date'2024-03-01' + int(id % 3), date'2024-03-03') AS day",
        "hash(id) AS `n.o`",
    )
    assert collect_rows(
        tables.write_clustered(df, f"{schema}.t", DAILY_SPEC).select("day", "`n.o`")
    ) == collect_rows(df)
    files = list(get_table_location(spark, f"{schema}.t").glob("day=*/*.parquet"))
    assert len(files) == 3
    for path in files:
        numbers = pq.ParquetFile(path).read()[0].to_pylist()
        assert numbers == sorted(numbers)


def test_skewed_partition_is_split_into_files_with_disjoint_ranges(
    spark, schema, as_if_huge
):
    tables.write_clustered(
        spark.range(400).selectExpr("date'2024-03-01' day", "hash(id) `n.o`"),
        f"{schema}.t",
        DAILY_SPEC,
    )
    files = sorted(get_table_location(spark, f"{schema}.t").glob("day=*/*.parquet"))
    numbers = [
        number
        for path in files
        for number in pq.ParquetFile(path).read()[0].to_pylist()
    ]
    assert len(files) == 4 and numbers == sorted(numbers)


def test_writes_ignore_session_partition_overwrite_mode(
    spark, schema, table, configure
):
    name = f"{schema}.t"
    for mode in ("static", "dynamic"):
        configure({"spark.sql.sources.partitionOverwriteMode": mode})
        assert (
            tables.write_clustered(
                table([(march_date(1), 1)], DAILY_SPEC.schema), name, DAILY_SPEC
            ).count()
            == 1
        )
        tables.replace_partitions(table([(march_date(2), 2)], DAILY_SPEC.schema), name)
        assert collect_values(spark.table(name), "`n.o`") == [1, 2]


def test_writes_reject_incompatible_table_partitioning(schema, table):
    df = table([(march_date(1), 1)], DAILY_SPEC.schema)
    tables.write_table(df, f"{schema}.flat")
    tables.write_clustered(df, f"{schema}.daily", DAILY_SPEC)
    with pytest.raises(ValueError, match="not partitioned"):
        tables.replace_partitions(df, f"{schema}.flat")
    with pytest.raises(ValueError, match="is partitioned"):
        tables.swap_table(df, f"{schema}.daily")


def test_replace_range_overwrites_only_partitions_in_range(spark, schema, table):
    name = f"{schema}.t"

    def replace_and_collect(rows):
        stored = tables.replace_range(
            table(rows, DAILY_SPEC.schema),
            name,
            DAILY_SPEC,
            march_date(2),
            march_date(4),
        )
        return collect_rows(stored.select(F.day("day"), "`n.o`"))

    tables.write_clustered(
        table(
            [
                (day, 1)
                for day in (
                    None,
                    march_date(1),
                    march_date(2),
                    march_date(3),
                    march_date(5),
                )
            ],
            DAILY_SPEC.schema,
        ),
        name,
        DAILY_SPEC,
    )
    out_of_range_files = set(
        get_table_location(spark, name).glob("day=2024-03-0[15]/*")
    )
    for _ in range(2):
        assert replace_and_collect([(march_date(2), 2), (march_date(4), 2)]) == [
            (None, 1),
            (1, 1),
            (2, 2),
            (4, 2),
            (5, 1),
        ]
    for out_of_range_date in (march_date(5), None):
        with pytest.raises(ValueError, match="not dated from 2024-03-02 to 2024-03-04"):
            replace_and_collect([(march_date(2), 3), (out_of_range_date, 3)])
    assert collect_values(spark.table(name), "`n.o`") == [1, 1, 1, 2, 2]
    assert replace_and_collect([]) == [(None, 1), (1, 1), (5, 1)]
    assert (
        set(get_table_location(spark, name).glob("day=2024-03-0[15]/*"))
        == out_of_range_files
    )


def test_replace_range_clears_range_when_input_is_empty_at_runtime(
    spark, schema, table
):
    name = f"{schema}.t"
    tables.write_clustered(
        table([(march_date(2), 1)], DAILY_SPEC.schema), name, DAILY_SPEC
    )
    empty_join = spark.range(9).join(spark.range(9).filter("id * id < 0"), "id")
    empty_df = empty_join.selectExpr("date'2024-03-02' day", "int(id) `n.o`")
    assert tables.replace_range(
        empty_df, name, DAILY_SPEC, march_date(2), march_date(2)
    ).isEmpty()


def test_upsert_updates_all_matched_rows_and_inserts_unmatched(table, any_size):
    target = table(
        [("a", "old")] * 6 + [("b", "old"), (None, "old")],
        "`the.key` string, value string",
    )
    changes = table([(None, "a"), ("new", "c")], "value string, `the.key` string")
    assert_rows(
        upsert(target, changes, ["the.key"]),
        [("a", None)] * 6 + [("b", "old"), (None, "old"), ("c", "new")],
    )
    for invalid_changes in (
        changes.union(changes),
        table([("x", None)], changes.schema),
    ):
        with pytest.raises(ValueError, match="complete and unique keys"):
            upsert(target, invalid_changes, ["the.key"])


def test_upsert_distributes_high_cardinality_keys_across_partitions(spark, configure):
    configure(
        {
            "spark.sparkprep.groupRows": "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    target = spark.range(1_000).selectExpr(
        "least(id, 899) AS `the.key`", "'old' AS value"
    )
    changes = spark.range(899, 1_899).selectExpr("id AS `the.key`", "'new' AS value")
    rows = collect_rows(
        upsert(target, changes, ["the.key"]).withColumn("task", F.spark_partition_id())
    )
    keys = sorted([*range(1_899), *[899] * 100])
    assert [row[:2] for row in rows] == [
        (key, "old" if key < 899 else "new") for key in keys
    ]
    assert len({partition_id for key, _, partition_id in rows if key > 899}) >= 10


def test_merge_respects_versions_and_failed_swap_leaves_table_unchanged(
    spark, schema, table
):
    name = f"{schema}.t"
    table_schema = "key string, version int, value string"
    tables.write_table(
        table([("a", None, "first"), ("b", 5, "newest")], table_schema),
        name,
        comment="Kept.",
    )
    expected = [("a", 1, "changed"), ("b", 5, "newest"), ("c", 1, "added")]
    for _ in range(3):
        changes = table(
            [("a", 1, "changed"), ("b", 4, "late"), ("c", 1, "added")], table_schema
        )
        assert_rows(merge_into(changes, name, ["key"], ["version"]), expected)
    with pytest.raises(SparkRuntimeException):
        tables.swap_table(inject_failure(spark.table(name)), name)
    assert_rows(spark.table(name), expected)
    assert spark.catalog.getTable(name).description == "Kept."
    location = get_table_location(spark, name)
    assert set(location.parent.iterdir()) == {location.parent / "t", location}


def test_csv_export_round_trips_and_overwrites_previous_export(spark, table, tmp_path):
    rows = [
        (text, i, datetime(2024, 3, 10, 2, 30, 0, i), Decimal(i) / 100, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = table(
        [*rows, (None,) * 5],
        "`a.b` string, no int, at timestamp_ntz, price decimal(5,2), last string",
    )
    write_csv(df.union(df), str(tmp_path))
    write_csv(df, str(tmp_path))
    actual_df = read_exported_csv(spark, str(tmp_path), df.schema)
    assert actual_df.dtypes == df.dtypes and collect_rows(actual_df) == collect_rows(df)
    assert {path.read_text().split("\n")[0] for path in tmp_path.glob("*.csv")} == {
        "a.b,no,at,price,last"
    }


def test_fan_out_materializes_once_and_cleans_up_on_failure(spark):
    sink_inputs = []

    def record_input(df):
        sink_inputs.append((collect_rows(df), df.inputFiles()))

    def fail(_):
        raise OSError("the disk is full")

    with pytest.raises(OSError):
        fan_out(
            spark.range(5).select(
                F.expr("reflect('java.util.UUID', 'randomUUID')").alias("id")
            ),
            [record_input, record_input, fail, record_input],
        )
    assert len(sink_inputs) == 2 and sink_inputs[0] == sink_inputs[1]
    staging_dir = Path(get_absolute_path(sink_inputs[0][1][0])).parent
    assert (
        staging_dir.parent == Path(get_absolute_path(shared_folder(spark)))
        and not staging_dir.exists()
    )


def test_workbooks_preserve_edge_case_strings_and_large_integers(
    spark, table, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "\x00\x1b", "_x0041_", "_x0041\x01", "x" * 40_000]
    df = table(
        [("Março/r.xlsx", 2**62 + i, text, i / 4) for i, text in enumerate(texts)],
        "path string, id bigint, `a.b` string, x double",
    )
    write_reports(
        df,
        str(tmp_path),
        "path",
        SheetFormat("A & B", {"a.b": "<Text>"}, order_by=["id"]),
    )
    actual_df = read_workbooks(spark, str(tmp_path), "A & B").rows
    assert actual_df.columns[2:] == ["id", "<Text>", "x"]
    assert_rows(
        actual_df,
        [
            ("Março/r.xlsx", i + 2, str(2**62 + i), text or None, f"{i / 4:g}")
            for i, text in enumerate(texts)
        ],
    )


def test_write_reports_marks_empty_and_skips_oversized_reports(
    table, tmp_path, any_size
):
    df = table(
        [("a.xlsx", 2), ("a.xlsx", 1), *(("big.xlsx", i) for i in range(9))],
        "path string, n int",
    )
    expected_paths = table([("a.xlsx",), ("sub/none.xlsx",)], "path string")
    sheet = SheetFormat("S", order_by=["n"], marker=("LOG", "nothing"), max_rows=2)
    for input_df in (df.withColumn("n", F.lit(0)), df):
        manifest = write_reports(input_df, str(tmp_path), "path", sheet, expected_paths)
    assert_rows(
        manifest,
        [
            ("a.xlsx", 2, "written"),
            ("big.xlsx", 9, "too_large"),
            ("sub/none.xlsx", 0, "marker"),
        ],
    )
    cells_by_file = {
        path.name: brute_force.workbook_cells(path.read_bytes())["S"]
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert cells_by_file == {
        "a.xlsx": {1: {1: "n"}, 2: {1: "1"}, 3: {1: "2"}},
        "none.xlsx": {1: {1: "LOG"}, 2: {1: "nothing"}},
    }


@pytest.mark.parametrize("path", [None, "../outside.xlsx"])
def test_report_path_must_be_inside_output_directory(table, tmp_path, path):
    with pytest.raises(ValueError, match="below the folder"):
        write_reports(table([(path, 1)], "path string, n int"), str(tmp_path), "path")


def test_failed_workbook_write_preserves_existing_file_and_leaves_no_temp_file(
    tmp_path,
):
    def yield_row_then_fail():
        yield "<row/>"
        raise OSError("the task was lost")

    (tmp_path / "r.xlsx").write_text("earlier")
    with pytest.raises(OSError, match="lost"):
        write_workbook(f"{tmp_path}/r.xlsx", "S", yield_row_then_fail())
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "r.xlsx": "earlier"
    }
