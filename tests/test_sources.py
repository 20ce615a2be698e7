"""Tests for file sources. All input files, including the truncated and malformed ones, are synthetic."""

import csv
import io
import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from sparkprep.sinks.tables import write_table
from sparkprep.sources import records, workbooks
from sparkprep.sources.landing import FileLayout, dynamic_input, read_any
from sparkprep.sources.lineage import with_lineage
from sparkprep.sources.listing import list_files
from tests.samples import write_files, make_workbook
from tests.support import assert_rows, collect_rows, collect_values

TYPED_SCHEMA = "id bigint, text string, at timestamp_ntz"
SAMPLE_TIMESTAMP = datetime(2024, 3, 1, 10, 0, 7)


def test_csv_preserves_text_and_rejects_malformed_records(spark, tmp_path):
    valid_csv = f'1," a,""b""\r\nc\\",{SAMPLE_TIMESTAMP}\r\n\r\n,007 ,\n\n2,"","{SAMPLE_TIMESTAMP}"\r\n3,#,\r\n'
    malformed_csv = "1,few\n1,many,,\nx,mistyped,\n1,mistyped,2024-03-01\n"
    files = {
        "a b+%/x.CSV": "id,text,at\r\n" + valid_csv + malformed_csv,
        "header.csv": "id,text,at\n",
        "empty.csv": "",
        "x.csv.tmp": "h\n9,a,\n",
    }
    valid_df, rejected_df = records.read_csv(
        spark, write_files(tmp_path, files), TYPED_SCHEMA
    )
    expected = [
        (1, ' a,"b"\r\nc\\', SAMPLE_TIMESTAMP),
        (None, "007 ", None),
        (2, None, SAMPLE_TIMESTAMP),
        (3, "#", None),
    ]
    assert_rows(valid_df, [("a b+%/x.CSV", *row) for row in expected])
    assert (
        collect_values(rejected_df, "reason")
        == ["a value does not fit its type"] * 2 + ["wrong number of fields"] * 2
    )
    assert {"1,few", "1,many,,"} < set(collect_values(rejected_df, "record"))


def test_csv_round_trips_multiline_fields_from_stdlib_writer(spark, tmp_path):
    rng, buffer = random.Random(1), io.StringIO()
    rows = [
        ["".join(rng.choices('\r\n", a\\', k=rng.randrange(4))) for _ in "ab"]
        for _ in range(2_000)
    ]
    for row in [["a", "b"], *rows]:
        line = io.StringIO()
        csv.writer(line).writerow(row)
        buffer.write(line.getvalue()[:-2] + rng.choice(["\n", "\r\n"]))
    result_df = records.read_csv(
        spark, write_files(tmp_path, {"x.csv": buffer.getvalue()}), "a string, b string"
    ).rows
    assert_rows(
        result_df.drop("_source_file"), [(a or None, b or None) for a, b in rows]
    )


@pytest.mark.parametrize("kind", ["csv", "json", "xml", "xlsx"])
def test_files_spark_treats_as_hidden_are_read_once(spark, tmp_path, kind):
    contents = {"csv": "n\n1\n", "json": '{"n": "1"}', "xml": "<a><r><n>1</n></r></a>"}
    contents["xlsx"] = make_workbook({"S": [["n"], ["1"]]})
    names = [
        f"{stem}.{kind}"
        for stem in (
            "a",
            "_b",
            ".c",
            "_day/d",
            "v/.x y/v",
            "_k=1/e",
            "_k=2",
            "_metadata/f",
        )
    ]
    root = write_files(tmp_path, dict.fromkeys(names, contents[kind]))
    layout = FileLayout("n string", "r", sheet="S")
    valid_df, rejected_df = read_any(spark, root, layout, kind)
    assert_rows(valid_df.select("_source_file", "n"), [(name, "1") for name in names])
    assert rejected_df.isEmpty()
    file_path = f"{root}/_b.{kind}"
    assert_rows(
        read_any(spark, file_path, layout).rows.select("_source_file", "n"),
        [(file_path, "1")],
    )


def test_hidden_files_support_header_detection_and_glob_matching(spark, tmp_path):
    names = ["01/a.csv", "01/_b.csv", "_02/c.csv", "03/_d.csv"]
    root = write_files(tmp_path, {name: f"n\n{i}\n" for i, name in enumerate(names, 1)})
    assert_rows(records.read_csv(spark, f"{root}/03").rows, [("_d.csv", "4")])
    matched_df = dynamic_input(
        spark, root, "{}/*.csv", ["01", "0[1]", "_02"], "n int"
    ).rows
    assert_rows(
        matched_df.select("value", "n"),
        [("01", 1), ("01", 2), ("0[1]", 1), ("0[1]", 2), ("_02", 3)],
    )


def test_csv_records_can_be_counted_without_reading_a_column(spark, tmp_path):
    valid_df, rejected_df = records.read_csv(
        spark, write_files(tmp_path, {"x.csv": "a.b,c\r\n01,2\r\n3\r\n"})
    )
    assert (valid_df.count(), rejected_df.count()) == (1, 1)
    assert valid_df.columns == ["_source_file", "a.b", "c"] and collect_rows(
        valid_df
    ) == [("x.csv", "01", "2")]


def test_schema_inference_skips_keep_text_columns(spark, tmp_path):
    root = write_files(tmp_path, {"x.csv": "code,day,n\r\n0101,2024-03-01,7\r\n"})
    inferred_schema = records.csv_schema(spark, root, infer=True, keep_text=["code"])
    assert_rows(
        records.read_csv(spark, root, inferred_schema).rows,
        [("x.csv", "0101", date(2024, 3, 1), 7)],
    )


def test_json_rejects_only_malformed_lines(spark, tmp_path):
    valid = [
        f'{{"id": 1, "text": " \\u00e9\\n", "at": "{SAMPLE_TIMESTAMP}", "extra": [1]}}\r',
        '{"text": "", "id": null}',
        "{}",
    ]
    malformed = [
        '{"id": 2, "text": "cu',
        '{"id": "3"}',
        '{"id": 1.5}',
        '{"at": "today"}',
        '[{"id": 4}]',
        '{"id": 5} x',
        "null",
    ]
    lines = [valid[0], *malformed[:4], "", valid[1], *malformed[4:], valid[2]]
    valid_df, rejected_df = records.read_json(
        spark,
        write_files(tmp_path, {"x.Json": "\n".join(lines), "e.json": ""}),
        TYPED_SCHEMA,
    )
    assert_rows(
        valid_df.drop("_source_file"),
        [(1, " é\n", SAMPLE_TIMESTAMP), (None, "", None), (None, None, None)],
    )
    assert collect_values(rejected_df, "record") == sorted(malformed)


def test_malformed_xml_file_is_rejected_entirely(spark, tmp_path):
    body = f'<r id="1"><text> a &amp; b </text><at>{SAMPLE_TIMESTAMP}</at></r>\n'
    body += '<r id="x"><text> </text><at>no</at></r><r><text/></r>'
    document = f'<?xml version="1.0" encoding="UTF-8"?>\n<all>{body}</all>\n'
    files = {
        "good.XML": document,
        "none.xml": "<all/>",
        "cut.xml": document[:-9],
        "twice.xml": f"<all>{body}</all>" * 2,
        "empty.xml": "",
        "trailing.xml": "<all/> junk",
    }
    valid_df, rejected_df = records.read_xml(
        spark, write_files(tmp_path, files), TYPED_SCHEMA, "r", attributes=["id"]
    )
    assert_rows(
        valid_df,
        [
            ("good.XML", 1, " a & b ", SAMPLE_TIMESTAMP),
            ("good.XML", None, " ", None),
            ("good.XML", None, None, None),
        ],
    )
    assert collect_values(rejected_df, "_source_file") == [
        "cut.xml",
        "empty.xml",
        "trailing.xml",
        "twice.xml",
    ]


def test_list_files_includes_empty_hidden_and_nested_files(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    files = {
        "top.csv": "é",
        "a/_hidden.csv": "",
        "a/b/c/d/e f.csv": "xyz",
        "a/no.CSV": "",
        "a/no.csv.tmp": "",
        "dir.csv/x": "",
    }
    root = write_files(tmp_path, files)
    for name in files:
        os.utime(tmp_path / name, (0, 86_400.9))
    expected = [
        ("top.csv", "", "top.csv", 2),
        ("a/_hidden.csv", "a", "_hidden.csv", 0),
        ("a/b/c/d/e f.csv", "a/b/c/d", "e f.csv", 3),
    ]
    assert_rows(
        list_files(spark, f"file:{root}/", "*.csv"),
        [(*row, datetime(1970, 1, 2)) for row in expected],
    )
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{root}/missing")


def test_dynamic_input_opens_only_matching_files(spark, tmp_path, configure):
    matching_files = {
        "01-a/x.csv": "n\n1\n",
        "01-b/y.csv": "n\n2\n",
        "01-b/empty.csv": "",
    }
    root = write_files(
        tmp_path,
        matching_files
        | {
            "02-a/x.csv": "n\n3\n",
            "01-a/deeper/x.csv": "n\n4\n",
            "01-a/x.txt": "n\n5\n",
        },
    )
    files_df, valid_df, rejected_df = dynamic_input(
        spark, root, "{}*/*.csv", ["01", "01-a", "09"], "n int"
    )
    assert collect_values(files_df, "value") == ["01", "01", "01", "01-a"]
    assert_rows(valid_df.select("value", "n"), [("01", 1), ("01", 2), ("01-a", 1)])
    configure({"spark.sql.files.openCostInBytes": "1g"})
    assert (
        rejected_df.rdd.getNumPartitions() == 2
    ), "there is one task per file that is opened"
    assert dynamic_input(spark, root, "{}*/*.csv", ["09"], "n int").rows.isEmpty()


def test_workbook_columns_are_matched_by_trimmed_header(spark, tmp_path):
    sheet = [
        ["Extra", " Id ", None, "Name", "Name"],
        ["x", "007", "unnamed", " Ana ", "second"],
        [],
        [None, ""],
        [None, 42],
    ]
    files = {
        "a b/staff.XLSX": make_workbook({"Notes": [["Id"], ["no"]], "Staff": sheet}),
        "headless.xlsx": make_workbook({"Staff": [[], ["lost"]]}),
        "header only.xlsx": make_workbook({"Staff": [["Id"]]}),
        "other.xlsx": make_workbook({"staff": sheet}),
        "cut.xlsx": make_workbook({"Staff": sheet})[:-40],
        "torn.xlsx": make_workbook(
            {"Staff": '<row r="2"><c r="A2"><v>1</v></c></row><row>'}
        ),
        "empty.xlsx": b"",
    }
    root = write_files(tmp_path, files)
    valid_df, rejected_df = workbooks.read_workbooks(
        spark, root, "Staff", {"Name": "name", "Id": "id", "Missing": "missing"}
    )
    expected = [
        ("a b/staff.XLSX", 2, " Ana ", "007"),
        ("a b/staff.XLSX", 5, None, "42"),
        ("headless.xlsx", 2, None, None),
    ]
    assert_rows(valid_df, [(*row, None) for row in expected])
    reasons = {
        row._source_file: row.reason.split(":")[0] for row in rejected_df.collect()
    }
    assert reasons == {
        "other.xlsx": "no sheet named Staff",
        **dict.fromkeys(["cut.xlsx", "torn.xlsx", "empty.xlsx"], "unreadable"),
    }
    unmapped_result = workbooks.read_workbooks(spark, f"{root}/a b/staff.XLSX", "Staff")
    assert unmapped_result.rows.columns[2:] == ["Extra", "Id", "Name"]


def test_all_cell_types_are_read_as_strings(spark, tmp_path):
    cells = {
        '<c t="s"><v>0</v></c>': "rich text",
        '<c t="s"><v>1</v></c>': "a\rb_x0041_",
        "<c><v>1.2345678901E10</v></c>": "12345678901",
        "<c><v>0.5</v></c>": "0.5",
        '<c t="b"><v>1</v></c>': "true",
        '<c t="e"><v>#N/A</v></c>': "#N/A",
        '<c s="1"/>': None,
        '<c t="str"><f>A1</f><v>007</v></c>': "007",
        '<c s="1"><v>45352.5</v></c>': "2024-03-01 12:00:00",
        '<c s="2"><v>45352</v></c>': "2024-03-01 00:00:00",
        '<c s="3"><v>45352</v></c>': "45352",
    }
    content = make_workbook(
        {"S": f"<row>{''.join(cells)}</row>"},
        sharedStrings="<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t>a_x000D_b_x005F_x0041_</t></si>",
        styles='<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>',
    )
    result = workbooks.read_cells(
        spark, write_files(tmp_path, {"x.xlsx": content}), ["S"]
    )
    assert result.rows.first().cells == list(cells.values())


def test_union_sheets_rejects_mismatched_layouts(spark, tmp_path):
    valid_sheet = [["a", "b"], ["1", "2", "beyond"]]
    files = {
        "good.xlsx": make_workbook(
            {"In": valid_sheet, "Out": [["other", "names"], [], [None, 3]]}
        ),
        "inserted.xlsx": make_workbook(
            {"In": valid_sheet, "Out": [["a", "new", "b"], ["1", "x", "2"]]}
        ),
        "gap.xlsx": make_workbook({"In": [[None, "b"], ["1"]], "Out": valid_sheet}),
        "half.xlsx": make_workbook({"In": valid_sheet}),
    }
    valid_df, rejected_df = workbooks.union_sheets(
        spark, write_files(tmp_path, files), ["In", "Out"], ["x", "y"]
    )
    assert_rows(
        valid_df, [("good.xlsx", "In", 2, "1", "2"), ("good.xlsx", "Out", 3, None, "3")]
    )
    assert collect_values(rejected_df, "_source_file") == [
        "gap.xlsx",
        "half.xlsx",
        "inserted.xlsx",
    ]


def test_read_any_infers_format_from_extension(spark, schema, tmp_path):
    root = write_files(
        tmp_path, {"x.CSV": "id\n0\n", "x.json": '{"id": 0}', "x.csv.tmp": ""}
    )
    spark.range(1).write.parquet(f"{root}/folder")
    write_table(spark.range(1), f"{schema}.json")
    for source in (
        f"{root}/x.CSV",
        f"{root}/x.json",
        f"{root}/folder",
        f"{schema}.json",
    ):
        valid_df, rejected_df = read_any(spark, source, FileLayout(schema="id bigint"))
        assert (
            collect_rows(valid_df.select("id", F.col("_source_file").isNotNull()))
            == [(0, True)]
            and rejected_df.isEmpty()
        )
    with pytest.raises(ValueError, match="what kind of file"):
        read_any(spark, f"{root}/x.csv.tmp")
    with pytest.raises(ValueError, match="needs a layout with sheet"):
        read_any(spark, f"{root}/x.xlsx")


def test_lineage_is_stable_across_evaluations(spark):
    df = with_lineage(spark.range(2), "batch", source="somewhere")
    assert df.columns == ["id", "_source_file", "_batch_id", "_ingested_at"]
    assert df.collect() == df.collect() and df.drop("id").distinct().count() == 1
