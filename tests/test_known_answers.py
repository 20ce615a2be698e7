"""Test the built-in queries on small synthetic tables against hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sparkprep.audit.hits import count_hits_per_control_row
from sparkprep.operators.parse import parse_dates
from sparkprep.queries import (
    combining,
    parsing,
    preparation,
    reporting,
    summaries,
    validation,
)
from tests.samples import END, make_access_log, make_roster
from tests.support import assert_rows, data_dir, collect_values

TERMINATED_STATUS = "DESLIGADO COMPLETAMENTE"
ANA = dict(full_name="Ana", title="DIRETORA", access_status="ATIVO")


@pytest.fixture
def folder_with(spark, table, tmp_path):
    """Return a factory that writes Parquet tables with the sample schemas, filling omitted columns with null."""

    def write(**tables):
        for name, rows in tables.items():
            schema = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
            table([map(row.get, schema.names) for row in rows], schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write


def test_parse_dates_distinguishes_blank_from_unparseable(table):
    valid = ["1/2/2024", " 01-02-2024 ", "2024-02-01", "2024-02-01 23:59:59"]
    invalid = [
        "31/02/2024",
        "a confirmar",
        "1/2-2024",
        "1/2/24",
        "2024-2-1",
        "01/01/0000",
        "2024-02-01 24:00:00",
    ]
    invalid += ["\t", "2024-02-01\n", "١/٢/٢٠٢٤"]
    expected = [(text, date(2024, 2, 1), "parsed") for text in valid]
    expected += [(text, None, "blank") for text in (None, "", " ")]
    expected += [(text, None, "unreadable") for text in invalid]
    df = table([row[:1] for row in expected], "text string")
    assert_rows(parse_dates(df, "text", "day", "outcome"), expected)
    month_first = parse_dates(df, "text", "day", "outcome", ["M/d/yyyy"]).dropna()
    assert collect_values(month_first, "day") == [date(2024, 1, 2)]


def test_date_math(spark, folder_with):
    cases = [
        ("04/09/2023", "2024-01-14 00:00:00", 132, None),
        ("2024-03-09 00:00:00", " ", 10, None),
        ("09/03/2024", "a confirmar", None, "unreadable leaving date"),
        ("09/03/2024", "08/03/2024", None, "left before hired"),
        ("20/03/2024", None, None, "not hired yet"),
        (None, None, None, "no hiring date"),
    ]
    roster = [
        dict(hired_on=hired_on, left_on=left_on) for hired_on, left_on, *_ in cases
    ]
    result = parsing.date_math(spark, folder_with(roster=roster))
    assert_rows(
        result.select("days_employed", "date_problem"), [case[2:] for case in cases]
    )


def test_finds_post_termination_lookups(spark, folder_with):
    terminations = [
        ("ISO", "2024-01-14 00:00:00"),
        ("plain", "14/01/2024"),
        ("unsure", "a confirmar"),
        ("back", "14/01/2024"),
    ]
    roster = [
        dict(login=login, left_on=left_on, access_status=TERMINATED_STATUS)
        for login, left_on in terminations
    ] + [dict(login="back")]
    log = [
        dict(seq=day, actor=login.title(), date_text=f"{day}/01/2024")
        for login, _ in terminations
        for day in (14, 15)
    ]
    result = combining.lookups_after_leaving(
        spark, folder_with(access_log=log, roster=roster)
    )
    assert_rows(result.select("seq", "actor"), [(15, "Iso"), (15, "Plain")])


def test_lookups_without_session(spark, folder_with):
    log = [
        dict(seq=seq, actor=actor, date_text=f"0{seq}/03/2024")
        for seq, actor in enumerate(["u", "u", None], 1)
    ]
    sessions = [dict(session_id=1, actor="u", started_at=datetime(2024, 3, 1, 23, 59))]
    result = combining.lookups_without_session(
        spark, folder_with(access_log=log, terminal_sessions=sessions)
    )
    assert collect_values(result, "seq") == [2, 3]


def test_report_names_and_empty_marker(spark, folder_with):
    folder = folder_with(
        access_log=[dict(seq=1, subject_name="ANA", date_text="05/03/2024")] * 2,
        roster=[ANA],
    )
    expected = (
        date(2024, 3, 5),
        2,
        "2024/Março/05-03-2024.xlsx",
        "Monitoramento05_03_2024",
    )
    assert_rows(reporting.report_names(spark, folder), [expected])
    assert_rows(
        reporting.with_empty_marker(spark, folder),
        [(None, None, None, None, "Sem registro")],
    )


def test_legacy_extract_comparison_and_field_selection(spark, folder_with):
    row = dict(
        seq=1,
        actor="u",
        date_text="01/02/2024",
        loaded_at=datetime(2024, 2, 1, 9),
        flag=1,
        note="private",
    )
    folder = folder_with(
        access_log=[row, row | dict(seq=2)],
        legacy_extract=[row | dict(actor="U", export_batch="b")],
    )
    assert_rows(validation.compare_counts(spark, folder), [(1, 2, 1, False)])
    differences = [
        (1, "actor", "U", "only_expected", 1),
        (1, "actor", "u", "only_actual", 1),
    ]
    assert_rows(validation.compare_values(spark, folder), differences)
    expected_row = (
        "b",
        1,
        "U",
        None,
        None,
        None,
        "01/02/2024",
        None,
        date(2024, 2, 1),
        None,
        1,
    )
    assert_rows(preparation.select_fields(spark, folder), [expected_row])


def test_run_windows_and_error_counts_per_source_file(spark, folder_with):
    days = ["29/02/2024", "01/03/2024", "18/03/2024", "01/04/2024", "1/3/2024"]
    load_metadata = dict(file_name="f", loaded_at=datetime(2024, 3, 19))
    log = [
        load_metadata
        | dict(seq=n, date_text=day, actor="u" * (n % 2), subject_id="1#"[:n])
        for n, day in enumerate(days)
    ]
    folder = folder_with(access_log=log)
    expected = [
        ("date_range", 2),
        ("recent", 2),
        ("recent", 3),
        ("current_month", 1),
        ("current_month", 2),
    ]
    assert_rows(preparation.run_windows(spark, folder).drop("lookup_date"), expected)
    assert_rows(summaries.count_where(spark, folder), [("f", 5, 1, 2, 3, 3)])


def test_bulk_session_filter_and_distinct_location_counts(spark, folder_with):
    columns = (
        "session_id",
        "actor",
        "keystrokes",
        "bytes_sent",
        "branch_id",
        "workstation",
    )
    rows = [(1, "u", 2, 2_001, 7, "a"), (2, "u", 2, 2_000, 7, "b")]
    rows += [(3, "u", None, 9_999, None, ""), (4, None, 0, 5, 8, None)]
    folder = folder_with(terminal_sessions=[dict(zip(columns, row)) for row in rows])
    tagged_sessions = preparation.filter_rows(spark, folder).select(
        "session_id", "side"
    )
    assert_rows(
        tagged_sessions, [(1, "bulk"), (2, "other"), (3, "other"), (4, "other")]
    )
    assert_rows(summaries.count_distinct(spark, folder), [("u", 1, 3), (None, 1, 0)])


def test_count_hits_handles_large_control_table(spark):
    prefix = F.element_at(
        F.lit(["dir", "MEMBRO DO", "", "none"]), (F.col("id") % 4 + 1).cast("int")
    )
    control = (
        spark.range(2_000)
        .select("id", prefix, F.lit(END), F.lit(END))
        .toDF("label", "prefix", "start", "end")
    )
    counts_by_prefix = {0: (3, 2), 1: (1, 1), 2: (6, 3)}
    expected = [
        (label, END, *counts_by_prefix[label % 4])
        for label in range(2_000)
        if label % 4 < 3
    ]
    assert_rows(
        count_hits_per_control_row(make_access_log(spark), make_roster(spark), control),
        expected,
    )
