import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sparkprep.audit.store import (
    AuditTables,
    quarantine_bad_dates,
    write_silver_watchlist,
)
from sparkprep.cli import main
from sparkprep.plans import daily_audit
from sparkprep.plans.alerting import backfill_alerts
from sparkprep.plans.daily_audit import AuditRun, resume_audit, run_audit
from sparkprep.plans.detailed_audit import run_detailed_audit
from sparkprep.plans.prices import monthly_price_indices, run_price_summary
from sparkprep.plans.repeat_audit import run_repeat_audit
from sparkprep.quality.rules import QualityError
from sparkprep.sinks.tables import write_table
from tests import brute_force
from tests.samples import (
    CLEAN_LOOKUPS,
    END,
    LOOKUPS,
    STAFF,
    START,
    make_access_log,
    write_files,
    make_roster,
    make_workbook,
)
from tests.support import (
    assert_rows,
    data_dir,
    capture_plans,
    collect_rows,
    collect_values,
)

QUOTE_HEADER = "quote_id,product_id,outlet_id,area,category,class_code,quoted_on,price_text,quantity,quote_status\n"


@pytest.fixture
def tables(schema):
    return AuditTables.in_schemas(schema)


@pytest.fixture
def new_run(spark, schema, tables, tmp_path):
    """Return a factory that writes the log and roster source tables and builds an AuditRun for them."""

    def build(lookups, **options):
        write_table(make_access_log(spark, lookups), f"{schema}.log")
        write_table(make_roster(spark), f"{schema}.roster")
        return AuditRun(
            f"{schema}.log",
            f"{schema}.roster",
            tables,
            end=END,
            report_folder=f"{tmp_path}/out",
            **options,
        )

    return build


@pytest.fixture
def command(spark, schema):
    return lambda job, options="": main(
        [job, "--schema", schema, *options.split()], spark
    )


def read_report_rows(path):
    (sheet,) = brute_force.workbook_cells(path.read_bytes()).values()
    return [list(cells.values()) for cells in sheet.values()]


def get_stage_outcomes(spark, run):
    run_log = (
        spark.table(run.tables.runs)
        .filter(f"run_id = '{run.run_id}'")
        .orderBy("recorded_at", "stage")
    )
    return [(row.stage, row.outcome) for row in run_log.collect()]


def test_clean_run_with_excel_roster_passes_and_reconciles_with_own_report(
    spark, new_run, tables, command, tmp_path
):
    run = new_run(CLEAN_LOOKUPS)
    sheet = [
        ["Nome", " Cargo", "Status IGI", "Status FA"],
        *([*person, "ATIVO"] for person in STAFF),
    ]
    write_files(tmp_path, {"staff.xlsx": make_workbook({"INDEX": sheet})})
    command(
        "daily-audit",
        f"--log {run.log} --roster {tmp_path}/staff.xlsx --end {END} --report-folder {tmp_path}/old",
    )
    report = tmp_path / "old/2024/Março/2024-02-29_2024-03-01.xlsx"
    header, *rows = read_report_rows(report)
    assert (len(header), header[0], header[-1], len(rows)) == (
        14,
        "lookup_date",
        "Chave cons.",
        4,
    )

    run_audit(spark, replace(run, baseline=str(report)))
    assert collect_values(spark.table(tables.hits), "seq") == [1, 2, 3, 6]
    assert spark.table(tables.checks).filter("NOT passed").isEmpty()
    assert "baseline_overall" in collect_values(
        spark.table(tables.checks), "check_name"
    )
    assert collect_values(spark.table(tables.profiles), "hits") == [4, 4]
    assert sorted(get_stage_outcomes(spark, run)) == sorted(
        (stage, "succeeded") for stage in [*daily_audit.STAGES, "run"]
    )
    lineage = spark.table(tables.roster).select("_source_file", "_batch_id").distinct()
    assert collect_rows(lineage) == [(run.roster, run.run_id)]
    assert all(
        spark.catalog.getTable(name).description
        for name in (tables.roster, tables.log, tables.watchlist, tables.hits)
    )

    for _ in range(2):
        command("alert", f"--run-date {END}")
    outbox = backfill_alerts(
        spark.table(tables.hits),
        tables,
        date(2024, 2, 1),
        date(2024, 3, 9),
        threshold=1,
    )
    assert_rows(
        outbox.select("subject_line", "hits"),
        [("Monitoramento01_03_2024", 4), ("Monitoramento02_03_2024", 3)],
    )


def test_enforced_quality_check_stops_run_and_logs_failure(spark, new_run, tables):
    run = new_run(LOOKUPS)
    with pytest.raises(QualityError, match="bad_dates"):
        run_audit(spark, run)
    assert get_stage_outcomes(spark, run) == [
        ("bronze", "succeeded"),
        ("run", "failed"),
        ("silver", "failed"),
    ]
    assert collect_values(spark.table(tables.bad_dates), "seq") == [
        12
    ] and not spark.catalog.tableExists(tables.hits)
    with pytest.raises(RuntimeError, match="silver has not been completed"):
        daily_audit.gold(spark, run)

    assert resume_audit(spark, replace(run, enforce=False)) == [
        "silver",
        "gold",
        "report",
        "validation",
    ]
    assert collect_values(spark.table(tables.hits), "seq") == [1, 2, 3, 6, 10, 10]
    failed_checks = spark.table(tables.checks).filter(
        "stage = 'validation' AND NOT passed"
    )
    assert_rows(
        failed_checks.select("check_name", "violations"),
        [("single_match", 2), ("unique_seq", 1)],
    )
    assert resume_audit(spark, run) == []


def test_partial_run_resumes_from_silver_and_preserves_history(spark, new_run, tables):
    first_run = new_run(CLEAN_LOOKUPS)
    run_audit(spark, first_run, ["bronze", "silver", "gold"])
    second_run = replace(
        first_run, start=END, end=date(2024, 3, 2), run_id="second", report_folder=None
    )
    run_audit(spark, second_run, ["bronze", "silver"])
    assert collect_values(spark.table(tables.hits), "seq") == [1, 2, 3, 6]
    with pytest.raises(RuntimeError, match="silver has not been completed"):
        daily_audit.gold(spark, first_run)

    run_without_sources = replace(second_run, log="gone.log", roster="gone.roster")
    assert resume_audit(spark, run_without_sources)[0] == "gold"
    assert collect_values(spark.table(tables.hits), "seq") == [1, 2, 3, 6, 16]


def test_silver_rereads_only_tables_needed_for_quality_checks(
    spark, new_run, tables, monkeypatch
):
    run = new_run(LOOKUPS, enforce=False)
    write_table(make_roster(spark), tables.roster)
    plans_per_action = [
        capture_plans(monkeypatch, type(spark.range(0)), action)
        for action in ("count", "isEmpty", "toArrow")
    ]
    daily_audit.silver(spark, run)
    plan_text = "".join(plan for plans in plans_per_action for plan in plans)
    scanned_tables = re.findall(
        r"^\(\d+\) Scan parquet spark_catalog\.(\S+)", plan_text, re.MULTILINE
    )
    assert sorted(scanned_tables) == [tables.bad_dates, tables.watchlist]
    assert_rows(
        spark.table(tables.checks)
        .filter("NOT passed")
        .select("check_name", "violations"),
        [("bad_dates", 1)],
    )


def test_silver_warns_on_bad_dates_and_empty_watchlist(spark, tables, caplog):
    assert quarantine_bad_dates(make_access_log(spark, []), tables, "first").isEmpty()
    dirty_log = make_access_log(
        spark,
        [*[(1, None, None, None)] * 2, (2, "u", "x", ""), (3, "u", "x", "01/03/2024")],
    )
    assert collect_values(quarantine_bad_dates(dirty_log, tables, "second"), "seq") == [
        1,
        1,
        2,
    ]
    for staff, expected_count in (
        ([], 0),
        ([(None, "DIR", None)] * 2, 2),
        ([("Ivo Cruz", None, None)], 0),
    ):
        assert (
            write_silver_watchlist(make_roster(spark, staff), tables).count()
            == expected_count
        )
    assert [
        record.getMessage()
        for record in caplog.records
        if record.name == "sparkprep.audit.store"
    ] == [
        f"3 newly loaded log rows have a bad date; see {tables.bad_dates}",
        *["the watchlist is empty, so the audit can find nothing"] * 2,
    ]


def test_bad_date_loaded_before_cutoff_does_not_fail_run(spark, new_run, tables):
    run = new_run([], loaded_since=START)
    old_timestamp = F.lit("2020-01-01").cast("timestamp_ntz")
    write_table(
        make_access_log(spark).withColumn(
            "loaded_at", F.when(F.col("seq") == 12, old_timestamp)
        ),
        run.log,
    )
    run_audit(spark, run, ["bronze", "silver"])
    assert (
        spark.table(tables.bad_dates).isEmpty()
        and spark.table(tables.log).count() == 13
    )


def test_loaded_since_does_not_affect_gold(spark, new_run, tables):
    run_audit(
        spark,
        new_run(CLEAN_LOOKUPS, loaded_since=date(2030, 1, 1)),
        ["bronze", "silver", "gold"],
    )
    assert collect_values(spark.table(tables.hits), "seq") == [1, 2, 3, 6]


def test_later_run_skips_old_rows_and_ignores_old_bad_dates(
    spark, new_run, tables, tmp_path
):
    def write_log_file(file_name, lookups, load_date):
        arrow_table = (
            make_access_log(spark, lookups)
            .withColumn("loaded_at", F.lit(load_date).cast("timestamp_ntz"))
            .toArrow()
        )
        pq.write_table(arrow_table, tmp_path / "log" / file_name)

    (tmp_path / "log").mkdir()
    write_log_file(
        "old.parquet",
        [(1, "u1", "Ana Lima", "30/01/2024"), (2, "u1", "Ana Lima", "32/01/2024")],
        "2024-01-31",
    )
    first_run = replace(
        new_run([], enforce=False),
        log=f"{tmp_path}/log",
        start=date(2024, 1, 30),
        end=date(2024, 1, 31),
    )
    run_audit(spark, first_run, ["bronze", "silver", "gold"])

    # Corrupt the old file's data pages so that reading any row would fail. The footer statistics stay intact.
    content = (tmp_path / "log/old.parquet").read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    (tmp_path / "log/old.parquet").write_bytes(
        content[:4].ljust(len(content) - len(footer), b"\xff") + footer
    )
    write_log_file(
        "new.parquet",
        [
            (seq, "u1", "Ana Lima" if seq == 3 else "x", "01/03/2024")
            for seq in range(3, 99)
        ],
        END,
    )
    run_audit(
        spark, replace(first_run, start=START, end=END, enforce=True, run_id="second")
    )
    assert collect_values(spark.table(tables.hits), "seq") == [1, 3]
    assert collect_values(spark.table(tables.bad_dates), "seq") == [2]


def test_audits_split_reports_at_row_limit_in_shared_folder(
    spark, new_run, tables, tmp_path, leftovers
):
    run = new_run(
        [(seq, "u1", "Ana Lima", "01/03/2024") for seq in range(1, 8)], workbook_rows=3
    )
    sources = spark.table(run.log), spark.table(run.roster)
    run_audit(spark, run, ["bronze", "silver", "gold", "report"])
    run_repeat_audit(*sources, tables, END, run.report_folder, workbook_rows=3)
    assert not leftovers()
    run_detailed_audit(*sources, tables, END, run.report_folder, workbook_rows=3)

    def read_seqs(path):
        header, *rows = read_report_rows(path)
        return [int(row[header.index("seq")]) for row in rows]

    def build_expected_files(stem, *contents):
        names = [
            stem,
            *(
                f"{stem}_part-{part}-of-{len(contents)}"
                for part in range(2, len(contents) + 1)
            ),
        ]
        return {f"{name}.xlsx": content for name, content in zip(names, contents)}

    detailed = build_expected_files("2024/Março/01-03-2024", [1, 2, 3], [4, 5, 6], [7])
    daily = build_expected_files("2024/Março/2024-02-29_2024-03-01", *detailed.values())
    actual = {
        str(path.relative_to(run.report_folder)): read_seqs(path)
        for path in tmp_path.rglob("*.xlsx")
    }
    assert actual == detailed | daily | build_expected_files(
        "repeats/2024/Março/01-03-2024", [2, 3, 4], [5, 6, 7]
    )
    messages = spark.table(tables.messages).collect()
    assert {
        msg.report_path: list(map(int, re.findall("<tr><td>([0-9]+)", msg.body)))
        for msg in messages
    } == detailed


def test_workbook_write_error_fails_report_stage_even_without_enforcement(
    spark, new_run, tmp_path
):
    run = new_run(CLEAN_LOOKUPS, enforce=False)
    write_files(tmp_path, {"out": "a file where the folder should be"})
    with pytest.raises(PythonException):
        run_audit(spark, run)
    assert get_stage_outcomes(spark, run)[-2:] == [
        ("report", "failed"),
        ("run", "failed"),
    ]


def test_bronze_ingests_csv_roster_with_spreadsheet_headers(
    spark, new_run, tables, tmp_path
):
    write_files(
        tmp_path,
        {"staff.csv": "Matricula,Nome ,Status FA\r\n007,Ana Lima,DESLIGADO\r\ncut\r\n"},
    )
    with pytest.raises(QualityError, match="nobody_active"):
        daily_audit.bronze(
            spark, replace(new_run(LOOKUPS), roster=f"{tmp_path}/staff.csv")
        )
    assert_rows(
        spark.table(tables.roster).select("full_name", "employee_no", "title"),
        [("Ana Lima", "007", None)],
    )
    assert collect_values(spark.table(tables.rejected_roster), "record") == ["cut"]


def test_detailed_audit_writes_report_or_empty_marker_and_one_message_per_date(
    spark, new_run, tables, command, tmp_path
):
    run = new_run(LOOKUPS)
    for day in (END, END, "2024-04-02"):
        command(
            "detailed-audit",
            f"--log {run.log} --roster {run.roster} --run-date {day} --report-folder {tmp_path}",
        )
    header, *rows = read_report_rows(tmp_path / "2024/Março/01-03-2024.xlsx")
    assert len(header) == 22 and [int(row[0]) for row in rows] == [
        2,
        3,
        4,
        6,
        10,
        10,
        16,
    ]
    assert read_report_rows(tmp_path / "2024/Abril/02-04-2024.xlsx") == [
        ["LOG"],
        ["Sem registro"],
    ]
    hits_msg, no_hits_msg = spark.table(tables.messages).orderBy("run_date").collect()
    assert (hits_msg.subject_line, hits_msg.report_path) == (
        "Monitoramento01_03_2024",
        "2024/Março/01-03-2024.xlsx",
    )
    assert (
        hits_msg.body.count("<tr>") == 8 and "<td>Sem registro</td>" in no_hits_msg.body
    )


def test_repeat_audit_leaves_older_dates_unchanged_without_full_history(
    spark, new_run, tables, command, tmp_path
):
    run = new_run([*LOOKUPS, (17, "u3", "Ana Lima", "28/02/2024")])
    options = f"--log {run.log} --roster {run.roster} --run-date {END} --report-folder {tmp_path}"
    for extra_options, expected in (
        ("", [3]),
        (" --full-history", [3, 17]),
        ("", [3, 17]),
    ):
        command("repeat-audit", options + extra_options)
        assert collect_values(spark.table(tables.repeat_hits), "seq") == expected
        assert (
            len(read_report_rows(tmp_path / "repeats/2024/Março/01-03-2024.xlsx")) == 2
        )
    assert collect_values(spark.table(tables.repeats), "seq") == [3, 14]


def test_price_summary_appends_to_bronze_and_deduplicates_to_latest_quote(
    spark, schema, command, tmp_path
):
    input_files = {
        "first/a.csv": "1,1,1,N,food,0101,2024-03-01,0.10,3,OK\n" * 2
        + "2,1,2,N,food,0101,2024-03-01,9.00,,OK\n",
        "second/b.csv": "2,1,2,N,food,0101,2024-03-01,0.20,1,OK\n9000000000,1,,N,food,#,2024-03-01,5,1,\n",
        "third/c.csv": "cut\n",
    }
    write_files(
        tmp_path, {name: QUOTE_HEADER + text for name, text in input_files.items()}
    )
    command("price-summary", f"--folder {tmp_path}/first")
    gold = run_price_summary(spark, f"{tmp_path}/second", schema)
    assert_rows(gold, [("N", "food", END, 2, 2, Decimal("0.50"), 0.15)])
    assert spark.table(f"{schema}.bronze_quotes").count() == 5
    assert collect_values(spark.table(f"{schema}.silver_quotes"), "class_code") == [
        "0101",
        "0101",
    ]
    assert gold.schema["total_value"].metadata["comment"]
    with pytest.raises(QualityError, match="bronze_complete"):
        run_price_summary(spark, f"{tmp_path}/third", schema)


def test_indices_compare_only_items_sold_in_consecutive_months(table):
    def make_quote(quote_id, product_id, month, price, quantity):
        return (
            quote_id,
            product_id,
            1,
            "N",
            "food",
            date(2024, month, 9),
            price,
            quantity,
        )

    rows = [
        make_quote(1, 1, 1, "1.00", 1),
        *[make_quote(2, 1, 1, "3.00", 1)] * 2,
        make_quote(3, 1, 2, "3.00", 7),
        make_quote(4, 1, 2, "0", 9),
    ]
    rows += [
        make_quote(5, 2, 1, "1.00", 1),
        make_quote(6, 2, 3, "9.00", 1),
        make_quote(7, None, 1, "1", 1),
        make_quote(8, None, 2, "9", 1),
    ]
    schema_ddl = (
        "quote_id int, product_id int, outlet_id int, area string, category string, "
        "quoted_on date, price_text string, quantity int"
    )
    levels = [("N", "food"), ("N", None), (None, "food"), (None, None)]
    assert_rows(
        monthly_price_indices(table(rows, schema_ddl)),
        [(date(2024, 2, 1), *level, 1, 1.5, 1.5, 1.5) for level in levels],
    )


def test_reconcile_command_exits_with_failed_check_names(spark, schema, leftovers):
    write_table(spark.range(2), f"{schema}.old")
    write_table(spark.range(3), f"{schema}.new")
    with pytest.raises(
        SystemExit, match="row_count, numeric_aggregations, row_diff, overall"
    ):
        main(
            f"reconcile --table {schema}.new --baseline {schema}.old --keys id".split(),
            spark,
        )
    assert not leftovers()


def test_batch_merge_and_change_stream_produce_same_tables(
    spark, schema, command, tmp_path
):
    folder = data_dir("sf0.001")
    command(
        "merge-roster",
        f"--snapshot {folder}/roster.parquet --changes {folder}/roster_changes.parquet",
    )
    batch_rows = [
        collect_rows(spark.table(f"{schema}.{name}"))
        for name in ("current_roster", "rejected_changes")
    ]
    spark.read.parquet(f"{folder}/roster_changes.parquet").write.parquet(
        f"{tmp_path}/feed"
    )
    command(
        "stream", f"roster --folder {tmp_path}/feed --checkpoint {tmp_path}/progress"
    )
    assert [
        collect_rows(spark.table(f"{schema}.{name}"))
        for name in ("current_roster", "rejected_changes")
    ] == batch_rows


def test_start_date_defaults_to_day_before_end_date(tables):
    assert AuditRun("log", "roster", tables, end=END).start == START
