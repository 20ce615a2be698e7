"""Tests for incremental jobs and for cutover validation against a legacy system's output."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkprep.audit.hits import find_watchlist_hits
from sparkprep.audit.reports import deliver_report
from sparkprep.audit.store import AuditTables
from sparkprep.filesystem import get_absolute_path
from sparkprep.plans import log_merge
from sparkprep.plans.cutover import validate_cutover
from sparkprep.plans.daily_audit import AuditRun
from sparkprep.plans.incremental_audit import run_incremental_audit
from sparkprep.plans.log_merge import merge_corrections, initialize_log
from sparkprep.quality.rules import QualityError
from sparkprep.sinks import merge
from sparkprep.sinks.tables import write_table
from tests.samples import (
    CLEAN_LOOKUPS,
    END,
    START,
    make_access_log,
    write_files,
    make_roster,
)
from tests.support import (
    assert_rows,
    get_physical_plan,
    capture_plans,
    collect_rows,
    collect_values,
)

CORRECTIONS_SCHEMA = "seq bigint, actor string, flag bigint"


def crash(*_):
    raise OSError("crash")


def test_incremental_audit_processes_rows_once_despite_late_data_and_failure(
    spark, schema, monkeypatch, leftovers
):
    def make_batch(load_date, *lookups):
        return make_access_log(spark, list(lookups)).withColumn(
            "loaded_at", F.lit(load_date).cast("timestamp_ntz")
        )

    initial_df = make_batch(END, (5, "u1", "Ana Lima", "01/03/2024")).union(
        make_batch(None, (90, "u1", "Ana Lima", "bad"))
    )
    late_df = make_batch(date(2024, 3, 9), (1, "u2", "Gil Rocha", "29/02/2024"))
    same_ts_df = make_batch(END, (6, "u3", "Nobody", "01/03/2024"))
    null_ts_df = make_batch(None, (91, "u3", "x", None))
    full_df = initial_df.union(late_df).union(same_ts_df).union(null_ts_df)

    run_incremental_audit(initial_df, make_roster(spark), schema)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="crash"):
        patched.setattr("sparkprep.audit.progress.Progress.save", crash)
        run_incremental_audit(initial_df.union(late_df), make_roster(spark), schema)
    for _ in range(2):
        runs = run_incremental_audit(full_df, make_roster(spark), schema)

    expected = [
        (1, 2, 1, 1, 1, 1, END, END, 1),
        (2, 3, 1, 2, 1, 1, START, START, 3),
        (3, 0, 0, 0, 0, 0, None, None, 3),
    ]
    assert_rows(runs, expected)
    assert collect_values(spark.table(f"{schema}.incremental_hits"), "seq") == [1, 1, 5]
    assert collect_values(spark.table(f"{schema}.incremental_bad_dates"), "seq") == [
        90,
        91,
    ]
    _, second_message = (
        spark.table(f"{schema}.incremental_outbox").orderBy("run_no").collect()
    )
    assert (
        "2 new" in second_message.subject_line
        and "<td>2</td><td>1</td><td>1</td><td>2024-02-29</td>" in second_message.body
    )
    assert not leftovers()


@pytest.fixture
def stored_log(spark, schema):
    initialize_log(
        make_access_log(
            spark, [(seq, "u", "x", "01/03/2024") for seq in [0, *range(0, 80, 2)]]
        ),
        f"{schema}.log",
    )
    return f"{schema}.log"


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, schema, table, stored_log, leftovers
):
    rows = [
        (2, None, 1),
        (2, None, 1),
        (3, "new", 0),
        (40, "u", 1),
        (60, "a", 1),
        (60, "b", 1),
        (70, "u", 2**31),
    ]
    changes = table([*rows, (None, "u", 1)], CORRECTIONS_SCHEMA)
    files = [set(spark.table(stored_log).inputFiles())]
    for _ in range(2):
        merged = merge_corrections(changes, stored_log, f"{schema}.rejected")
        files.append(set(merged.inputFiles()))
        changed = merged.filter("outcome != 'unchanged'").select(
            "seq", "actor", "subject_name", "outcome"
        )
        assert (
            collect_rows(changed)
            == [(2, None, "x", "updated"), (3, "new", None, "inserted")]
            and merged.count() == 41
        )
    assert len(files[0]) >= 8 and len(files[0] - files[1]) == 1 and files[1] == files[2]
    reasons = [
        (None, "no seq"),
        *[(60, "another change has this seq")] * 2,
        (70, "flag does not fit"),
    ]
    assert_rows(spark.table(f"{schema}.rejected").select("seq", "reason"), reasons)
    assert not leftovers()


def test_merge_scans_stored_log_once_for_comparison(
    schema, table, stored_log, monkeypatch
):
    changes = table([(2, "changed", 1), (3, "new", 0)], CORRECTIONS_SCHEMA)
    collect_plans, count_plans = (
        capture_plans(monkeypatch, type(changes), action)
        for action in ("collect", "count")
    )
    materialize_plans = capture_plans(monkeypatch, merge, "materialize")
    merge_corrections(changes, stored_log, f"{schema}.rejected")
    scan = f"Scan parquet spark_catalog.{stored_log}"
    assert (
        sum(scan in plan for plan in [*collect_plans, *count_plans, *materialize_plans])
        == 1
    )


def test_validate_corrections_does_not_recompute_conflict_counts(table):
    accepted, rejected = log_merge.validate_corrections(
        table([(1, "a", 1), (1, "b", 1), (2, "a", 1)], CORRECTIONS_SCHEMA)
    )
    assert "Aggregate" not in get_physical_plan(accepted) + get_physical_plan(rejected)
    assert collect_values(accepted, "seq") == [2] and collect_values(
        rejected, "seq"
    ) == [1, 1]


def test_merge_handles_duplicate_and_null_keys_in_stored_log(
    spark, schema, table, any_size
):
    log_table = f"{schema}.log"
    rejected_table = f"{schema}.rejected"
    existing_rows = [(1, "a"), (1, "b"), (None, "c"), (2, None), (2, None), (3, "")]
    initialize_log(make_access_log(spark, existing_rows), log_table)
    assert (
        merge_corrections(
            table([], CORRECTIONS_SCHEMA), log_table, rejected_table
        ).count()
        == 5
    )
    changes = [
        (1, "a", 1),
        (2, "", 1),
        (3, "", 1),
        (None, "d", 1),
        (90, None, None),
        (91, "new", 1),
    ]
    merge_corrections(table(changes, CORRECTIONS_SCHEMA), log_table, rejected_table)
    merged = merge_corrections(
        table([(91, "newer", 1)], CORRECTIONS_SCHEMA), log_table, rejected_table
    )
    expected = [
        *[(1, "a", "updated")] * 2,
        (None, "c", "unchanged"),
        (2, "", "updated"),
        (3, "", "unchanged"),
    ]
    expected += [(90, None, "inserted"), (91, "newer", "inserted")]
    assert_rows(merged.select("seq", "actor", "outcome"), expected)


def test_merge_recovers_from_interrupted_partition_replacement(
    spark, schema, table, stored_log, monkeypatch
):
    def delete_partition_and_crash(*_):
        for path in spark.table(stored_log).inputFiles():
            if "_part=0/" in path:
                Path(get_absolute_path(path)).unlink()
        crash()

    changes = table([(2, "changed", 1)], CORRECTIONS_SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="crash"):
        patched.setattr(
            "sparkprep.sinks.merge.replace_partitions", delete_partition_and_crash
        )
        merge_corrections(changes, stored_log, f"{schema}.rejected")
    merged = merge_corrections(changes, stored_log, f"{schema}.rejected")
    assert_rows(
        merged.select("seq", "actor"),
        [(seq, "changed" if seq == 2 else "u") for seq in range(0, 80, 2)],
    )


def test_merge_steps_shuffle_before_sorting_or_aggregating(
    spark, schema, table, monkeypatch
):
    first_operators = []

    def spy_on(module, name):
        original = getattr(module, name)

        def wrapper(df, *args):
            first_operators.append(
                re.findall(
                    r"^\(\d+\) (Exchange|Sort|HashAggregate)",
                    get_physical_plan(df),
                    re.MULTILINE,
                )[:1]
            )
            return original(df, *args)

        monkeypatch.setattr(module, name, wrapper)

    for step in (
        (log_merge, "store_in_parts"),
        (log_merge, "materialize"),
        (merge, "replace_partitions"),
    ):
        spy_on(*step)
    initialize_log(
        make_access_log(
            spark, [(seq, "u", "x", "01/03/2024") for seq in range(0, 80, 2)]
        ),
        f"{schema}.log",
    )
    merged = merge_corrections(
        table([(3, "new", 0), (1, "new", 0)], CORRECTIONS_SCHEMA),
        f"{schema}.log",
        f"{schema}.bad",
    )
    assert first_operators == [["Exchange"]] * 3
    seqs_per_file = [
        pq.ParquetFile(get_absolute_path(path)).read()["seq"].to_pylist()
        for path in merged.inputFiles()
    ]
    assert [seq for seqs in sorted(seqs_per_file) for seq in seqs] == sorted(
        [1, 3, *range(0, 80, 2)]
    )


def test_cutover_requires_all_workbooks_and_fails_on_missing_row(
    spark, schema, tmp_path, leftovers
):
    log = write_table(make_access_log(spark, CLEAN_LOOKUPS), f"{schema}.log")
    roster = write_table(make_roster(spark), f"{schema}.roster")
    run = AuditRun(
        f"{schema}.log",
        f"{schema}.roster",
        AuditTables.in_schemas(schema),
        END,
        date(2024, 3, 3),
    )

    def write_legacy_report(day, omit_seq=0):
        hits = find_watchlist_hits(log.filter(log.seq != omit_seq), roster, day, day)
        deliver_report(hits, str(tmp_path), F.lit(f"{day:%d-%m-%Y}.xlsx"))

    write_legacy_report(END, omit_seq=3)
    write_legacy_report(date(2024, 3, 2))
    with pytest.raises(FileNotFoundError, match="2024-03-03"):
        validate_cutover(spark, run, str(tmp_path))
    write_files(tmp_path, {"03-03-2024.xlsx": "made up for the test, and no workbook"})
    with pytest.raises(ValueError, match="03-03-2024.xlsx cannot be read"):
        validate_cutover(spark, run, str(tmp_path))
    write_legacy_report(run.end)
    with pytest.raises(QualityError, match="baseline_row_diff"):
        validate_cutover(spark, run, str(tmp_path))
    assert not leftovers()

    write_legacy_report(END)
    expected = [
        (date(2024, 3, day), count, count, 0, 0, True)
        for day, count in ((1, 3), (2, 1), (3, 0))
    ]
    assert_rows(validate_cutover(spark, run, str(tmp_path)), expected)
