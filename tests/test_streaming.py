"""Tests for streaming jobs, which are stopped between file arrivals and forced to replay a batch as after a crash."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sparkprep.audit.schema import CHANGE_SCHEMA
from sparkprep.functions.documents import as_struct
from sparkprep.sinks import tables
from sparkprep.streaming import audit
from sparkprep.streaming.feed import Feed
from sparkprep.streaming.ingest import ingest_incremental
from sparkprep.streaming.roster import stream_upsert_roster
from tests.samples import END, LOOKUPS, START, make_access_log, write_files, make_roster
from tests.support import assert_rows, capture_plans, collect_values


class CrashingFeed(Feed):
    """A feed that fails after a micro-batch is written but before it is committed to the checkpoint."""

    def run(self, stream, process_batch, *args):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("crash after the writes")

        super().run(stream, process_then_crash, *args)


@pytest.fixture
def feed(tmp_path):
    return Feed(f"{tmp_path}/feed", f"{tmp_path}/progress", files_per_batch=1)


def append_to_feed(feed, df):
    df.coalesce(1).write.mode("append").parquet(feed.folder)


def crash_and_restart(feed, run_job):
    with pytest.raises(StreamingQueryException, match="crash after the writes"):
        run_job(CrashingFeed(feed.folder, feed.checkpoint, feed.files_per_batch))
    run_job(feed)


def test_each_file_is_ingested_exactly_once(spark, schema, feed):
    bronze_table = f"{schema}.bronze"
    rejected_table = f"{schema}.rejected"

    def run_job(source):
        ingest_incremental(
            spark,
            source,
            as_struct("id string, note string"),
            bronze_table,
            rejected_table,
        )

    # The second record is deliberately truncated.
    text = 'id,note\r\n01," a\nb"\r\ncut\r\n'
    write_files(Path(feed.folder), {"day 1/a.csv": text, "day 1/b.csv.tmp": text})
    run_job(feed)
    write_files(Path(feed.folder), {"day 2/again.CSV": text})
    os.utime(f"{feed.folder}/day 2/again.CSV", (0, 0))
    crash_and_restart(feed, run_job)
    run_job(feed)
    bronze_df = spark.table(bronze_table)
    assert_rows(
        bronze_df.select("_source_file", "id", "note"),
        [(name, "01", " a\nb") for name in ("day 1/a.csv", "day 2/again.CSV")],
    )
    assert len(
        set(collect_values(bronze_df, "_batch_id"))
    ) == 2 and None not in collect_values(bronze_df, "_ingested_at")
    assert collect_values(spark.table(rejected_table), "_source_file") == [
        "day 1/a.csv",
        "day 2/again.CSV",
    ]


def test_hidden_files_are_ingested_exactly_once(spark, schema, feed):
    names = ["_b.csv", "_day/c.csv", "a.csv"]
    for landed_files in (names[:1], names):
        write_files(Path(feed.folder), dict.fromkeys(landed_files, "id\n1\n"))
        ingest_incremental(
            spark,
            feed,
            as_struct("id string"),
            f"{schema}.bronze",
            f"{schema}.rejected",
        )
    assert collect_values(spark.table(f"{schema}.bronze"), "_source_file") == names


def test_feeds_sharing_target_tables_do_not_overwrite_each_other(
    spark, schema, tmp_path
):
    def make_feed(feed_id, kind):
        return Feed(
            f"{tmp_path}/{feed_id}/{'csv' if kind == 'csv' else 'log'}",
            f"{tmp_path}/{feed_id}/{kind}_progress",
        )

    for feed_id in (1, 2):
        write_files(tmp_path / f"{feed_id}/csv", {"a.csv": f"id\n{feed_id}\n"})
        append_to_feed(
            make_feed(feed_id, "hits"),
            make_access_log(spark, [(feed_id, "u1", "Ana Lima", "01/03/2024")]),
        )
        ingest_incremental(
            spark,
            make_feed(feed_id, "csv"),
            as_struct("id int"),
            f"{schema}.bronze",
            f"{schema}.rejected",
        )
        audit.stream_watchlist_hits(
            spark, make_feed(feed_id, "hits"), make_roster(spark), f"{schema}.hits"
        )
        audit.stream_alert_counts(
            spark,
            make_feed(feed_id, "counts"),
            make_roster(spark),
            f"{schema}.counts",
            f"{schema}.sums",
        )
    assert (
        collect_values(spark.table(f"{schema}.bronze"), "id")
        == collect_values(spark.table(f"{schema}.hits"), "seq")
        == [1, 2]
    )
    assert_rows(spark.table(f"{schema}.counts"), [(END, 2, 1, 1)])


def test_watchlist_hits_are_written_exactly_once(spark, schema, feed):
    def run_job(source):
        audit.stream_watchlist_hits(spark, source, make_roster(spark), f"{schema}.hits")

    append_to_feed(feed, make_access_log(spark, LOOKUPS[8:]))
    run_job(feed)
    append_to_feed(feed, make_access_log(spark, LOOKUPS[:6]))
    append_to_feed(feed, make_access_log(spark, LOOKUPS[6:8]))
    crash_and_restart(feed, run_job)
    assert collect_values(spark.table(f"{schema}.hits"), "seq") == [
        1,
        2,
        3,
        6,
        10,
        10,
        11,
        16,
    ]
    assert collect_values(
        spark.table(f"{schema}.hits").filter("seq = 10"), "title"
    ) == ["DIRETOR", "PRESIDENTE"]


def test_late_row_updates_counts_for_its_event_date(spark, schema, feed):
    def run_job(source):
        audit.stream_alert_counts(
            spark, source, make_roster(spark), f"{schema}.counts", f"{schema}.tallies"
        )

    redelivered_row = (1, "u1", "Ana Lima", "29/02/2024", "1")
    append_to_feed(
        feed,
        make_access_log(
            spark, [redelivered_row, (2, None, "Gil Rocha", "01/03/2024", None)]
        ),
    )
    append_to_feed(feed, make_access_log(spark, [(3, "u1", "Nobody", "01/03/2024")]))
    run_job(feed)
    assert_rows(spark.table(f"{schema}.counts"), [(START, 1, 1, 1), (END, 2, 0, 0)])
    append_to_feed(
        feed,
        make_access_log(
            spark,
            [
                redelivered_row,
                (4, "u1", "Ana Lima", "29/02/2024", ""),
                (5, "u2", "Ana Lima", "01/01/2001"),
            ],
        ),
    )
    crash_and_restart(feed, run_job)
    assert_rows(
        spark.table(f"{schema}.counts"),
        [(START, 3, 1, 2), (END, 2, 0, 0), (date(2001, 1, 1), 1, 1, 1)],
    )


def test_redelivery_in_later_batch_is_not_counted_as_repeat(spark, schema, feed):
    def run_job(source):
        audit.stream_repeat_lookups(
            spark, source, f"{schema}.repeats", f"{schema}.seen"
        )

    redelivered_row = (1, "u", "x", "01/03/2024")
    append_to_feed(
        feed,
        make_access_log(
            spark,
            [
                redelivered_row,
                (5, None, "y", "01/03/2024"),
                (6, "u", "z", "29/02/2024"),
                (7, "u", "z", "29/02/2024"),
            ],
        ),
    )
    run_job(feed)
    append_to_feed(
        feed,
        make_access_log(
            spark,
            [
                redelivered_row,
                (2, "", "y", "01/03/2024"),
                (9, "", "y", "01/03/2024"),
                (8, "u", "x", "1/3/2024"),
            ],
        ),
    )
    crash_and_restart(feed, run_job)
    repeats_df = spark.table(f"{schema}.repeats").select(
        "first_seq", "actor", "lookup_date", "repeats", "last_seq"
    )
    assert_rows(repeats_df, [(2, "", END, 2, 9), (6, "u", START, 1, 7)])


def test_batch_with_only_new_dates_skips_range_partitioning_and_joins(
    spark, schema, feed, monkeypatch
):
    insert_plans = capture_plans(monkeypatch, tables, "_insert")
    materialize_plans = capture_plans(monkeypatch, audit, "materialize")
    for seq, day in ((1, "29/02/2024"), (3, "01/03/2024")):
        append_to_feed(
            feed,
            make_access_log(spark, [(seq, "u", "x", day), (seq + 1, "u", "x", day)]),
        )
    audit.stream_repeat_lookups(spark, feed, f"{schema}.repeats", f"{schema}.seen")
    assert_rows(
        spark.table(f"{schema}.repeats").select("first_seq", "lookup_date"),
        [(1, START), (3, END)],
    )
    assert "rangepartitioning" not in insert_plans[0]
    assert len(materialize_plans) == 4 and not any(
        "Join" in plan for plan in materialize_plans
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_repeats_are_exact_with_edge_case_batches_and_hash_collisions(
    spark, schema, feed, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(audit, "_fingerprint", lambda: F.length("actor"))
    day = "01/03/2024"
    batches = [
        [
            (1, "a", "x", day),
            (2, "a", "x", day),
            (3, "b", "x", day),
            (4, "c", "x", day),
            *[(5, None, None, day)] * 2,
        ],
        [],
        [(6, "a", "x", None), (7, "a", "x", "31/02/2024")],
        [
            (8, "b", "x", day),
            (9, "", "", day),
            (None, "d", "x", day),
            (10, "d", "x", day),
        ],
    ]
    for lookups in batches:
        append_to_feed(feed, make_access_log(spark, lookups))
    audit.stream_repeat_lookups(spark, feed, f"{schema}.repeats", f"{schema}.seen")
    repeats_df = spark.table(f"{schema}.repeats").select(
        "first_seq", "actor", "repeats", "last_seq"
    )
    assert_rows(repeats_df, [(1, "a", 1, 2), (3, "b", 1, 8), (5, "", 1, 9)])


def test_roster_upsert_ignores_stale_changes(spark, schema, table, feed):
    def make_changes(*rows):
        records = [
            dict(
                change_id=change_id,
                changed_at=datetime(2024, 3, day),
                employee_no=employee_no,
                title=title,
            )
            for change_id, day, employee_no, title in rows
        ]
        return table(
            [[row.get(name) for name in CHANGE_SCHEMA.names] for row in records],
            CHANGE_SCHEMA,
        )

    def run_job(source):
        stream_upsert_roster(spark, source, f"{schema}.roster", f"{schema}.rejected")

    append_to_feed(
        feed,
        make_changes(
            (1, 5, "a", "newest"), (2, 5, "b", "first"), (3, 5, "", "keyless")
        ),
    )
    run_job(feed)
    append_to_feed(
        feed,
        make_changes(
            (4, 4, "a", "late"),
            (5, 5, "b", None),
            (5, 5, "b", None),
            (6, 1, "c", "hired"),
            (7, 1, None, "keyless"),
        ),
    )
    crash_and_restart(feed, run_job)
    roster_df = spark.table(f"{schema}.roster").select(
        "employee_no", "change_id", "title"
    )
    assert_rows(roster_df, [("a", 1, "newest"), ("b", 5, None), ("c", 6, "hired")])
    assert collect_values(spark.table(f"{schema}.rejected"), "change_id") == [3, 7]
