"""Window and sorting queries whose results depend on row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from sparkprep.functions.casts import money
from sparkprep.functions.dates import seconds_between
from sparkprep.operators import ordering, windows
from sparkprep.operators.ordering import sort_key
from sparkprep.queries.tables import WITH_PRICES, load
from sparkprep.workspace import new_folder


def multi_row_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lookup's previous and next subject, time gap and rolling flag sum, partitioned by user."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_subject_id": F.lag("subject_id").over(window),
            "next_subject_id": F.lead("subject_id").over(window),
            "gap_seconds": seconds_between(
                F.lag("loaded_at").over(window), "loaded_at"
            ),
            "flag_sum": F.sum(F.coalesce("flag", F.lit(0))).over(
                window.rowsBetween(-2, 0)
            ),
        }

    input_cols = ["subject_id", "loaded_at", "flag"]
    log = load(spark, data_dir, "access_log").select("seq", "actor", *input_cols)
    windowed_df = windows.multi_row_formula(
        log, ["actor"], ["seq"], build_window_columns, before=2, after=1, distinct=True
    )
    return windowed_df.drop(*input_cols)


MULTI_ROW_FORMULA_SQL = """
SELECT seq, actor, lag(subject_id) OVER own AS previous_subject_id, lead(subject_id) OVER own AS next_subject_id,
       (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER own)) // 1000000 AS gap_seconds,
       (sum(coalesce(flag, 0)) OVER (own ROWS 2 PRECEDING))::BIGINT AS flag_sum
FROM (SELECT DISTINCT * FROM access_log) WINDOW own AS (PARTITION BY actor ORDER BY seq)
"""


def fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices per product and outlet, recording the source quote of each price."""
    partition_cols = ["product_id", "outlet_id"]
    quotes = load(spark, data_dir, "price_quotes").dropna(
        subset=[*partition_cols, "quoted_on"]
    )
    prices = quotes.select(
        "quote_id", *partition_cols, "quoted_on", money("price_text").alias("price")
    )
    price_struct = F.expr(
        "IF(price IS NULL, NULL, struct(price AS filled_price, quote_id AS source_quote_id))"
    )
    filled_df = windows.fill_down(
        prices,
        price_struct,
        partition_cols,
        ["quoted_on", "quote_id"],
        "known",
        distinct=True,
    )
    return filled_df.select("quote_id", *partition_cols, "quoted_on", "known.*")


FILL_DOWN_SQL = f"""{WITH_PRICES}
SELECT quote_id, product_id, outlet_id, quoted_on, last_value(price IGNORE NULLS) OVER series AS filled_price,
       last_value(if(price IS NULL, NULL, quote_id) IGNORE NULLS) OVER series AS source_quote_id
FROM (SELECT DISTINCT * FROM priced) WHERE product_id IS NOT NULL AND outlet_id IS NOT NULL AND quoted_on IS NOT NULL
WINDOW series AS (PARTITION BY product_id, outlet_id ORDER BY quoted_on, quote_id)
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of bytes sent across sessions, overall and per user."""
    sessions = load(spark, data_dir, "terminal_sessions").select(
        "session_id", "actor", "started_at", "bytes_sent"
    )
    order_by = ["started_at", "session_id"]
    actor_totals = windows.running_total(
        sessions, "bytes_sent", ["actor"], order_by, "actor_bytes"
    )
    overall_totals = windows.running_total(
        actor_totals, "bytes_sent", [], order_by, "total_bytes"
    )
    return overall_totals.select(
        "session_id", "actor", "started_at", "total_bytes", "actor_bytes"
    )


RUNNING_TOTAL_SQL = """
SELECT session_id, actor, started_at,
       (sum(coalesce(bytes_sent, 0)) OVER (ORDER BY started_at, session_id))::BIGINT AS total_bytes,
       (sum(coalesce(bytes_sent, 0)) OVER (PARTITION BY actor ORDER BY started_at, session_id))::BIGINT AS actor_bytes
FROM terminal_sessions
"""


def tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to a decile by bytes sent."""
    sessions = load(spark, data_dir, "terminal_sessions").select(
        "session_id", "bytes_sent"
    )
    return windows.tile(sessions, 10, [], ["bytes_sent", "session_id"])


TILE_SQL = """
SELECT session_id, bytes_sent, (ntile(10) OVER (ORDER BY bytes_sent NULLS FIRST, session_id))::INT AS tile_no
FROM terminal_sessions
"""


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to log rows in load order."""
    log = load(spark, data_dir, "access_log").select("seq", "loaded_at")
    return ordering.record_id(log, [sort_key("loaded_at", nulls_last=True), "seq"])


RECORD_ID_SQL = """
SELECT row_number() OVER (ORDER BY loaded_at NULLS LAST, seq) AS record_id, seq, loaded_at FROM access_log
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log sorted by user and descending load time, then read it back with each row's position."""
    log = load(spark, data_dir, "access_log").select(
        "actor", "loaded_at", "seq", "subject_name", "subject_id"
    )
    order_by = [
        sort_key("actor", nulls_last=True),
        sort_key("loaded_at", descending=True, nulls_last=True),
        "seq",
    ]
    folder = new_folder(spark, "sorted_log")
    ordering.write_sorted(log, folder, order_by)
    return ordering.read_sorted(spark, folder, "sort_position")


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY actor NULLS LAST, loaded_at DESC NULLS LAST, seq) AS sort_position,
       actor, loaded_at, seq, subject_name, subject_id
FROM access_log
"""


def unique_and_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user's first lookup of a tax ID as unique and all later ones as duplicates."""
    log = load(spark, data_dir, "access_log").select(
        "seq", "actor", "subject_id", "loaded_at"
    )
    flagged_df = windows.mark_duplicates(
        log, ["actor", "subject_id"], [sort_key("loaded_at", nulls_last=True), "seq"]
    )
    return flagged_df.selectExpr(
        "IF(is_duplicate, 'duplicate', 'unique') AS side", *log.columns
    )


UNIQUE_AND_DUPLICATES_SQL = """
SELECT if(row_number() OVER (PARTITION BY actor, subject_id ORDER BY loaded_at NULLS LAST, seq) = 1,
          'unique', 'duplicate') AS side, seq, actor, subject_id, loaded_at
FROM access_log
"""
