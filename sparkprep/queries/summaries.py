"""Aggregates, pivots, correlations and price indices."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.casts import money
from sparkprep.functions.dates import seconds_between, strict_date
from sparkprep.functions.text import is_empty
from sparkprep.operators import aggregate
from sparkprep.operators.joins import join_lookup
from sparkprep.plans.prices import run_price_index
from sparkprep.queries.tables import FIRST_DAY, WITH_AUDIT_LAYERS, WITH_PRICES, load
from sparkprep.sources import inline
from sparkprep.workspace import new_schema

CATEGORIES = (
    "Alimentos",
    "Habitação",
    "Transporte",
    "Saúde",
    "Vestuário",
    "Educação",
    "Lazer",
    "Serviços",
)
SESSION_MEASURES = ("duration_s", "screens", "keystrokes", "bytes_sent")
LONG_SESSION_S = 600
SLOT_S = 15 * 60
SLOTS = 105 * 24 * 4


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions by branch area and day."""
    areas = load(spark, data_dir, "branches").select("branch_id", "area")
    sessions = join_lookup(
        load(spark, data_dir, "terminal_sessions"), areas, "branch_id", "branch_id"
    )
    measures = {
        "sessions": F.count("*"),
        "actors": F.count_distinct("actor"),
        "long_sessions": F.count_if(F.col("duration_s") > LONG_SESSION_S),
        "total_bytes": F.sum("bytes_sent"),
        "mean_duration": F.avg("duration_s"),
        "min_duration": F.min("duration_s"),
        "max_duration": F.max("duration_s"),
    }
    sessions_with_date = sessions.withColumn(
        "session_date", F.col("started_at").cast("date")
    )
    return aggregate.summarize(sessions_with_date, ["area", "session_date"], measures)


SUMMARIZE_SQL = """
SELECT area, started_at::DATE AS session_date, count(*) AS sessions, count(DISTINCT actor) AS actors,
       count(*) FILTER (duration_s > 600) AS long_sessions, sum(bytes_sent)::BIGINT AS total_bytes,
       avg(duration_s) AS mean_duration, min(duration_s) AS min_duration, max(duration_s) AS max_duration
FROM terminal_sessions LEFT JOIN branches USING (branch_id) GROUP BY ALL
"""


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per source file, so bad records can be traced to their load."""
    log = load(spark, data_dir, "access_log").withColumn(
        "lookup_date", strict_date("date_text")
    )
    conditions = {
        "loaded_rows": F.lit(True),
        "bad_dates": F.col("lookup_date").isNull(),
        "late_rows": F.datediff("loaded_at", "lookup_date") > 1,
        "no_actor": is_empty("actor"),
        "masked_ids": F.col("subject_id").contains("#"),
    }
    return aggregate.count_where(log, conditions, ["file_name"])


COUNT_WHERE_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT file_name, count(*) AS loaded_rows, count(*) - count(lookup_date) AS bad_dates,
       count(*) FILTER (loaded_at::DATE - lookup_date > 1) AS late_rows,
       count(*) FILTER (coalesce(actor, '') = '') AS no_actor, count(*) FILTER (subject_id LIKE '%#%') AS masked_ids
FROM parsed GROUP BY file_name
"""


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct branches and workstations per account. High counts suggest a shared login."""
    return aggregate.count_distinct(
        load(spark, data_dir, "terminal_sessions"),
        ["branch_id", "workstation"],
        ["actor"],
    )


COUNT_DISTINCT_SQL = """
SELECT actor, count(DISTINCT branch_id) AS distinct_branch_id, count(DISTINCT workstation) AS distinct_workstation
FROM terminal_sessions GROUP BY actor
"""


def cross_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units sold into one row per outlet and one column per category."""
    quotes = load(spark, data_dir, "price_quotes")
    return aggregate.cross_tab(
        quotes, ["outlet_id"], "category", F.sum("quantity"), CATEGORIES
    )


CROSS_TAB_SQL = """
SELECT outlet_id, COLUMNS(* EXCLUDE (outlet_id))::BIGINT FROM (
    PIVOT price_quotes
    ON category IN ('Alimentos' AS alimentos, 'Habitação' AS habitacao, 'Transporte' AS transporte, 'Saúde' AS saude,
                    'Vestuário' AS vestuario, 'Educação' AS educacao, 'Lazer' AS lazer, 'Serviços' AS servicos)
    USING sum(quantity) GROUP BY outlet_id)
"""


def transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each session's four measures into name/value rows."""
    sessions = load(spark, data_dir, "terminal_sessions")
    return aggregate.transpose(
        sessions,
        ["session_id", "actor"],
        SESSION_MEASURES,
        "measure_name",
        "measure_value",
    )


TRANSPOSE_SQL = """
SELECT session_id, actor, unnest(['duration_s', 'screens', 'keystrokes', 'bytes_sent']) AS measure_name,
       unnest([duration_s, screens, keystrokes, bytes_sent]) AS measure_value
FROM terminal_sessions
"""


def weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's average price, weighted by units sold."""
    quotes = load(spark, data_dir, "price_quotes").withColumn(
        "price", money("price_text")
    )
    averages = aggregate.weighted_average(quotes, "price", "quantity", ["product_id"])
    return averages.withColumnsRenamed(
        {"usable_rows": "quotes", "weighted_average": "weighted_price"}
    )


WEIGHTED_AVERAGE_SQL = f"""{WITH_PRICES}
SELECT product_id, count(price + quantity) AS quotes,
       coalesce(sum(quantity) FILTER (price IS NOT NULL), 0)::BIGINT AS total_weight,
       sum(price::DECIMAL(24, 2) * quantity)::DOUBLE / nullif(total_weight, 0) AS weighted_price
FROM priced GROUP BY product_id
"""


def pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between session duration and keystrokes per branch."""
    return aggregate.pearson(
        load(spark, data_dir, "terminal_sessions"),
        "duration_s",
        "keystrokes",
        ["branch_id"],
    )


PEARSON_SQL = """
SELECT branch_id, regr_count(duration_s, keystrokes)::BIGINT AS pairs,
       nullif(corr(duration_s, keystrokes), 'NaN') AS correlation
FROM terminal_sessions GROUP BY branch_id
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the session measures."""
    return aggregate.correlation_matrix(
        load(spark, data_dir, "terminal_sessions"), SESSION_MEASURES
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, regr_count({a}, {b})::BIGINT AS pairs,
               nullif(corr({a}, {b}), 'NaN') AS correlation
        FROM terminal_sessions"""
    for a, b in combinations(sorted(SESSION_MEASURES), 2)
)


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tax ID's lookup count and share of all log rows."""
    return aggregate.frequency(
        load(spark, data_dir, "access_log"), "subject_id", "lookups"
    )


FREQUENCY_SQL = """
SELECT subject_id, count(*) AS lookups, count(*) / sum(count(*)) OVER () AS share FROM access_log GROUP BY subject_id
"""


def generate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows loaded per 15-minute slot over 15 weeks, including empty slots to expose gaps."""
    start_ts = F.lit(FIRST_DAY).cast("timestamp_ntz")
    slot_start = start_ts + F.make_dt_interval(secs=F.col("slot_no") * SLOT_S)
    slots = inline.generate_rows(spark, SLOTS, {"slot_start": slot_start}, "slot_no")
    log = load(spark, data_dir, "access_log").filter(F.col("loaded_at") >= start_ts)
    log_slots = log.select(
        F.floor(seconds_between(start_ts, "loaded_at") / SLOT_S).alias("slot_no")
    )
    return slots.join(
        aggregate.count_records(log_slots, ["slot_no"], "loaded_rows"),
        "slot_no",
        "left",
    ).fillna(0)


GENERATE_ROWS_SQL = """
SELECT slot_no, slot_start, count(seq) AS loaded_rows
FROM (SELECT range AS slot_no, TIMESTAMP '2023-12-18' + range * INTERVAL 15 MINUTE AS slot_start FROM range(10080))
LEFT JOIN access_log ON time_bucket(INTERVAL 15 MINUTE, loaded_at) = slot_start
GROUP BY ALL
"""


def price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly price indices by area and category, by each alone, and overall."""
    return run_price_index(
        load(spark, data_dir, "price_quotes"), new_schema(spark, "prices")
    )


PRICE_INDEX_JOB_SQL = f"""{WITH_PRICES},
monthly AS (
    SELECT product_id, outlet_id, area, category, date_trunc('month', quoted_on)::DATE AS month_start,
           sum(quantity) AS q, sum(price::DOUBLE * quantity) / sum(quantity) AS p
    FROM (SELECT DISTINCT * FROM priced) WHERE price > 0 AND quantity > 0 GROUP BY ALL)
SELECT now.month_start, area, category, count(*) AS matched_items,
       sum(now.p * base.q) / sum(base.p * base.q) AS laspeyres, sum(now.p * now.q) / sum(base.p * now.q) AS paasche,
       sqrt(laspeyres * paasche) AS fisher
FROM monthly now JOIN monthly base USING (product_id, outlet_id, area, category)
WHERE now.month_start = base.month_start + INTERVAL 1 MONTH
GROUP BY now.month_start, CUBE (area, category)
"""
