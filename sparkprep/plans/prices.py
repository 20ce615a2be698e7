"""Price quote pipelines: a standard bronze/silver/gold load and monthly price indices."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.functions.casts import money
from sparkprep.operators.aggregate import price_index, summarize
from sparkprep.operators.prepare import enforce_schema
from sparkprep.operators.windows import unique
from sparkprep.quality.rules import (
    Rule,
    check_not_null,
    check_range,
    check_rules,
    check_condition,
    check_unique,
    enforce,
)
from sparkprep.sinks.tables import write_table
from sparkprep.sources.inline import collect_small_table
from sparkprep.sources.lineage import BATCH_ID, INGESTED_AT, SOURCE_FILE, with_lineage
from sparkprep.sources.records import csv_schema, read_csv
from sparkprep.workspace import scratch

QUOTE_TYPES = {
    "quote_id": "bigint",
    "product_id": "bigint",
    "outlet_id": "bigint",
    "quoted_on": "date",
    "quantity": "int",
}
# Schema inference would strip leading zeros from codes and convert exact prices to floating point.
QUOTE_TEXT_COLUMNS = ("area", "category", "class_code", "price_text", "quote_status")

ITEM_KEYS = ("product_id", "outlet_id", "area", "category")
INDEX_LEVELS = (("area", "category"), ("area",), ("category",), ())

_MAX_NULL_SHARE = 0.05
_SUMMARY_COMMENTS = {
    "quotes": "The number of quotes.",
    "outlets": "The number of distinct outlets quoted.",
    "total_value": "The sum of price times quantity over the quotes that have both.",
    "mean_price": "The unweighted mean of the readable prices.",
}


@scratch()
def run_price_summary(
    spark: SparkSession, folder: str, schema: str, *, stop: bool = True
) -> DataFrame:
    """Append a folder of CSV quotes to bronze, rebuild silver and gold, and return the gold summary.

    Column types are inferred from the first batch. Check results are written to `quote_checks`; if `stop` is true,
    a failed blocking check aborts the run.
    """
    batch_id = uuid.uuid4().hex

    def apply_quality_gate(df: DataFrame, rules: list[Rule]) -> None:
        results = collect_small_table(check_rules(df, rules))
        write_table(
            results.withColumn(BATCH_ID, F.lit(batch_id)).coalesce(1),
            f"{schema}.quote_checks",
            "append",
        )
        enforce(results, stop)

    bronze_table = f"{schema}.bronze_quotes"
    if spark.catalog.tableExists(bronze_table):
        source_schema = (
            spark.table(bronze_table).drop(SOURCE_FILE, BATCH_ID, INGESTED_AT).schema
        )
    else:
        source_schema = csv_schema(
            spark, folder, infer=True, keep_text=QUOTE_TEXT_COLUMNS
        )
    quotes, rejected = read_csv(spark, folder, source_schema)
    bronze = write_table(
        with_lineage(quotes, batch_id),
        bronze_table,
        "append",
        "Bronze: price quotes as delivered.",
    )
    write_table(with_lineage(rejected, batch_id), f"{schema}.rejected_quotes", "append")
    source_count = quotes.count() + rejected.count()
    apply_quality_gate(
        bronze.filter(F.col(BATCH_ID) == batch_id),
        [Rule("bronze_complete", F.abs(F.count("*") - source_count))],
    )

    silver = write_table(
        conform_quotes(bronze),
        f"{schema}.silver_quotes",
        comment="Silver: one typed row per quote.",
    )
    apply_quality_gate(silver, _silver_rules())

    return write_table(
        summarize_quotes(silver),
        f"{schema}.gold_quote_summary",
        comment="Gold: quotes per area, category and day.",
        column_comments=_SUMMARY_COMMENTS,
    )


def conform_quotes(bronze: DataFrame) -> DataFrame:
    """Return each quote's latest record with a non-null status, with explicit types and a decimal `price`."""
    typed = enforce_schema(
        bronze.filter(F.col("quote_status").isNotNull()), QUOTE_TYPES
    )
    output_cols = [
        *QUOTE_TYPES,
        "area",
        "category",
        "class_code",
        "quote_status",
        money("price_text").alias("price"),
    ]
    return unique(typed, ["quote_id"], [F.desc(INGESTED_AT)]).select(*output_cols)


def summarize_quotes(silver: DataFrame) -> DataFrame:
    measures = {
        "quotes": F.count("*"),
        "outlets": F.count_distinct("outlet_id"),
        "total_value": F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)"),
        "mean_price": F.sum("price").cast("double")
        / F.nullif(F.count("price"), F.lit(0)),
    }
    return summarize(silver, ["area", "category", "quoted_on"], measures)


def monthly_price_indices(quotes: DataFrame) -> DataFrame:
    """Compute month-over-month price indices at all `INDEX_LEVELS`, using the items sold in both months.

    Quotes are read and cleansed once, and no intermediate results are materialized.
    """
    valid_quotes = (
        quotes.withColumns(
            {"month_start": F.trunc("quoted_on", "month"), "price": money("price_text")}
        )
        .select("quote_id", *ITEM_KEYS, "month_start", "quantity", "price")
        .filter("price > 0 AND quantity > 0")
        .dropna(subset=[*ITEM_KEYS, "month_start"])
        .distinct()
    )
    mean_price = F.sum(F.col("price") * F.col("quantity")).cast("double") / F.sum(
        "quantity"
    )
    monthly = summarize(
        valid_quotes,
        [*ITEM_KEYS, "month_start"],
        {"p1": mean_price, "q1": F.sum("quantity")},
    )
    # After aggregation, each item has one row per month regardless of its quote count.
    item_window = Window.partitionBy(*ITEM_KEYS).orderBy("month_start")
    lag_exprs = {
        "base_month": F.lag("month_start"),
        "p0": F.lag("p1"),
        "q0": F.lag("q1"),
    }
    with_base_period = monthly.withColumns(
        {name: expr.over(item_window) for name, expr in lag_exprs.items()}
    )
    matched = with_base_period.filter(
        F.add_months("base_month", 1) == F.col("month_start")
    )
    return price_index(matched, [("month_start", *level) for level in INDEX_LEVELS])


def run_price_index(quotes: DataFrame, schema: str) -> DataFrame:
    """Overwrite and return the gold table of monthly price indices."""
    comment = "Gold: monthly Laspeyres, Paasche and Fisher indices. A null area or category stands for all."
    return write_table(
        monthly_price_indices(quotes), f"{schema}.gold_price_indices", comment=comment
    )


def _silver_rules() -> list[Rule]:
    null_check_cols = (
        "product_id",
        "outlet_id",
        "area",
        "category",
        "quoted_on",
        "quantity",
        "price",
    )
    return [
        check_condition("has_quotes", F.count("*") > 0, blocking=False),
        check_unique("quote_id_unique", ["quote_id"]),
        *(
            check_not_null(
                f"{name}_filled", name, max_share=_MAX_NULL_SHARE, blocking=False
            )
            for name in null_check_cols
        ),
        check_range("price_range", "price", 0, 1_000_000, blocking=False),
        check_range("quantity_range", "quantity", 0, 1_000_000, blocking=False),
    ]
