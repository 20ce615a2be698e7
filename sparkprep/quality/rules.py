"""Data quality gates: named rules with thresholds, evaluated in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import explode_records, column, columns

logger = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when blocking checks fail. `failed` lists their names."""

    def __init__(self, failed: Sequence[str], details: str):
        super().__init__(f"failed checks: {details}")
        self.failed = list(failed)


@dataclass(frozen=True)
class Rule:
    """A data quality rule that passes if the `violations` aggregate is at most `max_share` of the row count.

    A failed rule with `blocking=False` only logs a warning when enforced.
    """

    name: str
    violations: Column
    max_share: float = 0.0
    blocking: bool = True


def check_condition(name: str, condition: Column, **options: Any) -> Rule:
    """Build a rule from a table-level aggregate condition, such as `count(*) > 0`."""
    return Rule(name, F.when(condition, 0).otherwise(1), **options)


def check_not_null(name: str, col: str, **options: Any) -> Rule:
    """Build a rule that requires `col` to be non-null."""
    return Rule(name, F.count_if(column(col).isNull()), **options)


def check_range(name: str, col: str, low: Any, high: Any, **options: Any) -> Rule:
    """Build a rule that requires non-null values to be between `low` and `high`, inclusive."""
    return Rule(name, F.count_if(~column(col).between(low, high)), **options)


def check_format(name: str, col: str, forbidden: str, **options: Any) -> Rule:
    """Build a rule that counts values containing the `forbidden` substring as violations."""
    return Rule(name, F.count_if(column(col).contains(forbidden)), **options)


def check_derived(name: str, col: str, expression: Column, **options: Any) -> Rule:
    """Build a rule that requires a derived column to match `expression`, using null-safe equality."""
    return Rule(name, F.count_if(~column(col).eqNullSafe(expression)), **options)


def check_unique(name: str, keys: Sequence[str], **options: Any) -> Rule:
    """Build a rule that requires `keys` to be unique. Null keys also count as violations."""
    return Rule(name, F.count("*") - F.count_distinct(*columns(keys)), **options)


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in a single scan.

    Returns one row per rule with `check_name`, `checked` (row count), `violations`, `passed` and `blocking`.
    """
    violation_counts = [
        rule.violations.cast("bigint").alias(f"rule_{index}")
        for index, rule in enumerate(rules)
    ]
    results = (
        {
            "check_name": rule.name,
            "checked": F.col("checked"),
            "violations": F.col(f"rule_{index}"),
            "passed": F.col(f"rule_{index}")
            <= F.col("checked") * Decimal(str(rule.max_share)),
            "blocking": rule.blocking,
        }
        for index, rule in enumerate(rules)
    )
    return df.agg(F.count("*").alias("checked"), *violation_counts).select(
        explode_records(results)
    )


def enforce(results: DataFrame, stop: bool = True) -> None:
    """Log each failed check and, if `stop` is set, raise a `QualityError` for any blocking failures.

    `results` has one row per check, with `check_name` and `passed`. If it has no `blocking` column, every check
    is treated as blocking.
    """
    failed_checks = [
        row.asDict()
        for row in results.filter(~F.col("passed")).drop("passed").collect()
    ]
    for check in failed_checks:
        logger.warning("check failed: %s", check)
    blocking_failures = [
        check for check in failed_checks if check.pop("blocking", True)
    ]
    if stop and blocking_failures:
        raise QualityError(
            [check["check_name"] for check in blocking_failures],
            "; ".join(map(str, blocking_failures)),
        )
