"""Row validation with one message per failed rule, split into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    name: str
    fails: Callable[[], Column]
    message: str


def not_blank(col: str) -> Column:
    """Fails on NULL, empty text or text made only of characters up to U+0020."""
    return F.col(col).isNull() | F.col(col).rlike(r"^[\x00-\x20]*\z")


def at_least(col: str, minimum: int) -> Column:
    """Fails when the value is below ``minimum``; a missing value counts as 0."""
    return F.coalesce(F.col(col), F.lit(0)) < F.lit(minimum)


# The account request rules and their user-facing messages.
ACCOUNT_RULES = (
    RowRule("name_not_blank", lambda: not_blank("name"), "이름은 비어 있을 수 없습니다."),
    RowRule("age_min_1", lambda: at_least("age", 1), "나이는 1살 이상이여야 합니다."),
)


def validate_rows(df: DataFrame, rules=ACCOUNT_RULES) -> DataFrame:
    """Attach ``errors`` (messages of failed rules, in rule order) and ``valid``."""
    errors = F.filter(F.array(*[F.when(r.fails(), F.lit(r.message)) for r in rules]), lambda m: m.isNotNull())
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def split_valid(validated: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted rows and rejected rows (with messages) to their tables."""
    validated.where("valid").drop("errors", "valid").write.mode("overwrite").parquet(accepted_path)
    validated.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
