"""Relational jobs over teams, members, sponsors, account requests and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import relational as R
from telemetra.operators.pairs import pair_sum_join
from telemetra.operators.validation import split_valid, validate_rows
from telemetra.session import source_tag, work_dir
from telemetra.sources.tables import read_table


def _t(spark, d, name):
    return read_table(spark, d, name)


def join_members_to_teams_job(spark: SparkSession, source_dir: str, how: str = "inner") -> DataFrame:
    return R.join_parent(_t(spark, source_dir, "team_members"), _t(spark, source_dir, "teams"), how)


def nest_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.nest_children(_t(spark, source_dir, "teams"), _t(spark, source_dir, "team_members"), outer=False)


def nest_members_outer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.nest_children(_t(spark, source_dir, "teams"), _t(spark, source_dir, "team_members"), outer=True)


def team_roster_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.nest_many(_t(spark, source_dir, "teams"), _t(spark, source_dir, "team_members"),
                       _t(spark, source_dir, "team_sponsors"))


def paginate_members_job(spark: SparkSession, source_dir: str, page: int = 3, size: int = 100) -> DataFrame:
    return R.paginate(join_members_to_teams_job(spark, source_dir, "inner"), ["member_id"], page, size)


def paginate_teams_job(spark: SparkSession, source_dir: str, page: int = 1, size: int = 20, inner: bool = True) -> DataFrame:
    return R.paginate_parents(_t(spark, source_dir, "teams"), _t(spark, source_dir, "team_members"), page, size, inner)


def find_teams_by_name_job(spark: SparkSession, source_dir: str, name: str = "Silver Otters") -> DataFrame:
    return R.find_by(_t(spark, source_dir, "teams"), "name", name).select("id", "name")


def flatten_team_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.flatten_children(nest_members_outer_job(spark, source_dir))


def validate_account_requests_job(spark: SparkSession, source_dir: str, write: bool = True) -> DataFrame:
    """Validate requests; accepted rows go to the accounts table, rejected ones to quarantine."""
    checked = validate_rows(_t(spark, source_dir, "account_requests")).select(
        "request_id", "name", "age", "valid", "errors"
    )
    if write:
        root = work_dir(spark, "accounts", source_tag(source_dir))
        split_valid(checked, f"{root}/accounts", f"{root}/quarantine")
    return checked


def pair_sum_join_job(spark: SparkSession, source_dir: str, target: float = 50.0) -> DataFrame:
    return pair_sum_join(_t(spark, source_dir, "lineitem"), target)


# Reference SQL (DuckDB, tables registered as views) for the flat relational jobs.
MEMBERS_WITH_TEAM_SQL = """
    SELECT m.id AS member_id, m.name AS member_name, m.team_id, t.name AS team_name
    FROM team_members m JOIN teams t ON m.team_id = t.id
"""

MEMBER_PAGE_SQL = f"""
    SELECT member_id, member_name, team_id, team_name, count(*) OVER () AS total
    FROM ({MEMBERS_WITH_TEAM_SQL}) ORDER BY member_id LIMIT 100 OFFSET 300
"""

TEAMS_NAMED_SQL = "SELECT id, name FROM teams WHERE name = 'Silver Otters'"

ACCOUNT_CHECKS_SQL = """
    SELECT request_id, name, age, len(errors) = 0 AS valid, errors FROM (
      SELECT request_id, name, age,
             list_filter([
               CASE WHEN name IS NULL OR regexp_full_match(name, '[\\x00-\\x20]*') THEN '이름은 비어 있을 수 없습니다.' END,
               CASE WHEN coalesce(age, 0) < 1 THEN '나이는 1살 이상이여야 합니다.' END
             ], lambda x: x IS NOT NULL) AS errors
      FROM account_requests)
"""

FIRST_PAIR_SUMMING_TO_50_SQL = """
    WITH d AS (
      SELECT DISTINCT l_orderkey, l_linenumber, l_quantity FROM lineitem
      WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_quantity IS NOT NULL)
    SELECT l_orderkey, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j FROM (
      SELECT a.l_orderkey, a.l_linenumber AS i, b.l_linenumber AS j,
             row_number() OVER (PARTITION BY a.l_orderkey ORDER BY a.l_linenumber, b.l_linenumber) AS rn
      FROM d a JOIN d b ON a.l_orderkey = b.l_orderkey AND a.l_linenumber < b.l_linenumber
                        AND a.l_quantity + b.l_quantity = 50)
    WHERE rn = 1
"""

FLATTENED_TEAM_MEMBERS_SQL = """
    SELECT m.team_id, CAST(row_number() OVER (PARTITION BY m.team_id ORDER BY m.id) - 1 AS INTEGER) AS position,
           m.id AS member_id, m.name AS member_name
    FROM team_members m JOIN teams t ON m.team_id = t.id
"""
