"""Shared parameters of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators.analytics import most_frequent_name
from holdwise.schema import CANONICAL_COLUMNS
from holdwise.sources.tables import empty_store, read_table


def missing_columns(df: DataFrame) -> list[str]:
    """Canonical columns absent from ``df`` (schema only, no data read)."""
    return sorted(set(CANONICAL_COLUMNS) - set(df.columns))


def holdings(spark: SparkSession, root: str) -> DataFrame:
    """The stored holdings; an empty table while a canonical column is missing."""
    df = read_table(spark, root, "holdings")
    return empty_store(spark) if missing_columns(df) else df


def busiest_account(df: DataFrame) -> str | None:
    """The account name with the most holdings rows, the default selection of account views."""
    return most_frequent_name(df, "account_name")


def busiest_target(df: DataFrame) -> str | None:
    """The instrument name with the most holdings rows, the default selection of instrument views."""
    return most_frequent_name(df, "target_name")


# SQL text shared by the SQL statements of the queries: the busiest account
# and instrument names (most rows, ties to the smallest name).
BUSIEST_ACCOUNT_SQL = ("(select account_name from holdings where account_name is not null "
                       "group by account_name order by count(*) desc, account_name limit 1)")
BUSIEST_TARGET_SQL = ("(select target_name from holdings where target_name is not null "
                      "group by target_name order by count(*) desc, target_name limit 1)")

# Leading/trailing Unicode white space, as a pattern usable in SQL engines
# with RE2 or Java regular expressions.
TRIM_PATTERN = (r"^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}"
                r"\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}"
                r"\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$")


def sql_trim(expr: str) -> str:
    """SQL expression trimming Unicode white space from ``expr``."""
    return f"regexp_replace({expr}, '{TRIM_PATTERN}', '', 'g')"
