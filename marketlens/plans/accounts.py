"""Account jobs: default payout accounts, account deletion and user purge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import accounts as A
from marketlens.operators import purge as P
from marketlens.operators.quality import validate_bank_accounts
from marketlens.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_default_bank_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved default and list order of every payout account."""
    return A.default_bank_accounts(_t(spark, folder, "bank_accounts"))


def invalid_account_ids(accounts: DataFrame) -> DataFrame:
    """Ids of payout accounts that break a form rule: the clean-up job's deletion request."""
    return validate_bank_accounts(accounts).where(F.size("errors") > 0).select("account_id")


def run_bank_account_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion of every payout account that breaks a form rule, unless a pending row uses it."""
    accounts = _t(spark, folder, "bank_accounts")
    outcomes, _, _ = A.delete_bank_accounts(accounts, _t(spark, folder, "wallet_txns"), invalid_account_ids(accounts))
    return outcomes


def inactive_user_ids(users: DataFrame) -> DataFrame:
    """Ids of deactivated accounts: the purge job's request."""
    return users.where(~F.col("is_active")).select("user_id")


def run_user_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge of every deactivated user with all dependent rows; counts per table."""
    names = ("users", "portfolios", "trades", "bank_accounts", "wallet_txns")
    tables = {n: _t(spark, folder, n) for n in names}
    counts, _ = P.purge_users(tables, inactive_user_ids(tables["users"]))
    return counts


def run_record_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion of deactivated users' portfolios and wallets and of assets without a price; counts per table."""
    tables = {n: _t(spark, folder, n) for n in ("portfolios", "assets", "trades", "wallet_txns")}
    owners = inactive_user_ids(_t(spark, folder, "users"))
    portfolios = tables["portfolios"].join(owners, "user_id", "left_semi").select("portfolio_id")
    counts, _ = P.purge_records(tables, portfolios, tables["assets"].where("current_price = 0").select("symbol"), owners)
    return counts


def run_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who have several accounts, by shared mailbox, login id, phone or payout account."""
    return A.duplicate_accounts(*(_t(spark, folder, n) for n in ("users", "bank_accounts", "login_profiles")))


def run_identity_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every sign-in resolved to a user, with the empty wallet that a new user starts with."""
    resolved = A.resolve_users(_t(spark, folder, "users"), _t(spark, folder, "login_profiles"))
    opened = F.when(F.col("matched_by") == "created", F.lit(0)).cast("decimal(15,2)")
    return resolved.withColumn("opened_wallet_balance", opened)


# Reference SQL (DuckDB, tables as views under their names).
DEFAULT_BANK_ACCOUNTS_SQL = """
WITH d AS (
  SELECT user_id, arg_max(account_id, (updated_at, account_id)) AS chosen FROM bank_accounts WHERE is_default GROUP BY user_id
), a AS (
  SELECT b.account_id, b.user_id, coalesce(b.account_id = d.chosen, false) AS is_default, b.created_at
  FROM bank_accounts b LEFT JOIN d USING (user_id)
)
SELECT account_id, user_id, is_default,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY is_default DESC, created_at DESC, account_id DESC) AS INTEGER) AS list_rank
FROM a
"""
