"""Reporting, search and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import quality as Q
from marketlens.operators import reports as R
from marketlens.plans.portfolio import run_portfolio_summary
from marketlens.sources.tables import read_table

# Back-office trade search run by the job: a ticker word, on buy trades.
SEARCH_TERM = "gkf"
SEARCH_SIDES = ("buy",)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_trade_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's trades newest first, in pages of ten."""
    return R.list_trades(_t(spark, folder, "trades"), _t(spark, folder, "portfolios"))


def run_wallet_txn_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's wallet rows newest first, in pages of ten."""
    return R.list_wallet_txns(_t(spark, folder, "wallet_txns"))


def run_recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Newest five trades per portfolio and user, and wallet rows per user."""
    return R.recent_activity(_t(spark, folder, "trades"), _t(spark, folder, "portfolios"), _t(spark, folder, "wallet_txns"))


def run_trade_search(spark: SparkSession, folder: str) -> DataFrame:
    """Back-office trade search for the job's term and side facet."""
    return R.search_trades(
        _t(spark, folder, "trades"), _t(spark, folder, "portfolios"), _t(spark, folder, "users"),
        SEARCH_TERM, SEARCH_SIDES,
    )


def run_activity_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day drill-down of trades and wallet rows in local time."""
    return R.activity_calendar({
        "trades": (_t(spark, folder, "trades"), "traded_at"),
        "wallet_txns": (_t(spark, folder, "wallet_txns"), "created_at"),
    })


def run_distinct_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Traded symbols, asset sectors and landed-history symbols with row counts."""
    return R.distinct_value_counts({
        "trades.symbol": (_t(spark, folder, "trades"), "symbol"),
        "assets.sector": (_t(spark, folder, "assets"), "sector"),
        "daily_bars.symbol": (_t(spark, folder, "daily_bars"), "symbol"),
    })


def run_distinct_value_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct portfolios and symbols per trade month."""
    return R.monthly_distinct_counts(_t(spark, folder, "trades"))


def run_portfolio_report(spark: SparkSession, folder: str) -> DataFrame:
    """Display-ready portfolio performance table."""
    return R.portfolio_report(run_portfolio_summary(spark, folder), _t(spark, folder, "portfolios"))


def run_cash_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Display-ready cash statement of every wallet row."""
    return R.cash_statement(_t(spark, folder, "wallet_txns"), _t(spark, folder, "bank_accounts"))


def run_portfolio_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Form-rule codes for every portfolio."""
    return Q.validate_portfolios(_t(spark, folder, "portfolios"))


def run_asset_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Form-rule codes for every asset."""
    return Q.validate_assets(_t(spark, folder, "assets"))


def run_trade_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Form-rule codes for every trade."""
    return Q.validate_trades(_t(spark, folder, "trades"))


def run_bank_account_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Form-rule codes for every payout account."""
    return Q.validate_bank_accounts(_t(spark, folder, "bank_accounts"))


def run_wallet_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Form-rule codes for every deposit and withdrawal row."""
    return Q.validate_wallet_requests(_t(spark, folder, "wallet_txns"), _t(spark, folder, "bank_accounts"))


# Reference SQL (DuckDB, tables as views under their names).
TRADE_VALIDATION_SQL = """
SELECT trade_id, list_filter([CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
                              CASE WHEN price IS NULL OR price <= 0 THEN 'bad_price' END,
                              CASE WHEN trim(side) IS NULL OR trim(side) NOT IN ('buy', 'sell') THEN 'unknown_side' END],
                             lambda x: x IS NOT NULL) AS errors
FROM trades
"""

BANK_ACCOUNT_VALIDATION_SQL = """
SELECT account_id, list_filter([CASE WHEN NOT regexp_full_match(coalesce(trim(account_number), ''), '[0-9]+') THEN 'non_digit_number' END,
                                CASE WHEN trim(bank_name) = 'other' AND coalesce(trim(other_bank_name), '') = '' THEN 'missing_other_bank_name' END],
                               lambda x: x IS NOT NULL) AS errors
FROM bank_accounts
"""

DISTINCT_VALUE_COUNTS_SQL = """
SELECT 'trades.symbol' AS source, symbol AS value, count(*) AS rows FROM trades GROUP BY symbol
UNION ALL SELECT 'assets.sector', sector, count(*) FROM assets GROUP BY sector
UNION ALL SELECT 'daily_bars.symbol', symbol, count(*) FROM daily_bars GROUP BY symbol
"""

TRADE_LISTING_SQL = """
WITH m AS (
  SELECT p.user_id, t.trade_id, t.portfolio_id, t.symbol, t.side, t.quantity, t.price, t.traded_at,
         row_number() OVER (PARTITION BY p.user_id ORDER BY t.traded_at DESC, t.trade_id DESC) AS rank
  FROM trades t JOIN portfolios p USING (portfolio_id)
)
SELECT user_id, rank, CAST(ceil(rank / 10) AS BIGINT) AS page, trade_id, portfolio_id, symbol, side, quantity, price, traded_at FROM m
"""

RECENT_ACTIVITY_SQL = """
WITH s AS (
  SELECT 'portfolio_trades' AS scope, portfolio_id AS owner_id, trade_id AS ref_id, traded_at AS time FROM trades
  UNION ALL SELECT 'user_trades', p.user_id, t.trade_id, t.traded_at FROM trades t JOIN portfolios p USING (portfolio_id)
  UNION ALL SELECT 'user_wallet', user_id, id, created_at FROM wallet_txns
), r AS (
  SELECT *, row_number() OVER (PARTITION BY scope, owner_id ORDER BY time DESC, ref_id DESC) AS rank FROM s
)
SELECT scope, owner_id, CAST(rank AS INTEGER) AS rank, ref_id, time FROM r WHERE rank <= 5
"""
