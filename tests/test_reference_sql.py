"""Jobs against their reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from marketlens.plans import accounts, market, portfolio, reports, wallet

CASES = {
    "cash_totals": (wallet.run_cash_totals, wallet.CASH_TOTALS_SQL),
    "wallet_summary": (wallet.run_wallet_summary, wallet.WALLET_SUMMARY_SQL),
    "wallet_balances": (wallet.run_wallet_balances, wallet.WALLET_BALANCES_SQL),
    "withdrawal_fee_quote": (wallet.run_withdrawal_fee_quote, wallet.WITHDRAWAL_FEE_QUOTE_SQL),
    "deposit_verification": (wallet.run_deposit_verification, wallet.DEPOSIT_VERIFICATION_SQL),
    "positions_rebuild": (portfolio.run_positions_rebuild, portfolio.POSITIONS_REBUILD_SQL),
    "portfolio_summary": (portfolio.run_portfolio_summary, portfolio.PORTFOLIO_SUMMARY_SQL),
    "open_position_summary": (portfolio.run_open_position_summary, portfolio.OPEN_POSITION_SUMMARY_SQL),
    "daily_bar_clean": (market.run_daily_bar_clean, market.DAILY_BAR_CLEAN_SQL),
    "price_trend": (market.run_price_trend, market.PRICE_TREND_SQL),
    "bar_indicators": (market.run_bar_indicators, market.BAR_INDICATORS_SQL),
    "trade_validation": (reports.run_trade_validation, reports.TRADE_VALIDATION_SQL),
    "bank_account_validation": (reports.run_bank_account_validation, reports.BANK_ACCOUNT_VALIDATION_SQL),
    "distinct_value_counts": (reports.run_distinct_value_counts, reports.DISTINCT_VALUE_COUNTS_SQL),
    "trade_listing": (reports.run_trade_listing, reports.TRADE_LISTING_SQL),
    "recent_activity": (reports.run_recent_activity, reports.RECENT_ACTIVITY_SQL),
    "default_bank_accounts": (accounts.run_default_bank_accounts, accounts.DEFAULT_BANK_ACCOUNTS_SQL),
}

TABLES = ("users", "portfolios", "assets", "trades", "wallet_txns", "bank_accounts", "bank_statement", "daily_bars", "board", "listing")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, path).collect())
    assert len(got) == len(want)
    assert got == want
