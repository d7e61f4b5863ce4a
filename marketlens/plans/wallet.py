"""Wallet jobs: balances, summaries, screening, settlement and deposit reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import wallet as W
from marketlens.plans.portfolio import final_wallet_balances
from marketlens.sources.tables import read_table

# Reporting and approval moment for wallet jobs.
WALLET_AS_OF = dt.datetime(2026, 12, 31)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Running balance after every cash flow of every user."""
    flows = W.cash_flows(_t(spark, folder, "wallet_txns"), _t(spark, folder, "trades"), _t(spark, folder, "portfolios"))
    return W.running_balances(flows)


def run_wallet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Completed deposits and withdrawals per user, lifetime and last 30 days."""
    return W.wallet_summary(_t(spark, folder, "users"), _t(spark, folder, "wallet_txns"), WALLET_AS_OF)


def run_cash_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Platform cash totals for the back office."""
    return W.cash_totals(_t(spark, folder, "wallet_txns"))


def run_duplicate_wallet_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate flag and kept id for every wallet row."""
    return W.duplicate_requests(_t(spark, folder, "wallet_txns"))


def run_withdrawal_fee_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Flat and percent fee quotes for every withdrawal."""
    return W.fee_quotes(_t(spark, folder, "wallet_txns"))


def run_withdrawal_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Screening outcome of every pending withdrawal request."""
    txns = _t(spark, folder, "wallet_txns")
    requests = txns.where("type = 'withdraw' AND status = 'pending'")
    return W.screen_withdrawals(requests, final_wallet_balances(spark, folder), W.duplicate_requests(txns))


def run_pending_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Back-office settlement of every pending wallet row."""
    return W.settle_pending(_t(spark, folder, "wallet_txns"), final_wallet_balances(spark, folder), WALLET_AS_OF)


def run_pending_rejection(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk rejection of all pending wallet rows."""
    return W.reject_pending(_t(spark, folder, "wallet_txns"))


def run_deposit_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Pending bank-transfer deposits matched against the bank statement."""
    return W.reconcile_deposits(_t(spark, folder, "wallet_txns"), _t(spark, folder, "bank_statement"))


def run_bank_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines against credited deposits: money without a credit, and credits without money."""
    return W.reconcile_statement(_t(spark, folder, "wallet_txns"), _t(spark, folder, "bank_statement"))


def run_withdrawal_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Newest unannounced completed and failed withdrawals per user."""
    return W.withdrawal_notifications(_t(spark, folder, "wallet_txns"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
CASH_TOTALS_SQL = """
SELECT coalesce(sum(amount) FILTER (WHERE type = 'deposit' AND status = 'completed'), 0)::DECIMAL(20,2) AS completed_deposits,
       coalesce(sum(amount) FILTER (WHERE type = 'withdraw' AND status = 'completed'), 0)::DECIMAL(20,2) AS completed_withdrawals,
       count(*) FILTER (WHERE type = 'withdraw' AND status = 'pending') AS pending_withdrawals,
       coalesce(sum(amount) FILTER (WHERE type = 'withdraw' AND status = 'pending'), 0)::DECIMAL(20,2) AS pending_withdrawal_amount
FROM wallet_txns
"""

WALLET_SUMMARY_SQL = """
SELECT u.user_id,
       coalesce(sum(w.amount) FILTER (WHERE w.type = 'deposit'), 0)::DECIMAL(20,2) AS deposits,
       coalesce(sum(w.amount) FILTER (WHERE w.type = 'withdraw'), 0)::DECIMAL(20,2) AS withdrawals,
       coalesce(sum(w.amount) FILTER (WHERE w.type = 'deposit' AND w.created_at >= TIMESTAMP '2026-12-01 00:00:00'), 0)::DECIMAL(20,2) AS deposits_30d,
       coalesce(sum(w.amount) FILTER (WHERE w.type = 'withdraw' AND w.created_at >= TIMESTAMP '2026-12-01 00:00:00'), 0)::DECIMAL(20,2) AS withdrawals_30d
FROM users u LEFT JOIN wallet_txns w ON w.user_id = u.user_id AND w.status = 'completed'
GROUP BY u.user_id
"""

WALLET_BALANCES_SQL = """
WITH flows AS (
  SELECT user_id, 'wallet' AS source, id AS ref_id, coalesce(completed_at, created_at) AS time,
         (CASE WHEN type = 'deposit' THEN amount ELSE -amount END)::DECIMAL(20,2) AS delta
  FROM wallet_txns WHERE status = 'completed' AND type IN ('deposit', 'withdraw')
  UNION ALL
  SELECT p.user_id, 'trade', t.trade_id, t.traded_at,
         ((CASE WHEN t.side = 'buy' THEN -1 ELSE 1 END)
          * (CASE WHEN t.total_amount IS NULL OR t.total_amount = 0 THEN t.quantity * t.price ELSE t.total_amount END))::DECIMAL(20,2)
  FROM trades t JOIN portfolios p USING (portfolio_id) WHERE t.side IN ('buy', 'sell')
)
SELECT user_id, source, ref_id, time, delta,
       sum(delta) OVER (PARTITION BY user_id ORDER BY time, source, ref_id ROWS UNBOUNDED PRECEDING)::DECIMAL(20,2) AS balance
FROM flows
"""

WITHDRAWAL_FEE_QUOTE_SQL = """
SELECT id, 'flat' AS policy, amount, 10000::DECIMAL(15,2) AS fee, (amount - 10000)::DECIMAL(15,2) AS net_amount
FROM wallet_txns WHERE type = 'withdraw'
UNION ALL
SELECT id, 'percent', amount, least(greatest(round(amount * 0.005, 2), 10000), 50000)::DECIMAL(15,2),
       (amount - least(greatest(round(amount * 0.005, 2), 10000), 50000))::DECIMAL(15,2)
FROM wallet_txns WHERE type = 'withdraw'
"""

DEPOSIT_VERIFICATION_SQL = """
WITH claims AS (
  SELECT id, user_id, transaction_id, amount FROM wallet_txns
  WHERE type = 'deposit' AND status = 'pending' AND payment_method = 'bank_transfer'
), lines AS (
  SELECT seq, description, amount, coalesce(regexp_extract(trim(description), '^(\\S*)', 1), '') AS word FROM bank_statement
), first_lines AS (
  SELECT word, min(seq) AS line_seq, arg_min(amount, seq) AS line_amount FROM lines GROUP BY word
)
SELECT c.id, c.user_id, c.transaction_id, c.amount,
       CASE WHEN f.line_seq IS NULL THEN 'not_found' WHEN abs(f.line_amount - c.amount) < 1000 THEN 'verified' ELSE 'amount_mismatch' END AS result,
       f.line_seq, f.line_amount, (f.line_amount - c.amount)::DECIMAL(16,2) AS difference,
       CASE WHEN f.line_seq IS NULL THEN (SELECT arg_min(l.description, l.seq) FROM lines l WHERE contains(l.description, c.transaction_id)) END AS hint,
       CASE WHEN f.line_seq IS NULL THEN (SELECT arg_max(word, seq) FROM lines) END AS newest_code
FROM claims c LEFT JOIN first_lines f ON f.word = c.transaction_id
"""
