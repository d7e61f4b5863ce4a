"""Portfolio jobs: positions, valuations, summaries and dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.quotes import latest_quotes
from marketlens.operators import portfolio as P
from marketlens.operators.bars import clean_daily_bars
from marketlens.operators.history import portfolio_value_history
from marketlens.operators.performance import portfolio_risk, realised_profit
from marketlens.operators.reports import LOCAL_TZ
from marketlens.operators import wallet as W
from marketlens.sources.tables import read_table

# Reporting moment of the dashboards: the end of the data's last day.
DASHBOARD_AS_OF = dt.datetime(2026, 12, 31)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_positions_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Every portfolio's positions from the whole ledger, valued at stored asset prices."""
    return P.rebuild_positions(_t(spark, folder, "trades"), _t(spark, folder, "assets"))


def run_portfolio_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """What every portfolio was worth at each month's end, and what it gained."""
    return portfolio_value_history(_t(spark, folder, "trades"), clean_daily_bars(_t(spark, folder, "daily_bars")), LOCAL_TZ)


def run_realised_profit(spark: SparkSession, folder: str) -> DataFrame:
    """What every portfolio earned by selling, per stock and year."""
    return realised_profit(_t(spark, folder, "trades"), LOCAL_TZ)


def run_portfolio_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How much each portfolio's present holdings swung and fell over the past year."""
    return portfolio_risk(run_positions_rebuild(spark, folder), clean_daily_bars(_t(spark, folder, "daily_bars")))


def run_portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per portfolio over all positions: value, cost, profit, target progress and band."""
    return P.portfolio_summary(_t(spark, folder, "portfolios"), run_positions_rebuild(spark, folder))


def run_open_position_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per portfolio over open positions: invested, value, profit and percent."""
    return P.open_position_summary(_t(spark, folder, "portfolios"), run_positions_rebuild(spark, folder))


def run_asset_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Open value per portfolio and asset type with shares."""
    return P.asset_allocation(run_positions_rebuild(spark, folder), _t(spark, folder, "assets"))


def run_holdings_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's open holdings merged across portfolios at live prices, with a total row."""
    return P.holdings_by_asset(
        run_positions_rebuild(spark, folder), _t(spark, folder, "portfolios"),
        latest_quotes(_t(spark, folder, "board")), _t(spark, folder, "assets"),
    )


def final_wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Final balance per user from completed wallet rows and trade cash."""
    flows = W.cash_flows(_t(spark, folder, "wallet_txns"), _t(spark, folder, "trades"), _t(spark, folder, "portfolios"))
    return W.final_balances(flows)


def run_user_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: value, profit percent, open positions, trades in 30 days, balance."""
    return P.user_dashboard(
        _t(spark, folder, "users"), _t(spark, folder, "portfolios"), run_positions_rebuild(spark, folder),
        _t(spark, folder, "trades"), final_wallet_balances(spark, folder), DASHBOARD_AS_OF,
    )


def run_goal_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per user goal progress across portfolios, capped at 100."""
    return P.goal_progress(run_portfolio_summary(spark, folder))


def run_sellable_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Held positions each portfolio can sell."""
    return P.sellable_assets(run_positions_rebuild(spark, folder), _t(spark, folder, "assets"))


# Reference SQL (DuckDB, tables as views under their names). The average price
# is computed on integer cents so the half-up rounding is exact.
POSITIONS_REBUILD_SQL = """
WITH t AS (
  SELECT portfolio_id, symbol, side, quantity,
         CASE WHEN total_amount IS NULL OR total_amount = 0 THEN quantity * price ELSE total_amount END AS total
  FROM trades WHERE side IN ('buy', 'sell')
), s AS (
  SELECT portfolio_id, symbol,
         sum(CASE WHEN side = 'buy' THEN quantity ELSE -quantity END) AS quantity,
         sum(CASE WHEN side = 'buy' THEN quantity ELSE 0 END) AS bq,
         sum(CASE WHEN side = 'buy' THEN total ELSE 0 END) AS bt
  FROM t GROUP BY portfolio_id, symbol
), p AS (
  SELECT portfolio_id, symbol, quantity::BIGINT AS quantity,
         CASE WHEN bq > 0
              THEN (CAST(sign(bt) * ((abs(CAST(bt * 100 AS HUGEINT)) * 2 + bq) // (2 * bq)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)))::DECIMAL(15,2)
              ELSE 0::DECIMAL(15,2) END AS average_price
  FROM s
)
SELECT p.portfolio_id, p.symbol, p.quantity, p.average_price, a.current_price AS price,
       (p.quantity * a.current_price)::DECIMAL(20,2) AS current_value,
       (p.quantity * p.average_price)::DECIMAL(20,2) AS cost,
       ((p.quantity * a.current_price) - (p.quantity * p.average_price))::DECIMAL(20,2) AS profit_loss,
       CASE WHEN a.current_price IS NULL THEN NULL
            WHEN (p.quantity * p.average_price) > 0
            THEN ((p.quantity * a.current_price) - (p.quantity * p.average_price))::DOUBLE / (p.quantity * p.average_price)::DOUBLE * 100
            ELSE 0 END AS profit_loss_percent
FROM p LEFT JOIN assets a USING (symbol)
"""

PORTFOLIO_SUMMARY_SQL = """
WITH pos AS (""" + POSITIONS_REBUILD_SQL + """), t AS (
  SELECT portfolio_id, sum(coalesce(current_value, 0))::DECIMAL(20,2) AS tv, sum(coalesce(cost, 0))::DECIMAL(20,2) AS tc
  FROM pos GROUP BY portfolio_id
), s AS (
  SELECT p.portfolio_id, p.user_id, coalesce(t.tv, 0)::DECIMAL(20,2) AS total_value, coalesce(t.tc, 0)::DECIMAL(20,2) AS total_cost,
         p.target_value
  FROM portfolios p LEFT JOIN t USING (portfolio_id)
), r AS (
  SELECT *, (total_value - total_cost)::DECIMAL(20,2) AS profit_loss,
         CASE WHEN total_cost = 0 THEN 0.0 ELSE (total_value - total_cost)::DOUBLE / total_cost::DOUBLE * 100 END AS profit_loss_percent,
         CASE WHEN target_value = 0 THEN 0.0 ELSE total_value::DOUBLE / target_value::DOUBLE * 100 END AS target_progress
  FROM s
)
SELECT portfolio_id, user_id, total_value, total_cost, profit_loss, profit_loss_percent, target_value, target_progress,
       CASE WHEN target_progress < 50 THEN 'warning' WHEN target_progress < 80 THEN 'info' ELSE 'success' END AS band
FROM r
"""

OPEN_POSITION_SUMMARY_SQL = """
WITH pos AS (""" + POSITIONS_REBUILD_SQL + """), o AS (
  SELECT portfolio_id, count(*) AS n, sum(coalesce(cost, 0))::DECIMAL(20,2) AS inv, sum(coalesce(current_value, 0))::DECIMAL(20,2) AS val
  FROM pos WHERE quantity > 0 GROUP BY portfolio_id
)
SELECT p.portfolio_id, coalesce(o.n, 0)::BIGINT AS open_positions, coalesce(o.inv, 0)::DECIMAL(20,2) AS invested,
       coalesce(o.val, 0)::DECIMAL(20,2) AS value, (coalesce(o.val, 0) - coalesce(o.inv, 0))::DECIMAL(20,2) AS profit_loss,
       CASE WHEN coalesce(o.inv, 0) > 0 THEN (o.val - o.inv)::DOUBLE / o.inv::DOUBLE * 100 ELSE 0.0 END AS profit_loss_percent
FROM portfolios p LEFT JOIN o USING (portfolio_id)
"""
