"""Ledger jobs: order execution and the combined daily and cash workloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.durable import cut
from marketlens.operators import catalog as C
from marketlens.operators import portfolio as P
from marketlens.operators import reports as R
from marketlens.operators import wallet as W
from marketlens.operators.ledger import accepted_trades, append_trades, execute_orders
from marketlens.operators.portfolio import build_positions
from marketlens.plans.portfolio import final_wallet_balances
from marketlens.sources.sinks import replace_values
from marketlens.sources.tables import read_table

# Day on which queued orders execute when they carry no usable date.
EXECUTION_DATE = dt.date(2026, 12, 31)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_order_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every queued order, applied in arrival order per user."""
    orders = _t(spark, folder, "order_requests")
    assets = _t(spark, folder, "assets")
    ensured = C.ensure_assets(orders, assets, _t(spark, folder, "board"), _t(spark, folder, "listing"))
    return execute_orders(
        orders, _t(spark, folder, "portfolios"), assets, ensured, final_wallet_balances(spark, folder),
        build_positions(_t(spark, folder, "trades")), EXECUTION_DATE,
    )


def _stacked(reports: dict[str, DataFrame]) -> DataFrame:
    """Several reports in one table: the report's name, the user or portfolio it is about, and its row as JSON."""
    out = None
    for name, df in reports.items():
        rows = df.select(F.lit(name).alias("report"), F.col(df.columns[0]).cast("bigint").alias("about"),
                         F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def run_order_to_portfolio_report(spark: SparkSession, folder: str) -> DataFrame:
    """The day's order workload end to end: execute orders, add created assets and accepted trades, rebuild
    positions, and return the refreshed portfolio summaries, user dashboards and display report."""
    orders, assets, trades, portfolios = (_t(spark, folder, n) for n in ("order_requests", "assets", "trades", "portfolios"))
    ensured = C.ensure_assets(orders, assets, _t(spark, folder, "board"), _t(spark, folder, "listing"))
    stamp = dt.datetime.combine(EXECUTION_DATE, dt.time())
    accepted = cut(accepted_trades(run_order_execution(spark, folder), orders, stamp))
    trades_after = append_trades(trades, accepted)
    positions = cut(P.rebuild_positions(trades_after, C.insert_created_assets(assets, ensured, stamp)))
    summary = P.portfolio_summary(portfolios, positions)
    balances = W.final_balances(W.cash_flows(_t(spark, folder, "wallet_txns"), trades_after, portfolios))
    return _stacked({
        "portfolio_summary": summary,
        "user_dashboard": P.user_dashboard(_t(spark, folder, "users"), portfolios, positions, trades_after, balances, stamp),
        "portfolio_report": R.portfolio_report(summary, portfolios),
    })


def cash_workload(
    txns: DataFrame, statement: DataFrame, trades: DataFrame, portfolios: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """The wallet ledger after a day's cash requests.

    Withdrawals that fail screening are rejected, deposits found in the bank
    statement are posted, and what is then pending is settled from the
    balances that include them. Bank-transfer claims that the statement does
    not confirm stay pending.
    """
    before = W.final_balances(W.cash_flows(txns, trades, portfolios))
    requests = txns.where("type = 'withdraw' and status = 'pending'")
    refused = W.screen_withdrawals(requests, before, W.duplicate_requests(txns)).where("outcome <> 'pending'")
    screened = replace_values(txns, refused.select("id", F.lit("failed").alias("status")), "id")
    posted = cut(W.post_deposits(screened, W.reconcile_deposits(screened, statement), as_of))
    open_claims = (F.col("type") == "deposit") & (F.col("payment_method") == "bank_transfer")
    settled = W.settle_pending(posted.where(~open_claims), W.final_balances(W.cash_flows(posted, trades, portfolios)), as_of)
    return cut(replace_values(posted, settled.select("id", "status", "notes", "completed_at"), "id"))


def run_cash_request_to_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The cash workload end to end, and from the resulting ledger: balances, summaries, notifications and statements."""
    trades, portfolios = _t(spark, folder, "trades"), _t(spark, folder, "portfolios")
    stamp = dt.datetime.combine(EXECUTION_DATE, dt.time())
    after = cash_workload(_t(spark, folder, "wallet_txns"), _t(spark, folder, "bank_statement"), trades, portfolios, stamp)
    notices = W.withdrawal_notifications(after)
    return _stacked({
        "wallet_balance": W.final_balances(W.cash_flows(after, trades, portfolios)),
        "wallet_summary": W.wallet_summary(_t(spark, folder, "users"), after, stamp),
        "withdrawal_notification": notices.select("user_id", *[c for c in notices.columns if c != "user_id"]),
        "cash_statement": R.cash_statement(after, _t(spark, folder, "bank_accounts")),
    })
