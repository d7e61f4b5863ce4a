"""Stream jobs over the landed tables of a folder, run until the input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.reports import LOCAL_TZ
from marketlens.plans.market import DEFAULT_AS_OF
from marketlens.sources.tables import read_table, table_path
from marketlens.streaming import jobs as S


def run_board_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live price table from the board polls."""
    return S.board_snapshot_stream(spark, table_path(folder, "board"))


def run_live_day_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Today's price bars, and those of earlier days, from the board polls."""
    return S.live_day_bars_stream(spark, table_path(folder, "board"), LOCAL_TZ)


def run_trade_positions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Positions maintained from the trade ledger as a stream."""
    return S.trade_positions_stream(spark, table_path(folder, "trades"), read_table(spark, folder, "assets"))


def run_wallet_balance_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current wallet balance per user from the wallet ledger as a stream."""
    return S.wallet_balance_stream(spark, table_path(folder, "wallet_txns"))


def run_indicator_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stored symbol documents from the history topic as a stream."""
    return S.indicator_stream(spark, table_path(folder, "history_messages"), as_of=DEFAULT_AS_OF)
