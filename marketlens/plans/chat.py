"""Chat jobs: ticker mentions and the market context prepared for each market question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import chat as H
from marketlens.operators import documents as D
from marketlens.plans.market import run_daily_bar_clean, run_message_bars
from marketlens.sources.tables import read_table


def run_ticker_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with stored market data and market keywords in users' chat turns."""
    return H.ticker_mentions(read_table(spark, folder, "conversations"), run_message_bars(spark, folder))


def run_chat_market_context(spark: SparkSession, folder: str) -> DataFrame:
    """Market context text for every market-related chat turn."""
    bars = run_message_bars(spark, folder)
    mentions = H.ticker_mentions(read_table(spark, folder, "conversations"), bars)
    latest = D.latest_indicators(D.indicator_bars(read_table(spark, folder, "history_messages")))
    trends = D.price_trend(run_daily_bar_clean(spark, folder))
    return H.market_context(mentions, latest, trends)
