"""Catalogue and vendor-feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import catalog as C
from marketlens.operators import documents as D
from marketlens.operators.bars import clean_daily_bars
from marketlens.plans.market import DEFAULT_AS_OF
from marketlens.sources.tables import read_table

# Terms the listing search job runs with: a ticker fragment, a company-name
# word in Vietnamese, an industry word and a term that matches nothing.
SEARCH_TERMS = ("SC", "công ty", "ngân hàng", "Cổ phần", "zzzz")
# History window published by the fetch job.
FETCH_START = "2020-01-01"
FETCH_END = "2026-12-31"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_market_board(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor board with reference price, formatted volume and company name."""
    return C.market_board(_t(spark, folder, "board"), _t(spark, folder, "listing"))


def run_quote_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Buy and sell quotes for every symbol named in the order requests."""
    return C.quote_prices(C.requested_symbols(_t(spark, folder, "order_requests")), _t(spark, folder, "board"), _t(spark, folder, "assets"))


def run_resolve_names(spark: SparkSession, folder: str) -> DataFrame:
    """Company name for every traded symbol."""
    symbols = _t(spark, folder, "trades").select("symbol").distinct()
    return C.resolve_names(symbols, _t(spark, folder, "listing"), _t(spark, folder, "assets"))


def run_symbol_search(spark: SparkSession, folder: str) -> DataFrame:
    """Listing search for the job's search terms."""
    return C.symbol_search(_t(spark, folder, "listing"), SEARCH_TERMS)


def run_ensure_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Asset resolution for every symbol named in the order requests."""
    return C.ensure_assets(_t(spark, folder, "order_requests"), _t(spark, folder, "assets"), _t(spark, folder, "board"), _t(spark, folder, "listing"))


def run_asset_catalog_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue after upserting every listed ticker."""
    synced = C.sync_catalog(_t(spark, folder, "assets"), _t(spark, folder, "listing"), _t(spark, folder, "board"), DEFAULT_AS_OF)
    return C.catalog_rows(synced).drop("description")


def run_price_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stored asset prices refreshed from the live board."""
    return C.refresh_prices(_t(spark, folder, "assets"), _t(spark, folder, "board"), DEFAULT_AS_OF)


def run_history_fetch_publish(spark: SparkSession, folder: str) -> DataFrame:
    """One history message per symbol: board quote plus landed bars in the fetch window."""
    bars = clean_daily_bars(_t(spark, folder, "daily_bars"), None, FETCH_START, FETCH_END)
    return C.history_messages(bars, _t(spark, folder, "board"))


def run_market_day(spark: SparkSession, folder: str) -> DataFrame:
    """The day's board with advice, from landed bars through published histories and their indicators."""
    messages = C.history_message_values(run_history_fetch_publish(spark, folder))
    return D.day_board(D.indicator_bars(messages.select(F.lit(0).cast("bigint").alias("seq"), F.col("value").cast("binary").alias("value"))))
