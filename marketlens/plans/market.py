"""Market-data jobs: cleaned bars, indicators, documents and the views over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import bars as B
from marketlens.operators import documents as D
from marketlens.operators import history as H
from marketlens.operators.indicators import bar_indicators
from marketlens.sources.tables import read_table

# The moment results are stamped with when no run time is given.
DEFAULT_AS_OF = dt.datetime(2026, 12, 31)


def run_daily_bar_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Landed vendor history cleaned to one bar per symbol and date."""
    return B.clean_daily_bars(read_table(spark, folder, "daily_bars"))


def run_bar_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """MA, RSI, MACD and the trade suggestion for every cleaned landed bar."""
    return bar_indicators(run_daily_bar_clean(spark, folder))


def run_advice_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: the growth from following the trade suggestions, and from holding the stock."""
    return H.advice_backtest(run_bar_indicators(spark, folder))


def run_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar in which the published histories differ from the landed vendor bars."""
    return H.history_audit(run_daily_bar_clean(spark, folder), run_message_bars(spark, folder))


def run_message_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of each symbol's newest usable history message with its quote."""
    return B.message_bars(read_table(spark, folder, "history_messages"))


def _indicator_bars(spark: SparkSession, folder: str) -> DataFrame:
    return D.indicator_bars(read_table(spark, folder, "history_messages"))


def run_symbol_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored symbol documents computed from the history topic in one batch."""
    return D.stored_documents(D.build_documents(_indicator_bars(spark, folder)), DEFAULT_AS_OF)


def run_document_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents decoded into quote, bar count and last bar."""
    return D.lookup_documents(run_symbol_documents(spark, folder))


def run_processed_topic_export(spark: SparkSession, folder: str) -> DataFrame:
    """Processed-history messages keyed by symbol."""
    return D.document_messages(D.build_documents(_indicator_bars(spark, folder)))


def run_latest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Newest indicators, suggestion and quote per symbol."""
    return D.latest_indicators(_indicator_bars(spark, folder))


def run_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Six indicator series per symbol as chart points."""
    return D.chart_series(_indicator_bars(spark, folder))


def run_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Price board of document symbols with their newest suggestion."""
    return D.price_board(_indicator_bars(spark, folder))


def run_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Candles from documents, with landed raw bars as fallback."""
    return D.candles(run_message_bars(spark, folder), run_daily_bar_clean(spark, folder))


def run_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Five-bar trend label per symbol over cleaned landed bars."""
    return D.price_trend(run_daily_bar_clean(spark, folder))


# Reference SQL (DuckDB, tables as views under their names).
DAILY_BAR_CLEAN_SQL = """
WITH r AS (
  SELECT upper(trim(symbol)) AS symbol, CAST(try_strptime(time, '%Y-%m-%d') AS DATE) AS date,
         open, high, low, close, volume, fetched_at
  FROM daily_bars
), w AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM r WHERE date IS NOT NULL
)
SELECT symbol, date, open, high, low, close, volume, fetched_at FROM w WHERE rn = 1 AND close IS NOT NULL
"""

PRICE_TREND_SQL = """
WITH c AS (""" + DAILY_BAR_CLEAN_SQL + """), r AS (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM c
), g AS (
  SELECT symbol, max(date) FILTER (WHERE rn = 1) AS last_date, max(close) FILTER (WHERE rn = 1) AS last_close,
         max(close) FILTER (WHERE rn = 5) AS base_close
  FROM r GROUP BY symbol
)
SELECT symbol, last_date, last_close, base_close,
       CASE WHEN base_close IS NULL THEN NULL WHEN last_close > base_close THEN 'UPTREND'
            WHEN last_close < base_close THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend
FROM g
"""

BAR_INDICATORS_SQL = """
WITH RECURSIVE c AS (""" + DAILY_BAR_CLEAN_SQL + """), b AS (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM c
), d AS (
  SELECT *, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY date), 0.0) AS delta FROM b
), w AS (
  SELECT symbol, date, close, n,
         CASE WHEN n >= 5 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING) END AS ma5,
         CASE WHEN n >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) END AS ma20,
         avg(greatest(delta, 0.0)) OVER (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING) AS g,
         avg(greatest(-delta, 0.0)) OVER (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING) AS l
  FROM d
), e(symbol, n, ef, es, sg) AS (
  SELECT symbol, n, close::DOUBLE, close::DOUBLE, 0.0::DOUBLE FROM b WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.n,
         (1.0 - 2.0 / 13.0) * e.ef + (2.0 / 13.0) * b.close,
         (1.0 - 2.0 / 27.0) * e.es + (2.0 / 27.0) * b.close,
         (1.0 - 2.0 / 10.0) * e.sg + (2.0 / 10.0) * (((1.0 - 2.0 / 13.0) * e.ef + (2.0 / 13.0) * b.close)
                                                      - ((1.0 - 2.0 / 27.0) * e.es + (2.0 / 27.0) * b.close))
  FROM e JOIN b ON b.symbol = e.symbol AND b.n = e.n + 1
), i AS (
  SELECT w.symbol, w.date, w.close, w.ma5, w.ma20,
         CASE WHEN w.n < 14 THEN NULL WHEN w.l = 0 THEN 0.0 ELSE 100.0 - 100.0 / (1.0 + w.g / w.l) END AS rsi,
         e.ef - e.es AS macd_line, e.sg AS macd_signal, (e.ef - e.es) - e.sg AS macd_histogram
  FROM w JOIN e ON e.symbol = w.symbol AND e.n = w.n
), r AS (
  SELECT *, CASE
    WHEN ma5 > ma20 AND rsi < 70 AND macd_line > macd_signal THEN 'MA5 > MA20, RSI < 70, MACD positive: BUY'
    WHEN ma5 > ma20 AND rsi >= 70 THEN 'MA5 > MA20, RSI >= 70: HOLD/SELL'
    WHEN ma5 < ma20 AND rsi <= 30 AND macd_line > macd_signal THEN 'MA5 < MA20, RSI <= 30, MACD positive: WATCH/BUY'
    WHEN ma5 < ma20 AND macd_line <= macd_signal THEN 'MA5 < MA20, MACD negative: SELL/AVOID'
    ELSE 'Neutral: HOLD' END AS reason
  FROM i
)
SELECT symbol, date, close, ma5, ma20, rsi, macd_line, macd_signal, macd_histogram,
       split_part(reason, ': ', 2) AS suggestion, reason
FROM r
"""
