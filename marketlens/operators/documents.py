"""Per-symbol processed documents and the chart, board and lookup views over them.

A document is one symbol's quote plus its date-ordered bars with indicators,
the unit the indicator stream stores and publishes. Views that only need the
bars read the long indicator table directly rather than exploding documents.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.common import zero_if_missing
from marketlens.operators.bars import BAR_FIELDS, QUOTE_FIELDS, message_bars
from marketlens.operators.indicators import INDICATOR_COLUMNS, REASON_NEUTRAL, add_indicators

PROCESSED_BAR_FIELDS = ("time", *BAR_FIELDS, *INDICATOR_COLUMNS, "suggestion", "reason")

DOCUMENT_JSON_SCHEMA = (
    "symbol string, current_price_new double, ceiling_new double, floor_new double, vol_new double, "
    "historical_processed array<struct<time:string, open:double, high:double, low:double, close:double, "
    "volume:double, ma5:double, ma20:double, rsi:double, macd_line:double, macd_signal:double, "
    "macd_histogram:double, suggestion:string, reason:string>>"
)


def indicator_bars(raw_messages: DataFrame, zero_loss: str = "zero") -> DataFrame:
    """Bars of each symbol's newest usable message with indicators and the quote attached."""
    return add_indicators(message_bars(raw_messages), zero_loss)


def build_documents(ind: DataFrame) -> DataFrame:
    """One processed document per symbol from indicator bars.

    Output: symbol, current_price_new, ceiling_new, floor_new, vol_new, seq and
    ``historical_processed`` (bars in date order, ``time`` as ``yyyy-MM-dd``).
    The bars of a symbol, bounded by the trading calendar, meet in one row, which
    takes one shuffle after the indicators' pass.
    """
    bar = F.struct(
        F.col("date").alias("_date"),
        F.date_format("date", "yyyy-MM-dd").alias("time"),
        *[F.col(c) for c in PROCESSED_BAR_FIELDS[1:]],
    )
    drop_date = F.transform(
        F.sort_array(F.collect_list(bar)),
        lambda b: F.struct(*[b[c].alias(c) for c in PROCESSED_BAR_FIELDS]),
    )
    return ind.groupBy("symbol", *QUOTE_FIELDS, "seq").agg(drop_date.alias("historical_processed")).select(
        "symbol",
        *[F.col(f).alias(f"{f}_new") for f in QUOTE_FIELDS],
        "seq",
        "historical_processed",
    )


def _document_json() -> Column:
    """A document as JSON with every field present (nulls as null)."""
    body = F.struct("symbol", *[f"{f}_new" for f in QUOTE_FIELDS], "historical_processed")
    return F.to_json(body, {"ignoreNullFields": "false"})


def document_messages(documents: DataFrame) -> DataFrame:
    """Processed-topic messages: key = symbol, value = the document as JSON."""
    return documents.select(F.col("symbol").alias("key"), _document_json().alias("value"))


def stored_documents(documents: DataFrame, updated_at) -> DataFrame:
    """Documents in their stored form: the quote as columns, the whole document as JSON."""
    return documents.select(
        "symbol",
        F.col("current_price_new").alias("current_price"),
        F.col("ceiling_new").alias("ceiling"),
        F.col("floor_new").alias("floor"),
        F.col("vol_new").alias("vol"),
        "seq",
        _document_json().alias("json_data"),
        F.lit(updated_at).cast("timestamp_ntz").alias("updated_at"),
    )


def lookup_documents(stored: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """Stored documents, all or for a list of symbols (exact), decoded into typed columns.

    Output: symbol, current_price, ceiling, floor, vol, bars (number of bars),
    last_date, last_close and last_suggestion of the latest-dated bar.
    """
    if symbols is not None:
        stored = stored.where(F.col("symbol").isin(list(symbols)))
    doc = F.from_json("json_data", DOCUMENT_JSON_SCHEMA)
    d = stored.select("symbol", doc.alias("d"))
    hist = F.col("d.historical_processed")
    last = F.aggregate(
        hist,
        F.lit(None).cast("struct<time:string, close:double, suggestion:string>"),
        lambda acc, b: F.when(
            acc.isNull() | (b["time"] >= acc["time"]),
            F.struct(b["time"].alias("time"), b["close"].alias("close"), b["suggestion"].alias("suggestion")),
        ).otherwise(acc),
    )
    return d.select(
        "symbol",
        *[zero_if_missing(F.col(f"d.{f}_new")).alias(f) for f in QUOTE_FIELDS],
        F.coalesce(F.size(hist), F.lit(0)).cast("int").alias("bars"),
        last.alias("last"),
    ).select(
        "symbol", *QUOTE_FIELDS, "bars",
        F.to_date(F.col("last.time")).alias("last_date"),
        F.col("last.close").alias("last_close"),
        F.col("last.suggestion").alias("last_suggestion"),
    )


def chart_series(ind: DataFrame) -> DataFrame:
    """The six indicator series as ``(symbol, series, date, value)`` points, null and NaN dropped."""
    stack = "stack(6, " + ", ".join(f"'{c}', {c}" for c in INDICATOR_COLUMNS) + ") as (series, value)"
    return (
        ind.select("symbol", "date", F.expr(stack))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .select("symbol", "series", "date", "value")
    )


def candles(document_bars: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """OHLCV per symbol and date from document bars, falling back to raw bars for symbols without any.

    Null and NaN values become 0.0; ``source`` is ``document`` or ``raw``.
    """
    doc = document_bars.select("symbol", "date", *BAR_FIELDS).withColumn("source", F.lit("document"))
    doc_symbols = document_bars.select("symbol").distinct()
    raw = (
        raw_bars.join(doc_symbols, "symbol", "left_anti")
        .select("symbol", "date", *BAR_FIELDS)
        .withColumn("source", F.lit("raw"))
    )
    return doc.unionByName(raw).select(
        "symbol", "date", *[zero_if_missing(F.col(f)).alias(f) for f in BAR_FIELDS], "source"
    )


def latest_indicators(ind: DataFrame) -> DataFrame:
    """Per symbol: the newest bar's date, close, indicators, suggestion and reason, plus the quote."""
    latest = F.struct("date", "close", *INDICATOR_COLUMNS, "suggestion", "reason")
    return (
        ind.groupBy("symbol", *QUOTE_FIELDS)
        .agg(F.max_by(latest, F.col("date")).alias("l"))
        .select(
            "symbol", "l.date", "l.close", *QUOTE_FIELDS, *[f"l.{c}" for c in INDICATOR_COLUMNS],
            "l.suggestion", "l.reason",
        )
    )


def price_board(ind: DataFrame) -> DataFrame:
    """Board from documents: ceiling, floor, midpoint reference, price, volume, newest suggestion."""
    return (
        ind.groupBy("symbol", *QUOTE_FIELDS)
        .agg(F.max_by(F.struct("suggestion", "reason"), F.col("date")).alias("l"))
        .select(
            "symbol",
            "ceiling",
            "floor",
            ((F.col("ceiling") + F.col("floor")) / 2.0).alias("ref_price"),
            F.col("current_price").alias("price"),
            F.col("vol").alias("volume"),
            F.coalesce("l.suggestion", F.lit("HOLD")).alias("suggestion"),
            F.coalesce("l.reason", F.lit(REASON_NEUTRAL)).alias("reason"),
        )
    )


def day_board(ind: DataFrame) -> DataFrame:
    """The day's board with advice: each symbol's quote next to the newest bar's close, indicators and suggestion."""
    return latest_indicators(ind).select(
        "symbol", "date", "close", F.col("current_price").alias("price"), "ceiling", "floor",
        ((F.col("ceiling") + F.col("floor")) / 2.0).alias("ref_price"), F.col("vol").alias("volume"),
        *INDICATOR_COLUMNS, "suggestion", "reason",
    )


def price_trend(bars: DataFrame, lookback: int = 5) -> DataFrame:
    """Last close against the close ``lookback - 1`` bars earlier: UPTREND, DOWNTREND or SIDEWAYS.

    A symbol with fewer than ``lookback`` bars gets a null base and trend. Only
    the newest ``lookback`` bars per symbol survive the ranking filter, which
    Spark applies per task before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    top = bars.select("symbol", "date", "close").withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= lookback)
    agg = top.groupBy("symbol").agg(
        F.max(F.when(F.col("_r") == 1, F.col("date"))).alias("last_date"),
        F.max(F.when(F.col("_r") == 1, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("_r") == lookback, F.col("close"))).alias("base_close"),
    )
    trend = (
        F.when(F.col("base_close").isNull(), F.lit(None).cast("string"))
        .when(F.col("last_close") > F.col("base_close"), F.lit("UPTREND"))
        .when(F.col("last_close") < F.col("base_close"), F.lit("DOWNTREND"))
        .otherwise(F.lit("SIDEWAYS"))
    )
    return agg.withColumn("trend", trend).select("symbol", "last_date", "last_close", "base_close", "trend")
