"""Daily bars: cleaning landed vendor history and decoding history messages.

Both paths end in a long ``(symbol, date)`` bar table. A symbol's bars are
bounded by the trading calendar (one per weekday since listing), which is what
makes per-symbol windows and grouped maps safe at any data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import norm_symbol, zero_if_missing

BAR_FIELDS = ("open", "high", "low", "close", "volume")

QUOTE_FIELDS = ("current_price", "ceiling", "floor", "vol")

# Messages are read inside brackets: text behind the closing brace then spoils the array instead of going unseen.
_BAR = "struct<time:string, " + ", ".join(f"{f}:double" for f in BAR_FIELDS) + ">"
_MESSAGE = "array<struct<symbol:variant, " + ", ".join(f"{f}:double" for f in QUOTE_FIELDS) + ", historical_data:{history}>>"


def parse_bar_date(col: Column) -> Column:
    """Bar date from its ``yyyy-MM-dd`` text; anything else is null."""
    return F.try_to_date(col, "yyyy-MM-dd")


def _date_filters(df: DataFrame, symbols: Iterable[str] | None, start, end) -> DataFrame:
    if symbols is not None:
        df = df.where(F.col("symbol").isin([s.strip().upper() for s in symbols]))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(_as_date(start)))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(_as_date(end)))
    return df


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def clean_daily_bars_with_quarantine(
    raw: DataFrame, symbols: Iterable[str] | None = None, start=None, end=None
) -> tuple[DataFrame, DataFrame]:
    """Normalise landed daily history and keep the newest fetch per ``(symbol, date)``.

    Returns ``(bars, quarantine)``. ``bars`` has one row per symbol and date:
    symbol, date, open, high, low, close, volume, fetched_at. Per bar the row
    with the latest ``fetched_at`` wins, then the larger close, then the larger
    volume; exact repeats collapse. ``quarantine`` holds the raw columns plus
    ``reason``: ``bad_date`` for unparseable times and ``null_close`` for
    winning rows without a close.
    """
    typed = raw.withColumn("symbol", norm_symbol("symbol")).withColumn("date", parse_bar_date(F.col("time")))
    bad_date = typed.where(F.col("date").isNull()).drop("date").withColumn("reason", F.lit("bad_date"))

    row = F.struct("open", "high", "low", "close", "volume", "fetched_at", "time")
    order = F.struct("fetched_at", "close", "volume")
    winners = (
        typed.where(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.max_by(row, order).alias("w"))
        .select("symbol", "date", "w.*")
    )
    null_close = (
        winners.where(F.col("close").isNull())
        .select("symbol", "time", *BAR_FIELDS, "fetched_at")
        .withColumn("reason", F.lit("null_close"))
    )
    bars = winners.where(F.col("close").isNotNull()).select("symbol", "date", *BAR_FIELDS, "fetched_at")
    bars = _date_filters(bars, symbols, start, end)
    quarantine = bad_date.select("symbol", "time", *BAR_FIELDS, "fetched_at", "reason").unionByName(null_close)
    return bars, quarantine


def clean_daily_bars(raw: DataFrame, symbols: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    """Cleaned bars only; see :func:`clean_daily_bars_with_quarantine`."""
    return clean_daily_bars_with_quarantine(raw, symbols, start, end)[0]


def _of_type(value: Column, pattern: str, result: str) -> Column:
    """A variant as ``result`` if its own type fits ``pattern``, else null: text that looks like a number is no number."""
    return F.when(F.schema_of_variant(value).rlike(f"^(?:{pattern})"), F.try_variant_get(value, "$", result))


def _number(col: Column) -> Column:
    """A parsed number; NaN and the infinities are missing."""
    return F.when(F.abs(col) < float("inf"), col)


def _loose_history(text: Column) -> Column:
    """Bars of a message in which some bar or field has the wrong type: only that field is lost."""
    history = F.get(F.from_json(text, _MESSAGE.format(history="array<variant>")), F.lit(0))["historical_data"]

    def bar(b: Column) -> Column:
        def field(name: str) -> Column:
            return F.try_variant_get(b, f"$.{name}", "variant")

        numbers = [_of_type(field(f), "BIGINT|DECIMAL|DOUBLE|FLOAT", "double").alias(f) for f in BAR_FIELDS]
        return F.struct(_of_type(field("time"), "STRING", "string").alias("time"), *numbers)

    return F.transform(history, bar)


def parse_history_messages(raw: DataFrame) -> DataFrame:
    """seq and ``m``, the fields of each history message, which is null where the value isn't one JSON object.

    ``m`` has symbol, the four quote fields and ``historical_data`` (array of
    time, open, high, low, close, volume). A field of the wrong type reads as
    null, and so does a number that is NaN.
    """
    text = F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]"))
    parsed = raw.select("seq", text.alias("text"), F.from_json(text, _MESSAGE.format(history=f"array<{_BAR}>")).alias("all"))
    one = parsed.select("seq", "text", F.when(F.size("all") == 1, F.get("all", F.lit(0))).alias("m"))
    history = F.coalesce(F.col("m.historical_data"), _loose_history(F.col("text")))
    clean = F.transform(history, lambda b: F.struct(b["time"].alias("time"), *[_number(b[f]).alias(f) for f in BAR_FIELDS]))
    fields = F.struct(
        _of_type(F.col("m.symbol"), "STRING", "string").alias("symbol"),
        *[_number(F.col(f"m.{f}")).alias(f) for f in QUOTE_FIELDS], clean.alias("historical_data"),
    )
    return one.select("seq", F.when(F.col("m").isNotNull(), fields).alias("m"))


def decode_history_messages(raw: DataFrame) -> DataFrame:
    """The fields of :func:`parse_history_messages` as columns, next to seq; all null for a malformed value."""
    return parse_history_messages(raw).select("seq", "m.*")


def _valid_bar(b: Column) -> Column:
    return parse_bar_date(b["time"]).isNotNull() & b["close"].isNotNull()


def newest_usable_messages(decoded: DataFrame) -> DataFrame:
    """Per symbol (exact), the usable message with the highest ``seq``.

    A message is usable when its symbol is set and it has at least one bar with
    a parseable date and a close. The newest one wins even when its history is
    shorter. This is one hash aggregate: each task keeps only its newest
    message per symbol before the shuffle.
    """
    usable = decoded.where(F.col("symbol").isNotNull() & F.exists("historical_data", _valid_bar))
    msg = F.struct("seq", *QUOTE_FIELDS, "historical_data")
    return usable.groupBy("symbol").agg(F.max_by(msg, F.col("seq")).alias("m")).select("symbol", "m.*")


def explode_message_bars(messages: DataFrame) -> DataFrame:
    """One row per valid bar of each message; a date repeated within a message keeps its first bar.

    Input: the output of :func:`newest_usable_messages`, one message per
    symbol, already hash-partitioned by symbol, so the de-duplication window
    below needs no further shuffle. Quote fields missing as 0.0.
    """
    from pyspark.sql import Window

    bars = (
        messages.select(
            "symbol", "seq", *[zero_if_missing(F.col(f)).alias(f) for f in QUOTE_FIELDS],
            F.posexplode("historical_data").alias("pos", "b"),
        )
        .where(_valid_bar(F.col("b")))
        .select(
            "symbol",
            parse_bar_date(F.col("b.time")).alias("date"),
            *[F.col(f"b.{f}").alias(f) for f in BAR_FIELDS],
            *QUOTE_FIELDS,
            "seq",
            "pos",
        )
    )
    first = Window.partitionBy("symbol", "date").orderBy("pos")
    return (
        bars.withColumn("_k", F.row_number().over(first))
        .where(F.col("_k") == 1)
        .select("symbol", "date", *BAR_FIELDS, *QUOTE_FIELDS, "seq")
    )


def message_bars(raw_messages: DataFrame) -> DataFrame:
    """Bars of each symbol's newest usable history message, with its quote attached."""
    return explode_message_bars(newest_usable_messages(decode_history_messages(raw_messages)))


def message_counts(raw_messages: DataFrame) -> DataFrame:
    """One row: all messages, malformed ones (not one JSON object), and unusable ones, which include these.

    An unusable message has no symbol or no bar with a date and a close.
    """
    usable = F.col("m.symbol").isNotNull() & F.exists("m.historical_data", _valid_bar)
    return parse_history_messages(raw_messages).agg(
        F.count("*").alias("messages"), F.count_if(F.col("m").isNull()).alias("malformed"),
        F.count_if(~F.coalesce(usable, F.lit(False))).alias("unusable"),
    )
