"""Technical indicators per symbol and bar: moving averages, RSI, MACD, trade signal.

Windows count rows, not days. Moving averages and RSI are built-in window
aggregates. The exponential moving averages behind MACD are recursive, which no
window frame expresses exactly, so they run in one Python pass per partition
(``mapInPandas``) over rows sorted by (symbol, date), carrying the averages from
row to row. The windows before it already cluster each symbol in one partition,
so the whole chain costs a single shuffle and no group is ever materialised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Trade signal rules in the order they are tried, as (reason) texts; the
# suggestion is the text after ': '.
REASON_BUY = "MA5 > MA20, RSI < 70, MACD positive: BUY"
REASON_HOLD_SELL = "MA5 > MA20, RSI >= 70: HOLD/SELL"
REASON_WATCH_BUY = "MA5 < MA20, RSI <= 30, MACD positive: WATCH/BUY"
REASON_SELL_AVOID = "MA5 < MA20, MACD negative: SELL/AVOID"
REASON_NEUTRAL = "Neutral: HOLD"

INDICATOR_COLUMNS = ("ma5", "ma20", "rsi", "macd_line", "macd_signal", "macd_histogram")


def moving_averages(bars: DataFrame, windows=(5, 20), by: str = "symbol", order: str = "date") -> DataFrame:
    """Adds ``ma{k}``: the mean of the last k closes, null until k rows exist."""
    w = Window.partitionBy(by).orderBy(order)
    n = F.row_number().over(w)
    for k in windows:
        frame = w.rowsBetween(1 - k, 0)
        bars = bars.withColumn(f"ma{k}", F.when(n >= k, F.avg("close").over(frame)))
    return bars


def rsi(bars: DataFrame, period: int = 14, zero_loss: str = "zero", by: str = "symbol", order: str = "date") -> DataFrame:
    """Adds ``rsi``: ``100 - 100/(1 + G/L)`` over simple means of the last ``period`` price changes.

    The first change counts as 0, so values start at row ``period``. With no
    loss in the window the value is 0 (``zero_loss="zero"``) or the
    textbook 100 (``zero_loss="standard"``).
    """
    w = Window.partitionBy(by).orderBy(order)
    frame = w.rowsBetween(1 - period, 0)
    d = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
    out = bars.withColumn("_d", d)
    gain = F.avg(F.greatest(F.col("_d"), F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-F.col("_d"), F.lit(0.0))).over(frame)
    out = out.withColumn("_g", gain).withColumn("_l", loss).withColumn("_n", F.row_number().over(w))
    no_loss = F.lit(0.0 if zero_loss == "zero" else 100.0)
    value = (
        F.when(F.col("_n") < period, F.lit(None).cast("double"))
        .when(F.col("_l") == 0, no_loss)
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_g") / F.col("_l")))
    )
    return out.withColumn("rsi", value).drop("_d", "_g", "_l", "_n")


def ema_values(x: np.ndarray, span: int) -> np.ndarray:
    """``e[0] = x[0]``, ``e[n] = (1-a) e[n-1] + a x[n]`` with ``a = 2/(span+1)``."""
    a = 2.0 / (span + 1.0)
    b = 1.0 - a
    out = np.empty(len(x), dtype="float64")
    if len(x) == 0:
        return out
    e = float(x[0])
    out[0] = e
    for i in range(1, len(x)):
        e = b * e + a * float(x[i])
        out[i] = e
    return out


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, by: str = "symbol", clustered: bool = False) -> DataFrame:
    """Adds ``macd_line`` (EMA fast - EMA slow of close), ``macd_signal`` (EMA of the line) and the histogram.

    All three are 0 on a series' first bar. Rows are sorted by (symbol, date)
    within partitions and one Python pass per partition carries the three
    averages from row to row, restarting at each new symbol. ``clustered``
    states that every symbol's rows already share a partition (as after a
    window partitioned by symbol); otherwise the input is hash-partitioned
    first. The output keeps every input column.
    """
    schema = T.StructType(
        list(bars.schema.fields)
        + [T.StructField(c, T.DoubleType()) for c in ("macd_line", "macd_signal", "macd_histogram")]
    )
    af, asl, ag = (2.0 / (s + 1.0) for s in (fast, slow, signal))
    bf, bsl, bg = 1.0 - af, 1.0 - asl, 1.0 - ag
    source = bars if clustered else bars.repartition(by)

    def run(batches):
        current = None
        ef = es = sg = 0.0
        for pdf in batches:
            keys = pdf[by].to_numpy()
            x = pdf["close"].to_numpy(dtype="float64")
            n = len(pdf)
            line = np.empty(n, dtype="float64")
            sig = np.empty(n, dtype="float64")
            for i in range(n):
                xi = float(x[i])
                if current is not None and keys[i] == current:
                    ef = bf * ef + af * xi
                    es = bsl * es + asl * xi
                    sg = bg * sg + ag * (ef - es)
                else:
                    current = keys[i]
                    ef = es = xi
                    sg = 0.0
                line[i] = ef - es
                sig[i] = sg
            pdf["macd_line"] = line
            pdf["macd_signal"] = sig
            pdf["macd_histogram"] = line - sig
            yield pdf

    return source.sortWithinPartitions(by, "date").mapInPandas(run, schema)


def trade_signals(ind: DataFrame) -> DataFrame:
    """Adds ``reason`` (first rule that holds; null operands fail) and ``suggestion`` (text after ': ')."""
    up = F.col("ma5") > F.col("ma20")
    down = F.col("ma5") < F.col("ma20")
    positive = F.col("macd_line") > F.col("macd_signal")
    negative = F.col("macd_line") <= F.col("macd_signal")
    reason = (
        F.when(up & (F.col("rsi") < 70) & positive, F.lit(REASON_BUY))
        .when(up & (F.col("rsi") >= 70), F.lit(REASON_HOLD_SELL))
        .when(down & (F.col("rsi") <= 30) & positive, F.lit(REASON_WATCH_BUY))
        .when(down & negative, F.lit(REASON_SELL_AVOID))
        .otherwise(F.lit(REASON_NEUTRAL))
    )
    return ind.withColumn("reason", reason).withColumn("suggestion", F.substring_index("reason", ": ", -1))


def add_indicators(bars: DataFrame, zero_loss: str = "zero") -> DataFrame:
    """Bars (symbol, date, close, ...) with ma5, ma20, rsi, MACD columns, suggestion and reason.

    Extra input columns (quote fields, OHLC) are carried through unchanged.
    """
    out = moving_averages(bars)
    out = rsi(out, zero_loss=zero_loss)
    out = macd(out, clustered=True)
    return trade_signals(out)


def bar_indicators(bars: DataFrame, zero_loss: str = "zero") -> DataFrame:
    """Per symbol and trading day: close, indicators, suggestion and reason."""
    return add_indicators(bars.select("symbol", "date", "close"), zero_loss).select(
        "symbol", "date", "close", *INDICATOR_COLUMNS, "suggestion", "reason"
    )
