"""Indicators on small series whose values were worked out independently."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators.documents import price_trend
from marketlens.operators.indicators import bar_indicators, ema_values


def series(name, n):
    if name == "UP":
        return 99 + n
    if name == "DOWN":
        return 201 - n
    if name == "FLAT":
        return 100
    if name == "ZIG":
        v = 100
        for i in range(2, n + 1):
            v += 2 if i % 2 == 0 else -1
        return v
    if name == "BOUNCE":
        return 200 - 4 * n if n <= 20 else 120 + 0.5 * (n - 20)
    raise KeyError(name)


@pytest.fixture(scope="module")
def ind(spark):
    start = dt.date(2024, 1, 1)
    rows = [(s, start + dt.timedelta(days=n - 1), float(series(s, n))) for s in ("UP", "DOWN", "FLAT", "ZIG", "BOUNCE") for n in range(1, 31)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    out = bar_indicators(bars).withColumn("n", F.datediff("date", F.lit(start)) + 1)
    return {(r.symbol, r.n): r for r in out.collect()}


EXPECTED = [
    ("UP", 1, 100, None, None, None, 0.0, 0.0, "HOLD"),
    ("UP", 2, 101, None, None, None, 0.079772, 0.015954, "HOLD"),
    ("UP", 5, 104, 102, None, None, 0.631548, 0.228246, "HOLD"),
    ("UP", 13, 112, 110, None, None, 2.776970, 1.813064, "HOLD"),
    ("UP", 14, 113, 111, None, 0, 3.030684, 2.056588, "HOLD"),
    ("UP", 20, 119, 117, 109.5, 0, 4.333690, 3.457659, "BUY"),
    ("DOWN", 20, 181, 183, 190.5, 0, -4.333690, -3.457659, "SELL/AVOID"),
    ("FLAT", 20, 100, 100, 100, 0, 0, 0, "HOLD"),
    ("ZIG", 14, 108, 106.4, None, 70, 1.735799, 1.215139, "HOLD"),
    ("ZIG", 20, 111, 109.4, 105.5, 66.666667, 2.338838, 1.893945, "BUY"),
    ("BOUNCE", 30, 125, 124, 130.375, 23.809524, -12.704824, -14.674719, "WATCH/BUY"),
]


@pytest.mark.parametrize("sym,n,close,ma5,ma20,rsi,line,signal,suggestion", EXPECTED)
def test_worked_values(ind, sym, n, close, ma5, ma20, rsi, line, signal, suggestion):
    r = ind[(sym, n)]
    assert r.close == close
    for got, want in ((r.ma5, ma5), (r.ma20, ma20), (r.rsi, rsi)):
        assert (got is None) == (want is None)
        if want is not None:
            assert got == pytest.approx(want, abs=1e-6)
    assert r.macd_line == pytest.approx(line, abs=1e-6)
    assert r.macd_signal == pytest.approx(signal, abs=1e-6)
    assert r.macd_histogram == pytest.approx(line - signal, abs=2e-6)
    assert r.suggestion == suggestion
    assert r.reason.endswith(": " + suggestion)


def test_standard_zero_loss_gives_100(spark):
    start = dt.date(2024, 1, 1)
    bars = spark.createDataFrame([("UP", start + dt.timedelta(days=i), 100.0 + i) for i in range(20)], "symbol string, date date, close double")
    r = bar_indicators(bars, zero_loss="standard").orderBy(F.col("date").desc()).first()
    assert r.rsi == 100.0
    assert r.suggestion == "HOLD/SELL"


def test_ema_recurrence():
    out = ema_values([10.0, 20.0, 30.0], 3)
    assert out[0] == 10.0
    assert out[1] == pytest.approx(0.5 * 10 + 0.5 * 20)
    assert out[2] == pytest.approx(0.5 * out[1] + 0.5 * 30)


def test_rsi_bounds_and_row_count_on_landed_bars(spark, sf001):
    from marketlens.plans.market import run_bar_indicators, run_daily_bar_clean

    ind = run_bar_indicators(spark, sf001)
    bad = ind.where((F.col("rsi") < 0) | (F.col("rsi") > 100)).count()
    assert bad == 0
    assert ind.count() == run_daily_bar_clean(spark, sf001).count()


def test_price_trend_example(spark):
    start = dt.date(2024, 1, 1)
    closes = [1, 9, 5, 5, 5, 8]
    rows = [("AAA", start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    rows += [("BBB", start, 1.0), ("BBB", start + dt.timedelta(days=1), 2.0)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    out = {r.symbol: r for r in price_trend(bars).collect()}
    assert out["AAA"].trend == "DOWNTREND" and out["AAA"].base_close == 9.0 and out["AAA"].last_close == 8.0
    assert out["BBB"].trend is None and out["BBB"].base_close is None
