"""Cleaning landed bars and decoding history messages, with odd rows."""

import datetime as dt
import json

from marketlens.operators.bars import clean_daily_bars_with_quarantine, message_bars, message_counts

T0 = dt.datetime(2026, 1, 1, 10)
T1 = dt.datetime(2026, 2, 1, 10)


def test_clean_daily_bars(spark):
    schema = "symbol string, time string, open double, high double, low double, close double, volume double, fetched_at timestamp_ntz"
    rows = [
        ("aaa ", "2026-01-02", 1.0, 2.0, 0.5, 1.5, 10.0, T0),
        ("AAA", "2026-01-02", 1.0, 2.0, 0.5, 1.5, 10.0, T0),  # exact repeat after normalising
        ("AAA", "2026-01-02", 1.0, 2.0, 0.5, 1.7, 10.0, T1),  # later correction wins
        ("AAA", "2026-01-05", 1.0, 2.0, 0.5, 1.1, None, T0),  # null volume stays null
        ("AAA", "2026/01/06", 1.0, 2.0, 0.5, 1.1, 5.0, T0),  # unparseable date
        ("AAA", "", 1.0, 2.0, 0.5, 1.1, 5.0, T0),
        ("BBB", "2026-01-02", 1.0, 2.0, 0.5, None, 5.0, T1),  # newest fetch has no close
        ("BBB", "2026-01-02", 1.0, 2.0, 0.5, 3.0, 5.0, T0),
        ("CCC", "2026-01-02", 1.0, 2.0, 0.5, 3.0, 5.0, T0),  # tie on fetch time: larger close wins
        ("CCC", "2026-01-02", 1.0, 2.0, 0.5, 4.0, 1.0, T0),
    ]
    raw = spark.createDataFrame(rows, schema)
    bars, quarantine = clean_daily_bars_with_quarantine(raw)
    got = {(r.symbol, str(r.date)): r for r in bars.collect()}
    assert set(got) == {("AAA", "2026-01-02"), ("AAA", "2026-01-05"), ("CCC", "2026-01-02")}
    assert got[("AAA", "2026-01-02")].close == 1.7
    assert got[("AAA", "2026-01-05")].volume is None
    assert got[("CCC", "2026-01-02")].close == 4.0
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["bad_date", "bad_date", "null_close"]
    only = clean_daily_bars_with_quarantine(raw, symbols=[" ccc"], start="2026-01-01", end="2026-01-03")[0]
    assert [r.symbol for r in only.collect()] == ["CCC"]


def msg(seq, body):
    value = body if isinstance(body, (bytes, bytearray)) else body.encode()
    return (seq, "stock-history", None, bytearray(value), T0)


def test_message_bars(spark):
    def hist(*bars):
        return [{"time": t, "open": 1.0, "high": 2.0, "low": 0.5, "close": c, "volume": 3.0} for t, c in bars]

    rows = [
        msg(1, "not json at all"),
        msg(2, json.dumps({"symbol": "AAA", "current_price": 5.0, "historical_data": hist(("2026-01-01", 1.0), ("2026-01-02", 2.0))})),
        msg(3, json.dumps({"symbol": "AAA", "current_price": 6.0, "historical_data": hist(("2026-01-02", 9.0))})),
        msg(4, json.dumps({"symbol": None, "historical_data": hist(("2026-01-02", 9.0))})),
        msg(5, json.dumps({"symbol": "BBB", "historical_data": []})),
        msg(6, '{"symbol": "CCC", "current_price": NaN, "historical_data": [{"time": "2026-01-01", "close": NaN}, '
               '{"time": "2026-01-02", "close": 4.0}, {"time": "2026-01-02", "close": 5.0}, {"time": "bad", "close": 1.0}]}'),
    ]
    raw = spark.createDataFrame(rows, "seq bigint, topic string, msg_key binary, value binary, published_at timestamp_ntz")
    out = {(r.symbol, str(r.date)): r for r in message_bars(raw).collect()}
    assert set(out) == {("AAA", "2026-01-02"), ("CCC", "2026-01-02")}
    assert out[("AAA", "2026-01-02")].close == 9.0 and out[("AAA", "2026-01-02")].seq == 3
    assert out[("AAA", "2026-01-02")].ceiling == 0.0
    assert out[("CCC", "2026-01-02")].close == 4.0 and out[("CCC", "2026-01-02")].current_price == 0.0


def test_only_whole_messages_with_fields_of_their_type_count(spark):
    """Made-up messages, each spoiled in another way."""
    bar = '{"time": "2026-01-02", "close": 4, "open": NaN, "high": "7"}'
    values = [
        '{"symbol": "OKAY", "vol": 3, "historical_data": [%s]}' % bar,
        '{"symbol": "TEXT", "vol": "3", "historical_data": [{"time": "2026-01-05", "close": "4"}, 7, %s]}' % bar,
        '{"symbol": "TAIL", "historical_data": [%s]} and more' % bar,
        '{"symbol": "TWO", "historical_data": [%s]}, {"symbol": "TWO"}' % bar,
        '{"symbol": 12, "historical_data": [%s]}' % bar,
        '{"symbol": {"a": 1}, "historical_data": [%s]}' % bar,
        '{"symbol": "LIST", "historical_data": {"time": "2026-01-02"}}',
        '{"symbol": "OPEN", "historical_data": [%s]' % bar, "", "null", "[]", "5",
    ]
    raw = spark.createDataFrame([*[msg(k, v) for k, v in enumerate(values)], (99, "t", None, None, T0)],
                                "seq bigint, topic string, msg_key binary, value binary, published_at timestamp_ntz")
    got = {r.symbol: r for r in message_bars(raw).collect()}
    assert set(got) == {"OKAY", "TEXT"}
    for r in got.values():
        assert (str(r.date), r.close, r.open, r.high) == ("2026-01-02", 4.0, None, None)
    assert (got["OKAY"].vol, got["TEXT"].vol) == (3.0, 0.0)
    assert tuple(message_counts(raw).first()) == (13, 8, 11)
