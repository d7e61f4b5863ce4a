"""Catalogue views, reports and chat mentions on small inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import catalog as C
from marketlens.operators import reports as R
from marketlens.operators.chat import ticker_mentions

T = dt.datetime(2026, 12, 29, 2)
BOARD_SCHEMA = (
    "polled_at timestamp_ntz, listing struct<symbol:string, ceiling:double, floor:double, ref_price:double>, "
    "match struct<match_price:double, match_vol:double>"
)
LISTING_SCHEMA = "seq bigint, ticker string, organ_name string, industry_name string, exchange string"


def test_board_quote_prices_and_names(spark):
    board = spark.createDataFrame([
        (T, ("aaa", 25000.0, 20000.0, None), (22500.0, 1234.5)),
        (T + dt.timedelta(minutes=30), ("AAA", 25000.0, 20000.0, 22000.0), (300.0, 1000.0)),
        (T + dt.timedelta(minutes=30), ("AAA ", 25000.0, 20000.0, 22000.0), (310.0, 999.0)),
        (T, ("BBB", 10.0, 8.0, None), (None, None)),
    ], BOARD_SCHEMA)
    listing = spark.createDataFrame([(2, "AAA", "Second", "X", "HOSE"), (1, " aaa", "First", "X", "HOSE")], LISTING_SCHEMA)
    mb = {r.symbol: r for r in C.market_board(board, listing).collect()}
    assert mb["AAA"].price == 300.0 and mb["AAA"].company_name == "First" and mb["AAA"].volume == "1,000"
    assert mb["BBB"].ref_price == 9.0 and mb["BBB"].volume == "0"
    syms = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    assets = spark.createDataFrame([("BBB", Decimal("70.00"))], "symbol string, current_price decimal(15,2)")
    q = {r.symbol: r for r in C.quote_prices(syms, board, assets).collect()}
    assert (q["AAA"].buy_price, q["AAA"].sell_price, q["AAA"].source) == (298, 301, "live")  # 300 * 1.005 is 301.4999... in double arithmetic
    assert q["BBB"].source == "stored" and q["CCC"].source == "not_found" and q["CCC"].buy_price is None


def test_symbol_search_tiers(spark):
    listing = spark.createDataFrame([
        (1, "SCU", "Nam Bất động sản", "X", "HOSE"), (2, "ABC", "Công ty SC", "X", "HOSE"),
        (3, "XSC", None, "X", "HNX"), (4, "scu", "dup", "X", "HOSE"),
    ], LISTING_SCHEMA)
    out = C.symbol_search(listing, ["sc", "  ", "zz"]).orderBy("rank").collect()
    assert [(r.ticker, r.tier) for r in out] == [("SCU", 1), ("XSC", 1), ("ABC", 2)]
    prefix = C.symbol_search(listing, ["sc"], mode="prefix").collect()
    assert [r.ticker for r in prefix] == ["SCU"]


def test_money_text_and_percent(spark):
    df = spark.createDataFrame([(Decimal("1234567.89"),), (Decimal("2.50"),), (None,), (Decimal("-1234.50"),)], "v decimal(20,2)")
    assert [r.t for r in df.select(R.money_text(F.col("v")).alias("t")).collect()] == ["1.234.568", "2", "0", "-1.234"]


def test_trade_listing_matches_sorted_order(spark):
    rows = [(i, 1 + (i % 2), "AAA", "buy", 1, Decimal(1), Decimal(1), dt.datetime(2026, 1, 1) + dt.timedelta(minutes=(i * 37) % 500), "") for i in range(1, 120)]
    trades = spark.createDataFrame(rows, "trade_id bigint, portfolio_id bigint, symbol string, side string, quantity int, price decimal(15,2), total_amount decimal(15,2), traded_at timestamp_ntz, notes string")
    portfolios = spark.createDataFrame([(1, 5), (2, 5)], "portfolio_id bigint, user_id bigint")
    got = {r.trade_id: (r.rank, r.page) for r in R.list_trades(trades, portfolios, size=10).collect()}
    order = sorted(rows, key=lambda r: (r[7], r[0]), reverse=True)
    assert got == {r[0]: (i + 1, i // 10 + 1) for i, r in enumerate(order)}


def test_ticker_mentions_example(spark):
    # Made-up chat turns for the test.
    conv = spark.createDataFrame([(1, 0, "user", "thuế fpt, mua không?"), (1, 1, "assistant", "FPT"),
                                  (2, 0, "user", "hello there"), (3, 0, "user", "giá hôm nay")], "conv_id bigint, turn bigint, role string, text string")
    stored = spark.createDataFrame([("FPT",), ("VNM",)], "symbol string")
    out = {(r.conv_id, r.turn): r for r in ticker_mentions(conv, stored).collect()}
    assert out[(1, 0)].symbols == ["FPT"] and out[(1, 0)].market_related
    assert not out[(2, 0)].market_related and out[(3, 0)].market_related
    assert (1, 1) not in out
