"""Order execution: sequential cash and share checks per user."""

import datetime as dt
from decimal import Decimal

from marketlens.operators.ledger import execute_orders

ORDER_SCHEMA = "seq bigint, user_id bigint, portfolio_id bigint, symbol string, side string, quantity int, price decimal(15,2), trade_date string"


def test_cash_moves_between_orders(spark):
    orders = spark.createDataFrame([
        (1, 1, 10, "aaa ", "buy", 8, Decimal(100), "2026-01-02"),
        (2, 1, 11, "AAA", "buy", 5, Decimal(100), None),
        (3, 1, 10, "AAA", "buy", 2, Decimal(100), "bad"),
        (4, 1, 10, "AAA", "sell", 20, Decimal(0), "2026-01-05"),
        (5, 1, 10, "AAA", "sell", 10, Decimal(0), ""),
        (6, 1, 99, "AAA", "buy", 1, Decimal(1), None),
        (7, 1, 10, "AAA", "BUY", 1, Decimal(1), None),
        (8, 1, 10, "ZZZ", "sell", 1, Decimal(1), "2026-01-05"),
        (9, 1, 10, "AAA", "buy", 0, Decimal(1), None),
        (10, 1, 10, "AAA", "sell", 10, Decimal(0), "2026-01-06"),
    ], ORDER_SCHEMA)
    portfolios = spark.createDataFrame([(10, 1), (11, 1), (99, 2)], "portfolio_id bigint, user_id bigint")
    assets = spark.createDataFrame([("AAA", Decimal(50))], "symbol string, current_price decimal(15,2)")
    ensured = spark.createDataFrame([("AAA", "existing", Decimal(50))], "symbol string, action string, price decimal(15,2)")
    balances = spark.createDataFrame([(1, Decimal(1000))], "user_id bigint, balance decimal(20,2)")
    positions = spark.createDataFrame([], "portfolio_id bigint, symbol string, quantity bigint")
    out = {r.seq: r for r in execute_orders(orders, portfolios, assets, ensured, balances, positions, dt.date(2026, 12, 31)).collect()}
    assert [out[i].status for i in (1, 2, 3)] == ["accepted", "rejected", "accepted"]
    assert out[2].reason == "insufficient_cash" and out[3].cash_after == Decimal("0.00")
    assert str(out[3].trade_date) == "2026-12-31" and str(out[1].trade_date) == "2026-01-02"
    assert out[4].reason == "insufficient_shares" and out[4].price == Decimal("50.00")
    assert out[5].reason == "missing_date"
    assert out[6].reason == "bad_portfolio" and out[6].price is None
    assert out[7].reason == "bad_side"
    assert out[8].reason == "unknown_symbol"
    assert out[9].reason == "bad_quantity"
    assert out[10].status == "accepted" and out[10].cash_after == Decimal("500.00")
