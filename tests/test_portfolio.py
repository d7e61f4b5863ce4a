"""Positions, valuation and summaries on small ledgers."""

import datetime as dt
from decimal import Decimal

from marketlens.operators import portfolio as P

TRADE_SCHEMA = (
    "trade_id bigint, portfolio_id bigint, symbol string, side string, quantity int, price decimal(15,2), "
    "total_amount decimal(15,2), traded_at timestamp_ntz, notes string"
)
ASSET_SCHEMA = "symbol string, name string, type string, sector string, description string, current_price decimal(15,2), last_updated timestamp_ntz"
T = dt.datetime(2026, 1, 1)


def trade(i, pf, sym, side, q, p, total=None):
    tot = Decimal(q) * Decimal(p) if total is None else Decimal(total)
    return (i, pf, sym, side, q, Decimal(p), tot, T + dt.timedelta(minutes=i), "")


def test_average_ignores_sells_and_valuation(spark):
    trades = spark.createDataFrame([
        trade(1, 1, "AAA", "buy", 10, 100), trade(2, 1, "AAA", "sell", 10, 120), trade(3, 1, "AAA", "buy", 10, 200),
        trade(4, 2, "AAA", "sell", 5, 100), trade(5, 3, "AAA", "BUY", 5, 100),
        trade(6, 4, "BBB", "buy", 3, 10, total=0),
    ], TRADE_SCHEMA)
    assets = spark.createDataFrame([("AAA", "A", "stock", "X", "", Decimal("180"), T)], ASSET_SCHEMA)
    got = {(r.portfolio_id, r.symbol): r for r in P.rebuild_positions(trades, assets).collect()}
    a = got[(1, "AAA")]
    assert (a.quantity, a.average_price, a.current_value, a.profit_loss) == (10, Decimal("150.00"), Decimal("1800.00"), Decimal("300.00"))
    assert abs(a.profit_loss_percent - 20.0) < 1e-9
    s = got[(2, "AAA")]
    assert s.quantity == -5 and s.average_price == Decimal("0.00")
    assert (3, "AAA") not in got
    b = got[(4, "BBB")]
    assert b.average_price == Decimal("10.00") and b.price is None and b.current_value is None and b.cost == Decimal("30.00")


def test_half_up_rounding_is_exact(spark):
    trades = spark.createDataFrame([
        trade(1, 1, "AAA", "buy", 2, "0.01"), trade(2, 1, "AAA", "buy", 1, "0.02"),
        trade(3, 2, "AAA", "buy", 8, "1.00", total="8.04"),
    ], TRADE_SCHEMA)
    got = {r.portfolio_id: r.average_price for r in P.build_positions(trades).collect()}
    assert got[1] == Decimal("0.01")
    assert got[2] == Decimal("1.01")


def test_summary_and_goal_progress(spark):
    trades = spark.createDataFrame([trade(1, 1, "AAA", "buy", 10, 100)], TRADE_SCHEMA)
    assets = spark.createDataFrame([("AAA", "A", "stock", "X", "", Decimal("180"), T)], ASSET_SCHEMA)
    portfolios = spark.createDataFrame(
        [(1, 7, Decimal("1000")), (2, 7, Decimal("0")), (3, 8, Decimal("-5"))], "portfolio_id bigint, user_id bigint, target_value decimal(15,2)"
    )
    valued = P.rebuild_positions(trades, assets)
    summary = P.portfolio_summary(portfolios, valued)
    s = {r.portfolio_id: r for r in summary.collect()}
    assert s[1].total_value == Decimal("1800.00") and abs(s[1].target_progress - 180.0) < 1e-9 and s[1].band == "success"
    assert s[2].total_value == Decimal("0.00") and s[2].target_progress == 0.0 and s[2].band == "warning"
    g = {r.user_id: r for r in P.goal_progress(summary).collect()}
    assert g[7].portfolios == 2 and g[7].progress == 100.0
    assert g[8].progress == 0.0
    opened = {r.portfolio_id: r for r in P.open_position_summary(portfolios, valued).collect()}
    assert opened[1].open_positions == 1 and opened[2].invested == Decimal("0.00")
