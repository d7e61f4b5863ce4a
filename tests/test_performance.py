"""Sales profit and portfolio risk against plain versions over small made-up ledgers."""

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketlens.operators.performance import portfolio_risk, realised_profit
from marketlens.sources.tables import SCHEMAS

CENT = Decimal("0.01")


def test_profit_equals_a_plain_walk_through_the_ledger(spark):
    dice = random.Random(5)
    start = dt.datetime(2023, 11, 1)
    rows = [
        (i, dice.choice([1, 1, 1, 2]), dice.choice(["AAA", "BBB"]), dice.choice(["buy", "sell", "gift"]), dice.choice([7, 3, 10, 0, -2]),
         Decimal(dice.randint(1, 900)), Decimal(dice.choice([0, 0, 1234])), start + dt.timedelta(hours=dice.randint(0, 3000)), "")
        for i in range(400)
    ]
    rows.append((900, 3, "CCC", "sell", 4, Decimal(10), Decimal(0), dt.datetime(2023, 12, 31, 18), ""))
    held, want = defaultdict(lambda: [0, Decimal(0)]), defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for _, portfolio, symbol, side, quantity, price, total, at, _ in sorted(rows, key=lambda r: (r[7], r[0])):
        paid = total or quantity * price
        bought = held[portfolio, symbol]
        if side == "buy":
            bought[0] += quantity
            bought[1] += paid
        elif side == "sell":
            average = (bought[1] / bought[0]).quantize(CENT, ROUND_HALF_UP) if bought[0] > 0 else Decimal(0)
            year = want[portfolio, symbol, (at + dt.timedelta(hours=7)).year]
            year[0] += quantity
            year[1] += paid
            year[2] += quantity * average
    got = realised_profit(spark.createDataFrame(rows, SCHEMAS["trades"]), "Asia/Ho_Chi_Minh").collect()
    assert {(r.portfolio_id, r.symbol, r.year): [r.quantity, r.proceeds, r.cost] for r in got} == dict(want)
    assert all(r.profit == r.proceeds - r.cost for r in got) and (3, "CCC", 2024) in want


def test_risk_of_holdings_over_filled_up_days(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    bars = [("AAA", day(0), 100.0), ("AAA", day(9), 50.0), ("AAA", day(10), 80.0), ("AAA", day(13), 60.005),
            ("NEW", day(11), 10.0), ("NEW", day(13), 20.0)]
    positions = [(1, "AAA", 2, None), (1, "NEW", 3, None), (2, "BOND", 5, Decimal("7.50")), (3, "AAA", 0, None), (4, "GONE", 1, None)]
    found = portfolio_risk(
        spark.createDataFrame(positions, "portfolio_id bigint, symbol string, quantity bigint, price decimal(15,2)"),
        spark.createDataFrame(bars, "symbol string, date date, close double"), days=4,
    )
    got = {r.portfolio_id: r for r in found.collect()}
    # Days 10, 11 and 13: the bar of day 9 is too old to count, and the new symbol has its first close before it starts.
    values = [2 * 80 + 3 * 10, 2 * 80 + 3 * 10, 2 * 60.01 + 3 * 20]
    moves = [b / a - 1 for a, b in zip(values, values[1:])]
    assert float(got[1].value) == pytest.approx(values[-1])
    assert got[1].volatility == pytest.approx(statistics.stdev(moves)) and got[1].worst_day == pytest.approx(min(moves))
    assert got[1].max_drawdown == pytest.approx(1 - values[-1] / max(values))
    assert (got[2].value, got[2].volatility, got[2].worst_day, got[2].max_drawdown) == (Decimal("37.50"), 0, 0, 0)
    assert (got[4].value, got[4].volatility, got[4].worst_day, got[4].max_drawdown) == (0, None, None, 0)
    assert set(got) == {1, 2, 4}


def test_daily_values_are_summed_without_a_shuffle(spark, capsys):
    positions = spark.createDataFrame([(1, "AAA", 2, None)], "portfolio_id bigint, symbol string, quantity bigint, price decimal(15,2)")
    bars = spark.createDataFrame([("AAA", dt.date(2024, 1, 1), 100.0)], "symbol string, date date, close double")
    portfolio_risk(positions, bars).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[: plan.index("Generate")]
