"""Accounts that own a third of all rows are settled like any other, whether their money lasts or not."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.ordered import split_at_first
from marketlens.operators.ledger import execute_orders
from marketlens.operators.wallet import NOTE_AUTO_REJECT, settle_pending
from tests.test_ledger import ORDER_SCHEMA
from tests.test_wallet import WALLET_SCHEMA, row

AS_OF = dt.datetime(2026, 12, 31)


def test_split_at_first_broken_row(spark):
    df = spark.createDataFrame([(k, n, n in bad) for k, bad in ((1, ()), (2, (3, 5)), (None, (0,))) for n in range(6)], "k int, n int, bad boolean")
    before, rest = split_at_first(df, "k", ["n"], F.col("bad"))
    assert sorted((r.k, r.n) for r in before.where("k is not null").collect()) == [(1, n) for n in range(6)] + [(2, n) for n in range(3)]
    assert before.where("k is null").count() == 0 and rest.count() == 9


@pytest.mark.parametrize("start", [10**9, 900_000])
def test_settlement_of_a_large_account_equals_a_plain_pass(spark, start):
    random.seed(start)
    rows = [
        row(k, 1 if k % 3 == 0 else random.randint(2, 40), random.choice(("deposit", "withdraw", "withdraw")),
            1000 * random.randint(50, 400), minute=random.randint(0, 9000), notes=random.choice((None, "n")))
        for k in range(600)
    ]
    money = {u: start if u == 1 else 300_000 for u in range(1, 35)}
    balances = spark.createDataFrame([(u, Decimal(x)) for u, x in money.items()], "user_id bigint, balance decimal(20,2)")
    want, left = {}, defaultdict(Decimal, {u: Decimal(x) for u, x in money.items()})
    for r in sorted(rows, key=lambda r: (r[12], r[0])):
        id_, user, kind, amount, notes = r[0], r[1], r[2], r[3], r[11]
        fails = kind == "withdraw" and left[user] < amount
        left[user] += 0 if fails else amount if kind == "deposit" else -amount
        want[id_] = ("failed" if fails else "completed", (notes or "") + NOTE_AUTO_REJECT if fails else notes, left[user], AS_OF)
    got = settle_pending(spark.createDataFrame(rows, WALLET_SCHEMA), balances, AS_OF).collect()
    assert {r.id: (r.status, r.notes, r.balance_after, r.completed_at) for r in got} == want and len(got) == 600
    assert {x[0] for k, x in want.items() if k % 3 == 0} == ({"completed"} if start == 10**9 else {"completed", "failed"})


@pytest.mark.parametrize("cash", [10**9, 20_000])
def test_orders_of_a_large_user_equal_a_plain_pass(spark, cash):
    random.seed(cash)
    orders = []
    for k in range(600):
        user = 1 if k % 3 == 0 else random.randint(2, 30)
        side = random.choice(("buy", "buy", "sell"))
        orders.append((k, user, 10 * user + k % 2, random.choice("AB"), side, random.randint(1, 30), Decimal(random.choice((0, 100))), "2026-01-02"))
    left, shares, want = {u: Decimal(cash if u == 1 else 5000) for u in range(1, 31)}, defaultdict(int), {}
    for k, user, portfolio, symbol, side, n, price, _ in orders:
        total, key, reason = n * (price or 50), (portfolio, symbol), None
        if side == "buy" and left[user] < total:
            reason = "insufficient_cash"
        elif side == "sell" and shares[key] < n:
            reason = "insufficient_shares"
        else:
            sign = 1 if side == "buy" else -1
            left[user] -= sign * total
            shares[key] += sign * n
        want[k] = (reason, left[user])
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = execute_orders(
        frame(orders, ORDER_SCHEMA), frame([(10 * u + k, u) for u in range(1, 31) for k in (0, 1)], "portfolio_id bigint, user_id bigint"),
        frame([(x, Decimal(50)) for x in "AB"], "symbol string, current_price decimal(15,2)"),
        frame([], "symbol string, action string, price decimal(15,2)"),
        frame([(u, Decimal(cash if u == 1 else 5000)) for u in range(1, 31)], "user_id bigint, balance decimal(20,2)"),
        frame([], "portfolio_id bigint, symbol string, quantity bigint"), AS_OF.date(),
    ).collect()
    assert {r.seq: (r.reason, r.cash_after) for r in got} == want and len(got) == 600
