"""Sign-ins, chat messages and look-backs on small made-up tables."""

import datetime as dt
from decimal import Decimal

from marketlens.operators.accounts import duplicate_accounts, resolve_users
from marketlens.operators.chat import market_context, ticker_mentions
from marketlens.operators.history import advice_backtest, history_audit, portfolio_value_history
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.jobs import live_day_bars_stream


def resolved(spark, profiles):
    users = [(1, "an", "an@x.vn", "An", "", None, None, None, "g1", None, False, True, None),
             (2, "binh", " Binh@x.vn", "", "", None, None, None, None, None, False, True, None)]
    rows = [(*p, None, None, None) for p in profiles]
    found = resolve_users(
        spark.createDataFrame(users, SCHEMAS["users"]),
        spark.createDataFrame(rows, "seq bigint, external_id string, email string, given_name string, family_name string, picture string"),
    )
    return {r.seq: (r.user_id, r.matched_by, r.username) for r in found.collect()}


def test_sign_ins_resolve_by_id_then_mailbox_then_create(spark):
    got = resolved(spark, [
        (1, "g1", "other@x.vn"), (2, "g2", "binh@X.vn "), (3, "g3", "new@x.vn"), (4, "g3", None), (5, "g4", "NEW@x.vn"),
        (6, "g5", "an@y.vn"), (7, "g6", None), (8, "g7", ""), (9, "g2", "binh@x.vn"),
    ])
    assert got[1] == (1, "external_id", "an")
    assert got[2] == (2, "email", "binh") and got[9] == (2, "external_id", "binh")
    assert got[3] == (5, "created", "new") and got[4] == (5, "external_id", "new") and got[5] == (5, "email", "new")
    assert got[6] == (8, "created", "an8")
    assert got[7][1] == got[8][1] == "created" and got[7][0] != got[8][0]
    assert len({name for _, how, name in got.values() if how == "created"}) == 4


def test_repeated_chat_turns_keep_one_mention_each(spark):
    turns = [(1, 0, "user", "Giá FPT, VNM và FPT?")] * 2 + [(1, 1, "assistant", "FPT"), (2, 0, "user", None), (3, 0, "user", "thuế")]
    stored = spark.createDataFrame([("FPT",), ("VNM",)], "symbol string")
    mentions = ticker_mentions(spark.createDataFrame(turns, SCHEMAS["conversations"]), stored)
    assert sorted((r.conv_id, r.market_related, r.symbols) for r in mentions.collect()) == [
        (1, True, ["FPT", "VNM", "FPT"]), (1, True, ["FPT", "VNM", "FPT"]), (2, False, []), (3, False, []),
    ]
    numbers = "current_price double, ceiling double, floor double, ma5 double, ma20 double, rsi double, macd_line double, macd_signal double"
    latest = spark.createDataFrame([(s, *[1.0] * 8, "ok") for s in ("FPT", "VNM")], f"symbol string, {numbers}, reason string")
    trends = spark.createDataFrame([("FPT", "UP")], "symbol string, trend string")
    context = market_context(mentions, latest, trends).collect()
    assert [len(r.mentions) for r in context] == [3, 3]


def bars(spark, closes, advice):
    day = dt.date(2026, 1, 1)
    rows = [("AAA", day + dt.timedelta(k), float(c), a) for k, (c, a) in enumerate(zip(closes, advice, strict=True))]
    return spark.createDataFrame(rows, "symbol string, date date, close double, suggestion string")


def test_backtest_trades_one_position_at_a_time(spark):
    got = advice_backtest(bars(spark, [10, 12, 9], ["BUY", "SELL/AVOID", "BUY"])).first()
    assert (got.purchases, got.wins, got.bars_held) == (2, 1, 2)
    assert abs(got.strategy_growth - 1.2) < 1e-12 and got.hold_growth == 0.9
    got = advice_backtest(bars(spark, [0, 5, 8, 4], ["BUY", "BUY", "BUY", "HOLD"])).first()
    assert (got.purchases, got.wins, got.bars_held, got.strategy_growth, got.hold_growth) == (1, 0, 3, 0.8, None)


def test_audit_lists_only_differences(spark):
    landed, published = bars(spark, [1, 2, 3], "abc"), bars(spark, [1, 5, 3, 4], "abcd").where("close <> 3")
    assert {r.date.day: r.issue for r in history_audit(landed, published).collect()} == {2: "changed", 3: "missing", 4: "extra"}


def test_monthly_values_carry_prices_forward(spark):
    def trade(k, portfolio, symbol, side, quantity, price, when):
        return (k, portfolio, symbol, side, quantity, Decimal(price), Decimal(0), when, "")

    trades = spark.createDataFrame([
        trade(1, 1, "AAA", "buy", 10, 5, dt.datetime(2026, 1, 31, 18)), trade(2, 1, "AAA", "sell", 4, 8, dt.datetime(2026, 4, 2)),
        trade(3, 2, "ZZZ", "buy", 1, 7, dt.datetime(2026, 3, 5)), trade(4, 2, "ZZZ", "gift", 9, 9, dt.datetime(2026, 6, 5)),
    ], SCHEMAS["trades"])
    bars = spark.createDataFrame([("AAA", dt.date(2026, 3, 3), 6.005)], "symbol string, date date, close double")
    got = portfolio_value_history(trades, bars, "Asia/Ho_Chi_Minh").orderBy("portfolio_id", "month").collect()
    assert [(r.portfolio_id, r.month.month, float(r.value), float(r.net_invested), float(r.gain)) for r in got] == [
        (1, 2, 50.0, 50.0, 0.0), (1, 3, 60.1, 0.0, 10.1), (1, 4, 36.06, -32.0, 7.96), (2, 3, 7.0, 7.0, 0.0), (2, 4, 7.0, 0.0, 0.0),
    ]


def test_filled_up_months_are_summed_without_a_shuffle(spark, capsys):
    trades = spark.createDataFrame([(1, 1, "AAA", "buy", 10, Decimal(5), Decimal(0), dt.datetime(2026, 1, 31), "")], SCHEMAS["trades"])
    bars = spark.createDataFrame([("AAA", dt.date(2026, 3, 3), 6.0)], "symbol string, date date, close double")
    portfolio_value_history(trades, bars, "Asia/Ho_Chi_Minh").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_day_bars_do_not_depend_on_arrival(spark, tmp_path):
    def poll(hour, price, volume, symbol=" aaa"):
        return (dt.datetime(2026, 1, 5, hour), (symbol, None, None, None), (price, volume))

    landing, base = str(tmp_path / "in"), str(tmp_path / "state")
    first = [poll(5, 12.0, 30.0), poll(3, 10.0, 10.0), poll(2, None, 90.0), poll(3, None, 5.0, "BBB"), poll(3, 1.0, 1.0, None)]
    spark.createDataFrame(first, SCHEMAS["board"]).write.mode("append").parquet(landing)
    live_day_bars_stream(spark, landing, "Asia/Ho_Chi_Minh", base=base)
    second = [poll(4, 15.0, None), poll(3, 9.0, None), poll(5, 12.0, 30.0), poll(17, 20.0, 1.0)]
    spark.createDataFrame(second, SCHEMAS["board"]).write.mode("append").parquet(landing)
    got = live_day_bars_stream(spark, landing, "Asia/Ho_Chi_Minh", base=base).orderBy("date").collect()
    assert [(r.symbol, r.date.day, r.open, r.high, r.low, r.close, r.volume) for r in got] == [
        ("AAA", 5, 9.0, 15.0, 9.0, 12.0, 90.0), ("AAA", 6, 20.0, 20.0, 20.0, 20.0, 1.0),
    ]


def test_people_with_several_accounts_are_found_through_others(spark):
    def user(number, email="", phone=None, login=None):
        return (number, f"u{number}", email, "", "", phone, None, None, login, None, False, True, None)

    users = [user(1, "a@x.vn"), user(2, " B@x.vn\t", login="g2"), user(3, "c@x.vn", "09-12 3"), user(4, "d@x.vn", "(0912)3"), user(5), user(6),
             user(7, phone="--"), user(8, phone=""), user(9, login="g9"), user(10, "A@X.vn")]
    # One login signed in with the mailboxes of users 1 and 2; another one leads from user 9 to a mailbox that nobody has.
    profiles = [(1, "g1", "a@x.vn"), (2, "g1", "b@x.vn"), (2, "g1", "b@x.vn"), (3, "g9", "z@x.vn"), (4, None, "c@x.vn"), (5, None, "d@x.vn")]
    accounts = [(4, "VCB", "12 3"), (5, "VCB", "1-23"), (6, "TCB", "123"), (6, None, "9"), (8, None, "9"), (77, "TCB", "123")]
    found = duplicate_accounts(
        spark.createDataFrame(users, SCHEMAS["users"]),
        spark.createDataFrame(accounts, "user_id bigint, bank_name string, account_number string"),
        spark.createDataFrame(profiles, "seq bigint, external_id string, email string"),
    )
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3), (2, 1, 3), (3, 3, 3), (4, 3, 3), (5, 3, 3), (10, 1, 3)]
