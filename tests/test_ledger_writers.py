"""Jobs that write ledger changes back: repeatable, counted, and right on small made-up ledgers."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import ledger as L
from marketlens.operators import wallet as W
from marketlens.plans import ledger as plans
from marketlens.plans import outputs
from marketlens.sources.sinks import read_latest, replace_values
from marketlens.sources.tables import SCHEMAS, read_table

AS_OF = dt.datetime(2026, 12, 31)


def order(seq, side, symbol, price=0, quantity=1, portfolio=1, user=1, date="2026-01-05"):
    return (seq, user, portfolio, symbol, side, quantity, Decimal(price), date)


def execute(spark, orders, start=1000):
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    assets = make([("AAA", "A", "stock", "x", "", Decimal(50), AS_OF)], SCHEMAS["assets"])
    ensured = make(
        [("AAA", "existing", Decimal(70)), ("NEW", "created", Decimal(20))], "symbol string, action string, price decimal(15,2)"
    )
    portfolios = make([(1, 1), (2, 2)], "portfolio_id bigint, user_id bigint")
    balances = make([(1, Decimal(start)), (2, Decimal(start))], "user_id bigint, balance decimal(20,2)")
    held = make([(1, "AAA", 5)], "portfolio_id bigint, symbol string, quantity bigint")
    frame = make(orders, SCHEMAS["order_requests"])
    return {r.seq: r for r in L.execute_orders(frame, portfolios, assets, ensured, balances, held, AS_OF.date()).collect()}


def test_known_assets_trade_at_their_stored_price(spark):
    got = execute(spark, [order(1, "buy", "AAA"), order(2, "buy", "new "), order(3, "buy", "AAA", price=60)])
    assert [got[k].price for k in (1, 2, 3)] == [50, 20, 60]
    assert got[3].cash_after == 1000 - 50 - 20 - 60


def test_sale_without_a_date_is_refused_but_dated(spark):
    got = execute(spark, [order(1, "sell", "AAA", date=None), order(2, "sell", "AAA", date="5/1/2026")])
    assert (got[1].reason, got[1].trade_date) == ("missing_date", AS_OF.date())
    assert (got[2].status, got[2].trade_date) == ("accepted", AS_OF.date())


def test_assets_created_by_earlier_buys_of_anyone_can_be_sold(spark):
    got = execute(spark, [
        order(1, "sell", "NEW"), order(2, "buy", "NEW", portfolio=1, user=2), order(3, "sell", "NEW"),
        order(4, "buy", "NEW", portfolio=2, user=2), order(5, "sell", "NEW"),
    ])
    assert [got[k].reason for k in (1, 2, 3, 5)] == ["unknown_symbol", "bad_portfolio", "unknown_symbol", "insufficient_shares"]


def test_executing_twice_appends_nothing_twice(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = outputs.store_executed_orders(spark, sf0001, out, 1)
    assert {r.status for r in first.collect()} == {"accepted", "rejected"}
    after = read_latest(spark, f"{out}/trades").count()
    assert after > read_table(spark, sf0001, "trades").count()
    assert outputs.store_executed_orders(spark, sf0001, out, 2).count() == 0
    assert read_latest(spark, f"{out}/trades").count() == after
    outputs.store_executed_orders(spark, sf0001, out, 2)
    assert read_latest(spark, f"{out}/trades").count() == after


def test_settlement_is_written_once_and_keeps_notes(spark, sf0001, tmp_path):
    out, before = str(tmp_path), read_table(spark, sf0001, "wallet_txns")
    counts = outputs.store_settlement(spark, sf0001, out, 1, AS_OF)
    assert sum(r.rows for r in counts.collect()) == before.where("status = 'pending'").count()
    after = read_latest(spark, f"{out}/wallet_txns")
    assert after.where("status = 'pending'").count() == 0 and after.count() == before.count()
    same = after.alias("a").join(before.alias("b"), "id").where("a.status <> 'failed' and not (a.notes <=> b.notes)")
    assert same.count() == 0
    assert outputs.store_settlement(spark, sf0001, out, 2, AS_OF).count() == 0


def test_other_ledger_changes_are_written(spark, sf0001, tmp_path):
    out = str(tmp_path)
    pending = [r.id for r in read_table(spark, sf0001, "wallet_txns").where("status = 'pending'").orderBy("id").limit(3).collect()]
    assert outputs.store_rejections(spark, sf0001, out, 1, pending).first().rows == 3
    outputs.store_verified_deposits(spark, sf0001, out, 2, AS_OF)
    assert outputs.store_verified_deposits(spark, sf0001, out, 3, AS_OF).count() == 0
    told = outputs.store_notifications(spark, sf0001, out, 4)
    assert told.count() > 0
    account = read_table(spark, sf0001, "bank_accounts").orderBy("account_id").first().account_id
    outcome = {r.outcome: r.rows for r in outputs.store_account_deletion(spark, sf0001, out, 5, [account, -1]).collect()}
    assert outcome["not_found"] == 1
    user = read_table(spark, sf0001, "users").orderBy("user_id").first().user_id
    outputs.store_user_purge(spark, sf0001, out, 6, [user])
    assert read_latest(spark, f"{out}/wallet_txns").where(f"user_id = {user}").count() == 0


def txn(i, kind, amount, tid, created=0):
    stamp = AS_OF + dt.timedelta(hours=created)
    return (i, 1, kind, Decimal(amount), Decimal(0), Decimal(amount), "pending", None, "bank_transfer", tid, None, None, stamp, stamp, None)


def test_cash_workload_credits_only_confirmed_deposits(spark):
    rows = [txn(1, "deposit", 900000, "DEP00000001"), txn(2, "deposit", 500000, "DEP00000002")]
    txns = spark.createDataFrame(rows, SCHEMAS["wallet_txns"])
    statement = spark.createDataFrame([(1, "DEP00000001 nap tien", Decimal(900000), AS_OF)], SCHEMAS["bank_statement"])
    trades, portfolios = spark.createDataFrame([], SCHEMAS["trades"]), spark.createDataFrame([], SCHEMAS["portfolios"])
    after = plans.cash_workload(txns, statement, trades, portfolios, AS_OF)
    assert {r.id: r.status for r in after.collect()} == {1: "completed", 2: "pending"}
    assert W.final_balances(W.cash_flows(after, trades, portfolios)).first().balance == 900000


def test_duplicate_gap_ignores_the_sessions_clock_changes(spark):
    """Requests an hour and three minutes apart, across the hour that New York skips in spring."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [dt.datetime(2026, 3, 8, 1, 58), dt.datetime(2026, 3, 8, 3, 1)]
    rows = [(*txn(k, "withdraw", 200000, f"WIT{k}")[:12], t, t, None) for k, t in enumerate(times)]
    txns = spark.createDataFrame(rows, SCHEMAS["wallet_txns"])
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert not any(r.duplicate for r in W.duplicate_requests(txns).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_replaced_values_may_be_null(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id int, v string, w string")
    changes = spark.createDataFrame([(2, None)], "id int, v string")
    assert sorted(map(tuple, replace_values(table, changes, "id").collect())) == [(1, "a", "x"), (2, None, "y")]


def test_jobs_in_a_row_keep_what_each_of_them_changed(spark, sf0001, tmp_path):
    """Orders create assets and trades, prices are refreshed, pending rows are settled: nothing is lost on the way."""
    out = str(tmp_path)
    outputs.store_executed_orders(spark, sf0001, out, 1)
    created = read_latest(spark, f"{out}/assets").count()
    assert created > read_table(spark, sf0001, "assets").count()
    outputs.refresh_asset_prices(spark, sf0001, out, f"{out}/prices", AS_OF, 2)
    assert read_latest(spark, f"{out}/assets").count() == created
    outputs.sync_assets(spark, sf0001, out, AS_OF, 3)
    assert read_latest(spark, f"{out}/assets").count() >= created
    outputs.store_settlement(spark, sf0001, out, 4, AS_OF)
    ledger = read_latest(spark, f"{out}/wallet_txns")
    trades, portfolios = read_latest(spark, f"{out}/trades"), read_table(spark, sf0001, "portfolios")
    pending = read_table(spark, sf0001, "wallet_txns")
    balances = W.final_balances(W.cash_flows(pending, trades, portfolios))
    want = W.settle_pending(pending, balances, AS_OF).select("id", "status")
    assert ledger.where("status = 'pending'").count() == 0
    assert want.exceptAll(ledger.select("id", "status")).count() == 0


def test_a_version_belongs_to_the_job_that_wrote_it(spark, sf0001, tmp_path):
    out = str(tmp_path)
    outputs.store_settlement(spark, sf0001, out, 1, AS_OF)
    with pytest.raises(ValueError, match="settlement"):
        outputs.store_rejections(spark, sf0001, out, 1, [1])
    assert read_latest(spark, f"{out}/wallet_txns").where("status = 'pending'").count() == 0
    outputs.store_settlement(spark, sf0001, out, 1, AS_OF)
    assert outputs.store_rejections(spark, sf0001, out, 2, [1]).count() == 0
