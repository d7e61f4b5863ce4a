"""Deletions take along what refers to the deleted rows, and nothing else."""

import tempfile

from pyspark.sql import functions as F

from marketlens.operators.purge import delete_cascade, purge_records, purge_users
from marketlens.plans.outputs import store_record_purge
from marketlens.sources.sinks import read_latest
from marketlens.sources.tables import read_table


def small(spark):
    make = spark.createDataFrame
    return {
        "users": make([(1,), (2,)], "user_id bigint"),
        "portfolios": make([(10, 1), (11, 2), (12, 2), (13, 9)], "portfolio_id bigint, user_id bigint"),
        "assets": make([("AAA",), ("BBB",)], "symbol string"),
        "trades": make([(1, 10, "AAA"), (2, 11, "AAA"), (3, 11, "BBB"), (4, 12, None), (5, 99, "BBB"), (6, 13, "BBB")],
                       "trade_id bigint, portfolio_id bigint, symbol string"),
        "bank_accounts": make([(1, 2)], "account_id bigint, user_id bigint"),
        "wallet_txns": make([(1, 1), (2, 2), (3, 2), (4, None)], "id bigint, user_id bigint"),
    }


def counted(counts):
    return {r.table: (r.removed, r.remaining) for r in counts.collect()}


def test_records_go_with_their_dependents_once(spark):
    tables = {n: t for n, t in small(spark).items() if n not in ("users", "bank_accounts")}
    counts, kept = purge_records(tables, [10, 10, 77, 99], ["AAA", "aaa"], [2])
    assert counted(counts) == {"portfolios": (1, 3), "assets": (1, 1), "trades": (2, 4), "wallet_txns": (2, 2)}
    assert sorted(r.trade_id for r in kept["trades"].collect()) == [3, 4, 5, 6]
    again, _ = purge_records(kept, [10], ["AAA"], [2])
    assert {removed for removed, _ in counted(again).values()} == {0}
    assert counted(purge_records(tables)[0])["trades"] == (0, 6)


def test_deleted_users_reach_trades_through_their_portfolios(spark):
    tables = small(spark)
    counts, _ = delete_cascade(tables, {"users": ("user_id", [2])})
    assert counted(counts) == {"users": (1, 1), "portfolios": (2, 2), "assets": (0, 2), "trades": (3, 3), "bank_accounts": (1, 0), "wallet_txns": (2, 2)}
    counts, _ = purge_users(tables, [9])  # has a portfolio but no row of its own
    assert counted(counts)["portfolios"] == (1, 3) and counted(counts)["trades"] == (1, 5)


def test_stored_purge_leaves_other_wallets_and_positions_alone(spark, sf0001):
    out = tempfile.mkdtemp(prefix="marketlens-purge-")
    trades = read_table(spark, sf0001, "trades")
    symbol, portfolio = trades.first().symbol, trades.agg(F.max("portfolio_id")).first()[0]
    counts = counted(store_record_purge(spark, sf0001, out, 1, [portfolio], [symbol], [1]))
    left = read_latest(spark, f"{out}/trades")
    assert counts["trades"] == (trades.count() - left.count(), left.count())
    assert left.where((F.col("symbol") == symbol) | (F.col("portfolio_id") == portfolio)).isEmpty()
    positions = read_latest(spark, f"{out}/positions")
    assert positions.select("portfolio_id", "symbol").exceptAll(left.select("portfolio_id", "symbol").distinct()).isEmpty()
    others = read_table(spark, sf0001, "wallet_txns").where("user_id <> 1")
    assert others.exceptAll(read_latest(spark, f"{out}/wallet_txns")).isEmpty()
    assert store_record_purge(spark, sf0001, out, 2, [portfolio], [symbol], [1]).agg(F.sum("removed")).first()[0] == 0
