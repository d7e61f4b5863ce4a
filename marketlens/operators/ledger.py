"""Order execution: queued buy and sell orders applied in arrival order per user.

Each decision changes the cash and holdings the next order sees, and a user's
portfolios share one wallet. All rules that don't depend on earlier orders are
columns. Where cash or shares run out, the rest of that user's orders goes
through a sequential fold over partitions sorted by (user, seq).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import norm_symbol
from marketlens.functions.durable import cut
from marketlens.functions.folds import fold_by_key
from marketlens.functions.ordered import bucketed_prefix, split_at_first

ORDER_RESULT_SCHEMA = (
    "seq bigint, user_id bigint, status string, reason string, symbol string, price decimal(15,2), "
    "total decimal(20,2), trade_date date, cash_after decimal(20,2)"
)

MONEY = "decimal(20,2)"
ORDERS_PER_PART = 100_000

# Trades made from orders are numbered from here, far above those entered by hand.
ORDER_TRADE_IDS = 1_000_000_000_000


def _order_step(state: dict, r) -> tuple[dict, tuple]:
    """Decides an order that passed all other rules by the cash and shares that are left."""
    reason, key = r.reason, (r.portfolio_id, r.symbol)
    if reason is None:
        held = state["shares"].setdefault(key, int(r.shares_before))
        if r.side == "buy" and state["cash"] < r.total:
            reason = "insufficient_cash"
        elif r.side == "sell" and held < r.quantity:
            reason = "insufficient_shares"
        else:
            sign = 1 if r.side == "buy" else -1
            state["cash"] -= sign * r.total
            state["shares"][key] = held + sign * int(r.quantity)
    status = "rejected" if reason else "accepted"
    return state, (int(r.seq), int(r.user_id), status, reason, r.symbol, r.price, r.total, r.trade_date, state["cash"])


def execute_orders(
    orders: DataFrame, portfolios: DataFrame, assets: DataFrame, ensured: DataFrame,
    balances: DataFrame, positions: DataFrame, as_of: dt.date,
) -> DataFrame:
    """Accept or reject every order; the first failing rule wins.

    Rules in order: bad_portfolio (null or not the user's), bad_side, for sells
    unknown_symbol (neither in the catalogue nor created by an earlier buy of
    any user), bad_quantity, bad_price (price 0 means the asset's stored
    price), then insufficient_cash for buys, or missing_date
    and insufficient_shares for sells. Accepted orders move cash and shares for
    the user's later orders. Starting cash is the user's final balance and
    starting shares the rebuilt positions. Output per order: seq, user_id,
    status, reason, symbol, price, total, trade_date, cash_after.

    While cash and shares suffice they are running sums, which split a user of
    any size over many tasks. Only what comes from a user's first uncovered
    order on is decided row by row.
    """
    o = orders.withColumn("symbol", norm_symbol("symbol"))
    owners = portfolios.select("portfolio_id", F.col("user_id").alias("_owner"))
    known = assets.select("symbol", F.col("current_price").alias("_stored"), F.lit(True).alias("_known"))
    priced = ensured.where("action = 'created'").select("symbol", F.col("price").alias("_created"))
    first_buys = o.where("side = 'buy'").join(owners, "portfolio_id").where("_owner = user_id").groupBy("symbol").agg(
        F.min("seq").alias("_first_buy")
    )
    cash = balances.select("user_id", F.col("balance").alias("_cash"))
    held = positions.select("portfolio_id", "symbol", F.col("quantity").alias("_shares"))
    given = (
        o.join(owners, "portfolio_id", "left")
        .join(known, "symbol", "left")
        .join(priced, "symbol", "left")
        .join(first_buys, "symbol", "left")
        .join(cash, "user_id", "left")
        .join(held, ["portfolio_id", "symbol"], "left")
    )
    buy, sell = F.col("side") == "buy", F.col("side") == "sell"
    is_known = F.coalesce(F.col("_known"), F.col("_first_buy") < F.col("seq"), F.lit(False))
    price = F.when((F.col("price") != 0) & F.col("price").isNotNull(), F.col("price")).otherwise(F.coalesce("_stored", "_created"))
    unpriced = (
        F.when(~F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)), "bad_portfolio")
        .when(~F.coalesce(buy | sell, F.lit(False)), "bad_side").when(sell & ~is_known, "unknown_symbol")
    )
    undated = sell & (F.coalesce("trade_date", F.lit("")) == "")
    ruled = given.select(
        "seq", "user_id", "portfolio_id", "symbol", "side", "quantity", F.coalesce("_cash", F.lit(0)).cast(MONEY).alias("_cash"),
        F.coalesce("_shares", F.lit(0)).cast("bigint").alias("_shares"), unpriced.alias("_unpriced"), undated.alias("_undated"),
        F.when(unpriced.isNull(), price).cast("decimal(15,2)").alias("price"),
        F.coalesce(F.try_to_date(F.col("trade_date"), "yyyy-MM-dd"), F.lit(as_of)).alias("trade_date"),
    )
    bad_quantity = F.coalesce(F.col("quantity"), F.lit(0)) <= 0
    bad_price = F.coalesce(F.col("price"), F.lit(0)) <= 0
    unvalued = F.coalesce("_unpriced", F.when(bad_quantity, "bad_quantity").when(bad_price, "bad_price"))
    valued = ruled.withColumn("total", F.when(unvalued.isNull(), F.col("quantity") * F.col("price")).cast(MONEY)).withColumn(
        "reason", F.coalesce(unvalued, F.when(F.col("_undated"), "missing_date"))
    )
    sign = F.when(F.col("reason").isNotNull(), 0).when(buy, 1).otherwise(-1)
    moves = valued.withColumn("_paid", (-sign * F.coalesce("total", F.lit(0))).cast(MONEY)).withColumn(
        "_moved", (sign * F.coalesce("quantity", F.lit(0))).cast("bigint")
    )
    part, order = F.floor(F.col("seq") / ORDERS_PER_PART), [F.col("seq")]
    summed = bucketed_prefix(cut(moves), "user_id", order, part, False, "_paid", "_cash_run")
    summed = bucketed_prefix(summed, ["portfolio_id", "symbol"], order, part, False, "_moved", "_shares_run")
    after = summed.withColumn("cash_after", (F.col("_cash") + F.col("_cash_run")).cast(MONEY)).withColumn(
        "shares_after", F.col("_shares") + F.col("_shares_run")
    )
    short = F.col("reason").isNull() & ((buy & (F.col("cash_after") < 0)) | (sell & (F.col("shares_after") < 0)))
    covered, rest = split_at_first(cut(after), "user_id", ["seq"], short)
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status")
    columns = ["seq", "user_id", status, "reason", "symbol", "price", "total", "trade_date", "cash_after"]
    decided = covered.select(*columns)
    rest = rest.select(
        "seq", "user_id", "portfolio_id", "symbol", "side", "quantity", "price", "total", "trade_date", "reason",
        (F.col("cash_after") - F.col("_paid")).alias("cash_before"), (F.col("shares_after") - F.col("_moved")).alias("shares_before"),
    )
    folded = fold_by_key(
        rest, "user_id", ["seq"], ORDER_RESULT_SCHEMA, lambda r: {"cash": r.cash_before, "shares": {}}, _order_step, decided.columns
    )
    return decided.unionByName(folded)


def unprocessed_orders(orders: DataFrame, results: DataFrame | None) -> DataFrame:
    """The orders that have no outcome yet in ``results``, the stored outcomes of earlier runs."""
    return orders if results is None else orders.join(results.select("seq"), "seq", "left_anti")


def accepted_trades(results: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New ledger rows for accepted orders.

    An order's trade id is ``ORDER_TRADE_IDS`` plus its arrival number, so it
    is unique and stays the same however often the order is processed.
    """
    placed = orders.select("seq", "portfolio_id", "side", "quantity")
    return results.where("status = 'accepted'").join(placed, "seq").select(
        (ORDER_TRADE_IDS + F.col("seq")).cast("bigint").alias("trade_id"), "portfolio_id", "symbol", "side", "quantity",
        "price", F.col("total").cast("decimal(15,2)").alias("total_amount"),
        F.coalesce(F.col("trade_date").cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")).alias("traded_at"),
        F.lit("").alias("notes"),
    )


def append_trades(trades: DataFrame, new_trades: DataFrame) -> DataFrame:
    """The ledger with new trades appended unless their id is already present."""
    return trades.unionByName(new_trades.join(trades.select("trade_id"), "trade_id", "left_anti"))
