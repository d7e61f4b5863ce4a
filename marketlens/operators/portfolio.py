"""Positions rebuilt from the trade ledger, their valuation and the portfolio reports over them.

Positions are one hash aggregate over the ledger keyed by (portfolio, symbol);
Spark sums map-side first, so a house portfolio holding a tenth of all trades
or a symbol traded everywhere becomes one partial row per task before the
shuffle. Money stays decimal end to end. Joins to assets, portfolios and the
board carry no broadcast hint: adaptive execution broadcasts a side only after
measuring it against ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.common import pct

SIDES = ("buy", "sell")
#: Portfolios are dealt to this many tasks when their holdings are spread over days or months.
BLOCKS = 128


def trade_total(col_prefix: str = "") -> Column:
    """A trade's cash total: ``total_amount``, or ``quantity * price`` when it is 0 or missing."""
    q = F.col(f"{col_prefix}quantity").cast("decimal(10,0)")
    qp = (q * F.col(f"{col_prefix}price")).cast("decimal(25,2)")
    ta = F.col(f"{col_prefix}total_amount").cast("decimal(25,2)")
    return F.when(ta.isNull() | (ta == 0), qp).otherwise(ta)


def round_ratio_half_up(numerator: Column, denominator: Column, precision: int = 15) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 decimals, exactly.

    ``numerator`` is money with two decimals and ``denominator`` a positive
    integer. The division runs on integer cents with an integral ``div``, so no
    intermediate rounding can move a value across a half-cent boundary.
    """
    cents = (numerator * 100).cast("decimal(38,0)")
    q = denominator.cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(cents) * 2 + q, q * 2)
    signed = F.signum(cents).cast("bigint") * magnitude
    return (signed.cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")


def position_sums(trades: DataFrame) -> DataFrame:
    """Additive per-(portfolio, symbol) sums of the ledger: net quantity, buy quantity, buy totals.

    Only sides ``buy`` and ``sell`` count; every row counts once, repeats and
    non-positive quantities as given. The sums merge across batches, which is
    what the streaming positions job keeps as state.
    """
    buy = F.col("side") == "buy"
    counted = trades.where(F.col("side").isin(*SIDES)).withColumn("_total", trade_total())
    return counted.groupBy("portfolio_id", "symbol").agg(
        F.sum(F.when(buy, F.col("quantity")).otherwise(-F.col("quantity"))).cast("bigint").alias("quantity"),
        F.sum(F.when(buy, F.col("quantity")).otherwise(0)).cast("bigint").alias("buy_quantity"),
        F.sum(F.when(buy, F.col("_total")).otherwise(F.lit(0).cast("decimal(25,2)"))).cast("decimal(30,2)").alias("buy_total"),
    )


def finish_positions(sums: DataFrame) -> DataFrame:
    """Positions from ledger sums: ``average_price`` = buy total / buy quantity, half up, 2 decimals.

    It is 0 unless the buy quantity is positive; sells never change it.
    """
    avg = F.when(F.col("buy_quantity") > 0, round_ratio_half_up(F.col("buy_total"), F.col("buy_quantity"))).otherwise(
        F.lit(0).cast("decimal(15,2)")
    )
    return sums.select("portfolio_id", "symbol", "quantity", avg.alias("average_price"))


def build_positions(trades: DataFrame) -> DataFrame:
    """Per (portfolio, symbol): net quantity and the average buy price over all buys ever."""
    return finish_positions(position_sums(trades))


def value_positions(positions: DataFrame, assets: DataFrame) -> DataFrame:
    """Positions valued at the stored asset price (exact symbol).

    current_value = quantity * price; cost = quantity * average_price;
    profit_loss = current_value - cost; profit_loss_percent = profit_loss /
    cost * 100 when cost > 0, else 0. Columns that need a price are null
    without an asset.
    """
    prices = assets.select("symbol", F.col("current_price").alias("price"))
    q = F.col("quantity").cast("decimal(20,0)")
    v = positions.join(prices, "symbol", "left")
    value = (q * F.col("price")).cast("decimal(20,2)")
    cost = (q * F.col("average_price")).cast("decimal(20,2)")
    v = v.withColumn("current_value", value).withColumn("cost", cost)
    pl = (F.col("current_value") - F.col("cost")).cast("decimal(20,2)")
    v = v.withColumn("profit_loss", pl)
    percent = F.when(F.col("price").isNull(), F.lit(None).cast("double")).otherwise(pct(F.col("profit_loss"), F.col("cost")))
    return v.withColumn("profit_loss_percent", percent).select(
        "portfolio_id", "symbol", "quantity", "average_price", "price", "current_value", "cost",
        "profit_loss", "profit_loss_percent",
    )


def rebuild_positions(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """The positions table: ledger aggregate plus valuation."""
    return value_positions(build_positions(trades), assets)


def with_prices(held: DataFrame, series: DataFrame) -> DataFrame:
    """``held`` with the column ``prices`` that ``series`` has for its symbol, or null, and with ``block``.

    A block is one task's share of the portfolios, and each gets a copy of
    every series. Rows can then be spread over days and summed by block and
    portfolio_id without another shuffle: only holdings and series move.
    """
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    copies = series.where("symbol is not null").select("symbol", "prices", F.lit(True).alias("is_series"), blocks.alias("block"))
    rows = held.withColumn("block", F.pmod(F.hash("portfolio_id"), F.lit(BLOCKS)))
    dealt = rows.unionByName(copies, allowMissingColumns=True).repartition(BLOCKS, "block")
    prices = F.first("prices", ignorenulls=True).over(Window.partitionBy("block", "symbol"))
    return dealt.withColumn("prices", prices).where("is_series is null").drop("is_series")


def _zero(precision: int = 20) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


def _sum_money(col: str) -> Column:
    return F.coalesce(F.sum(F.coalesce(F.col(col), _zero())), _zero()).cast("decimal(20,2)")


def portfolio_summary(portfolios: DataFrame, valued: DataFrame) -> DataFrame:
    """Per portfolio over all positions, closed and short included.

    total_value, total_cost, profit_loss, profit_loss_percent (0 when cost is
    0), uncapped target_progress (0 when the target is 0) and a progress band.
    Portfolios without positions get zeros.
    """
    totals = valued.groupBy("portfolio_id").agg(
        _sum_money("current_value").alias("total_value"), _sum_money("cost").alias("total_cost")
    )
    s = portfolios.select("portfolio_id", "user_id", "target_value").join(totals, "portfolio_id", "left")
    s = s.select(
        "portfolio_id", "user_id",
        F.coalesce("total_value", _zero()).alias("total_value"),
        F.coalesce("total_cost", _zero()).alias("total_cost"),
        "target_value",
    ).withColumn("profit_loss", (F.col("total_value") - F.col("total_cost")).cast("decimal(20,2)"))
    plp = F.when(F.col("total_cost") == 0, F.lit(0.0)).otherwise(
        F.col("profit_loss").cast("double") / F.col("total_cost").cast("double") * 100.0
    )
    progress = F.when(F.col("target_value") == 0, F.lit(0.0)).otherwise(
        F.col("total_value").cast("double") / F.col("target_value").cast("double") * 100.0
    )
    s = s.withColumn("profit_loss_percent", plp).withColumn("target_progress", progress)
    band = (
        F.when(F.col("target_progress") < 50, F.lit("warning"))
        .when(F.col("target_progress") < 80, F.lit("info"))
        .otherwise(F.lit("success"))
    )
    return s.withColumn("band", band).select(
        "portfolio_id", "user_id", "total_value", "total_cost", "profit_loss", "profit_loss_percent",
        "target_value", "target_progress", "band",
    )


def open_position_summary(portfolios: DataFrame, valued: DataFrame) -> DataFrame:
    """Per portfolio over positions with quantity > 0: count, invested, value, profit and percent."""
    open_ = valued.where(F.col("quantity") > 0).groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("open_positions"),
        _sum_money("cost").alias("invested"),
        _sum_money("current_value").alias("value"),
    )
    s = portfolios.select("portfolio_id").join(open_, "portfolio_id", "left").select(
        "portfolio_id",
        F.coalesce("open_positions", F.lit(0)).cast("bigint").alias("open_positions"),
        F.coalesce("invested", _zero()).alias("invested"),
        F.coalesce("value", _zero()).alias("value"),
    )
    s = s.withColumn("profit_loss", (F.col("value") - F.col("invested")).cast("decimal(20,2)"))
    return s.withColumn("profit_loss_percent", pct(F.col("profit_loss"), F.col("invested")))


def asset_allocation(valued: DataFrame, assets: DataFrame, by: str = "type") -> DataFrame:
    """Value of open positions per portfolio and asset ``by`` column, with each one's share in percent."""
    held = valued.where((F.col("quantity") > 0) & F.col("price").isNotNull()).join(
        assets.select("symbol", by), "symbol"
    )
    per = held.groupBy("portfolio_id", by).agg(_sum_money("current_value").alias("value"))
    total = F.sum("value").over(Window.partitionBy("portfolio_id"))
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.col("value").cast("double") / total.cast("double") * 100.0)
    return per.withColumn("share", share).select("portfolio_id", by, "value", "share")


def holdings_by_asset(valued: DataFrame, portfolios: DataFrame, quotes: DataFrame, assets: DataFrame) -> DataFrame:
    """A user's open positions merged across portfolios per symbol, plus one total row per user.

    Per user and symbol: summed quantity, quantity-weighted average price
    (half up, 2 decimals), the live board price (else the stored price), value,
    cost, profit and percent. The total row (symbol null) sums value, cost and
    profit; its quantity, average_price and price are null.
    """
    open_ = valued.where(F.col("quantity") > 0).join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
    qa = (F.col("quantity").cast("decimal(20,0)") * F.col("average_price")).cast("decimal(30,2)")
    per = open_.groupBy("user_id", "symbol").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.sum(qa).cast("decimal(30,2)").alias("_qa")
    )
    price = F.coalesce(F.col("match_price"), F.col("current_price").cast("double"))
    per = (
        per.join(quotes.select("symbol", "match_price"), "symbol", "left")
        .join(assets.select("symbol", "current_price"), "symbol", "left")
        .select(
            "user_id", "symbol", "quantity",
            round_ratio_half_up(F.col("_qa"), F.col("quantity")).alias("average_price"),
            price.alias("price"),
            F.col("_qa").cast("decimal(20,2)").alias("cost"),
        )
        .withColumn("value", F.col("quantity").cast("double") * F.col("price"))
        .withColumn("profit_loss", F.col("value") - F.col("cost").cast("double"))
    )
    totals = per.groupBy("user_id").agg(
        F.sum("value").alias("value"),
        F.sum("cost").cast("decimal(20,2)").alias("cost"),
        F.sum("profit_loss").alias("profit_loss"),
    ).select(
        "user_id", F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("bigint").alias("quantity"),
        F.lit(None).cast("decimal(15,2)").alias("average_price"), F.lit(None).cast("double").alias("price"),
        "value", "cost", "profit_loss",
    )
    cols = ["user_id", "symbol", "quantity", "average_price", "price", "value", "cost", "profit_loss"]
    both = per.select(*cols).unionByName(totals.select(*cols))
    return both.withColumn("percent", pct(F.col("profit_loss"), F.col("cost")))


def user_dashboard(
    users: DataFrame, portfolios: DataFrame, valued: DataFrame, trades: DataFrame, balances: DataFrame,
    as_of: dt.datetime, days: int = 30,
) -> DataFrame:
    """Per user: total value, profit percent, open positions, recent trade count and wallet balance.

    Each fact is aggregated to one row per user first and then left-joined to
    users, so no join multiplies rows.
    """
    owners = portfolios.select("portfolio_id", "user_id")
    pos = valued.join(owners, "portfolio_id").groupBy("user_id").agg(
        _sum_money("current_value").alias("total_value"),
        _sum_money("cost").alias("total_cost"),
        F.count_if(F.col("quantity") > 0).alias("open_positions"),
    )
    since = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    until = F.lit(as_of).cast("timestamp_ntz")
    recent = (
        trades.where((F.col("traded_at") >= since) & (F.col("traded_at") <= until))
        .select("portfolio_id")
        .join(owners, "portfolio_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("trades_30d"))
    )
    d = (
        users.select("user_id")
        .join(pos, "user_id", "left")
        .join(recent, "user_id", "left")
        .join(balances.select("user_id", "balance"), "user_id", "left")
    )
    tv = F.coalesce("total_value", _zero())
    tc = F.coalesce("total_cost", _zero())
    return d.select(
        "user_id",
        tv.alias("total_value"),
        pct(tv - tc, tc).alias("profit_percent"),
        F.coalesce("open_positions", F.lit(0)).cast("bigint").alias("open_positions"),
        F.coalesce("trades_30d", F.lit(0)).cast("bigint").alias("trades_30d"),
        F.coalesce("balance", _zero()).cast("decimal(20,2)").alias("balance"),
    )


def goal_progress(summary: DataFrame) -> DataFrame:
    """Per user across portfolios: count, value, cost, profit, percent, summed target, progress capped at 100."""
    g = summary.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("portfolios"),
        F.sum("total_value").cast("decimal(20,2)").alias("total_value"),
        F.sum("total_cost").cast("decimal(20,2)").alias("total_cost"),
        F.sum("target_value").cast("decimal(20,2)").alias("total_target"),
    )
    g = g.withColumn("profit", (F.col("total_value") - F.col("total_cost")).cast("decimal(20,2)"))
    progress = F.when(F.col("total_target") <= 0, F.lit(0.0)).otherwise(
        F.least(F.col("total_value").cast("double") / F.col("total_target").cast("double") * 100.0, F.lit(100.0))
    )
    return g.select(
        "user_id", "portfolios", "total_value", "total_cost", "profit",
        pct(F.col("profit"), F.col("total_cost")).alias("profit_percent"), "total_target", progress.alias("progress"),
    )


def sellable_assets(valued: DataFrame, assets: DataFrame) -> DataFrame:
    """Held positions (quantity > 0) of symbols in the catalogue, with the asset name."""
    return (
        valued.where(F.col("quantity") > 0)
        .join(assets.select("symbol", "name"), "symbol")
        .select("portfolio_id", "symbol", "name", "quantity", "average_price")
    )
