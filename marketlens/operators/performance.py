"""What portfolios earned by selling, and how much their holdings swung with market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ordered import bucketed_prefix
from marketlens.operators.portfolio import SIDES, round_ratio_half_up, trade_total, with_prices

MONEY = "decimal(20,2)"


def realised_profit(trades: DataFrame, tz: str) -> DataFrame:
    """Per portfolio, symbol and local year of ``tz``: quantity sold, proceeds, cost and profit.

    A sale costs its quantity times the average price of all purchases before
    it (by traded_at, then trade_id), rounded half up; earlier sales don't
    change that average. Without purchases the cost is 0. The running sums are
    taken by month, so one portfolio with a large share of all trades is spread
    over many tasks.
    """
    key, buy = ["portfolio_id", "symbol"], F.col("side") == "buy"
    quantity = F.col("quantity").cast("bigint")
    rows = trades.where(F.col("side").isin(*SIDES)).select(
        *key, "traded_at", "trade_id", "side", quantity.alias("quantity"), trade_total().alias("total"),
        F.when(buy, quantity).otherwise(0).alias("bought"),
        F.when(buy, trade_total()).otherwise(F.lit(0).cast("decimal(25,2)")).alias("paid"),
    )
    order, month = [F.col("traded_at").asc(), F.col("trade_id").asc()], F.date_trunc("month", "traded_at")
    for value in ("bought", "paid"):
        rows = bucketed_prefix(rows, key, order, month, newest_first=False, value=value, out=f"{value}_so_far")
    average = F.when(
        F.col("bought_so_far") > 0, round_ratio_half_up(F.col("paid_so_far").cast("decimal(30,2)"), F.col("bought_so_far"))
    ).otherwise(F.lit(0).cast("decimal(15,2)"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("traded_at"))
    sales = rows.where(~buy).select(
        *key, F.year(local).alias("year"), "quantity", "total", (F.col("quantity").cast("decimal(12,0)") * average).alias("cost")
    )
    years = sales.groupBy(*key, "year").agg(
        F.sum("quantity").alias("quantity"), F.sum("total").cast(MONEY).alias("proceeds"), F.sum("cost").cast(MONEY).alias("cost")
    )
    return years.withColumn("profit", (F.col("proceeds") - F.col("cost")).cast(MONEY))


def daily_prices(bars: DataFrame, days: int) -> DataFrame:
    """Per symbol: ``prices``, those on every trading day less than ``days`` before the latest one, in order.

    Without a bar on a day the latest earlier close holds, or else the first
    one. Trading days are those on which any symbol has a bar.
    """
    one = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = trading_days(bars, days)
    # Closes from before the span count for its first day, where only the latest of them is kept.
    placed = bars.crossJoin(F.broadcast(calendar)).withColumn("day", F.greatest("date", F.get("days", F.lit(0))))
    closes = placed.groupBy("symbol", "day").agg(F.max_by("close", "date").alias("close"))
    symbols = bars.groupBy("symbol").agg(F.min_by("close", "date").alias("first_close")).crossJoin(F.broadcast(calendar))
    filled = symbols.select("symbol", "first_close", F.explode("days").alias("day")).join(closes, ["symbol", "day"], "left")
    close = F.coalesce(F.last("close", ignorenulls=True).over(one), F.col("first_close"))
    priced = filled.select("symbol", "day", F.round(close, 2).cast("decimal(15,2)").alias("price"))
    in_order = F.sort_array(F.collect_list(F.struct("day", "price")))
    return priced.groupBy("symbol").agg(F.transform(in_order, lambda p: p["price"]).alias("prices"))


def trading_days(bars: DataFrame, days: int) -> DataFrame:
    """One row: ``days``, the sorted dates with bars less than ``days`` before the latest one; no more than ``days`` dates."""
    latest = bars.agg(F.max("date").alias("latest"))
    recent = bars.select("date").distinct().crossJoin(F.broadcast(latest)).where(F.datediff("latest", "date") < days)
    return recent.agg(F.sort_array(F.collect_list("date")).alias("days"))


def portfolio_risk(positions: DataFrame, bars: DataFrame, days: int = 365) -> DataFrame:
    """Per portfolio with holdings: value, volatility, worst day and largest fall if held unchanged for ``days``.

    Volatility is the sample standard deviation of daily returns; a return
    needs a value above 0 the day before. The largest fall is a fraction of the
    highest value so far. A symbol without bars keeps its price in
    ``positions``, or 0. Without any bars there are no days, and no rows.
    """
    zero = F.lit(0).cast("decimal(15,2)")
    held = positions.where("quantity > 0").select("portfolio_id", "symbol", "quantity", F.coalesce("price", zero).alias("price"))
    n_days = trading_days(bars, days).select(F.size("days").alias("n_days"))
    priced = with_prices(held.crossJoin(F.broadcast(n_days)), daily_prices(bars, days))
    each_day = F.posexplode(F.coalesce("prices", F.array_repeat("price", F.col("n_days"))))
    key = ["block", "portfolio_id"]
    daily = priced.select(*key, "quantity", each_day.alias("day", "close")).groupBy(*key, "day").agg(
        F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("close")).cast(MONEY).alias("value")
    )
    in_order = Window.partitionBy(*key).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.col("value").cast("double")
    moves = daily.select(*key, "day", "value", F.lag(value).over(in_order).alias("before"), F.max(value).over(so_far).alias("peak"))
    change = F.when(F.col("before") > 0, value / F.col("before") - 1)
    fall = F.when(F.col("peak") > 0, (F.col("peak") - value) / F.col("peak")).otherwise(0.0)
    return moves.groupBy(*key).agg(
        F.max_by("value", "day").alias("value"), F.stddev_samp(change).alias("volatility"), F.min(change).alias("worst_day"),
        F.max(fall).alias("max_drawdown"),
    ).drop("block")
