"""Looking back: portfolio values by month, how the trade suggestions would have done, and gaps in published histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.portfolio import SIDES, trade_total, with_prices

BUY, SELL = "BUY", "SELL/AVOID"


def advice_backtest(indicators: DataFrame) -> DataFrame:
    """Per symbol: what following the suggestions would have earned against holding the stock.

    Shares are bought on BUY at a close above 0 and sold on SELL/AVOID, one
    position at a time; what is held last is valued at the last close. Output:
    purchases, wins (sales above their purchase), bars_held, strategy_growth
    (the product of sale over purchase) and hold_growth (last over first
    close, null unless the first is above 0). A symbol's history is bounded by
    the trading calendar.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    wish = F.when((F.col("suggestion") == BUY) & (F.col("close") > 0), True).when(F.col("suggestion") == SELL, False)
    bars = indicators.select("symbol", "date", "close", wish.alias("wish")).select(
        "*", F.coalesce(F.last("wish", ignorenulls=True).over(before), F.lit(False)).alias("had"),
        F.coalesce(F.last("wish", ignorenulls=True).over(so_far), F.lit(False)).alias("holds"),
        F.lead("date").over(by_date).isNull().alias("is_last"),
    )
    buys, sells = F.col("holds") & ~F.col("had"), F.col("had") & ~F.col("holds")
    bars = bars.withColumn("paid", F.last(F.when(buys, F.col("close")), ignorenulls=True).over(so_far))
    gain = F.when(sells | (F.col("is_last") & F.col("holds")), F.col("close") / F.col("paid"))
    first = F.min_by("close", "date")
    return bars.groupBy("symbol").agg(
        F.count_if(buys).alias("purchases"), F.count_if(sells & (F.col("close") > F.col("paid"))).alias("wins"),
        F.count_if("holds").alias("bars_held"), F.coalesce(F.product(gain), F.lit(1.0)).alias("strategy_growth"),
        F.when(first > 0, F.max_by("close", "date") / first).alias("hold_growth"),
    )


def history_audit(landed: DataFrame, published: DataFrame) -> DataFrame:
    """Bars that only one side has, or that differ in their close: symbol, date, issue and both closes.

    ``missing`` bars were landed but never published, ``extra`` ones published
    but not landed. Both sides have a symbol and date once at most.
    """
    one = landed.select("symbol", "date", F.col("close").alias("landed_close"), F.lit(True).alias("_landed"))
    two = published.select("symbol", "date", F.col("close").alias("published_close"), F.lit(True).alias("_published"))
    issue = (
        F.when(F.col("_published").isNull(), "missing").when(F.col("_landed").isNull(), "extra")
        .when(~F.col("landed_close").eqNullSafe(F.col("published_close")), "changed")
    )
    return one.join(two, ["symbol", "date"], "full").select(
        "symbol", "date", issue.alias("issue"), "landed_close", "published_close"
    ).where("issue is not null")


def _monthly(rows: DataFrame, last: DataFrame) -> DataFrame:
    """``rows`` of (symbol, month, ...) with a row for every month from a symbol's first to the last of all, nulls where none was."""
    spans = rows.groupBy("symbol").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last)).where("first <= last")
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
    return spans.select("symbol", months.alias("month")).join(rows, ["symbol", "month"], "left")


def portfolio_value_history(trades: DataFrame, bars: DataFrame, tz: str) -> DataFrame:
    """Per portfolio and month: value at the month's end, money put in less money taken out, and the month's gain.

    Months are local ones of ``tz`` and run from a portfolio's first trade to
    the last trade of all. Holdings are priced at the symbol's latest close,
    else at the latest trade with a price, else at 0. Trades are summed by
    month first. A holding is spread over the months up to its next trade only
    where its portfolio is summed, so that no filled-up month is shuffled.
    """
    buy = F.col("side") == "buy"
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("traded_at"))
    counted = trades.where(F.col("side").isin(*SIDES)).select(
        "portfolio_id", "symbol", "price", "traded_at", "trade_id", F.trunc(F.to_date(local), "month").alias("month"),
        F.when(buy, F.col("quantity")).otherwise(-F.col("quantity")).cast("bigint").alias("quantity"),
        F.when(buy, trade_total()).otherwise(-trade_total()).alias("paid"),
    )
    last = counted.agg(F.max("month").alias("last"))
    moves = counted.groupBy("portfolio_id", "symbol", "month").agg(F.sum("quantity").alias("quantity"), F.sum("paid").alias("paid"))
    closes = bars.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(F.max_by("close", "date").alias("close"))
    traded = counted.where("price > 0").groupBy("symbol", "month").agg(
        F.max_by("price", F.struct("traded_at", "trade_id")).alias("traded")
    )
    prices = _monthly(closes.join(traded, ["symbol", "month"], "full"), last)
    by_month = lambda *keys: Window.partitionBy(*keys).orderBy("month")
    to_date = lambda *keys: by_month(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = lambda c: F.last(c, ignorenulls=True).over(to_date("symbol"))
    price = F.coalesce(F.round(latest("close"), 2).cast("decimal(15,2)"), latest("traded"))
    in_order = F.sort_array(F.collect_list(F.struct("month", "price")))
    series = prices.select("symbol", "month", price.alias("price")).groupBy("symbol").agg(
        F.struct(F.min("month").alias("first"), F.transform(in_order, lambda p: p["price"]).alias("of_month")).alias("prices")
    )
    portfolio = ["block", "portfolio_id"]
    priced = with_prices(moves.where("month is not null").crossJoin(F.broadcast(last)), series)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month(*portfolio, "symbol")), -1), "last")
    held = priced.select(
        *portfolio, "prices", "paid", F.col("month").alias("traded"), until.alias("until"),
        F.sum("quantity").over(to_date(*portfolio, "symbol")).alias("held"),
    ).withColumn("month", F.explode(F.sequence("traded", "until", F.expr("interval 1 month"))))
    close = F.get("prices.of_month", F.months_between("month", "prices.first").cast("int"))
    value = F.col("held").cast("decimal(20,0)") * F.coalesce(close, F.lit(0).cast("decimal(15,2)"))
    paid = F.sum(F.when(F.col("month") == F.col("traded"), F.col("paid")))
    months = held.groupBy(*portfolio, "month").agg(
        F.sum(value).cast("decimal(20,2)").alias("value"), F.coalesce(paid, F.lit(0)).cast("decimal(20,2)").alias("net_invested")
    )
    before = F.lag("value", 1, 0).over(by_month(*portfolio))
    gain = (F.col("value") - before - F.col("net_invested")).cast("decimal(20,2)")
    return months.select("portfolio_id", "month", "value", "net_invested", gain.alias("gain"))
