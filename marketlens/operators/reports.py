"""Listings, recent activity, search, calendars, value counts and display-ready tables.

Per-owner numbering uses the bucketed prefix so that a house account's pages
are numbered by many tasks; top-k per owner relies on Spark's per-task group
limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ordered import bucketed_prefix
from marketlens.functions.search import gram_index, indexed_rows

LOCAL_TZ = "Asia/Ho_Chi_Minh"

# Display labels shown to users (Vietnamese).
RISK_LABELS = {"low": "Thấp", "medium": "Trung bình", "high": "Cao"}
TYPE_LABELS = {"deposit": "Nạp tiền", "withdraw": "Rút tiền"}
STATUS_LABELS = {"pending": "Đang xử lý", "completed": "Hoàn thành", "failed": "Thất bại", "cancelled": "Đã hủy"}
BANK_LABELS = {
    "vietcombank": "Vietcombank", "techcombank": "Techcombank", "bidv": "BIDV", "vietinbank": "Vietinbank",
    "mbbank": "MB Bank", "tpbank": "TPBank", "acb": "ACB", "sacombank": "Sacombank", "vpbank": "VPBank",
    "other": "Ngân hàng khác",
}
NOTE_WIDTH = 20


def _label(col: Column, labels: dict[str, str]) -> Column:
    m = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(m[col], col)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _numbered(df: DataFrame, owner: str, time_col: str, id_col: str, size: int) -> DataFrame:
    order = [F.col(time_col).desc(), F.col(id_col).desc()]
    out = bucketed_prefix(df, owner, order, F.date_trunc("hour", F.col(time_col)), newest_first=True, value=None, out="rank")
    return out.withColumn("page", F.ceil(F.col("rank") / F.lit(size)).cast("bigint"))


def list_trades(
    trades: DataFrame, portfolios: DataFrame, portfolio_id: int | None = None, side: str | None = None,
    start=None, end=None, size: int = 10,
) -> DataFrame:
    """Each user's matching trades, newest first (ties: larger id), with rank and page of ``size``."""
    t = trades
    if portfolio_id is not None:
        t = t.where(F.col("portfolio_id") == portfolio_id)
    if side is not None:
        t = t.where(F.col("side") == side)
    if start is not None:
        t = t.where(F.col("traded_at") >= _ts(start))
    if end is not None:
        t = t.where(F.col("traded_at") <= _ts(end))
    t = t.join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
    out = _numbered(t, "user_id", "traded_at", "trade_id", size)
    return out.select("user_id", "rank", "page", "trade_id", "portfolio_id", "symbol", "side", "quantity", "price", "traded_at")


def list_wallet_txns(
    wallet_txns: DataFrame, type: str | None = None, status: str | None = None, start=None, end=None, size: int = 10
) -> DataFrame:
    """Each user's matching wallet rows, newest first, with rank and page; unknown filters are ignored."""
    t = wallet_txns
    if type in ("deposit", "withdraw"):
        t = t.where(F.col("type") == type)
    if status in ("pending", "completed", "failed", "cancelled"):
        t = t.where(F.col("status") == status)
    if start is not None:
        t = t.where(F.col("created_at") >= _ts(start))
    if end is not None:
        t = t.where(F.col("created_at") <= _ts(end))
    out = _numbered(t, "user_id", "created_at", "id", size)
    return out.select("user_id", "rank", "page", "id", "type", "amount", "status", "transaction_id", "created_at")


def recent_activity(trades: DataFrame, portfolios: DataFrame, wallet_txns: DataFrame, k: int = 5) -> DataFrame:
    """Newest k trades per portfolio and per user, and newest k wallet rows per user."""
    owned = trades.join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
    scopes = [
        trades.select(F.lit("portfolio_trades").alias("scope"), F.col("portfolio_id").alias("owner_id"),
                      F.col("trade_id").alias("ref_id"), F.col("traded_at").alias("time")),
        owned.select(F.lit("user_trades").alias("scope"), F.col("user_id").alias("owner_id"),
                     F.col("trade_id").alias("ref_id"), F.col("traded_at").alias("time")),
        wallet_txns.select(F.lit("user_wallet").alias("scope"), F.col("user_id").alias("owner_id"),
                           F.col("id").alias("ref_id"), F.col("created_at").alias("time")),
    ]
    w = Window.partitionBy("scope", "owner_id").orderBy(F.col("time").desc(), F.col("ref_id").desc())
    out = None
    for s in scopes:
        top = s.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        out = top if out is None else out.unionByName(top)
    return out.select("scope", "owner_id", "rank", "ref_id", "time")


def trade_index(trades: DataFrame) -> DataFrame:
    """The n-grams of each trade's symbol and notes, for :func:`search_trades`."""
    return gram_index(trades, "trade_id", ("symbol", "notes"))


def _candidates(trades: DataFrame, portfolios: DataFrame, users: DataFrame, term: str, index: DataFrame) -> DataFrame:
    """The trades that can match the longest word of ``term``."""
    word = max(term.lower().split(), key=len, default="")
    ids = indexed_rows(index, "trade_id", word)
    if ids is None:
        return trades
    named = portfolios.join(users.select("user_id", "username"), "user_id", "left").where(
        F.lower("name").contains(word) | F.lower("username").contains(word)
    )
    owned = trades.join(named.select("portfolio_id"), "portfolio_id", "left_semi").select(*trades.columns)
    noted = trades.join(ids, "trade_id", "left_semi").select(*trades.columns)
    return noted.unionByName(owned.join(ids, "trade_id", "left_anti").select(*trades.columns))


def search_trades(
    trades: DataFrame, portfolios: DataFrame, users: DataFrame, term: str = "",
    sides: Iterable[str] | None = None, start=None, end=None, index: DataFrame | None = None,
) -> DataFrame:
    """Trades where every word of ``term`` occurs (ignoring case) in symbol, notes, portfolio name or username.

    With ``index``, a :func:`trade_index`, only trades that can match are read
    further: those with all grams of a word, and those of portfolios that match it.
    """
    t = trades if index is None else _candidates(trades, portfolios, users, term, index)
    if sides is not None:
        t = t.where(F.col("side").isin(list(sides)))
    if start is not None:
        t = t.where(F.col("traded_at") >= _ts(start))
    if end is not None:
        t = t.where(F.col("traded_at") <= _ts(end))
    j = t.join(portfolios.select("portfolio_id", "user_id", F.col("name").alias("_pname")), "portfolio_id", "left").join(
        users.select("user_id", "username"), "user_id", "left"
    )
    fields = [F.lower(F.coalesce(F.col(c), F.lit(""))) for c in ("symbol", "notes", "_pname", "username")]
    cond = F.lit(True)
    for word in term.split():
        w = F.lit(word.lower())
        any_field = fields[0].contains(w)
        for f in fields[1:]:
            any_field = any_field | f.contains(w)
        cond = cond & any_field
    return j.where(cond).select("trade_id", "portfolio_id", F.coalesce("username", F.lit("")).alias("username"),
                                "symbol", "side", "traded_at")


def activity_calendar(sources: dict[str, tuple[DataFrame, str]], tz: str = LOCAL_TZ) -> DataFrame:
    """Row counts per source at total, year, month and day level of local time (a rollup)."""
    level = (
        F.when(F.col("_g") == 0, F.lit("day")).when(F.col("_g") == 1, F.lit("month"))
        .when(F.col("_g") == 3, F.lit("year")).otherwise(F.lit("total"))
    )
    out = None
    for name, (df, col) in sources.items():
        local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col(col))
        d = df.select(F.year(local).alias("year"), F.month(local).alias("month"), F.dayofmonth(local).alias("day"))
        r = d.rollup("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g"))
        r = r.select(F.lit(name).alias("source"), level.alias("level"), "year", "month", "day", "rows")
        out = r if out is None else out.unionByName(r)
    return out


def distinct_value_counts(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per source column: each distinct stored value (null included) and its row count."""
    out = None
    for name, (df, col) in sources.items():
        c = df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        c = c.select(F.lit(name).alias("source"), "value", "rows")
        out = c if out is None else out.unionByName(c)
    return out


def monthly_distinct_counts(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trade month (UTC): estimated distinct portfolios and symbols (HyperLogLog++) and exact trades."""
    month = F.trunc(F.to_date("traded_at"), "month")
    g = trades.groupBy(month.alias("month")).agg(
        F.approx_count_distinct("portfolio_id", rsd).alias("portfolios"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
        F.count(F.lit(1)).alias("trades"),
    )
    return g.select(
        "month", F.least("portfolios", "trades").cast("bigint").alias("portfolios"),
        F.least("symbols", "trades").cast("bigint").alias("symbols"), "trades",
    )


def money_text(col: Column) -> Column:
    """Whole-number money with '.' grouping (half to even); null gives '0'."""
    return F.when(col.isNull(), F.lit("0")).otherwise(F.translate(F.format_number(F.bround(col.cast("decimal(38,2)"), 0), 0), ",", "."))


def _fixed(col: Column, pattern: str) -> Column:
    return F.call_function("format_number", col, F.lit(pattern))


def portfolio_report(summary: DataFrame, portfolios: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Display-ready performance table: money texts, signed profit, percent, progress, risk label, date."""
    j = summary.join(portfolios.select("portfolio_id", "name", "risk_tolerance", "created_at"), "portfolio_id")
    profit = money_text(F.col("profit_loss"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("created_at"))
    return j.select(
        "portfolio_id", "name",
        money_text(F.col("total_value")).alias("value_text"),
        money_text(F.col("total_cost")).alias("cost_text"),
        F.when(F.col("profit_loss") > 0, F.concat(F.lit("+"), profit)).otherwise(profit).alias("profit_text"),
        F.concat(_fixed(F.col("profit_loss_percent"), "0.00"), F.lit("%")).alias("percent_text"),
        money_text(F.col("target_value")).alias("target_text"),
        F.concat(_fixed(F.least(F.col("target_progress"), F.lit(100.0)), "0"), F.lit("%")).alias("progress_text"),
        _label(F.col("risk_tolerance"), RISK_LABELS).alias("risk_label"),
        F.date_format(local, "dd/MM/yyyy").alias("created"),
    )


def cash_statement(wallet_txns: DataFrame, accounts: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Display-ready statement for every wallet row: local time, signed amount, labels, bank, short notes."""
    acc = accounts.select(F.col("account_id").alias("_aid"), "bank_name", "other_bank_name")
    j = wallet_txns.join(acc, F.col("account_id") == F.col("_aid"), "left")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("created_at"))
    signed = F.when(F.col("type") == "withdraw", -F.col("amount")).otherwise(F.col("amount")).cast("decimal(15,2)")
    custom = F.col("other_bank_name")
    bank = (
        F.when(F.col("_aid").isNull(), F.lit(None).cast("string"))
        .when((F.col("bank_name") == "other") & custom.isNotNull() & (custom != ""), custom)
        .otherwise(_label(F.col("bank_name"), BANK_LABELS))
    )
    notes = F.coalesce(F.col("notes"), F.lit(""))
    short = F.when(F.char_length(notes) > NOTE_WIDTH, F.concat(F.substring(notes, 1, NOTE_WIDTH - 1), F.lit("…"))).otherwise(notes)
    return j.select(
        "id", "user_id", F.date_format(local, "HH:mm dd-MM-yyyy").alias("local_time"), signed.alias("signed_amount"),
        _label(F.col("type"), TYPE_LABELS).alias("type_label"), _label(F.col("status"), STATUS_LABELS).alias("status_label"),
        bank.alias("bank"), short.alias("short_notes"),
    )
