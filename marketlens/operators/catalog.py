"""Asset catalogue and vendor-feed views: boards, quotes, names, search, asset creation and sync.

The listing, board and catalogue are bounded by the number of listed symbols,
so joins against them are left to adaptive execution, which broadcasts them
after measuring. The symbol search joins a broadcast list of search terms
(bounded by the request) against the listing with a substring condition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.common import norm_symbol
from marketlens.functions.quotes import first_listing, latest_quotes
from marketlens.functions.search import contained
from marketlens.operators.bars import BAR_FIELDS

# Price given to a symbol that has no live quote and no price of its own.
FALLBACK_PRICE = 10000
# Name prefix of an asset created without a listing name ("Stock <symbol>").
UNNAMED_PREFIX = "Cổ phiếu "
# Description written on assets created or refreshed by the catalogue sync.
IMPORT_NOTE = "Imported from the vendor listing"
BUY_QUOTE_FACTOR = 0.995
SELL_QUOTE_FACTOR = 1.005


def market_board(board: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Latest vendor quote per symbol with reference price, formatted volume and company name.

    ref_price falls back to the ceiling/floor midpoint; volume is rounded half
    to even and printed with comma separators ('0' when missing).
    """
    q = latest_quotes(board)
    ref = F.coalesce(F.col("ref_price"), (F.col("ceiling") + F.col("floor")) / 2.0)
    vol = F.when(F.col("match_vol").isNull(), F.lit("0")).otherwise(F.format_number(F.bround("match_vol", 0), 0))
    out = q.select("symbol", "ceiling", "floor", ref.alias("ref_price"), F.col("match_price").alias("price"), vol.alias("volume"))
    if listing is None:
        out = out.withColumn("company_name", F.lit(None).cast("string"))
    else:
        names = first_listing(listing).select(F.col("ticker").alias("symbol"), F.col("organ_name").alias("company_name"))
        out = out.join(names, "symbol", "left")
    return out.select("symbol", "company_name", "ceiling", "floor", "ref_price", "price", "volume")


def requested_symbols(order_requests: DataFrame) -> DataFrame:
    """Distinct trimmed, upper-cased order symbols, empty ones dropped."""
    s = order_requests.select(norm_symbol("symbol").alias("symbol"))
    return s.where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def quote_prices(symbols: DataFrame, board: DataFrame, assets: DataFrame) -> DataFrame:
    """Live price, else stored price, with buy (x0.995) and sell (x1.005) quotes rounded half to even."""
    q = latest_quotes(board).select("symbol", "match_price")
    a = assets.select("symbol", F.col("current_price").cast("double").alias("_stored"))
    j = symbols.join(q, "symbol", "left").join(a, "symbol", "left")
    price = F.coalesce("match_price", "_stored")
    source = (
        F.when(F.col("match_price").isNotNull(), F.lit("live"))
        .when(F.col("_stored").isNotNull(), F.lit("stored"))
        .otherwise(F.lit("not_found"))
    )
    return j.select(
        "symbol", price.alias("price"), source.alias("source"),
        F.bround(price * BUY_QUOTE_FACTOR, 0).cast("bigint").alias("buy_price"),
        F.bround(price * SELL_QUOTE_FACTOR, 0).cast("bigint").alias("sell_price"),
    )


def resolve_names(symbols: DataFrame, listing: DataFrame, assets: DataFrame) -> DataFrame:
    """Company name per symbol from the listing (lowest-seq row), else the catalogue; others dropped."""
    names = first_listing(listing).select(F.col("ticker").alias("symbol"), F.col("organ_name").alias("_lname"))
    a = assets.select("symbol", F.col("name").alias("_aname"))
    j = symbols.join(names, "symbol", "left").join(a, "symbol", "left")
    name = F.coalesce("_lname", "_aname")
    source = F.when(F.col("_lname").isNotNull(), F.lit("listing")).when(F.col("_aname").isNotNull(), F.lit("assets"))
    return j.select("symbol", name.alias("name"), source.alias("source")).where(F.col("name").isNotNull())


def _terms_frame(spark: SparkSession, terms: Iterable[str] | DataFrame) -> DataFrame:
    if isinstance(terms, DataFrame):
        t = terms.select(F.trim(F.col("term")).alias("term"))
    else:
        t = spark.createDataFrame([(str(x),) for x in terms], "term string").select(F.trim("term").alias("term"))
    return t.where(F.col("term").isNotNull() & (F.col("term") != "")).distinct()


def symbol_search(listing: DataFrame, terms: Iterable[str] | DataFrame, k: int = 10, mode: str = "contains") -> DataFrame:
    """Up to k listed companies per search term, ticker matches (tier 1) before name matches (tier 2).

    Case does not matter; each tier is in listing order. ``prefix`` mode keeps
    only tickers starting with the term.
    """
    spark = listing.sparkSession
    t = _terms_frame(spark, terms)
    lst = first_listing(listing).select("ticker", "seq", "organ_name")
    if mode not in ("contains", "prefix"):
        raise ValueError(f"unknown search mode {mode!r}")
    t = t.withColumn("low", F.lower("term"))
    names = lst.select("seq", F.lower("ticker").alias("low_ticker"), F.lower("organ_name").alias("low_name"))
    found = contained(names, "seq", "low_ticker", t, "low").withColumn("tier", F.lit(1))
    if mode == "contains":
        found = found.unionByName(contained(names, "seq", "low_name", t, "low").withColumn("tier", F.lit(2)))
    best = found.groupBy("low", "seq").agg(F.min("tier").alias("tier"))
    hits = t.join(best, "low").join(lst, "seq")
    if mode == "prefix":
        hits = hits.where(F.lower("ticker").startswith(F.col("low")))
    w = Window.partitionBy("term").orderBy("tier", "seq")
    return (
        hits.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("term", "rank", "ticker", "organ_name", "tier")
    )


def ensure_assets(order_requests: DataFrame, assets: DataFrame, board: DataFrame, listing: DataFrame) -> DataFrame:
    """Resolve every requested symbol to an asset: existing, created, or rejected.

    Known symbols take the live price, else their stored price. Unknown ones
    are created (type stock, sector 'Unknown', listing name or a generic one)
    at the live price; without one, only symbols with a buy order are created,
    at the lowest-seq buy order's price when positive, else the fallback.
    """
    req = requested_symbols(order_requests)
    live = latest_quotes(board).select("symbol", F.col("match_price").alias("_live"))
    known = assets.select("symbol", F.col("name").alias("_name"), F.col("type").alias("_type"),
                          F.col("sector").alias("_sector"), F.col("current_price").alias("_price"), F.lit(True).alias("_known"))
    buys = (
        order_requests.where(F.col("side") == "buy")
        .select(norm_symbol("symbol").alias("symbol"), "seq", "price")
        .groupBy("symbol")
        .agg(F.min_by("price", F.col("seq")).alias("_buy_price"), F.lit(True).alias("_has_buy"))
    )
    names = first_listing(listing).select(F.col("ticker").alias("symbol"), F.col("organ_name").alias("_lname"))
    j = req.join(known, "symbol", "left").join(live, "symbol", "left").join(buys, "symbol", "left").join(names, "symbol", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    has_live = F.col("_live").isNotNull()
    has_buy = F.coalesce(F.col("_has_buy"), F.lit(False))
    action = F.when(is_known, F.lit("existing")).when(has_live | has_buy, F.lit("created")).otherwise(F.lit("rejected"))
    buy_price = F.when(F.col("_buy_price") > 0, F.col("_buy_price")).otherwise(F.lit(FALLBACK_PRICE).cast("decimal(15,2)"))
    price = (
        F.when(is_known, F.coalesce(F.col("_live").cast("decimal(15,2)"), F.col("_price")))
        .when(has_live, F.col("_live").cast("decimal(15,2)"))
        .when(has_buy, buy_price)
    )
    created = action == "created"
    name = F.when(is_known, F.col("_name")).when(created, F.coalesce("_lname", F.concat(F.lit(UNNAMED_PREFIX), F.col("symbol"))))
    return j.select(
        "symbol", action.alias("action"), name.alias("name"),
        F.when(is_known, F.col("_type")).when(created, F.lit("stock")).alias("type"),
        F.when(is_known, F.col("_sector")).when(created, F.lit("Unknown")).alias("sector"),
        price.cast("decimal(15,2)").alias("price"),
    )


def insert_created_assets(assets: DataFrame, ensured: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The catalogue with the assets that :func:`ensure_assets` created appended."""
    new = ensured.where(F.col("action") == "created").join(assets.select("symbol"), "symbol", "left_anti").select(
        "symbol", "name", "type", "sector", F.lit("").alias("description"),
        F.col("price").alias("current_price"), F.lit(as_of).cast("timestamp_ntz").alias("last_updated"),
    )
    return assets.unionByName(new)


def sync_catalog(assets: DataFrame, listing: DataFrame, board: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert every listed ticker into the catalogue as a stock with vendor name, sector and live price.

    A ticker with no name, or on the board without a price, is an error and
    its asset stays unchanged. Output: the whole catalogue after the sync with
    ``action`` created, updated, error or unchanged, plus the description.
    """
    listed = first_listing(listing).select(F.col("ticker").alias("symbol"), "organ_name", "industry_name")
    q = latest_quotes(board).select("symbol", "match_price", F.lit(True).alias("_on_board"))
    lq = listed.join(q, "symbol", "left").withColumn("_on_board", F.coalesce("_on_board", F.lit(False)))
    ok = F.col("organ_name").isNotNull() & ~(F.col("_on_board") & F.col("match_price").isNull())
    lq = lq.withColumn("_ok", ok).withColumn(
        "_new_price", F.when(F.col("_on_board"), F.col("match_price")).otherwise(F.lit(float(FALLBACK_PRICE))).cast("decimal(15,2)")
    )
    a = assets.withColumn("_exists", F.lit(True))
    m = a.join(lq.withColumn("_listed", F.lit(True)), "symbol", "full_outer")
    exists = F.coalesce("_exists", F.lit(False))
    listed_ok = F.coalesce("_listed", F.lit(False)) & F.coalesce("_ok", F.lit(False))
    failed = F.coalesce("_listed", F.lit(False)) & ~F.coalesce("_ok", F.lit(True))
    action = (
        F.when(listed_ok & exists, F.lit("updated"))
        .when(listed_ok, F.lit("created"))
        .when(failed & exists, F.lit("error"))
        .when(exists, F.lit("unchanged"))
        .otherwise(F.lit("error"))
    )
    m = m.withColumn("action", action)
    synced = F.col("action").isin("created", "updated")
    out = m.select(
        "symbol",
        F.when(synced, F.col("organ_name")).otherwise(F.col("name")).alias("name"),
        F.when(synced, F.lit("stock")).otherwise(F.col("type")).alias("type"),
        F.when(synced, F.coalesce("industry_name", F.lit("Unknown"))).otherwise(F.col("sector")).alias("sector"),
        F.when(synced, F.lit(IMPORT_NOTE)).otherwise(F.col("description")).alias("description"),
        F.when(synced, F.col("_new_price")).otherwise(F.col("current_price")).cast("decimal(15,2)").alias("current_price"),
        F.when(synced, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("last_updated")).alias("last_updated"),
        "action", exists.alias("_exists"),
    )
    return out


def catalog_rows(synced: DataFrame) -> DataFrame:
    """The catalogue after a sync: every asset that exists afterwards."""
    return synced.where(F.col("_exists") | F.col("action").isin("created", "updated")).drop("_exists")


def sync_report(synced: DataFrame) -> DataFrame:
    """Counts of a catalogue sync: created, updated, errors and total = created + updated."""
    return synced.agg(
        F.count_if(F.col("action") == "created").alias("created"),
        F.count_if(F.col("action") == "updated").alias("updated"),
        F.count_if(F.col("action") == "error").alias("errors"),
    ).withColumn("total", F.col("created") + F.col("updated"))


def refresh_prices(assets: DataFrame, board: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Assets whose symbol has a live price take it (2 decimals) and ``as_of``; no asset is added."""
    live = latest_quotes(board).select("symbol", F.col("match_price").alias("_live"))
    j = assets.join(live, "symbol", "left")
    upd = F.col("_live").isNotNull()
    return j.select(
        "symbol",
        F.when(upd, F.col("_live").cast("decimal(15,2)")).otherwise(F.col("current_price")).alias("current_price"),
        F.when(upd, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("last_updated")).alias("last_updated"),
        upd.alias("updated"),
    )


def price_snapshot(board: DataFrame, symbols: list[str], as_of: dt.datetime) -> DataFrame:
    """One wide row: ``time`` and the live price of each requested symbol (null when missing)."""
    live = latest_quotes(board).where(F.col("symbol").isin(symbols)).select("symbol", "match_price")
    row = live.groupBy().pivot("symbol", symbols).agg(F.first("match_price"))
    stamp = F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")
    return row.select(stamp.alias("time"), *[F.col(f"`{s}`").cast("double").alias(s) for s in symbols])


def snapshot_message(board: DataFrame, symbols: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One topic record with ``time`` and the live price of every symbol of ``symbols`` (null when missing)."""
    live = latest_quotes(board).select("symbol", "match_price")
    wanted = symbols.select("symbol").distinct().join(live, "symbol", "left")
    prices = F.map_from_entries(F.array_sort(F.collect_list(F.struct("symbol", "match_price"))))
    body = F.struct(F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss").alias("time"), prices.alias("prices"))
    return wanted.agg(F.to_json(body, {"ignoreNullFields": "false"}).alias("value")).select(
        F.lit(None).cast("string").alias("key"), "value"
    )


def history_messages(bars: DataFrame, board: DataFrame) -> DataFrame:
    """One history message per symbol with bars: its board quote and the bars in date order.

    Symbols off the board get a null price and 0.0 for ceiling, floor and vol.
    The bars are grouped per symbol; a symbol's history is bounded by the
    trading calendar.
    """
    q = latest_quotes(board).select("symbol", "match_price", "ceiling", "floor", "match_vol", F.lit(True).alias("_on"))
    bar = F.struct(F.col("date").alias("_d"), F.date_format("date", "yyyy-MM-dd").alias("time"), *BAR_FIELDS)
    hist = bars.groupBy("symbol").agg(
        F.transform(F.sort_array(F.collect_list(bar)), lambda b: F.struct(b["time"].alias("time"), *[b[f].alias(f) for f in BAR_FIELDS])).alias("historical_data")
    )
    j = hist.join(q, "symbol", "left")
    on = F.coalesce("_on", F.lit(False))

    def quoted(c: str) -> Column:
        return F.when(on, F.col(c)).otherwise(F.lit(0.0))

    return j.select(
        "symbol", F.col("match_price").alias("current_price"), quoted("ceiling").alias("ceiling"),
        quoted("floor").alias("floor"), quoted("match_vol").alias("vol"), "historical_data",
    )


def history_message_values(messages: DataFrame) -> DataFrame:
    """History messages as topic records: no key, UTF-8 JSON value with nulls written out."""
    body = F.struct("symbol", "current_price", "ceiling", "floor", "vol", "historical_data")
    return messages.select(F.lit(None).cast("string").alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
