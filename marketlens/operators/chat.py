"""Chat market context: ticker mentions and keyword detection, then quotes, indicators and trends.

Messages name few symbols, and many name the same ones. What a list of symbols
leads to is therefore worked out once for each distinct list, by joins on the
symbol, and joined back to the messages on the list. A message that occurs
twice keeps two rows of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words marking a question as market related (lower case; matched inside words too):
# stock, securities, the VN-Index, market, price, and three indicator names.
MARKET_KEYWORDS = ("cổ phiếu", "chứng khoán", "vn-index", "thị trường", "giá", "rsi", "ma", "macd")
# A ticker candidate: 3 or 4 letters A-Z not touching another letter, digit or underscore.
TICKER_PATTERN = r"(?<![\p{L}\p{N}_])[A-Z]{3,4}(?![\p{L}\p{N}_])"
OVERVIEW_SIZE = 5


def _keyword_hit(text: Column) -> Column:
    low = F.lower(F.coalesce(text, F.lit("")))
    hit = F.lit(False)
    for k in MARKET_KEYWORDS:
        hit = hit | low.contains(k)
    return hit


def ticker_mentions(conversations: DataFrame, stored_symbols: DataFrame) -> DataFrame:
    """Per user chat turn: market_related and the stored tickers mentioned, in text order with repeats."""
    msgs = conversations.where(F.col("role") == "user")
    cands = F.regexp_extract_all(F.upper(F.coalesce(F.col("text"), F.lit(""))), F.lit(TICKER_PATTERN), 0)
    msgs = msgs.withColumn("_cands", cands)
    named = msgs.select("_cands").distinct().select(F.col("_cands").alias("_named"), F.posexplode("_cands").alias("pos", "symbol"))
    found = named.join(stored_symbols.select("symbol").distinct(), "symbol").groupBy("_named").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "symbol"))), lambda x: x["symbol"]).alias("symbols")
    )
    return msgs.join(found, F.col("_cands") == F.col("_named"), "left").select(
        "conv_id", "turn", ((F.size("_cands") > 0) | _keyword_hit(F.col("text"))).alias("market_related"),
        F.coalesce("symbols", F.array().cast("array<string>")).alias("symbols"),
    )


def _num(c: str, d: int = 2) -> Column:
    return F.coalesce(F.format_number(F.col(c), d), F.lit("n/a"))


def market_context(mentions: DataFrame, latest: DataFrame, trends: DataFrame) -> DataFrame:
    """Context text per market-related message: a market overview, then one block per mentioned symbol.

    The overview counts stored symbols and lists the first five alphabetically
    with price and trend. Each mention adds its quote, indicators, trend
    (SIDEWAYS when unknown) and advice. Output: conv_id, turn, symbol_count,
    mentions (array of blocks, in text order) and context (all text joined).
    """
    t = trends.select("symbol", "trend")
    info = latest.join(t, "symbol", "left").withColumn("trend", F.coalesce("trend", F.lit("SIDEWAYS")))
    first = info.orderBy("symbol").limit(OVERVIEW_SIZE)
    line = F.concat_ws(" ", F.col("symbol"), F.format_number("current_price", 0), F.col("trend"))
    overview = first.agg(F.sort_array(F.collect_list(F.struct("symbol", line.alias("l")))).alias("_top"))
    count = info.agg(F.count(F.lit(1)).alias("symbol_count"))
    head = count.join(overview, how="inner").withColumn("_one", F.lit(1))
    block = F.concat(
        F.col("symbol"), F.lit(": price "), _num("current_price", 0), F.lit(", ceiling "), _num("ceiling", 0),
        F.lit(", floor "), _num("floor", 0), F.lit(", MA5 "), _num("ma5"), F.lit(", MA20 "), _num("ma20"),
        F.lit(", RSI "), _num("rsi"), F.lit(", MACD "), _num("macd_line"), F.lit("/"), _num("macd_signal"),
        F.lit(", trend "), F.col("trend"), F.lit(", advice "), F.col("reason"),
    )
    related = mentions.where("market_related")
    named = related.select("symbols").distinct().select("symbols", F.posexplode("symbols").alias("pos", "symbol"))
    blocks = named.join(info.select("symbol", block.alias("block")), "symbol").groupBy("symbols").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "block"))), lambda x: x["block"]).alias("mentions")
    )
    out = related.select("conv_id", "turn", "symbols").join(blocks, "symbols", "left").withColumn("_one", F.lit(1)).join(F.broadcast(head), "_one", "left")
    ov = F.concat(F.lit("Market: "), F.col("symbol_count").cast("string"), F.lit(" symbols; "),
                  F.array_join(F.transform("_top", lambda x: x["l"]), "; "))
    ments = F.coalesce(F.col("mentions"), F.array().cast("array<string>"))
    return out.select(
        "conv_id", "turn", F.coalesce("symbol_count", F.lit(0)).alias("symbol_count"), ments.alias("mentions"),
        F.concat_ws("\n", ov, F.array_join(ments, "\n")).alias("context"),
    )
