"""Latest board quote per symbol and first listing row per ticker.

Both are plain hash aggregates (``max_by``/``min_by`` over a struct key), so
Spark combines map-side before the shuffle and a symbol that appears in every
poll still reduces to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import norm_symbol


def flatten_board(board: DataFrame) -> DataFrame:
    """Vendor board polls with the ``(group, field)`` columns flattened and the symbol normalised."""
    return board.select(
        norm_symbol(F.col("listing.symbol")).alias("symbol"),
        "polled_at",
        F.col("listing.ceiling").alias("ceiling"),
        F.col("listing.floor").alias("floor"),
        F.col("listing.ref_price").alias("ref_price"),
        F.col("match.match_price").alias("match_price"),
        F.col("match.match_vol").alias("match_vol"),
    )


def latest_quotes(board: DataFrame) -> DataFrame:
    """One quote per symbol: the poll with the latest ``polled_at``, ties to the larger ``match_vol``.

    Output: symbol, polled_at, ceiling, floor, ref_price, match_price, match_vol.
    """
    flat = flatten_board(board).where(F.col("symbol").isNotNull())
    quote = F.struct("polled_at", "ceiling", "floor", "ref_price", "match_price", "match_vol")
    return (
        flat.groupBy("symbol")
        .agg(F.max_by(quote, F.struct("polled_at", "match_vol")).alias("q"))
        .select("symbol", "q.*")
    )


def first_listing(listing: DataFrame) -> DataFrame:
    """One listing row per normalised ticker: the one with the lowest ``seq``.

    Output: ticker, seq, organ_name, industry_name, exchange.
    """
    row = F.struct("seq", "organ_name", "industry_name", "exchange")
    return (
        listing.withColumn("ticker", norm_symbol("ticker"))
        .where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
        .groupBy("ticker")
        .agg(F.min_by(row, F.col("seq")).alias("r"))
        .select("ticker", "r.*")
    )
