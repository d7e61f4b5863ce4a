"""Deleting rows together with everything that refers to them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# For each table, parents first: its columns that refer to another table, whose key has the same name.
REFERENCES: dict[str, dict[str, str]] = {
    "users": {},
    "portfolios": {"user_id": "users"},
    "assets": {},
    "trades": {"portfolio_id": "portfolios", "symbol": "assets"},
    "bank_accounts": {"user_id": "users"},
    "wallet_txns": {"user_id": "users"},
}


def _keys(table: DataFrame, column: str, wanted: DataFrame | Iterable) -> DataFrame:
    """The distinct values of ``wanted`` (its first column, or a list) as column ``_key``, typed as ``column``."""
    kind = table.schema[column].dataType
    if not isinstance(wanted, DataFrame):
        schema = T.StructType([T.StructField("_key", kind)])
        wanted = table.sparkSession.createDataFrame([(x,) for x in set(wanted)], schema)
    return wanted.select(F.col(wanted.columns[0]).cast(kind).alias("_key")).distinct()


def delete_cascade(
    tables: Mapping[str, DataFrame],
    requests: Mapping[str, tuple[str, DataFrame | Iterable]],
    references: Mapping[str, Mapping[str, str]] = REFERENCES,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deletes requested rows of any tables and, table by table, the rows that refer to deleted ones.

    ``requests`` gives for a table the column to look at and the values to
    delete; values that are not there delete nothing. Returns one row per table
    with its removed and remaining rows, and the remaining rows themselves. A
    row that is reached in several ways is removed, and counted, once.
    """
    removed: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}
    counts = None
    for name in (n for n in references if n in tables):
        table = tables[name]
        reasons = [(column, removed[parent].select(column)) for column, parent in references[name].items() if parent in removed]
        if name in requests:
            reasons.append(requests[name])
        tagged = table.withColumn("_gone", F.lit(False))
        for column, wanted in reasons:
            tagged = tagged.join(_keys(table, column, wanted), F.col(column) == F.col("_key"), "left")
            tagged = tagged.withColumn("_gone", F.col("_gone") | F.col("_key").isNotNull()).drop("_key")
        if reasons:
            removed[name] = tagged.where("_gone")
        kept[name] = tagged.where("not _gone").select(*table.columns) if reasons else table
        row = tagged.agg(F.count_if("_gone").alias("removed"), F.count_if(~F.col("_gone")).alias("remaining")).select(
            F.lit(name).alias("table"), "removed", "remaining"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts, kept


def purge_users(tables: Mapping[str, DataFrame], user_ids: DataFrame | Iterable[int]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Removes users and everything that depends on them; returns counts and the remaining tables.

    Removed: the users, their portfolios, the trades of those portfolios, and
    their bank accounts and wallet rows. What belongs to a requested user goes
    even if the user's own row is missing.
    """
    by_user = {name: ("user_id", user_ids) for name in ("users", "portfolios", "bank_accounts", "wallet_txns")}
    order = {"users": {}, "portfolios": {}, "trades": {"portfolio_id": "portfolios"}, "bank_accounts": {}, "wallet_txns": {}}
    return delete_cascade(tables, by_user, order)


def purge_records(
    tables: Mapping[str, DataFrame],
    portfolio_ids: DataFrame | Iterable[int] = (),
    symbols: DataFrame | Iterable[str] = (),
    wallet_user_ids: DataFrame | Iterable[int] = (),
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Removes portfolios, assets and wallets with their trades and wallet rows; owners keep their accounts.

    ``tables``: portfolios, assets, trades and wallet_txns. Positions are summed
    from trades, so those of a removed portfolio or asset go with them.
    """
    requests = {
        "portfolios": ("portfolio_id", portfolio_ids), "assets": ("symbol", symbols), "wallet_txns": ("user_id", wallet_user_ids),
    }
    return delete_cascade(tables, requests)
