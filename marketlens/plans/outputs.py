"""Jobs that write their results: stored tables, quarantine and quality tables, topics and snapshots.

Each takes the input folder and output locations, writes idempotently (a
version or batch id names every output folder), and returns a small report
DataFrame of what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.common import norm_symbol
from marketlens.functions.durable import cut
from marketlens.functions.quotes import latest_quotes
from marketlens.operators import accounts as A
from marketlens.operators import catalog as C
from marketlens.operators import documents as D
from marketlens.operators import ledger as L
from marketlens.operators import purge as P
from marketlens.operators import quality as Q
from marketlens.operators import wallet as W
from marketlens.operators.bars import clean_daily_bars, clean_daily_bars_with_quarantine, message_bars, message_counts
from marketlens.operators.portfolio import build_positions, rebuild_positions
from marketlens.operators.reports import search_trades, trade_index
from marketlens.plans.catalog import FETCH_END, FETCH_START
from marketlens.plans.ledger import EXECUTION_DATE
from marketlens.sources.sinks import (
    append_csv, latest_version, read_latest, replace_values, write_quality, write_topic, write_version,
)
from marketlens.sources.tables import read_table


def store_daily_bars(spark: SparkSession, folder: str, out: str, version: int) -> DataFrame:
    """Write cleaned bars (partitioned by year) and quarantined rows with their reason."""
    bars, quarantine = clean_daily_bars_with_quarantine(read_table(spark, folder, "daily_bars"))
    write_version(bars.withColumn("year", F.year("date")), f"{out}/daily_bars_clean", version, ["year"])
    write_version(quarantine, f"{out}/daily_bars_quarantine", version)
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def store_message_bars(spark: SparkSession, folder: str, out: str, version: int) -> DataFrame:
    """Write the bars of the history topic, and next to them how many messages were read, malformed and unusable."""
    messages = read_table(spark, folder, "history_messages")
    write_version(message_bars(messages), f"{out}/message_bars", version)
    return spark.read.parquet(write_version(message_counts(messages), f"{out}/message_counts", version))


def current(spark: SparkSession, folder: str, out: str, name: str, version: int) -> DataFrame:
    """The table ``name`` as stored before ``version`` by whichever job changed it last, or else as first delivered.

    A job that writes version N thus starts from all changes below N, and writing N again gives the same tables.
    """
    return read_latest(spark, f"{out}/{name}", before=version) or read_table(spark, folder, name)


def store_positions(spark: SparkSession, folder: str, out: str, version: int) -> DataFrame:
    """Write the positions rebuilt from the stored trades; re-running a version rewrites the same rows."""
    positions = rebuild_positions(*(current(spark, folder, out, name, version) for name in ("trades", "assets")))
    path = write_version(positions, f"{out}/positions", version)
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("positions"))


def publish_documents(spark: SparkSession, folder: str, topic: str, batch_id: int, kafka_servers: str | None = None) -> DataFrame:
    """Publish every symbol document to the processed-history topic (or folder), keyed by symbol."""
    docs = D.build_documents(D.indicator_bars(read_table(spark, folder, "history_messages")))
    msgs = D.document_messages(docs)
    write_topic(msgs, topic, batch_id, kafka_servers)
    return msgs.agg(F.count(F.lit(1)).alias("published"))


def publish_history(
    spark: SparkSession, folder: str, topic: str, as_of: dt.datetime, batch_id: int, kafka_servers: str | None = None
) -> DataFrame:
    """The fetch job's outputs: a history message for each symbol with bars, then one snapshot of their prices.

    Counts the published symbols, and as failed those that were landed but have no usable bar.
    """
    landed, board = read_table(spark, folder, "daily_bars"), read_table(spark, folder, "board")
    messages = cut(C.history_messages(clean_daily_bars(landed, None, FETCH_START, FETCH_END), board))
    snapshot = C.snapshot_message(board, messages, as_of)
    write_topic(C.history_message_values(messages).unionByName(snapshot), topic, batch_id, kafka_servers)
    asked = landed.select(norm_symbol("symbol").alias("symbol")).where("symbol <> ''").distinct()
    found = messages.select("symbol", F.lit(True).alias("published"))
    return asked.join(found, "symbol", "left").agg(
        F.count("published").alias("published"), F.count_if(F.col("published").isNull()).alias("failed")
    )


def refresh_asset_prices(spark: SparkSession, folder: str, out: str, snapshot_csv: str, as_of: dt.datetime, version: int) -> DataFrame:
    """Write the stored assets with live prices, append a snapshot of them, and report counts."""
    assets = current(spark, folder, out, "assets", version)
    board = read_table(spark, folder, "board")
    refreshed = C.refresh_prices(assets, board, as_of)
    full = assets.drop("current_price", "last_updated").join(refreshed, "symbol").select(*assets.columns)
    write_version(full, f"{out}/assets", version, job="price refresh")
    symbols = sorted(r.symbol for r in assets.select("symbol").collect())
    append_csv(C.price_snapshot(board, symbols, as_of), snapshot_csv)
    live = latest_quotes(board).where(F.col("match_price").isNotNull()).select("symbol", F.lit(True).alias("_live"))
    return (
        refreshed.join(live, "symbol", "full_outer")
        .agg(F.count_if(F.col("updated")).alias("updated"), F.count_if(F.col("_live")).alias("live_prices"))
    )


def sync_assets(spark: SparkSession, folder: str, out: str, as_of: dt.datetime, version: int) -> DataFrame:
    """Write the stored catalogue brought up to date with listing and board, and return the sync report."""
    assets = current(spark, folder, out, "assets", version)
    synced = C.sync_catalog(assets, read_table(spark, folder, "listing"), read_table(spark, folder, "board"), as_of)
    write_version(C.catalog_rows(synced).drop("action"), f"{out}/assets", version, job="catalogue sync")
    return C.sync_report(synced)


def _store(out: str, version: int, job: str, tables: dict[str, DataFrame]) -> None:
    """Writes each table as ``version``."""
    for name, df in tables.items():
        write_version(df, f"{out}/{name}", version, job=job)


def _counted(changes: DataFrame, *by: str) -> DataFrame:
    return changes.groupBy(*by).agg(F.count("*").alias("rows"))


def store_executed_orders(spark: SparkSession, folder: str, out: str, version: int) -> DataFrame:
    """Execute the queued orders that have no stored outcome yet; write outcomes, trades and assets; count by outcome.

    Outcomes of earlier versions are kept, so running again over the same orders changes nothing.
    """
    orders, results = read_table(spark, folder, "order_requests"), read_latest(spark, f"{out}/order_results", before=version)
    names = "trades", "assets", "portfolios", "wallet_txns"
    trades, assets, portfolios, ledger = (current(spark, folder, out, name, version) for name in names)
    todo = L.unprocessed_orders(orders, results)
    ensured = C.ensure_assets(todo, assets, read_table(spark, folder, "board"), read_table(spark, folder, "listing"))
    balances = W.final_balances(W.cash_flows(ledger, trades, portfolios))
    stamp = dt.datetime.combine(EXECUTION_DATE, dt.time())
    new = cut(L.execute_orders(todo, portfolios, assets, ensured, balances, build_positions(trades), EXECUTION_DATE))
    _store(out, version, "order execution", {
        "order_results": new if results is None else results.unionByName(new),
        "trades": L.append_trades(trades, L.accepted_trades(new, orders, stamp)),
        "assets": C.insert_created_assets(assets, ensured, stamp),
    })
    return _counted(new, "status", "reason")


def _change_ledger(
    spark: SparkSession, folder: str, out: str, version: int, job: str, change: Callable[[DataFrame], DataFrame], *by: str
) -> DataFrame:
    """Write the wallet ledger with the rows that ``change`` makes of the latest one; count the changes.

    Every change acts on pending or unannounced rows only, so a second run finds none.
    """
    ledger = current(spark, folder, out, "wallet_txns", version)
    changes = cut(change(ledger))
    values = [c for c in changes.columns if c in ledger.columns]
    _store(out, version, job, {"wallet_txns": replace_values(ledger, changes.select(*values), "id")})
    return _counted(changes, *by)


def store_settlement(spark: SparkSession, folder: str, out: str, version: int, as_of: dt.datetime) -> DataFrame:
    """Settle all pending wallet rows in the stored ledger; count them by type and new status."""
    trades, portfolios = (current(spark, folder, out, name, version) for name in ("trades", "portfolios"))

    def change(ledger: DataFrame) -> DataFrame:
        balances = W.final_balances(W.cash_flows(ledger, trades, portfolios))
        return W.settle_pending(ledger, balances, as_of).drop("balance_after")

    return _change_ledger(spark, folder, out, version, "settlement", change, "type", "status")


def store_rejections(spark: SparkSession, folder: str, out: str, version: int, ids: list[int]) -> DataFrame:
    """Reject the named pending wallet rows in the stored ledger; count them."""
    return _change_ledger(spark, folder, out, version, "rejection", lambda ledger: W.reject_pending(ledger, ids), "status")


def store_verified_deposits(spark: SparkSession, folder: str, out: str, version: int, as_of: dt.datetime) -> DataFrame:
    """Complete the deposit claims that the bank statement confirms in the stored ledger; count them."""
    statement = read_table(spark, folder, "bank_statement")

    def change(ledger: DataFrame) -> DataFrame:
        verified = W.reconcile_deposits(ledger, statement).where("result = 'verified'")
        return W.post_deposits(ledger.join(verified.select("id"), "id", "left_semi"), verified, as_of)

    return _change_ledger(spark, folder, out, version, "deposit posting", change, "status")


def store_notifications(spark: SparkSession, folder: str, out: str, version: int) -> DataFrame:
    """Mark the withdrawals that users are now told about as announced in the stored ledger; count them by status."""

    def change(ledger: DataFrame) -> DataFrame:
        return W.withdrawal_notifications(ledger).select("id", "status", F.col("new_notes").alias("notes"))

    return _change_ledger(spark, folder, out, version, "notification", change, "status")


def store_account_deletion(spark: SparkSession, folder: str, out: str, version: int, ids: list[int]) -> DataFrame:
    """Delete payout accounts that no pending row uses, and write both tables; count by outcome."""
    accounts, ledger = (current(spark, folder, out, name, version) for name in ("bank_accounts", "wallet_txns"))
    outcomes, accounts_after, ledger_after = A.delete_bank_accounts(accounts, ledger, ids)
    counts = cut(_counted(outcomes, "outcome"))
    _store(out, version, "account deletion", {"bank_accounts": accounts_after, "wallet_txns": ledger_after})
    return counts


def store_user_purge(spark: SparkSession, folder: str, out: str, version: int, ids: list[int]) -> DataFrame:
    """Remove users with all that depends on them and write the remaining tables; count removed and remaining rows."""
    names = ("users", "portfolios", "trades", "bank_accounts", "wallet_txns")
    tables = {n: current(spark, folder, out, n, version) for n in names}
    counts, kept = P.purge_users(tables, ids)
    counts = cut(counts)
    _store(out, version, "user purge", kept)
    return counts


def store_record_purge(
    spark: SparkSession, folder: str, out: str, version: int,
    portfolio_ids: list[int] = (), symbols: list[str] = (), wallet_user_ids: list[int] = (),
) -> DataFrame:
    """Remove portfolios, assets and wallets with all that depends on them, and write the remaining tables and positions."""
    tables = {n: current(spark, folder, out, n, version) for n in ("portfolios", "assets", "trades", "wallet_txns")}
    counts, kept = P.purge_records(tables, portfolio_ids, symbols, wallet_user_ids)
    counts = cut(counts)
    _store(out, version, "record purge", kept | {"positions": rebuild_positions(kept["trades"], kept["assets"])})
    return counts


def store_market_day(
    spark: SparkSession, folder: str, out: str, as_of: dt.datetime, version: int, kafka_servers: str | None = None
) -> DataFrame:
    """The day's whole run: publish histories and prices, store and publish the processed documents, return the board.

    The documents are computed from the messages as published. Running a
    version again publishes and stores the same.
    """
    publish_history(spark, folder, f"{out}/history_topic", as_of, version)
    topic = spark.read.schema("value string").json(f"{out}/history_topic/batch={int(version)}")
    indicators = D.indicator_bars(topic.select(F.lit(version).cast("bigint").alias("seq"), F.col("value").cast("binary").alias("value")))
    documents = D.stored_documents(D.build_documents(indicators), as_of)
    stored = spark.read.parquet(write_version(documents, f"{out}/documents", version, job="market day"))
    write_topic(stored.select(F.col("symbol").alias("key"), F.col("json_data").alias("value")), f"{out}/processed_topic", version, kafka_servers)
    return D.day_board(indicators)


def store_trade_index(spark: SparkSession, folder: str, out: str, version: int) -> DataFrame:
    """Write the search index of the stored trades, in folders by gram, and count its entries."""
    index = trade_index(current(spark, folder, out, "trades", version))
    return spark.read.parquet(write_version(index, f"{out}/trade_index", version, ["part"])).agg(F.count("*").alias("entries"))


def find_trades(spark: SparkSession, folder: str, out: str, term: str) -> DataFrame:
    """Trades that match ``term``, found through the newest stored index, which holds those stored before it."""
    version = latest_version(spark, f"{out}/trade_index")
    tables = (current(spark, folder, out, name, version) for name in ("trades", "portfolios", "users"))
    return search_trades(*tables, term, index=read_latest(spark, f"{out}/trade_index"))


def write_quality_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the tagged rows of every data-quality check and count the failing rows per check."""
    checks = {
        "portfolios": Q.validate_portfolios(read_table(spark, folder, "portfolios")),
        "assets": Q.validate_assets(read_table(spark, folder, "assets")),
        "trades": Q.with_errors(Q.validate_trades(read_table(spark, folder, "trades"))),
        "bank_accounts": Q.validate_bank_accounts(read_table(spark, folder, "bank_accounts")),
        "wallet_txns": Q.validate_wallet_requests(read_table(spark, folder, "wallet_txns"), read_table(spark, folder, "bank_accounts")),
    }
    report = None
    for name, df in checks.items():
        write_quality(df, f"{out}/{name}")
        row = spark.read.parquet(f"{out}/{name}").agg(F.count_if(F.size("errors") > 0).alias("failing")).select(
            F.lit(name).alias("check"), "failing"
        )
        report = row if report is None else report.unionByName(row)
    return report
