"""Stream jobs: live board table, positions, wallet balances and the indicator stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.quotes import flatten_board, latest_quotes
from marketlens.operators import documents as D
from marketlens.operators.bars import decode_history_messages, explode_message_bars, newest_usable_messages
from marketlens.operators.indicators import add_indicators
from marketlens.operators.portfolio import finish_positions, position_sums, value_positions
from marketlens.sources.sinks import write_topic
from marketlens.streaming.store import StreamTable, job_base
from marketlens.sources.tables import read_stream_table

QUOTE_SCHEMA = (
    "symbol string, polled_at timestamp_ntz, ceiling double, floor double, ref_price double, "
    "match_price double, match_vol double"
)
DAY_BAR_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume double"
POSITION_SCHEMA = "portfolio_id bigint, symbol string, quantity bigint, average_price decimal(15,2)"
BALANCE_SCHEMA = "user_id bigint, balance decimal(20,2), rows bigint"
STORED_DOC_SCHEMA = (
    "symbol string, current_price double, ceiling double, floor double, vol double, seq bigint, "
    "json_data string, updated_at timestamp_ntz"
)


def _run(query_builder, trigger: dict | None) -> None:
    q = query_builder.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None or trigger.get("availableNow"):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def board_snapshot_stream(spark: SparkSession, source: str, base: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Latest quote per symbol from a stream of board polls, kept as a live table.

    The stream holds one aggregate row per symbol in its state; each
    micro-batch writes the symbols it changed. Any arrival order or batch split
    gives the same table.
    """
    base = base or job_base(spark, "board_snapshot_stream", source)
    table = StreamTable(base, ("symbol",), QUOTE_SCHEMA)
    polls = read_stream_table(spark, source, "board")
    live = latest_quotes(polls)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    _run(live.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint"), trigger)
    return table.read(spark)


def live_day_bars_stream(
    spark: SparkSession, source: str, tz: str, base: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Each trading day's bar per symbol from a stream of board polls, kept as a stored table.

    The day is the local one of ``tz``. Prices are ordered by time, volume and
    price, so neither the order of arrival nor repeated polls change a bar.
    The volume is the day's largest, as polls carry running totals.
    """
    base = base or job_base(spark, "live_day_bars_stream", source, tz)
    table = StreamTable(base, ("symbol", "date"), DAY_BAR_SCHEMA)
    polls = flatten_board(read_stream_table(spark, source, "board")).where("symbol is not null and symbol <> ''")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("polled_at"))
    priced = F.when(F.col("match_price").isNotNull(), F.struct("polled_at", "match_vol", "match_price"))
    bars = polls.groupBy("symbol", F.to_date(local).alias("date")).agg(
        F.min(priced)["match_price"].alias("open"), F.max("match_price").alias("high"), F.min("match_price").alias("low"),
        F.max(priced)["match_price"].alias("close"), F.max("match_vol").alias("volume"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.where("open is not null"), batch_id)

    _run(bars.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint"), trigger)
    return table.read(spark)


def trade_positions_stream(
    spark: SparkSession, source: str, assets: DataFrame, base: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Positions maintained from a stream of trades; equals the batch rebuild over the whole ledger.

    The state is the additive ledger sums per (portfolio, symbol), so late and
    backdated trades simply add in; there is no cut-off. Each micro-batch writes
    the finished positions that it changed. They are valued when the table is
    read, at the prices of that time.
    """
    base = base or job_base(spark, "trade_positions_stream", source)
    table = StreamTable(base, ("portfolio_id", "symbol"), POSITION_SCHEMA)
    sums = position_sums(read_stream_table(spark, source, "trades"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(finish_positions(batch), batch_id)

    _run(sums.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint"), trigger)
    return value_positions(table.read(spark), assets)


def wallet_balance_stream(spark: SparkSession, source: str, base: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Current balance per user from a stream of wallet rows: completed deposits minus withdrawals."""
    base = base or job_base(spark, "wallet_balance_stream", source)
    table = StreamTable(base, ("user_id",), BALANCE_SCHEMA)
    rows = read_stream_table(spark, source, "wallet_txns").where(
        (F.col("status") == "completed") & F.col("type").isin("deposit", "withdraw")
    )
    signed = F.when(F.col("type") == "deposit", F.col("amount")).otherwise(-F.col("amount"))
    bal = rows.groupBy("user_id").agg(
        F.sum(signed).cast("decimal(20,2)").alias("balance"), F.count(F.lit(1)).alias("rows")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    _run(bal.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint"), trigger)
    return table.read(spark)


def indicator_stream(
    spark: SparkSession, source: str, base: str | None = None, topic: str | None = None,
    kafka_servers: str | None = None, as_of: dt.datetime | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Processed symbol documents from a stream of history messages.

    Per micro-batch: decode, keep each symbol's newest usable message, compute
    bars, indicators and signals, store the documents and publish them keyed
    by symbol. A stored document is replaced only by one from a newer message
    (higher seq), so the table equals the batch result over all messages.
    Empty micro-batches write nothing.
    """
    base = base or job_base(spark, "indicator_stream", source)
    table = StreamTable(base, ("symbol",), STORED_DOC_SCHEMA, order="seq")
    topic = topic or f"{base}/processed_topic"
    raw = read_stream_table(spark, source, "history_messages")

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = newest_usable_messages(decode_history_messages(batch))
        docs = D.build_documents(add_indicators(explode_message_bars(newest)))
        docs = docs.persist()
        try:
            if docs.isEmpty():
                return
            stamp = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            table.write(D.stored_documents(docs, stamp), batch_id)
            write_topic(D.document_messages(docs), topic, batch_id, kafka_servers)
        finally:
            docs.unpersist()

    _run(raw.writeStream.foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint"), trigger)
    return table.read(spark)
