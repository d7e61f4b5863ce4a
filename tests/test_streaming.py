"""Stream jobs equal their batch results across batch splits and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from marketlens.operators.portfolio import rebuild_positions
from marketlens.sources.tables import read_table
from marketlens.streaming.store import StreamTable
from marketlens.streaming.jobs import board_snapshot_stream, trade_positions_stream, wallet_balance_stream


def _split(df, folder, parts):
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_positions_stream_equals_batch_after_restart(spark, sf001):
    trades = read_table(spark, sf001, "trades")
    assets = read_table(spark, sf001, "assets")
    work = tempfile.mkdtemp(prefix="marketlens-stream-")
    landing, base = os.path.join(work, "landing"), os.path.join(work, "state")
    tagged = trades.withColumn("_part", (F.col("trade_id") * 7919 % 3).cast("int"))
    for i in range(2):
        tagged.where(F.col("_part") == i).drop("_part").write.parquet(os.path.join(landing, f"batch{i}"))
    first = trade_positions_stream(spark, landing + "/*/*.parquet", assets, base=base)
    assert first.count() > 0
    tagged.where(F.col("_part") == 2).drop("_part").write.parquet(os.path.join(landing, "batch2"))
    second = trade_positions_stream(spark, landing + "/*/*.parquet", assets, base=base)
    want = rebuild_positions(trades, assets)
    assert second.exceptAll(want).count() == 0 and want.exceptAll(second).count() == 0


def test_board_and_wallet_streams(spark, sf001):
    from marketlens.functions.quotes import latest_quotes
    from marketlens.sources.tables import table_path

    live = board_snapshot_stream(spark, table_path(sf001, "board"), base=tempfile.mkdtemp(prefix="marketlens-board-"))
    want = latest_quotes(read_table(spark, sf001, "board"))
    assert live.exceptAll(want.select(*live.columns)).count() == 0
    bal = wallet_balance_stream(spark, table_path(sf001, "wallet_txns"), base=tempfile.mkdtemp(prefix="marketlens-wallet-"))
    txns = read_table(spark, sf001, "wallet_txns").where("status = 'completed'")
    signed = F.when(F.col("type") == "deposit", F.col("amount")).otherwise(-F.col("amount"))
    exp = txns.groupBy("user_id").agg(F.sum(signed).cast("decimal(20,2)").alias("balance"), F.count(F.lit(1)).alias("rows"))
    assert bal.exceptAll(exp).count() == 0 and exp.exceptAll(bal).count() == 0


def test_snapshots_bound_what_readers_open(spark):
    for order in (None, "seq"):
        base = tempfile.mkdtemp(prefix="marketlens-table-")
        table = StreamTable(base, ("k",), "k string, seq bigint", order, snapshot_every=3)
        assert table.read(spark).count() == 0
        batches = {0: [("a", 9), ("b", 1)], 1: [("a", 2)], 4: [("c", 1)], 5: [("b", 0)], 6: [("b", 7)], 7: [("c", 1)], 8: [("d", 4)]}
        want = {}
        for n, rows in batches.items():
            for _ in range(2 if n in (4, 5) else 1):  # a batch may run again
                table.write(spark.createDataFrame(rows, "k string, seq bigint"), n)
            for k, seq in rows:
                want[k] = max(seq, want.get(k, seq)) if order else seq
            assert dict(map(tuple, table.read(spark).collect())) == want
        assert sorted(os.listdir(f"{base}/snapshot")) == ["batch=4", "batch=7"]
        opened = table.read(spark).inputFiles()
        assert opened and all("snapshot/batch=7" in f or "table/batch=8" in f for f in opened)
