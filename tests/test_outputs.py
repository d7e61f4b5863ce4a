"""Writers: exact round trips, idempotent versions, CSV snapshots and quality tables."""

import datetime as dt
import json
import math
import tempfile
from pathlib import Path

from marketlens.operators import documents as D
from marketlens.plans import outputs as O
from marketlens.sources.sinks import append_csv, latest_version, read_latest, read_topic_folder
from marketlens.sources.tables import read_table


def test_processed_topic_round_trip(spark, sf001):
    topic = tempfile.mkdtemp(prefix="marketlens-topic-")
    O.publish_documents(spark, sf001, topic, batch_id=0)
    O.publish_documents(spark, sf001, topic, batch_id=0)
    msgs = {r.key: json.loads(r.value) for r in read_topic_folder(spark, topic).collect()}
    docs = {r.symbol: r for r in D.build_documents(D.indicator_bars(read_table(spark, sf001, "history_messages"))).collect()}
    assert set(msgs) == set(docs)
    for sym, doc in docs.items():
        m = msgs[sym]
        assert set(m) == {"symbol", "current_price_new", "ceiling_new", "floor_new", "vol_new", "historical_processed"}
        assert len(m["historical_processed"]) == len(doc.historical_processed)
        for got, want in zip(m["historical_processed"], doc.historical_processed):
            assert set(got) == set(want.asDict())
            for k, v in want.asDict().items():
                if isinstance(v, float):
                    assert got[k] is not None and not math.isnan(got[k])
                    assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12)
                else:
                    assert got[k] == v


def test_versions_and_quarantine(spark, sf001):
    out = tempfile.mkdtemp(prefix="marketlens-out-")
    report = {r.reason: r.rows for r in O.store_daily_bars(spark, sf001, out, version=1).collect()}
    assert report.get("bad_date", 0) > 0
    O.store_positions(spark, sf001, out, version=3)
    first = read_latest(spark, f"{out}/positions").collect()
    O.store_positions(spark, sf001, out, version=3)
    assert latest_version(spark, f"{out}/positions") == 3
    assert sorted(read_latest(spark, f"{out}/positions").collect()) == sorted(first)


def test_history_is_published_with_one_price_snapshot(spark, sf0001):
    topic = tempfile.mkdtemp(prefix="marketlens-topic-")
    counts = O.publish_history(spark, sf0001, topic, dt.datetime(2026, 12, 31), batch_id=0).first()
    values = [json.loads(r.value) for r in read_topic_folder(spark, topic).collect()]
    snapshot = next(v for v in values if "prices" in v)
    live = {v["symbol"]: v["current_price"] for v in values if "symbol" in v}
    assert len(values) == counts.published + 1 and snapshot["prices"] == live and snapshot["time"] == "2026-12-31 00:00:00"


def test_csv_history_keeps_values_under_their_own_columns(spark):
    path = tempfile.mkdtemp(prefix="marketlens-csv-")
    append_csv(spark.createDataFrame([("t1", 1.0)], "time string, AAA double"), path)
    append_csv(spark.createDataFrame([("t2", 2.0, 1.5)], "time string, BBB double, AAA double"), path)
    read = [spark.read.option("header", True).csv(str(p)).first().asDict() for p in sorted(Path(path).glob("columns=*"))]
    assert sorted(r["AAA"] for r in read) == ["1.0", "1.5"]


def test_snapshot_and_sync_reports(spark, sf001):
    out = tempfile.mkdtemp(prefix="marketlens-assets-")
    csv = f"{out}/snapshots"
    as_of = dt.datetime(2026, 12, 31)
    r = O.refresh_asset_prices(spark, sf001, out, csv, as_of, version=1).first()
    assert r.updated <= r.live_prices
    O.refresh_asset_prices(spark, sf001, out, csv, as_of, version=2)
    snap = spark.read.option("header", True).csv(csv)
    assert snap.count() == 2 and snap.columns[0] == "time"
    s = O.sync_assets(spark, sf001, out, as_of, version=3).first()
    assert s.total == s.created + s.updated
    q = {r.check: r.failing for r in O.write_quality_tables(spark, sf001, f"{out}/quality").collect()}
    assert set(q) == {"portfolios", "assets", "trades", "bank_accounts", "wallet_txns"}


def test_market_day_publishes_and_stores_what_its_board_shows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="marketlens-day-")
    as_of = dt.datetime(2026, 12, 31, 15)
    board = {r.symbol: r for r in O.store_market_day(spark, sf0001, out, as_of, version=1).collect()}
    published = read_topic_folder(spark, f"{out}/history_topic").collect()
    assert len(published) == len(board) + 1  # and one snapshot of all prices
    first = {r.key: r.value for r in read_topic_folder(spark, f"{out}/processed_topic").collect()}
    stored = {r.symbol: r.json_data for r in read_latest(spark, f"{out}/documents").collect()}
    assert first == stored and set(stored) == set(board)
    for symbol, text in stored.items():
        last = json.loads(text)["historical_processed"][-1]
        assert (last["time"], last["close"]) == (str(board[symbol].date), board[symbol].close)
    O.store_market_day(spark, sf0001, out, as_of, version=2)
    again = {r.symbol: r.json_data for r in read_latest(spark, f"{out}/documents").collect()}
    assert again == stored and latest_version(spark, f"{out}/documents") == 2
