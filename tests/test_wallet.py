"""Wallet rules: duplicates, fees, intake, settlement, deposit matching, running balances."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import wallet as W

WALLET_SCHEMA = (
    "id bigint, user_id bigint, type string, amount decimal(15,2), fee decimal(15,2), net_amount decimal(15,2), "
    "status string, account_id bigint, payment_method string, transaction_id string, reference_id string, "
    "notes string, created_at timestamp_ntz, updated_at timestamp_ntz, completed_at timestamp_ntz"
)
T = dt.datetime(2026, 3, 1, 9)


def row(i, user, typ, amount, status="pending", minute=0, method="bank_transfer", tid=None, notes=None, completed=None):
    a = Decimal(amount)
    created = T + dt.timedelta(minutes=minute)
    return (i, user, typ, a, Decimal(0), a, status, None, method, tid or f"DEP{i:011X}", None, notes, created, created, completed)


def test_duplicates_do_not_extend_window(spark):
    rows = [row(i, 1, "withdraw", 200000, minute=m) for i, m in enumerate([0, 4, 8, 13], start=1)]
    rows += [row(10, 2, "deposit", 100000, minute=0), row(11, 2, "deposit", 100000, minute=5),
             row(12, 2, "deposit", 100000, minute=5, method="momo")]
    got = {r.id: r for r in W.duplicate_requests(spark.createDataFrame(rows, WALLET_SCHEMA)).collect()}
    assert [got[i].duplicate for i in (1, 2, 3, 4)] == [False, True, False, True]
    assert got[2].kept_id == 1 and got[4].kept_id == 3 and got[1].kept_id is None
    assert got[11].duplicate and got[11].kept_id == 10
    assert not got[12].duplicate


def test_fee_policies(spark):
    df = spark.createDataFrame([(1, Decimal(100000)), (2, Decimal(4000000)), (3, Decimal(20000000))], "id bigint, amount decimal(15,2)")
    pct = {r.id: r.fee for r in W.withdrawal_fees(df, "percent").collect()}
    assert pct == {1: Decimal("10000.00"), 2: Decimal("20000.00"), 3: Decimal("50000.00")}
    flat = {r.id: r.net_amount for r in W.withdrawal_fees(df, "flat").collect()}
    assert flat[1] == Decimal("90000.00")


def test_screen_withdrawals_example(spark):
    reqs = spark.createDataFrame([row(i, 1, "withdraw", a, minute=10 * i) for i, a in enumerate([99999, 150000, 150001, 200001], 1)], WALLET_SCHEMA)
    balances = spark.createDataFrame([(1, Decimal(200000))], "user_id bigint, balance decimal(20,2)")
    out = {r.id: r for r in W.screen_withdrawals(reqs, balances, W.duplicate_requests(reqs)).collect()}
    assert [out[i].outcome for i in (1, 2, 3, 4)] == ["below_minimum", "pending", "below_floor", "insufficient_balance"]
    assert out[2].net_amount == Decimal("140000.00")


def test_settle_pending_example(spark):
    rows = [row(i, 1, "withdraw", a, minute=i) for i, a in enumerate([200000, 200000, 100000], 1)]
    rows.append(row(9, 1, "deposit", 5, status="completed", minute=99))
    balances = spark.createDataFrame([(1, Decimal(300000))], "user_id bigint, balance decimal(20,2)")
    as_of = dt.datetime(2026, 12, 31)
    out = {r.id: r for r in W.settle_pending(spark.createDataFrame(rows, WALLET_SCHEMA), balances, as_of).collect()}
    assert [out[i].status for i in (1, 2, 3)] == ["completed", "failed", "completed"]
    assert out[3].balance_after == Decimal("0.00")
    assert out[2].notes.endswith("Số dư không đủ.") and out[1].completed_at == as_of
    assert 9 not in out


def test_reconcile_deposits(spark):
    claims = [row(1, 1, "deposit", 100000, tid="DEP00000000001"), row(2, 1, "deposit", 100000, tid="DEP00000000002"),
              row(3, 1, "deposit", 100000, tid="DEP00000000003"), row(4, 1, "deposit", 100000, tid="DEP00000000004"),
              row(5, 1, "deposit", 100000, tid="odd-id"), row(6, 1, "deposit", 1, status="completed", tid="DEP00000000006")]
    lines = [(1, "DEP00000000001 nap tien", Decimal(100999), T), (2, "DEP00000000002", Decimal(101000), T),
             (3, "DEP00000000003 x", Decimal(1), T), (4, "DEP00000000003 y", Decimal(100000), T),
             (5, "pay DEP00000000004", Decimal(100000), T), (6, "ref odd-id here", Decimal(5), T), (7, "   ", Decimal(5), T),
             (8, "LAST line", Decimal(1), T)]
    stmt = spark.createDataFrame(lines, "seq bigint, description string, amount decimal(15,2), posted_at timestamp_ntz")
    out = {r.id: r for r in W.reconcile_deposits(spark.createDataFrame(claims, WALLET_SCHEMA), stmt).collect()}
    assert out[1].result == "verified" and out[1].difference == Decimal("999.00") and out[1].hint is None
    assert out[2].result == "amount_mismatch"
    assert out[3].result == "amount_mismatch" and out[3].line_seq == 3
    assert out[4].result == "not_found" and out[4].hint == "pay DEP00000000004" and out[4].newest_code == "LAST"
    assert out[5].result == "not_found" and out[5].hint == "ref odd-id here"
    assert 6 not in out
    posted = W.post_deposits(spark.createDataFrame(claims, WALLET_SCHEMA), W.reconcile_deposits(spark.createDataFrame(claims, WALLET_SCHEMA), stmt), T)
    assert posted.where("status = 'completed'").count() == 2
    again = W.post_deposits(posted, W.reconcile_deposits(posted, stmt), T)
    assert again.where("status = 'completed'").count() == 2


def test_running_balance_matches_brute_force(spark):
    rnd = random.Random(7)
    rows, expected = [], {}
    for i in range(1, 400):
        user = 1 if i % 3 else rnd.randint(2, 4)
        minute = rnd.randint(0, 60 * 24 * 3)
        rows.append((user, "wallet" if i % 2 else "trade", i, T + dt.timedelta(minutes=minute), Decimal(rnd.randint(-500, 500))))
    flows = spark.createDataFrame(rows, "user_id bigint, source string, ref_id bigint, time timestamp_ntz, delta decimal(20,2)")
    for user in {r[0] for r in rows}:
        run = Decimal(0)
        for r in sorted((r for r in rows if r[0] == user), key=lambda r: (r[3], r[1], r[2])):
            run += r[4]
            expected[(r[1], r[2])] = run
    got = {(r.source, r.ref_id): r.balance for r in W.running_balances(flows).collect()}
    assert got == expected


def test_notifications_rank_and_reason(spark):
    rows = [row(i, 1, "withdraw", 200000, status="failed", minute=i, notes=("Từ chối: sai" if i == 2 else None)) for i in range(1, 8)]
    rows.append(row(20, 1, "withdraw", 200000, status="completed", minute=1, completed=T, notes="ĐÃ THÔNG BÁO rồi"))
    out = W.withdrawal_notifications(spark.createDataFrame(rows, WALLET_SCHEMA), k=5).collect()
    assert len(out) == 5 and {r.id for r in out} == {3, 4, 5, 6, 7}
    r7 = [r for r in out if r.id == 7][0]
    assert r7.rank == 1 and r7.reason == "Không đáp ứng điều kiện rút tiền" and r7.new_notes == " | đã thông báo"


def test_duplicates_match_brute_force_across_hours(spark):
    rnd = random.Random(11)
    rows, i = [], 0
    for _ in range(500):
        i += 1
        user = 1 if rnd.random() < 0.6 else rnd.randint(2, 3)
        typ = rnd.choice(["deposit", "withdraw"])
        method = rnd.choice(["momo", "vnpay"])
        minute = rnd.choice([rnd.randint(0, 600), rnd.randint(55, 66), rnd.randint(119, 123)])
        r = row(i, user, typ, 100000 * rnd.randint(1, 2), minute=0, method=method)
        created = T + dt.timedelta(minutes=minute, seconds=rnd.choice([0, 0, 30]))
        rows.append(r[:12] + (created, created, None))
    got = {r.id: (r.duplicate, r.kept_id) for r in W.duplicate_requests(spark.createDataFrame(rows, WALLET_SCHEMA)).collect()}
    want, groups = {}, {}
    for r in rows:
        k = (r[1], r[2], r[3], r[8] if r[2] == "deposit" else None)
        groups.setdefault(k, []).append(r)
    for rs in groups.values():
        kept_t, kept_id = None, None
        for r in sorted(rs, key=lambda r: (r[12], r[0])):
            if kept_t is not None and r[12] - kept_t <= dt.timedelta(minutes=5):
                want[r[0]] = (True, kept_id)
            else:
                kept_t, kept_id = r[12], r[0]
                want[r[0]] = (False, None)
    assert got == want


def test_statement_lines_against_credited_deposits(spark):
    deposits = [(1, "D1", "completed", 100), (2, "D2", "pending", 50), (3, "D3", "completed", 70), (4, "D1", "completed", 5), (5, "D5", "failed", 9)]
    rows = [(i, "deposit", "bank_transfer", code, status, Decimal(amount)) for i, code, status, amount in deposits]
    rows += [(6, "deposit", "momo", "D6", "completed", Decimal(8)), (7, "withdraw", "bank_transfer", "D7", "completed", Decimal(8))]
    lines = [(1, "D6 x", 8), (2, " D1 pays", 90), (3, "D1", 90), (4, "D2", 50), (5, None, 3), (6, "see D3", 70)]
    out = W.reconcile_statement(
        spark.createDataFrame(rows, "id bigint, type string, payment_method string, transaction_id string, status string, amount decimal(15,2)"),
        spark.createDataFrame([(a, b, Decimal(c)) for a, b, c in lines], "seq bigint, description string, amount decimal(15,2)"),
    )
    got = sorted(((r.seq, r.id, r.result, int(r.received), int(r.credited), int(r.difference)) for r in out.collect()), key=str)
    assert got == sorted([
        (1, None, "unknown", 8, 0, 8), (2, 1, "credited", 90, 100, -10), (3, 1, "repeated", 90, 0, 90), (4, 2, "not_credited", 50, 0, 50),
        (5, None, "unknown", 3, 0, 3), (6, None, "unknown", 70, 0, 70), (None, 3, "unpaid", 0, 70, -70), (None, 4, "unpaid", 0, 5, -5),
    ], key=str)
