"""Wallet ledger: balances, summaries, duplicate screening, fees, intake, settlement and deposits.

Balances are derived, never stored: completed wallet rows plus the cash moved
by trades. A user's final balance is a plain sum; the running balance uses the
bucketed prefix so that one very active account does not end up in one task.
Folds whose every step depends on the previous decision run in Python over
the smallest input the rule allows: settlement from an account's first
uncovered withdrawal on, and the five-minute duplicate rule in bursts of three
or more same-key requests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.common import first_word
from marketlens.functions.durable import cut
from marketlens.functions.folds import fold_by_key
from marketlens.functions.ordered import bucketed_prefix, bucketed_previous, split_at_first
from marketlens.functions.search import contained
from marketlens.operators.portfolio import trade_total

# Texts the platform writes into wallet notes (Vietnamese, as shown to users).
NOTE_AUTO_REJECT = " | Từ chối tự động: Số dư không đủ."
NOTE_ADMIN_REJECT = " | Từ chối bởi quản trị viên."
NOTE_ANNOUNCED = " | đã thông báo"
MARK_ANNOUNCED = "đã thông báo"
MARK_REJECTED = "Từ chối"
DEFAULT_FAILURE_REASON = "Không đáp ứng điều kiện rút tiền"

FLAT_FEE = Decimal("10000")
PERCENT_FEE_RATE = Decimal("0.005")
PERCENT_FEE_MIN = Decimal("10000")
PERCENT_FEE_MAX = Decimal("50000")
MIN_WITHDRAWAL = 100000
MIN_DEPOSIT = 50000
BALANCE_FLOOR = 50000
MATCH_TOLERANCE = 1000

TYPES = ("deposit", "withdraw")
STATUSES = ("pending", "completed", "failed", "cancelled")

DEC20 = "decimal(20,2)"


def _dec(value, precision: int = 20) -> Column:
    return F.lit(value).cast(f"decimal({precision},2)")


def cash_flows(wallet_txns: DataFrame, trades: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Signed cash flows per user: completed deposits and withdrawals, and trade totals.

    Output: user_id, source ('trade' or 'wallet'), ref_id, time, delta. A
    wallet row's time is completed_at, else created_at; a trade is charged to
    the user owning its portfolio at traded_at.
    """
    w = wallet_txns.where(
        (F.col("status") == "completed") & F.col("type").isin(*TYPES)
    ).select(
        "user_id",
        F.lit("wallet").alias("source"),
        F.col("id").alias("ref_id"),
        F.coalesce("completed_at", "created_at").alias("time"),
        F.when(F.col("type") == "deposit", F.col("amount")).otherwise(-F.col("amount")).cast(DEC20).alias("delta"),
    )
    t = (
        trades.where(F.col("side").isin("buy", "sell"))
        .select("portfolio_id", "trade_id", "traded_at", "side", trade_total().alias("_total"))
        .join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
        .select(
            "user_id",
            F.lit("trade").alias("source"),
            F.col("trade_id").alias("ref_id"),
            F.col("traded_at").alias("time"),
            F.when(F.col("side") == "buy", -F.col("_total")).otherwise(F.col("_total")).cast(DEC20).alias("delta"),
        )
    )
    return t.unionByName(w)


def running_balances(flows: DataFrame) -> DataFrame:
    """Each flow with the user's balance after it, in (time, trade before wallet, ref_id) order."""
    order = [F.col("time").asc(), F.col("source").asc(), F.col("ref_id").asc()]
    out = bucketed_prefix(
        flows, "user_id", order, F.date_trunc("hour", F.col("time")), newest_first=False, value="delta", out="balance"
    )
    return out.select("user_id", "source", "ref_id", "time", "delta", F.col("balance").cast(DEC20).alias("balance"))


def final_balances(flows: DataFrame) -> DataFrame:
    """One row per user with any flow: the balance after the last flow (the sum of all flows)."""
    return flows.groupBy("user_id").agg(F.sum("delta").cast(DEC20).alias("balance"))


def wallet_summary(users: DataFrame, wallet_txns: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per user: completed deposits and withdrawals, lifetime and since ``as_of - days``."""
    since = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    done = wallet_txns.where(F.col("status") == "completed")
    dep = F.col("type") == "deposit"
    wd = F.col("type") == "withdraw"
    recent = F.col("created_at") >= since

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("amount")))

    agg = done.groupBy("user_id").agg(
        total(dep).alias("deposits"), total(wd).alias("withdrawals"),
        total(dep & recent).alias("deposits_30d"), total(wd & recent).alias("withdrawals_30d"),
    )
    cols = ("deposits", "withdrawals", "deposits_30d", "withdrawals_30d")
    return users.select("user_id").join(agg, "user_id", "left").select(
        "user_id", *[F.coalesce(F.col(c), _dec(0)).cast(DEC20).alias(c) for c in cols]
    )


def cash_totals(wallet_txns: DataFrame) -> DataFrame:
    """One row: completed deposits and withdrawals, and the count and sum of pending withdrawals."""
    done = F.col("status") == "completed"
    wd = F.col("type") == "withdraw"
    pending_wd = wd & (F.col("status") == "pending")
    return wallet_txns.agg(
        F.coalesce(F.sum(F.when(done & (F.col("type") == "deposit"), F.col("amount"))), _dec(0)).cast(DEC20).alias("completed_deposits"),
        F.coalesce(F.sum(F.when(done & wd, F.col("amount"))), _dec(0)).cast(DEC20).alias("completed_withdrawals"),
        F.count_if(pending_wd).alias("pending_withdrawals"),
        F.coalesce(F.sum(F.when(pending_wd, F.col("amount"))), _dec(0)).cast(DEC20).alias("pending_withdrawal_amount"),
    )


def _greedy_window(pdf: pd.DataFrame, within: dt.timedelta) -> pd.DataFrame:
    pdf = pdf.sort_values(["created_at", "id"], kind="stable")
    kept_time = None
    kept_id = None
    dup, ref = [], []
    for t, i in zip(pdf["created_at"], pdf["id"]):
        if kept_time is not None and (t - kept_time) <= within:
            dup.append(True)
            ref.append(kept_id)
        else:
            kept_time, kept_id = t, int(i)
            dup.append(False)
            ref.append(None)
    return pd.DataFrame(
        {"id": pdf["id"].astype("int64"), "user_id": pdf["user_id"].astype("int64"), "duplicate": dup,
         "kept_id": pd.array(ref, dtype="Int64")}
    )


def duplicate_requests(wallet_txns: DataFrame, within: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Flags rows that repeat a kept row of the same key within ``within`` (inclusive).

    Key: user, type, amount, and payment method for deposits. Per key in
    (created_at, id) order the first row is kept; a later row is a duplicate
    when it is at most ``within`` after the latest kept row, and duplicates do
    not extend the window. A gap longer than ``within`` after any row always
    starts a fresh chain, so the sequential rule only runs inside such bursts.
    Gaps and burst numbers come from hour-bucketed windows, so a key with a
    huge share of the rows is still spread over many tasks.
    Output: id, user_id, duplicate, kept_id.
    """
    keyed = wallet_txns.select(
        "id", "user_id", "type", "amount", "created_at",
        F.when(F.col("type") == "deposit", F.col("payment_method")).alias("_method"),
    )
    key = ["user_id", "type", "amount", "_method"]
    hour = F.date_trunc("hour", F.col("created_at"))
    prev = bucketed_previous(keyed, key, "created_at", "id", hour, "_prev")
    # Times without a zone are subtracted as they are: no clock change of the session's zone shifts them.
    late = F.col("created_at") - F.col("_prev") > F.lit(within)
    starts = prev.withColumn("_start", F.when(F.col("_prev").isNull() | late, 1).otherwise(0))
    order = [F.col("created_at").asc(), F.col("id").asc()]
    bursts = bucketed_prefix(starts, key, order, hour, newest_first=False, value="_start", out="_burst")
    in_burst = Window.partitionBy(*key, "_burst")
    bursts = bursts.withColumn("_size", F.count(F.lit(1)).over(in_burst)).withColumn(
        "_rn", F.row_number().over(in_burst.orderBy("created_at", "id"))
    ).withColumn("_first", F.first("id").over(in_burst.orderBy("created_at", "id")))
    # One- and two-row bursts need no fold: the first row is kept, a second one repeats it.
    short = bursts.where(F.col("_size") <= 2).select(
        "id", "user_id", (F.col("_rn") == 2).alias("duplicate"),
        F.when(F.col("_rn") == 2, F.col("_first")).cast("bigint").alias("kept_id"),
    )
    schema = "id bigint, user_id bigint, duplicate boolean, kept_id bigint"

    def per_burst(pdf: pd.DataFrame) -> pd.DataFrame:
        return _greedy_window(pdf, within)

    long = bursts.where(F.col("_size") > 2).groupBy(*key, "_burst").applyInPandas(per_burst, schema)
    return short.unionByName(long)


def withdrawal_fees(requests: DataFrame, policy: str = "flat") -> DataFrame:
    """Adds ``fee`` and ``net_amount = amount - fee`` under the ``flat`` or ``percent`` policy.

    ``percent`` is 0.5% of the amount rounded half up to 2 decimals, clamped to
    [10,000, 50,000]; ``flat`` is 10,000.
    """
    if policy == "flat":
        fee = F.lit(FLAT_FEE).cast("decimal(15,2)")
    elif policy == "percent":
        raw = F.round(F.col("amount") * F.lit(PERCENT_FEE_RATE), 2)
        fee = F.least(F.greatest(raw, F.lit(PERCENT_FEE_MIN)), F.lit(PERCENT_FEE_MAX)).cast("decimal(15,2)")
    else:
        raise ValueError(f"unknown fee policy {policy!r}")
    return requests.withColumn("fee", fee).withColumn("net_amount", (F.col("amount") - F.col("fee")).cast("decimal(15,2)"))


def fee_quotes(wallet_txns: DataFrame) -> DataFrame:
    """Two rows per withdrawal: fee and net amount under the flat and the percent policy."""
    wd = wallet_txns.where(F.col("type") == "withdraw").select("id", "amount")
    flat = withdrawal_fees(wd, "flat").withColumn("policy", F.lit("flat"))
    percent = withdrawal_fees(wd, "percent").withColumn("policy", F.lit("percent"))
    return flat.unionByName(percent).select("id", "policy", "amount", "fee", "net_amount")


def screen_withdrawals(requests: DataFrame, balances: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Outcome per pending withdrawal request; the first failing rule wins.

    below_minimum, non_positive_net, insufficient_balance, below_floor,
    duplicate, else pending. Survivors reserve nothing, so every request sees
    the user's balance as it stands.
    """
    r = withdrawal_fees(requests.select("id", "user_id", "amount"), "flat")
    r = r.join(balances.select("user_id", "balance"), "user_id", "left").withColumn(
        "balance", F.coalesce(F.col("balance"), _dec(0)).cast(DEC20)
    )
    r = r.join(duplicates.select("id", "duplicate"), "id", "left")
    outcome = (
        F.when(F.col("amount") < MIN_WITHDRAWAL, F.lit("below_minimum"))
        .when(F.col("net_amount") <= 0, F.lit("non_positive_net"))
        .when(F.col("amount") > F.col("balance"), F.lit("insufficient_balance"))
        .when(F.col("balance") - F.col("amount") < BALANCE_FLOOR, F.lit("below_floor"))
        .when(F.coalesce(F.col("duplicate"), F.lit(False)), F.lit("duplicate"))
        .otherwise(F.lit("pending"))
    )
    return r.withColumn("outcome", outcome).select("id", "user_id", "amount", "fee", "net_amount", "balance", "outcome")


def _settle_step(balance: Decimal, r, as_of) -> tuple[Decimal, tuple]:
    note = r.notes if isinstance(r.notes, str) else None
    status = r.status
    if r.type == "deposit":
        balance += Decimal(r.net_amount)
        status = "completed"
    elif r.type == "withdraw":
        if balance >= Decimal(r.amount):
            balance -= Decimal(r.amount)
            status = "completed"
        else:
            status = "failed"
            note = (note or "") + NOTE_AUTO_REJECT
    return balance, (int(r.id), int(r.user_id), r.type, status, note, as_of, balance)


def settle_pending(wallet_txns: DataFrame, balances: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Settles every pending row per user in (created_at, id) order.

    A deposit adds net_amount and completes; a withdrawal completes and
    subtracts its amount when the balance covers it, otherwise it fails with a
    note. Both set completed_at = as_of. As long as an account covers all its
    withdrawals, its balances are running sums, which split an account of any
    size over many tasks. Only what comes from its first uncovered withdrawal
    on is decided row by row.
    """
    change = F.when(F.col("type") == "deposit", F.col("net_amount")).when(F.col("type") == "withdraw", -F.col("amount"))
    pending = wallet_txns.where(F.col("status") == "pending").select(
        "id", "user_id", "type", "amount", "net_amount", "notes", "status", "created_at",
        F.coalesce(change, _dec(0)).cast(DEC20).alias("change"),
    )
    order = [F.col("created_at").asc_nulls_first(), F.col("id")]
    hour = F.coalesce(F.date_trunc("hour", F.col("created_at")), F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz"))
    summed = bucketed_prefix(pending, "user_id", order, hour, newest_first=False, value="change", out="run")
    start = balances.select("user_id", F.col("balance").alias("start"))
    rows = summed.join(start, "user_id", "left").withColumn(
        "balance_after", (F.coalesce(F.col("start"), _dec(0)) + F.col("run")).cast(DEC20)
    )
    short = (F.col("type") == "withdraw") & (F.col("balance_after") < 0)
    covered, rest = split_at_first(cut(rows), "user_id", ["created_at", "id"], short)
    settled = covered.select(
        "id", "user_id", "type", F.when(F.col("type").isin(*TYPES), "completed").otherwise(F.col("status")).alias("status"),
        "notes", F.lit(as_of).cast("timestamp_ntz").alias("completed_at"), "balance_after",
    )
    stamp = pd.Timestamp(as_of)
    rest = rest.withColumn("balance_before", F.col("balance_after") - F.col("change")).drop("run", "start", "balance_after", "change")
    folded = fold_by_key(
        rest, "user_id", ["created_at", "id"], settled.schema, lambda r: Decimal(r.balance_before),
        lambda balance, r: _settle_step(balance, r, stamp), settled.columns,
    )
    return settled.unionByName(folded)


def reject_pending(wallet_txns: DataFrame, ids: DataFrame | Iterable[int] | None = None) -> DataFrame:
    """Selected pending rows become failed with an admin note; one row per changed row."""
    rows = wallet_txns.where(F.col("status") == "pending")
    if ids is not None:
        id_df = ids if isinstance(ids, DataFrame) else rows.sparkSession.createDataFrame([(int(i),) for i in ids], "id bigint")
        rows = rows.join(id_df.select("id").distinct(), "id", "left_semi")
    return rows.select(
        "id", "user_id", F.lit("failed").alias("status"),
        F.concat(F.coalesce(F.col("notes"), F.lit("")), F.lit(NOTE_ADMIN_REJECT)).alias("notes"),
    )


# Transaction ids: a prefix and so many hexadecimal digits. No id can begin inside another one.
ID_PREFIX, ID_DIGITS = "(?:DEP|WIT)", (11, 8)


def reconcile_deposits(wallet_txns: DataFrame, statement: DataFrame, tolerance: int = MATCH_TOLERANCE) -> DataFrame:
    """Matches pending bank-transfer deposit claims to statement lines.

    The matching line is the lowest-seq line whose first word equals the claim's
    transaction id. ``verified`` when the amounts differ by less than the
    tolerance, else ``amount_mismatch``; without a line ``not_found`` with a
    hint (the lowest-seq line containing the id anywhere) and the newest line's
    first word. No claim is compared with every line: usual ids are found inside
    descriptions by their pattern, in each of their lengths, and others by the
    n-grams that they share with a description.
    """
    claims = wallet_txns.where(
        (F.col("type") == "deposit") & (F.col("status") == "pending") & (F.col("payment_method") == "bank_transfer")
    ).select("id", "user_id", "transaction_id", "amount")
    lines = statement.select("seq", "description", "amount", first_word(F.col("description")).alias("_word"))

    first_lines = lines.groupBy("_word").agg(F.min_by(F.struct("seq", "amount"), F.col("seq")).alias("l")).select(
        F.col("_word").alias("transaction_id"), F.col("l.seq").alias("line_seq"), F.col("l.amount").alias("line_amount")
    )
    matched = claims.join(first_lines, "transaction_id", "left")

    patterns = [f"{ID_PREFIX}[0-9A-F]{{{n}}}" for n in ID_DIGITS]
    written = F.array_distinct(F.concat(*[F.regexp_extract_all("description", F.lit(p), F.lit(0)) for p in patterns]))
    usual = F.coalesce(F.col("transaction_id").rlike(f"^(?:{'|'.join(patterns)})$"), F.lit(False))
    hits = lines.select(F.explode(written).alias("transaction_id"), "seq", "description")
    others = contained(lines, "seq", "description", claims.where(~usual), "transaction_id").join(lines, "seq")
    hits = hits.unionByName(others.select("transaction_id", "seq", "description"))
    hints = hits.groupBy("transaction_id").agg(F.min_by("description", "seq").alias("hint"))
    hinted = matched.join(hints, "transaction_id", "left")
    hint = F.when(F.col("transaction_id") == "", F.col("first_line")).otherwise(F.col("hint"))

    newest = lines.agg(
        F.max_by("_word", F.col("seq")).alias("newest_word"),
        F.min_by("description", F.when(F.col("description").isNotNull(), F.col("seq"))).alias("first_line"),
    ).withColumn("_one", F.lit(1))
    out = hinted.withColumn("_one", F.lit(1)).join(F.broadcast(newest), "_one", "left").drop("_one")

    found = F.col("line_seq").isNotNull()
    diff = (F.col("line_amount") - F.col("amount")).cast("decimal(16,2)")
    result = (
        F.when(~found, F.lit("not_found"))
        .when(F.abs(diff) < tolerance, F.lit("verified"))
        .otherwise(F.lit("amount_mismatch"))
    )
    return out.select(
        "id", "user_id", "transaction_id", "amount", result.alias("result"),
        "line_seq", "line_amount", F.when(found, diff).alias("difference"),
        F.when(~found, hint).alias("hint"), F.when(~found, F.col("newest_word")).alias("newest_code"),
    )


def reconcile_statement(wallet_txns: DataFrame, statement: DataFrame) -> DataFrame:
    """Money received against deposits credited: one row per statement line and per completed deposit without one.

    A line belongs to the bank-transfer deposit whose transaction id is its
    first word. Only the first line of a deposit can be ``credited``; later ones
    are ``repeated``. A line without a deposit is ``unknown``, one whose deposit
    isn't completed ``not_credited``, and a completed deposit without a line
    ``unpaid``. The differences add up to all money received less all completed
    deposits.
    """
    lines = statement.select("seq", "amount", first_word(F.col("description")).alias("code"))
    firsts = lines.groupBy("code").agg(F.min("seq").alias("first_seq"))
    deposits = wallet_txns.where((F.col("type") == "deposit") & (F.col("payment_method") == "bank_transfer")).select(
        "id", F.col("transaction_id").alias("code"), F.when(F.col("status") == "completed", F.col("amount")).alias("completed"),
        (F.col("id") == F.min("id").over(Window.partitionBy("transaction_id"))).alias("owns_lines"),
    ).join(firsts, "code", "left")
    paid = F.col("owns_lines") & F.col("first_seq").isNotNull()
    matched = lines.join(deposits.where(paid), "code", "left")
    repeated = F.col("seq") > F.col("first_seq")
    result = (
        F.when(F.col("id").isNull(), "unknown").when(repeated, "repeated")
        .when(F.col("completed").isNull(), "not_credited").otherwise("credited")
    )
    by_line = matched.select("seq", "id", result.alias("result"), F.col("amount").alias("received"), F.when(~repeated, F.col("completed")).alias("credited"))
    unpaid = deposits.where(~paid & F.col("completed").isNotNull()).select(
        F.lit(None).cast("bigint").alias("seq"), "id", F.lit("unpaid").alias("result"), _dec(0).alias("received"), F.col("completed").alias("credited")
    )
    money = [F.coalesce(c, _dec(0)).cast("decimal(15,2)").alias(c) for c in ("received", "credited")]
    return by_line.unionByName(unpaid).select("seq", "id", "result", *money).withColumn(
        "difference", (F.col("received") - F.col("credited")).cast("decimal(16,2)")
    )


def post_deposits(wallet_txns: DataFrame, reconciled: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The ledger with each verified claim completed once: fee 0, net = amount, completed_at = as_of.

    Idempotent: a posted claim is no longer pending, so it is never a claim
    again, and rows already completed are left as they are.
    """
    verified = reconciled.where(F.col("result") == "verified").select(F.col("id").alias("_vid"))
    j = wallet_txns.join(verified, wallet_txns["id"] == verified["_vid"], "left")
    hit = F.col("_vid").isNotNull() & (F.col("status") == "pending")
    stamp = F.lit(as_of).cast("timestamp_ntz")
    return j.select(
        *[
            (
                F.when(hit, F.lit("completed")).otherwise(F.col("status")).alias("status") if c == "status"
                else F.when(hit, F.lit(0).cast("decimal(15,2)")).otherwise(F.col("fee")).alias("fee") if c == "fee"
                else F.when(hit, F.col("amount")).otherwise(F.col("net_amount")).alias("net_amount") if c == "net_amount"
                else F.when(hit, stamp).otherwise(F.col("completed_at")).alias("completed_at") if c == "completed_at"
                else F.when(hit, stamp).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
                else F.col(c)
            )
            for c in wallet_txns.columns
        ]
    )


def withdrawal_notifications(wallet_txns: DataFrame, k: int = 5) -> DataFrame:
    """Per user the k newest unannounced completed and failed withdrawals, with marked notes.

    Completed ones rank by completed_at (non-null), failed ones by updated_at,
    ties to the larger id. The ``row_number() <= k`` filter becomes a per-task
    group limit, so each task forwards at most k rows per user and status.
    """
    notes = F.coalesce(F.col("notes"), F.lit(""))
    cand = wallet_txns.where(
        (F.col("type") == "withdraw") & ~F.lower(notes).contains(MARK_ANNOUNCED)
        & (((F.col("status") == "completed") & F.col("completed_at").isNotNull()) | (F.col("status") == "failed"))
    ).withColumn("_t", F.when(F.col("status") == "completed", F.col("completed_at")).otherwise(F.col("updated_at")))
    w = Window.partitionBy("user_id", "status").orderBy(F.col("_t").desc(), F.col("id").desc())
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    reason = F.when(F.col("status") == "failed", F.when(notes.contains(MARK_REJECTED), notes).otherwise(F.lit(DEFAULT_FAILURE_REASON)))
    return top.select(
        "id", "user_id", "status", F.col("rank").cast("int").alias("rank"),
        F.concat(notes, F.lit(NOTE_ANNOUNCED)).alias("new_notes"), reason.alias("reason"),
    )
