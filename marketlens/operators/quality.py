"""Data-quality checks: each row is tagged with the codes of the form rules it breaks.

Codes appear in rule order; a clean row has an empty array. Text is trimmed
before it is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RISK_LEVELS = ("low", "medium", "high")
ASSET_TYPES = ("stock", "bond", "fund")
SIDES = ("buy", "sell")
PAYMENT_METHODS = ("bank_transfer", "momo", "vnpay", "other")
MAX_SYMBOL_LENGTH = 10
MIN_NAME_LENGTH = 3
MIN_DEPOSIT = 50000
MIN_WITHDRAWAL = 100000


def _codes(*rules: tuple[Column, str]) -> Column:
    """Array of the codes whose condition holds (a null condition does not hold), in order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in rules]))


def _not_in(col: Column, values) -> Column:
    return F.coalesce(~F.trim(col).isin(*values), F.lit(True))


def validate_portfolios(portfolios: DataFrame) -> DataFrame:
    """name_too_short, negative_target, unknown_risk."""
    errors = _codes(
        (F.coalesce(F.char_length(F.trim("name")), F.lit(0)) < MIN_NAME_LENGTH, "name_too_short"),
        (F.col("target_value") < 0, "negative_target"),
        (_not_in(F.col("risk_tolerance"), RISK_LEVELS), "unknown_risk"),
    )
    return portfolios.select("portfolio_id", errors.alias("errors"))


def validate_assets(assets: DataFrame) -> DataFrame:
    """duplicate_symbol (every repeated row), symbol_too_long, unknown_type."""
    sym = F.trim("symbol")
    counts = assets.groupBy(sym.alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    j = assets.join(counts, sym.eqNullSafe(F.col("_s")), "left")
    errors = _codes(
        (F.col("_n") > 1, "duplicate_symbol"),
        (F.char_length(sym) > MAX_SYMBOL_LENGTH, "symbol_too_long"),
        (_not_in(F.col("type"), ASSET_TYPES), "unknown_type"),
    )
    return j.select("symbol", errors.alias("errors"))


def validate_trades(trades: DataFrame) -> DataFrame:
    """bad_quantity, bad_price, unknown_side."""
    errors = _codes(
        (F.coalesce(F.col("quantity") <= 0, F.lit(True)), "bad_quantity"),
        (F.coalesce(F.col("price") <= 0, F.lit(True)), "bad_price"),
        (_not_in(F.col("side"), SIDES), "unknown_side"),
    )
    return trades.select("trade_id", errors.alias("errors"))


def validate_bank_accounts(accounts: DataFrame) -> DataFrame:
    """non_digit_number, missing_other_bank_name."""
    number = F.coalesce(F.trim("account_number"), F.lit(""))
    other = F.coalesce(F.trim("other_bank_name"), F.lit(""))
    errors = _codes(
        (~number.rlike("^[0-9]+$"), "non_digit_number"),
        ((F.trim("bank_name") == "other") & (other == ""), "missing_other_bank_name"),
    )
    return accounts.select("account_id", errors.alias("errors"))


def validate_wallet_requests(wallet_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """not_whole, below_minimum, unknown_method, missing_account, foreign_account."""
    own = accounts.select(F.col("account_id").alias("_aid"), F.col("user_id").alias("_auid"), F.lit(True).alias("_own"))
    j = wallet_txns.join(own, (F.col("account_id") == F.col("_aid")) & (F.col("user_id") == F.col("_auid")), "left")
    typ = F.trim("type")
    method = F.trim("payment_method")
    minimum = F.when(typ == "deposit", F.lit(MIN_DEPOSIT)).when(typ == "withdraw", F.lit(MIN_WITHDRAWAL))
    needs_account = (typ == "withdraw") | ((typ == "deposit") & (method == "bank_transfer"))
    errors = _codes(
        (F.col("amount") != F.floor("amount"), "not_whole"),
        (F.col("amount") < minimum, "below_minimum"),
        (_not_in(F.col("payment_method"), PAYMENT_METHODS), "unknown_method"),
        (needs_account & F.col("account_id").isNull(), "missing_account"),
        (F.col("account_id").isNotNull() & F.col("_own").isNull(), "foreign_account"),
    )
    return j.select("id", errors.alias("errors"))


def with_errors(tagged: DataFrame) -> DataFrame:
    """Only the rows that break at least one rule (the quarantine view)."""
    return tagged.where(F.size("errors") > 0)
