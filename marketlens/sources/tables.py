"""Declared schemas of the platform's tables and a reader that applies them.

Timestamps are stored as UTC wall-clock values without a zone, so they are read
as ``timestamp_ntz``; year, month and day then never depend on the session
time zone, and local times are derived explicitly with ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "listing": "seq bigint, ticker string, organ_name string, industry_name string, exchange string",
    "board": (
        "polled_at timestamp_ntz, "
        "listing struct<symbol:string, ceiling:double, floor:double, ref_price:double>, "
        "match struct<match_price:double, match_vol:double>"
    ),
    "daily_bars": (
        "symbol string, time string, open double, high double, low double, close double, "
        "volume double, fetched_at timestamp_ntz"
    ),
    "history_messages": "seq bigint, topic string, msg_key binary, value binary, published_at timestamp_ntz",
    "users": (
        "user_id bigint, username string, email string, first_name string, last_name string, "
        "phone string, address string, gender string, external_id string, picture_url string, "
        "is_staff boolean, is_active boolean, date_joined timestamp_ntz"
    ),
    "portfolios": (
        "portfolio_id bigint, user_id bigint, name string, description string, investment_goal string, "
        "target_value decimal(15,2), risk_tolerance string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "assets": (
        "symbol string, name string, type string, sector string, description string, "
        "current_price decimal(15,2), last_updated timestamp_ntz"
    ),
    "trades": (
        "trade_id bigint, portfolio_id bigint, symbol string, side string, quantity int, "
        "price decimal(15,2), total_amount decimal(15,2), traded_at timestamp_ntz, notes string"
    ),
    "order_requests": (
        "seq bigint, user_id bigint, portfolio_id bigint, symbol string, side string, quantity int, "
        "price decimal(15,2), trade_date string"
    ),
    "bank_accounts": (
        "account_id bigint, user_id bigint, bank_name string, other_bank_name string, account_name string, "
        "account_number string, branch string, is_default boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "wallet_txns": (
        "id bigint, user_id bigint, type string, amount decimal(15,2), fee decimal(15,2), "
        "net_amount decimal(15,2), status string, account_id bigint, payment_method string, "
        "transaction_id string, reference_id string, notes string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, completed_at timestamp_ntz"
    ),
    "bank_statement": "seq bigint, description string, amount decimal(15,2), posted_at timestamp_ntz",
    "login_profiles": (
        "seq bigint, external_id string, email string, given_name string, family_name string, picture string, "
        "signed_in_at timestamp_ntz"
    ),
    "chat_messages": "message_id bigint, user_id bigint, sent_at timestamp_ntz, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no footer inference, pruning and pushdown intact)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream.

    ``path`` is a landing directory, a single Parquet file or a glob. A single
    file is turned into a glob so the file source can list it.
    """
    src = path if ("*" in path or not path.endswith(".parquet")) else path + "*"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(src)
