"""Accounts: default payout accounts, account deletion, login identity resolution and people with several accounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.components import components


def _ids(spark, ids: DataFrame | Iterable[int], col: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias(col)).distinct()
    return spark.createDataFrame([(int(i),) for i in set(ids)], f"{col} bigint")


def default_bank_accounts(accounts: DataFrame) -> DataFrame:
    """At most one default per user (the flagged row updated last, ties: larger id) and list order.

    list_rank numbers a user's accounts from 1: the default first, then newest
    created, ties by larger id. A user's accounts are few, so a per-user
    window is safe.
    """
    by_user = Window.partitionBy("user_id")
    flagged = F.when(F.col("is_default"), F.struct("updated_at", "account_id"))
    chosen = F.max(flagged).over(by_user)
    d = accounts.withColumn("_chosen", chosen["account_id"])
    d = d.withColumn("is_default", F.coalesce(F.col("account_id") == F.col("_chosen"), F.lit(False)))
    order = Window.partitionBy("user_id").orderBy(F.col("is_default").desc(), F.col("created_at").desc(), F.col("account_id").desc())
    return d.select("account_id", "user_id", "is_default", F.row_number().over(order).cast("int").alias("list_rank"))


def delete_bank_accounts(accounts: DataFrame, wallet_txns: DataFrame, ids: DataFrame | Iterable[int]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deletes requested accounts unless a pending wallet row uses them.

    Returns ``(outcomes, accounts_after, wallet_txns_after)``. Outcomes per
    requested id: not_found, refused or deleted. Wallet rows that referenced a
    deleted account get a null account_id; no other account becomes default.
    """
    req = _ids(accounts.sparkSession, ids, "account_id")
    in_use = wallet_txns.where(F.col("status") == "pending").select("account_id").where(F.col("account_id").isNotNull()).distinct().withColumn("_used", F.lit(True))
    j = req.join(accounts.select("account_id", "user_id", F.lit(True).alias("_found")), "account_id", "left").join(in_use, "account_id", "left")
    outcome = (
        F.when(F.col("_found").isNull(), F.lit("not_found"))
        .when(F.coalesce("_used", F.lit(False)), F.lit("refused"))
        .otherwise(F.lit("deleted"))
    )
    outcomes = j.select("account_id", "user_id", outcome.alias("outcome"))
    deleted = outcomes.where(F.col("outcome") == "deleted").select(F.col("account_id").alias("_del"))
    accounts_after = accounts.join(deleted, accounts["account_id"] == deleted["_del"], "left_anti")
    w = wallet_txns.join(deleted, wallet_txns["account_id"] == deleted["_del"], "left")
    txns_after = w.withColumn("account_id", F.when(F.col("_del").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("account_id"))).drop("_del")
    return outcomes, accounts_after, txns_after.select(*wallet_txns.columns)


def _filled(text: str) -> Column:
    """The trimmed text, or null when there is none."""
    return F.nullif(F.trim(F.col(text)), F.lit(""))


def resolve_users(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolves login profiles to users in sign-in order: external id, else email, else a new user.

    Profiles: seq, external_id, email, given_name, family_name, picture. What
    an external id resolves to is settled by its first profile: the user who
    has the id, else the one with that mailbox (ignoring case and surrounding
    spaces; the lowest id wins), else the new user made for the first newcomer
    with that mailbox. A newcomer without a mailbox is a user of their own.
    New ids follow the largest one by the first profile's seq. A new user is
    named after the mailbox, with the user id behind it when the name is taken.
    Names and picture that a profile gives replace the stored ones. Output per
    profile: seq, user_id, matched_by, username, email, first_name, last_name,
    picture_url, external_id.
    """
    mail = F.lower(_filled("email"))
    firsts = profiles.groupBy("external_id").agg(F.min_by(F.struct("seq", "email"), "seq").alias("f")).select("external_id", "f.*")
    by_id = users.where("external_id <> ''").groupBy("external_id").agg(F.min("user_id").alias("_by_id"))
    by_mail = users.groupBy(mail.alias("_mail")).agg(F.min("user_id").alias("_by_mail")).where("_mail is not null")
    found = firsts.withColumn("_mail", mail).join(by_id, "external_id", "left").join(by_mail, "_mail", "left")
    new = found.where("_by_id is null and _by_mail is null")
    makers = new.groupBy(F.coalesce("_mail", F.concat(F.lit("/"), "external_id")).alias("_who")).agg(
        F.min("seq").alias("_made_by"), F.min_by("email", "seq").alias("_new_mail")
    )
    taken = users.select(F.col("username").alias("_base"), F.lit(True).alias("_taken")).distinct()
    top = users.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("_max"))
    base = F.coalesce(F.substring_index(_filled("_new_mail"), "@", 1), F.lit("user"))
    same_name = Window.partitionBy("_base").orderBy("_made_by")
    makers = makers.withColumn("_base", base).join(taken, "_base", "left").crossJoin(F.broadcast(top)).select(
        "_who", "_made_by", F.trim("_new_mail").alias("_new_mail"), (F.col("_max") + F.col("_made_by")).alias("_new_id"),
        F.when(F.col("_taken").isNull() & (F.row_number().over(same_name) == 1), F.col("_base"))
        .otherwise(F.concat("_base", (F.col("_max") + F.col("_made_by")).cast("string"))).alias("_new_name"),
    )
    who = F.when(F.col("_by_id").isNull() & F.col("_by_mail").isNull(), F.coalesce("_mail", F.concat(F.lit("/"), "external_id")))
    settled = found.withColumn("_who", who).join(makers, "_who", "left").select(
        "external_id", F.col("seq").alias("_first"), "_by_id", "_made_by", "_new_mail", "_new_name",
        F.coalesce("_by_id", "_by_mail", "_new_id").cast("bigint").alias("user_id"),
    )
    stored = users.select("user_id", F.col("username").alias("_name"), F.col("email").alias("_email"), F.col("first_name").alias("_fn"),
                          F.col("last_name").alias("_ln"), F.col("picture_url").alias("_pic"))
    out = profiles.join(settled, "external_id").join(stored, "user_id", "left")
    matched = F.when(F.col("seq") == F.col("_made_by"), "created").when(
        F.col("_by_id").isNotNull() | (F.col("seq") > F.col("_first")), "external_id"
    ).otherwise("email")
    return out.select(
        "seq", "user_id", matched.alias("matched_by"), F.coalesce("_name", "_new_name").alias("username"),
        F.coalesce("_email", "_new_mail", F.lit("")).alias("email"),
        *[F.coalesce(_filled(given), old, F.lit("")).alias(name) for given, old, name in (
            ("given_name", "_fn", "first_name"), ("family_name", "_ln", "last_name"), ("picture", "_pic", "picture_url"))],
        "external_id",
    )


def new_wallets(resolved: DataFrame, as_of) -> DataFrame:
    """An empty wallet for every user created by :func:`resolve_users`."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    return resolved.where(F.col("matched_by") == "created").select(
        "user_id", F.lit(0).cast("decimal(15,2)").alias("balance"), stamp.alias("created_at"), stamp.alias("last_updated")
    )


def duplicate_accounts(users: DataFrame, bank_accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """People with several accounts: user_id, person_id (their smallest user id) and their number of accounts.

    Users and sign-ins belong together when they share a mailbox or login id,
    users also when they share a phone number or payout account, directly or
    through others. Every such value is a node that its users are linked to,
    and a sign-in links its mailbox to its login id, so a value shared by very
    many users costs one link for each of them. Values that only one row has
    are left out, as they link nothing.
    """
    def named(kind: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(f"{kind} "), value))

    def digits(column: str) -> Column:
        return F.regexp_replace(column, "[^0-9]", "")

    mail = named("mail", F.regexp_replace(F.lower("email"), r"(?U)^\s+|\s+$", ""))
    login = named("login", F.col("external_id"))
    account = F.when(F.col("bank_name") != "", F.concat(named("account", digits("account_number")), F.lit(" "), F.col("bank_name")))
    own = users.select("user_id", F.explode(F.array(mail, login, named("phone", digits("phone")))).alias("value"))
    paid = bank_accounts.join(users, "user_id", "left_semi").select("user_id", account.alias("value"))
    owned = own.unionByName(paid).where("value is not null").distinct()
    signed = profiles.select(mail.alias("a"), login.alias("b")).where("a is not null and b is not null").distinct()
    uses = owned.select("value").unionAll(signed.select("a")).unionAll(signed.select("b"))
    shared = uses.groupBy("value").count().where("count > 1")
    owned = owned.join(shared, "value", "left_semi").select(F.concat(F.lit("user "), "user_id").alias("a"), F.col("value").alias("b"))
    found = components(owned.unionByName(signed))
    node = F.concat(F.lit("user "), "user_id")
    # The least node of a component is a value and never a user, as "user" sorts behind all their names.
    placed = users.select("user_id", node.alias("node")).join(found, "node").select("user_id", "component")
    people = placed.groupBy("component").agg(F.min("user_id").alias("person_id"), F.count("*").alias("accounts")).where("accounts > 1")
    return placed.join(people, "component").select("user_id", "person_id", "accounts")
