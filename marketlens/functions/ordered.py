"""Running totals and row numbers per key that stay balanced when one key is huge.

A window partitioned only by the key sends all of a key's rows to one task; an
account holding a third of the ledger would then run in a single task. Here
the order is split into time buckets: a window numbers or sums rows inside each
``(key, bucket)``, a second window over the per-bucket totals (one row per key
and bucket, bounded by the calendar, not by the data) gives each bucket its
offset, and a join adds the two. The big side is shuffled once, on
``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_prefix(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    newest_first: bool,
    value: str | None,
    out: str,
) -> DataFrame:
    """Adds ``out``: the running sum of ``value`` (or the row number when ``value`` is None) per key.

    ``order`` is the full row order within a key; ``bucket`` is a coarse,
    monotone function of its leading column (for instance the hour of a
    timestamp) and ``newest_first`` states whether ``order`` is descending in
    it. Rows of a key are counted in ``order`` across all its buckets.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tmp = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if value is None:
        local = F.row_number().over(local_w).cast("bigint")
    else:
        local = F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_local = tmp.withColumn("_local", local)

    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    totals = with_local.groupBy(*keys, "_bucket").agg(measure.alias("_bt"))
    bucket_order = F.col("_bucket").desc() if newest_first else F.col("_bucket").asc()
    offset_w = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0) if value is None else F.lit(0).cast(with_local.schema["_local"].dataType)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_bt").over(offset_w), zero).alias("_off"),
    )
    return (
        _join_on_keys(with_local, offsets, keys)
        .withColumn(out, F.col("_off") + F.col("_local"))
        .drop("_bucket", "_local", "_off")
    )


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``left`` with ``right``'s ``_o_``-prefixed key and bucket columns, null-safe on keys."""
    cond = [left[k].eqNullSafe(right[f"_o_{k}"]) for k in keys] + [left["_bucket"] == right["_o_bucket"]]
    joined = left.join(right, cond)
    return joined.drop(*[f"_o_{k}" for k in keys], "_o_bucket")


def bucketed_previous(
    df: DataFrame, key: Sequence[str], time_col: str, tiebreak: str, bucket: Column, out: str
) -> DataFrame:
    """Adds ``out``: the ``time_col`` of the previous row of the same key in (time, tiebreak) order.

    Inside a ``(key, bucket)`` a window gives the previous row; the first row of
    a bucket takes the latest time of the key's nearest earlier bucket, found
    in a table with one row per key and bucket. No window spans a whole key.
    """
    keys = list(key)
    tmp = df.withColumn("_bucket", bucket)
    local = F.lag(time_col).over(Window.partitionBy(*keys, "_bucket").orderBy(time_col, tiebreak))
    with_local = tmp.withColumn("_prev_local", local)
    last = with_local.groupBy(*keys, "_bucket").agg(F.max(time_col).alias("_last"))
    prev_bucket = last.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_bucket").alias("_o_bucket"),
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_prev_bucket"),
    )
    joined = _join_on_keys(with_local, prev_bucket, keys)
    return joined.withColumn(out, F.coalesce(F.col("_prev_local"), F.col("_prev_bucket"))).drop(
        "_bucket", "_prev_local", "_prev_bucket"
    )


def split_at_first(df: DataFrame, key: str, order: Sequence[str], broken: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` in two: each key's rows before its first ``broken`` one in ``order``, and that row with all behind it.

    The table joined for this has one row for each key that has a broken row.
    """
    place = F.struct(*order)
    first = df.where(broken).groupBy(F.col(key).alias("_broken_key")).agg(F.min(place).alias("_first"))
    placed = df.join(first, F.col(key).eqNullSafe(F.col("_broken_key")), "left")
    before = F.col("_first").isNull() | (place < F.col("_first"))
    return tuple(placed.where(part).drop("_broken_key", "_first") for part in (before, ~before))
