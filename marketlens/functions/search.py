"""Substring search by n-grams: look up rows that can contain a text, then verify them.

A text contains a pattern only if it contains every gram of it, so the
pattern's rarest gram leads to few rows. Many patterns meet many texts in
joins on grams, and an index stored by gram lets one search read a small part
of a large table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
INDEX_PARTS = 64


def _runs(text: Column, size: int | Column) -> Column:
    """All runs of ``size`` characters of ``text``, in order; none if it is shorter or null."""
    size = F.lit(size) if isinstance(size, int) else size
    places = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when((F.length(text) >= size) & (size > 0), F.transform(places, lambda at: text.substr(at, size)))


def contained(texts: DataFrame, key: str, text: str, patterns: DataFrame, pattern: str) -> DataFrame:
    """(pattern, key) for every text that contains a pattern, letter by letter.

    ``key`` is unique in ``texts``. Null and empty patterns are contained in
    nothing here. Patterns shorter than three characters use shorter grams.
    """
    rows = texts.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    none = F.array().cast("array<string>")
    grams = F.array_distinct(F.concat(*[F.coalesce(_runs(F.col("_text"), n), none) for n in range(1, GRAM + 1)]))
    found = rows.select("_key", F.explode(grams).alias("_gram"))
    wanted = patterns.select(F.col(pattern).alias("_pattern")).where("_pattern <> ''").distinct()
    own = _runs(F.col("_pattern"), F.least(F.length("_pattern"), F.lit(GRAM)))
    counts = found.groupBy("_gram").agg(F.count("*").alias("_times"))
    rarest = (
        wanted.select("_pattern", F.explode(F.array_distinct(own)).alias("_gram")).join(counts, "_gram", "left")
        .groupBy("_pattern").agg(F.min(F.struct(F.coalesce("_times", F.lit(0)).alias("times"), "_gram")).alias("_least"))
        .where("_least.times > 0").select("_pattern", F.col("_least._gram").alias("_gram"))
    )
    hits = rarest.join(found, "_gram").join(rows, "_key").where(F.col("_text").contains(F.col("_pattern")))
    return hits.select(F.col("_pattern").alias(pattern), F.col("_key").alias(key))


def _part(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(INDEX_PARTS)).cast("int")


def gram_index(rows: DataFrame, key: str, fields: Iterable[str]) -> DataFrame:
    """(part, gram, key): which rows have a run of three characters in one of ``fields``, in lower case.

    Written in folders by ``part`` and sorted by gram, a lookup opens one
    folder and skips most of it.
    """
    none = F.array().cast("array<string>")
    grams = F.array_distinct(F.concat(*[F.coalesce(_runs(F.lower(F.col(f)), GRAM), none) for f in fields]))
    exploded = rows.select(F.explode(grams).alias("gram"), key)
    return exploded.select(_part(F.col("gram")).alias("part"), "gram", key).repartition("part").sortWithinPartitions("part", "gram", key)


def indexed_rows(index: DataFrame, key: str, word: str) -> DataFrame | None:
    """The keys of rows that have all grams of ``word``; None if it is too short for the index."""
    word = word.lower()
    grams = sorted({word[k : k + GRAM] for k in range(len(word) - GRAM + 1)})
    if not grams:
        return None
    wanted = [r[0] for r in index.sparkSession.createDataFrame([(g,) for g in grams], "gram string").select(_part(F.col("gram"))).distinct().collect()]
    hits = index.where(F.col("part").isin(wanted) & F.col("gram").isin(grams))
    return hits.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") == len(grams)).select(key)
