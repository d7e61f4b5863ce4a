"""Removes boilerplate lines: lines that occur on many distinct sites.

Counting rows would punish a site that repeats itself, and counting distinct
sites exactly for every line of a crawl would shuffle every pair of line and
site. Instead each line's hash carries a HyperLogLog sketch of its sites,
which tasks build and merge by plain aggregation. A sketch settles all lines
that are clearly above or below the threshold; the few whose estimate is near
it get an exact distinct count.

One document keeps each such line, the one with the smallest doc_id, so no
text is lost to the corpus as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.durable import cut
from marketlens.llm.common import free_name

LG_K = 9
#: Relative error of an estimate that a sketch of 2**LG_K registers stays within, save for one line in many thousands.
ERROR = 4 * 1.04 / 2 ** (LG_K / 2)


def _plain(line: Column) -> Column:
    """A line in lower case with single spaces."""
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def _key(line: Column) -> Column:
    return F.xxhash64(_plain(line))


def _has_text(line: Column) -> Column:
    return line.rlike(r"\S")


def boilerplate_lines(documents: DataFrame, site: str = "source", min_sites: int = 5, min_chars: int = 20) -> DataFrame:
    """Hashes of the lines on many distinct sites, each with its ``owner``, the smallest doc_id.

    Many are ``min_sites``. Lines shorter than ``min_chars`` repeat by chance
    more easily and need more sites in proportion: twice as many at half the
    length. Blank lines are left out. Rows without a site count for no site.
    """
    lines = documents.select("doc_id", F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(_has_text(F.col("line")) & F.col("site").isNotNull())
    lines = lines.select("doc_id", F.col("site").cast("string").alias("site"), _plain(F.col("line")).alias("plain"))
    lines = lines.select("doc_id", "site", F.xxhash64("plain").alias("line"), F.length("plain").alias("chars"))
    needed = F.greatest(F.lit(min_sites), F.ceil(min_sites * min_chars / F.min("chars"))).alias("needed")
    spread = lines.groupBy("line").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("owner"), F.hll_sketch_agg("site", LG_K).alias("sites"), needed
    ).where(F.col("n") >= F.col("needed"))
    spread = cut(spread.select("line", "owner", "needed", F.hll_sketch_estimate("sites").alias("about")))
    low, high = F.col("needed") * (1 - ERROR) - 1, F.col("needed") * (1 + ERROR) + 1
    sure = spread.where(F.col("about") > high).select("line", "owner")
    near = spread.where(F.col("about").between(low, high)).select("line", "owner", "needed")
    exact = lines.join(near, "line").groupBy("line", "owner", "needed", "site").agg(F.lit(1).alias("one"))
    exact = exact.groupBy("line", "owner", "needed").agg(F.count("*").alias("n")).where(F.col("n") >= F.col("needed"))
    return sure.unionByName(exact.select("line", "owner"))


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = 5, min_chars: int = 20) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``, and n_lines and n_removed.

    Needs doc_id and text, and the column ``site``. A null text stays null
    with no lines. Repeated rows and rows with a shared doc_id are each
    treated alike. A document all of whose lines go keeps its row, with an
    empty text. Other columns stay; those named n_lines and n_removed are
    replaced.
    """
    counts = ("n_lines", "n_removed")
    documents = documents.select(*[c for c in documents.columns if c.lower() not in counts])
    flagged = boilerplate_lines(documents, site, min_sites, min_chars)
    lines = documents.where("text is not null").select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
    lines = lines.where(_has_text(F.col("text"))).select("doc_id", _key(F.col("text")).alias("line"))
    hits = lines.join(flagged, "line").where(~F.col("doc_id").eqNullSafe(F.col("owner")))
    marked_id, drop = free_name(documents, "marked_id"), free_name(documents, "drop")
    marked = hits.groupBy(F.col("doc_id").alias(marked_id)).agg(F.collect_set("line").alias(drop))
    joined = documents.join(marked, documents["doc_id"].eqNullSafe(marked[marked_id]), "left")
    every = F.split(documents["text"], "\n")
    kept = F.filter(every, lambda x: ~F.array_contains(drop, _key(x)))
    kept = F.when(F.col(drop).isNull(), every).otherwise(kept)
    return joined.select(
        *[F.array_join(kept, "\n").alias(c) if c.lower() == "text" else documents[c] for c in documents.columns],
        F.coalesce(F.size(every), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size(every) - F.size(kept), F.lit(0)).cast("bigint").alias("n_removed"),
    )
