"""Benchmark decontamination: which words of a document repeat a benchmark's questions or answers.

Both sides are normalised alike: A-Z in lower case, and words made of digits,
letters and everything beyond ASCII. An item's windows are its runs of
``width`` consecutive words; a shorter item is one window. One Aho-Corasick
automaton holds all windows and passes over each document once, whatever the
number of items. Hits are mapped back to character offsets of the original
text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import from_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: By byte of UTF-8: A-Z to a-z, every other ASCII character outside 0-9 and a-z to a space.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
HIT = pa.struct([("word", pa.int32()), ("begin", pa.int32()), ("end", pa.int32())])


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text."""
    return text.encode("utf-8", "surrogatepass").translate(NORMAL).split()


def _automaton(items: list[tuple[int | None, str]], width: int) -> ahocorasick.Automaton | None:
    """Each key is a window with a space on both sides; its value is (words, ids of the items that have it)."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - width + 1) if words else 0):
            some = words[at : at + width]
            windows.setdefault(f" {b' '.join(some).decode('latin-1')} ", (len(some), set()))[1].add(item)
    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for window, value in windows.items():
        automaton.add_word(window, value)
    automaton.make_automaton()
    return automaton


def _scan(text: str, automaton: ahocorasick.Automaton | None) -> tuple[int, list[dict], list[int]]:
    """The number of words, the hit words with their place in the text, and the items found."""
    words = words_of(text)
    if not words or automaton is None:
        return len(words), [], []
    line = f" {b' '.join(words).decode('latin-1')} "
    hit, items, seen, at = set(), set(), 0, 0
    for end, (n, ids) in automaton.iter(line):
        seen += line.count(" ", at, end)
        at = end
        hit.update(range(seen - n, seen))
        items |= ids
    if not hit:
        return len(words), [], []
    places = [
        {"word": k, "begin": m.start(), "end": m.end()} for k, m in enumerate(WORD.finditer(_lower(text))) if k in hit
    ]
    return len(words), places, sorted(items - {None})


def _lower(text: str) -> str:
    """A-Z in lower case, everything else as it is, so that offsets stay."""
    return text.translate({c: c + 32 for c in range(65, 91)})


def _pass(documents: DataFrame, items: list[tuple[int | None, str]], width: int) -> DataFrame:
    """One pass over the documents with the automaton of ``items``, which each task builds once."""

    def start() -> Callable[[list], dict]:
        automaton = _automaton(items, width)

        def found(texts: list) -> dict:
            n_words, hits, ids = zip(*(_scan(x or "", automaton) for x in texts), strict=True) if texts else ((), (), ())
            return {"n_words": n_words, "hits": hits, "items": ids}

        return found

    return from_text(documents, {"n_words": pa.int64(), "hits": pa.list_(HIT), "items": pa.list_(pa.int64())}, start)


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, width: int = 13, block_chars: int = 20_000_000
) -> DataFrame:
    """Per document: doc_id, n_words, hits (word number, begin, end in the text) and items (ids found, ascending).

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text. Texts
    that are null or have no words have no windows and no hits. An item
    without an id still marks words but is not listed. Rows with a repeated
    doc_id each keep a row of their own.

    The automaton is built from benchmark texts held in memory. Their size is
    measured first: a benchmark of more than ``block_chars`` characters is
    dealt into blocks, each with an automaton and a pass over the documents
    of its own, and the hits of the passes are put together.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-size // block_chars) or 1
    if blocks == 1:
        return _pass(docs, [tuple(r) for r in items.collect()], width)
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    passes = [_pass(docs, [tuple(r) for r in items.where(dealt == b).collect()], width) for b in range(blocks)]
    every = passes[0]
    for one in passes[1:]:
        every = every.unionByName(one)
    merged = every.groupBy("doc_id", "row").agg(
        F.first("n_words").alias("n_words"), F.count("*").alias("times"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    copies = F.explode(F.sequence(F.lit(1), (F.col("times") / blocks).cast("int")))
    return merged.withColumn("copy", copies).select("doc_id", "n_words", "hits", "items")


def contamination(overlap: DataFrame, share: int = 20) -> DataFrame:
    """Adds n_hit, n_items and contaminated: some word is hit, and at least one in ``share`` of all words."""
    n_hit = F.size("hits").cast("bigint")
    return overlap.withColumns({
        "n_hit": n_hit, "n_items": F.size("items").cast("bigint"),
        "contaminated": (n_hit > 0) & (share * n_hit >= F.col("n_words")),
    })
