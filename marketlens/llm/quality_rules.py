"""Quality verdicts for documents: plain text statistics, then a likelihood ratio of n-grams.

Two multinomials over hashed n-grams are counted, one from all documents and
one from documents that are known to be good. The logarithm of their ratio, summed over
a word's n-grams, says how much the trusted documents avoid such words. A
document's score is the mean of that over its words, where words that trusted
documents favour count as 0: good words don't make up for bad ones. N-grams
are taken from the bytes within a word, so inflected and compound forms count
as evidence too. The threshold is the score that all but a small share of the
trusted documents reach when each is scored without its own n-grams among the
trusted ones. It is applied to every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import Batches, WordRows, from_text, slices

GRAM = 7
#: N-grams end at this letter of a word at the earliest, or behind the word.
FIRST = 4
PAD = b"\x00" * (GRAM - 1)
BUCKET_BITS = 18
MIX = np.uint64(0x9E3779B97F4A7C15)
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
REPEAT = 5
#: Added to observed and expected counts, so that rare n-grams say little.
SHRINK = 5.0
#: Ids are looked up by a hash in this many bits before texts are shuffled.
ID_BITS = 2**25
#: Scores are compared at this many steps for each unit.
STEPS = 1000


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each n-gram of the words, and the number of its word. Short words have shorter ones."""
    codes = np.frombuffer(b"".join([b"%s%s\x01" % (PAD, w.lower()) for w in words]), np.uint8).astype(np.uint64)
    value = codes.copy()
    for n in range(1, GRAM):
        value[n:] |= codes[:-n] << np.uint64(8 * n)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    at = np.repeat(np.arange(len(words)), sizes)
    letter = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = (letter >= FIRST - 1) | (letter == sizes[at] - 1)
    places = (np.arange(len(at)) + len(PAD) * (at + 1))[ends]
    return ((value[places] * MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), at[ends]


def gram_counts(documents: DataFrame) -> np.ndarray:
    """How many n-grams of all the documents' words are in each bucket."""

    def run(batches: Batches) -> Batches:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for part in slices([_bytes(x) for x in batch.column("text").to_pylist()], 4_000_000):
                words = Counter(w for x in part for w in x.split())
                if words:
                    buckets, at = _grams(list(words))
                    counts += np.bincount(buckets, np.array(list(words.values()))[at], 2**BUCKET_BITS).astype(int)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "n"])

    out = np.zeros(2**BUCKET_BITS)
    for bucket, n in documents.select("text").mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def ratios(every: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logarithm of how much more often trusted documents use each bucket's n-grams than the corpus does."""
    return _log_ratio(every, good, good.sum() / max(every.sum(), 1.0))


def _log_ratio(every: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    return np.log((good + SHRINK) / (every * share + SHRINK))


def unseen_scores(trusted: DataFrame, every: np.ndarray, good: np.ndarray) -> DataFrame:
    """The ``ratio_score`` of each trusted document as if ``good`` had been counted from all others."""
    n_every, n_good = max(every.sum(), 1.0), good.sum()

    def score(text: str | None) -> float:
        words = Counter(_bytes(text).split())
        if not words:
            return 0.0
        times = np.array(list(words.values()))
        buckets, at = _grams(list(words))
        used, place = np.unique(buckets, return_inverse=True)
        own = np.bincount(place, times[at])
        ratio = _log_ratio(every[used], good[used] - own, (n_good - own.sum()) / n_every)
        return float(np.minimum(np.bincount(at, ratio[place], len(words)), 0.0) @ times / times.sum())

    def run(batches: Batches) -> Batches:
        for batch in batches:
            scores = [score(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64())], names=["ratio_score"])

    return trusted.select("text").mapInArrow(run, "ratio_score double")


def _repeated(words: list[bytes]) -> int:
    """How many words lie in runs of five words that the text has twice or more."""
    if len(words) <= REPEAT:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    runs = codes[: len(codes) - REPEAT + 1].copy()
    for k in range(1, REPEAT):
        runs = runs * MIX + codes[k : len(codes) - REPEAT + 1 + k]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + REPEAT, -1)
    return int((np.cumsum(edge) > 0).sum())


def _statistics(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), _repeated(words),
    )


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(documents: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``documents`` with ``text`` replaced by its statistics and ``ratio_score``, 0 for a text without words."""
    columns = dict.fromkeys(STATISTICS, pa.int64()) | {"ratio_score": pa.float64()}

    def features(words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros((0, 1))
        buckets, at = _grams(words)
        return np.minimum(np.bincount(at, ratio[buckets], len(words)), 0.0)[:, None]

    def start() -> Callable[[list], dict]:
        table = WordRows(features)

        def of(texts: list) -> dict:
            found, scores = [], []
            for part in slices([x or "" for x in texts]):
                words = [_bytes(x).split() for x in part]
                found += map(_statistics, part, words)
                scores.append(table.sums(words)[:, 0] / [max(1, len(x)) for x in words])
            made = dict(zip(STATISTICS, zip(*found, strict=True), strict=True)) if found else dict.fromkeys(STATISTICS, [])
            return made | {"ratio_score": np.concatenate(scores) if scores else []}

        return of

    return from_text(documents, columns, start)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is in ``ids``, which has each id once.

    A bitmap of hashed ids, whose size is bounded, first drops most other rows
    where they lie. So their texts aren't shuffled for the exact join.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    bitmap = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("one"))
    bitmap = bitmap.groupBy("word").agg(F.bit_or("one").alias("bits"))
    likely = docs.withColumn("word", word).join(F.broadcast(bitmap), "word").where(F.getbit("bits", bit) == 1)
    # An inner join, since Spark would move a semi join in front of the bitmap.
    return likely.select(*docs.columns).join(ids.hint("merge"), "doc_id")


def judge(documents: DataFrame, labels: DataFrame, lost: float = 0.01) -> DataFrame:
    """Per document: doc_id, the statistics, base_failed, ratio_score, threshold and kept.

    ``documents`` needs doc_id and text, ``labels`` doc_id, quality and toxic.
    Trusted documents have quality 1 and toxic 0. N-grams are counted in all
    documents and in all trusted ones, and all but the share ``lost`` of the
    trusted ones reach the threshold.

    ``base_failed``: fewer than 10 words, or more than a fifth of them in
    repeated runs; so a null or empty text fails. Without trusted documents
    the statistics alone decide. Repeated rows are judged alike.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    trusted = with_ids(docs, good)
    every, of_trusted = gram_counts(docs), gram_counts(trusted)
    ratio = ratios(every, of_trusted)
    other = unseen_scores(trusted, every, of_trusted)
    steps = other.groupBy(F.floor(F.col("ratio_score") * STEPS).alias("step")).count().orderBy("step").collect()
    below, threshold = 0, float("-inf")
    for step, n in steps:
        if below <= lost * sum(r[1] for r in steps):
            threshold = step / STEPS
        below += n
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure(docs, ratio).withColumn("base_failed", base_failed).withColumn("threshold", F.lit(threshold)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio_score") >= F.col("threshold"))
    )
