"""Near-duplicate documents by an exact Jaccard join over word shingles.

Two documents link when the shingles they share are at least ``share`` percent
of all that either has. The join finds every such link's component without
comparing all pairs:

1. Shingles are dealt out by hash, packed in blocks, and counted. A document
   gets back only the shingles that another one has too. With fewer of them
   than ``share`` percent of its own size it can't link, and most documents
   end here.
2. The others order their shingles from rare to frequent. Two documents that
   link have a common shingle within a short prefix of this order.
3. Documents with the same size and prefix form a group, and groups stand for
   their members while candidates are sought.
4. Where a shingle brings groups together, their members are verified against
   the one closest to the others. What is then still apart is verified pair
   by pair, except within a component, where another link would add nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.components import components
from marketlens.functions.durable import cut
from marketlens.llm.common import Batches, WordRows, slices

WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
NO_ID = 2**63 - 1
PART_CHARS, CHUNK_CHARS = 12_000_000, 8_000_000
PACKED = "part int, chunk bigint, tokens binary, docs binary, ids binary, sizes binary"
COUNTED = "part int, chunk bigint, tokens binary, docs binary, levels binary, ids binary, sizes binary"
SETS = "doc_id bigint, n bigint, own bigint, tokens binary, prefix array<bigint>"


def _word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[:, None]


def shingle_sets(texts: list[str], codes: WordRows) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes: of five words, or of the whole text if it has fewer."""
    words = [x.encode("utf-8", "surrogatepass").lower().split() for x in texts]
    every = codes.of([w for x in words for w in x])[:, 0] if any(words) else np.zeros(0, np.uint64)
    sets, at = [], 0
    for x in words:
        own = every[at : at + len(x)]
        at += len(x)
        n = min(WORDS, len(x))
        value = np.full(len(x) - n + 1 if x else 0, n, np.uint64)
        for k in range(n):
            value = (value ^ own[k : k + len(value)]) * MIX
            value ^= value >> np.uint64(29)
        sets.append(np.unique(value))
    return sets


def _pack(parts: int) -> Callable[[Batches], Batches]:
    """Shingles of a batch of documents, one row for each part of the hash range, and one row for the documents."""

    names, types = ["part", "chunk", "tokens", "docs", "ids", "sizes"], [pa.int32(), pa.int64(), *[pa.binary()] * 4]

    def rows(chunk: int, ids: np.ndarray, texts: list[str], codes: WordRows) -> list[tuple]:
        sets = [x for part in slices(texts) for x in shingle_sets(part, codes)]
        sizes = np.array([len(x) for x in sets], np.int64)
        tokens = np.concatenate(sets)
        docs = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
        part = ((tokens >> np.uint64(32)) % np.uint64(parts)).astype(np.uint32)
        order = np.argsort(part, kind="stable")
        low, docs = (tokens & LOW).astype(np.uint32)[order], docs[order]
        used, begin = np.unique(part[order], return_index=True)
        end = np.append(begin[1:], len(low))
        packed = [
            (int(p), chunk, low[a:b].tobytes(), docs[a:b].tobytes(), b"", b"")
            for p, a, b in zip(used, begin, end, strict=False)
        ]
        return [*packed, (-1 - chunk % parts, chunk, b"", b"", ids.tobytes(), sizes.tobytes())]

    def run(batches: Batches) -> Batches:
        codes = WordRows(_word_codes, 500_000)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, at = np.array(batch.column("doc_id").fill_null(NO_ID), np.int64), 0
            for texts in slices([x or "" for x in batch.column("text").to_pylist()], CHUNK_CHARS):
                packed = rows(chunk, ids[at : at + len(texts)], texts, codes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*packed, strict=True), types, strict=True)], names
                )
                chunk, at = chunk + 1, at + len(texts)

    return run


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and the length of each array."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate(parts), np.array([len(x) for x in parts])


def _count(part: pa.Table) -> pa.Table:
    """Keeps the shingles of one part of the hash range that two documents or more have, with their frequency."""
    if part.column("part")[0].as_py() < 0:
        return part.append_column("levels", pa.array([b""] * len(part), pa.binary())).select(
            ["part", "chunk", "tokens", "docs", "levels", "ids", "sizes"]
        )
    tokens, lengths = _joined(part.column("tokens"), np.uint32)
    docs, _ = _joined(part.column("docs"), np.uint32)
    order = np.argsort(tokens, kind="stable")
    first = np.flatnonzero(np.diff(tokens[order], prepend=tokens[order][:1] + 1))
    n = np.empty(len(tokens), np.int64)
    n[order] = np.repeat(np.diff(first, append=len(tokens)), np.diff(first, append=len(tokens)))
    level = np.minimum(8 * np.log2(n), 255).astype(np.uint8)
    rows, at = [], 0
    for chunk, length in zip(part.column("chunk").to_pylist(), lengths, strict=True):
        here = slice(at, at + length)
        shared = n[here] > 1
        at += length
        if shared.any():
            rows.append((chunk, tokens[here][shared].tobytes(), docs[here][shared].tobytes(), level[here][shared].tobytes()))
    chunks, *packed = zip(*rows, strict=True) if rows else ((), (), (), ())
    names = ["part", "chunk", "tokens", "docs", "levels", "ids", "sizes"]
    none = pa.array([b""] * len(rows), pa.binary())
    number = pa.array([part.column("part")[0].as_py()] * len(rows), pa.int32())
    return pa.table([number, pa.array(chunks, pa.int64()), *(pa.array(x, pa.binary()) for x in packed), none, none], names)


def _assemble(share: int) -> Callable[[pa.Table], pa.Table]:
    """Puts together the shared shingles of each document of a batch, from rare to frequent."""

    def run(rows: pa.Table) -> pa.Table:
        ids, _ = _joined(rows.column("ids"), np.int64)
        sizes, _ = _joined(rows.column("sizes"), np.int64)
        low, lengths = _joined(rows.column("tokens"), np.uint32)
        docs, _ = _joined(rows.column("docs"), np.uint32)
        level, _ = _joined(rows.column("levels"), np.uint8)
        part = np.repeat(np.array(rows.column("part").to_pylist(), np.int64), lengths)
        tokens = (part << 32) | low
        order = np.lexsort((tokens, level, docs))
        tokens = tokens[order]
        shared = np.bincount(docs, minlength=len(ids))
        ends = np.cumsum(shared)
        least = -(-share * sizes // 100)
        can = (sizes > 0) & (shared >= least)
        out_tokens, out_prefix = [None] * len(ids), [None] * len(ids)
        for k in np.flatnonzero(can):
            own = tokens[ends[k] - shared[k] : ends[k]]
            out_tokens[k], out_prefix[k] = own.tobytes(), own[: shared[k] - least[k] + 1]
        return pa.table(
            [pa.array(ids), pa.array(sizes), pa.array(sizes - shared), pa.array(out_tokens, pa.binary()),
             pa.array(out_prefix, pa.list_(pa.int64()))], ["doc_id", "n", "own", "tokens", "prefix"],
        )

    return run


def shared_shingles(documents: DataFrame, share: int) -> DataFrame:
    """Per document: its size n, how many shingles are its own alone, and if it can link at all its shared ones."""
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    packed = docs.mapInArrow(_pack(max(32, chars // PART_CHARS)), PACKED)
    return packed.groupBy("part").applyInArrow(_count, COUNTED).groupBy("chunk").applyInArrow(_assemble(share), SETS)


def _verified(pairs: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that link."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("t_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("t_b"))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            linked = []
            for n_a, t_a, n_b, t_b in zip(*(batch.column(c) for c in ("n_a", "t_a", "n_b", "t_b")), strict=True):
                both = len(np.intersect1d(
                    np.frombuffer(t_a.as_buffer(), np.int64), np.frombuffer(t_b.as_buffer(), np.int64), assume_unique=True
                ))
                linked.append(100 * both >= share * (n_a.as_py() + n_b.as_py() - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(one, "a").join(two, "b").mapInArrow(run, "a bigint, b bigint")


def _may_link(share: int, left: str, right: str) -> Column:
    """Whether two documents can link whose first common shingle has, counting itself, ``rest`` shared ones behind it.

    Where the shingle isn't their first common one this may refuse the pair,
    which then passes at the first.
    """
    both = F.least(f"{left}.rest", f"{right}.rest")
    return 100 * both >= share * (F.col(f"{left}.n") + F.col(f"{right}.n") - both)


def _by_shingle(rows: DataFrame, *kept: str) -> DataFrame:
    """A row for each shingle of the prefixes, with ``side``: the size, and how many shared shingles come from it on."""
    rest = F.col("n") - F.col("own") - F.col("at")
    return rows.select(*kept, "n", "own", F.posexplode("prefix").alias("at", "token")).select(
        *kept, "token", F.struct("n", rest.alias("rest")).alias("side")
    )


def _candidates(reps: DataFrame, share: int) -> DataFrame:
    """Pairs of each document with the one at the centre of each shingle's groups, and of its own group."""
    reps = reps.withColumn("group", F.xxhash64("n", "own", "prefix"))
    groups = reps.groupBy("n", "own", "prefix", "group").agg(F.min("doc_id").alias("leader"))
    runs = _by_shingle(groups, "own", "leader", "group")
    centre = runs.groupBy("token").agg(F.min(F.struct("own", "leader", "side")).alias("c"), F.count("*").alias("groups"))
    near = runs.join(centre.where("groups > 1"), "token").withColumn("other", F.col("c.side"))
    near = near.where(_may_link(share, "side", "other")).select("group", F.col("c.leader").alias("b"))
    within = groups.select("group", F.col("leader").alias("b"))
    pairs = reps.select("group", F.col("doc_id").alias("a")).join(near.unionByName(within).distinct(), "group")
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _still_apart(reps: DataFrame, found: DataFrame, tried: DataFrame, share: int) -> DataFrame:
    """Pairs that may link, are in different components and were not yet tried.

    A shingle's largest component is compared with the others only, never with itself.
    """
    placed = reps.join(found, F.col("doc_id") == F.col("node"), "left")
    placed = _by_shingle(placed.withColumn("component", F.coalesce("component", "doc_id")), "doc_id", "component")
    parts = placed.groupBy("token", "component").agg(F.count("*").alias("members"))
    main = parts.groupBy("token").agg(F.max(F.struct("members", "component")).alias("main"), F.count("*").alias("parts"))
    several = cut(placed.join(main.where("parts > 1"), "token"))
    rest = several.where(F.col("component") != F.col("main.component")).select(
        "token", F.col("doc_id").alias("a"), F.col("component").alias("part"), F.col("side").alias("other")
    )
    pairs = rest.join(several, "token").where((F.col("component") != F.col("part")) & _may_link(share, "side", "other"))
    pairs = pairs.select(F.greatest("a", "doc_id").alias("a"), F.least("a", "doc_id").alias("b")).distinct()
    return pairs.join(tried, ["a", "b"], "left_anti")


def near_duplicates(documents: DataFrame, share: int = 80) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Needs doc_id and text; words are compared with A-Z in lower case. A null
    text or one without words has no shingles and links with nothing.
    Documents with the same shingles are one from the second step on, however
    many there are. Rows without a doc_id come last in the order of ids.
    """
    every = cut(shared_shingles(documents, share))
    linkable = every.where("tokens is not null")
    same = F.xxhash64("n", "tokens"), F.hash("tokens")
    keyed = linkable.where("own = 0").select("doc_id", same[0].alias("k1"), same[1].alias("k2"))
    firsts = keyed.groupBy("k1", "k2").agg(F.min("doc_id").alias("first"))
    copies = keyed.join(firsts, ["k1", "k2"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a > b")
    reps = cut(linkable.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti").dropDuplicates(["doc_id"]))
    pairs = cut(_candidates(reps, share))
    links = cut(_verified(pairs, reps, share))
    more = _verified(_still_apart(reps, components(links), pairs, share), reps, share)
    found = components(links.unionByName(more).unionByName(copies))
    return every.join(found, F.col("doc_id") == F.col("node"), "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component", "doc_id"), F.lit(NO_ID)).alias("component_id"),
    )
