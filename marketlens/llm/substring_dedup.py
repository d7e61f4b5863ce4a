"""Removes passages that stand earlier in the corpus, byte for byte, by sorting suffixes.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
earlier, in a document with a smaller id or before it in the same one. Sorting
every suffix of a corpus takes many times its size, so suffixes are sorted one
bucket at a time, and only those that can repeat:

1. A sample of positions is chosen by content: the least hash of any
   ``GRAM`` bytes within each string. It is a difference cover in that two equal
   strings always have sample positions at the same distance from their
   starts. Unlike one made from residues it needs no common numbering, so
   texts can lie on different machines.
2. Samples are counted by hash. Only where one occurs again is the text around
   it sent to the others of its kind.
3. There, the suffixes that start at samples are ranked once. All other
   suffixes form one bucket for each distance to their sample. A bucket is
   sorted by the bytes before the sample, and ties are settled by the sample's
   rank, so no comparison runs through long repeats and memory is bounded by
   one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 100
GRAM = 50
SHIFTS = LENGTH - GRAM + 1
BASE = np.uint64(0x5851F42D4C957F2D)
MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE_BITS = 20
BLOCK_CHARS, PART_CHARS = 4_000_000, 12_000_000
NO_ID = 2**63 - 1
SAMPLES, AGAIN = "part int, block int, tokens binary", "part int, block int, again binary"
SEGMENTS = "part int, block int, at binary, before binary, after binary, ids binary, places binary, text binary, known binary"
REPEATS = "block int, at binary, repeats binary"
SPAN = pa.struct([("begin", pa.int64()), ("end", pa.int64())])


def _powers(n: int) -> np.ndarray:
    out = np.full(n, BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out)


POWERS = _powers(2**SLICE_BITS + 2 * LENGTH)
INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(len(POWERS) - 1, pow(int(BASE), -1, 2**64), np.uint64)])


def _hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes from each position on."""
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * INVERSES[: len(data)])]
    value = (sums[n:] - sums[:-n]) * POWERS[: len(data) - n + 1]
    value = (value ^ (value >> np.uint64(31))) * MIX
    return value ^ (value >> np.uint64(29))


class Block:
    """Documents that are handled together: their bytes end to end, ordered by id and text."""

    def __init__(self, rows: pa.Table):
        ids = [NO_ID if x is None else x for x in rows.column("doc_id").to_pylist()]
        texts = [(x or "").encode("utf-8", "surrogatepass") for x in rows.column("text").to_pylist()]
        order = sorted(range(len(ids)), key=lambda k: (ids[k], texts[k]))
        self.ids = np.array([ids[k] for k in order], np.int64)
        self.data = np.frombuffer(b"".join([texts[k] for k in order]), np.uint8)
        self.ends = np.cumsum([len(texts[k]) for k in order])
        self.starts = np.r_[0, self.ends[:-1]]

    def samples(self) -> tuple[np.ndarray, ...]:
        """Hash and position of each sample, and how far before it the strings that chose it start, at most and at least."""
        found = []
        count = np.maximum(self.ends - self.starts - LENGTH + 1, 0)
        valid = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(valid, self.starts[count > 0], 1)
        np.add.at(valid, (self.starts + count)[count > 0], -1)
        valid = np.cumsum(valid, dtype=np.int8) > 0
        for at in range(0, max(0, len(self.data) - LENGTH + 1), 2**SLICE_BITS):
            part = self.data[at : at + 2**SLICE_BITS + LENGTH - 1]
            hashes = _hashes(part, GRAM)
            places = np.arange(len(hashes), dtype=np.uint64)
            least = (hashes & ~np.uint64(2 ** (SLICE_BITS + 1) - 1)) | places
            width = 1
            while 2 * width <= SHIFTS:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[: width - SHIFTS or None], least[SHIFTS - width :])
            starts = np.flatnonzero(valid[at : at + len(least)])
            chosen = (least[starts] & np.uint64(2 ** (SLICE_BITS + 1) - 1)).astype(np.int64)
            first = np.flatnonzero(np.diff(chosen, prepend=-1))
            last = np.r_[first[1:], len(chosen)] - 1
            sample = chosen[first]
            found.append((hashes[sample], sample + at, sample - starts[first], sample - starts[last]))
        if not found:
            return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _table(schema: list[tuple[str, pa.DataType]], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.table([pa.array(x, t) for x, (_, t) in zip(columns, schema, strict=True)], [n for n, _ in schema])


def _fields(ddl: str) -> list[tuple[str, pa.DataType]]:
    return [(x.split()[0], pa.int32() if x.endswith("int") else pa.binary()) for x in ddl.split(", ")]


def _values(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in column] or [np.zeros(0, kind)])


def _by_part(part: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    used, first = np.unique(part[order], return_index=True)
    return list(zip(used.tolist(), np.split(order, first[1:]), strict=True)) if len(used) else []


def find_repeats(documents: DataFrame, blocks: int, parts: int) -> DataFrame:
    """Per block: positions of samples, and as bits the distances before them at which a repeated string starts."""

    def by_part(tokens: np.ndarray) -> list[tuple[int, np.ndarray]]:
        return _by_part(((tokens >> np.uint64(32)) % np.uint64(parts)).astype(np.int32))

    def sample(key: tuple, rows: pa.Table) -> pa.Table:
        tokens = Block(rows).samples()[0]
        low = (tokens & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return _table(_fields(SAMPLES), [(p, key[0].as_py(), low[k].tobytes()) for p, k in by_part(tokens)])

    def repeated(rows: pa.Table) -> pa.Table:
        """For each block, a bit for each of its samples in this part, in order: whether it occurs again."""
        ordered = np.sort(_values(rows.column("tokens"), np.uint32))
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        found = []
        for row in rows.to_pylist() if len(twice) else ():
            own = np.frombuffer(row["tokens"], np.uint32)
            again = twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own
            if again.any():
                found.append((row["part"], row["block"], np.packbits(again).tobytes()))
        return _table(_fields(AGAIN), found)

    def surround(key: tuple, docs: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(rows) or not len(docs):
            return _table(_fields(SEGMENTS), [])
        block = Block(docs)
        tokens, at, before, after = block.samples()
        own, part = dict(by_part(tokens)), np.full(len(at), -1)
        for p, bits in zip(rows.column("part").to_pylist(), rows.column("again").to_pylist(), strict=True):
            part[own[p][np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own[p])) > 0]] = p
        again = part >= 0
        part, at, before, after = part[again], at[again], before[again], after[again]
        text = block.data.tobytes()
        segments = [text[a - b : a - c + LENGTH] for a, b, c in zip(at.tolist(), before.tolist(), after.tolist(), strict=True)]
        seen: set = set()
        new = np.array([not (x in seen or seen.add(x)) for x in zip(segments, before.tolist(), strict=True)], bool)
        doc = np.searchsorted(block.ends, at, side="right")
        found = []
        for p, k in _by_part(np.where(new, part, -1 - key[0].as_py())):
            packed = [at[k].astype(np.uint32), before[k].astype(np.uint8), after[k].astype(np.uint8)]
            if p >= 0:
                packed += [block.ids[doc[k]], at[k] - block.starts[doc[k]]]
                found.append((p, key[0].as_py(), *(x.tobytes() for x in packed), b"".join([segments[i] for i in k]), b""))
            else:
                found.append((p, key[0].as_py(), *(x.tobytes() for x in packed), b"", b"", b"", b"1"))
        return _table(_fields(SEGMENTS), found)

    def sort(rows: pa.Table) -> pa.Table:
        before, after = (_values(rows.column(n), np.uint8).astype(np.int64) for n in ("before", "after"))
        if rows.column("part")[0].as_py() < 0:
            repeats = _bits(before, after)
        else:
            text = np.frombuffer(b"".join(rows.column("text").to_pylist()), np.uint8)
            ids, places = _values(rows.column("ids"), np.int64), _values(rows.column("places"), np.int64)
            repeats = sort_suffixes(text, before, after, np.lexsort((places, ids)))
        found, begin = [], 0
        for block, at in zip(rows.column("block").to_pylist(), rows.column("at").to_pylist(), strict=True):
            own = repeats[begin : begin + len(at) // 4]
            begin += len(own)
            hit = own > 0
            if hit.any():
                found.append((block, np.frombuffer(at, np.uint32)[hit].tobytes(), own[hit].tobytes()))
        return _table(_fields(REPEATS), found)

    samples = documents.groupBy("block").applyInArrow(sample, SAMPLES)
    again = samples.groupBy("part").applyInArrow(repeated, AGAIN)
    segments = documents.groupBy("block").cogroup(again.groupBy("block")).applyInArrow(surround, SEGMENTS)
    return segments.groupBy("part").applyInArrow(sort, REPEATS)


def _bits(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Bits ``after`` to ``before``."""
    one = np.uint64(1)
    return (one << (before + 1).astype(np.uint64)) - (one << after.astype(np.uint64))


def sort_suffixes(text: np.ndarray, before: np.ndarray, after: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each sample, as bits, the distances at which an equal string starts earlier in ``order``.

    ``text`` holds, end to end, what the strings of each sample cover:
    ``before`` bytes, then the sample, up to ``LENGTH - after`` bytes on.
    """
    sizes = before - after + LENGTH
    sample = (np.cumsum(sizes) - sizes + before)[order]
    before, after = before[order], after[order]
    padded = np.r_[text, np.zeros(LENGTH, np.uint8)]
    right = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[sample]
    right = right * (np.arange(LENGTH) < (LENGTH - after)[:, None])
    by_text = np.argsort(np.ascontiguousarray(right).view(f"S{LENGTH}")[:, 0], kind="stable")
    differ = right[by_text[1:]] != right[by_text[:-1]]
    common = np.r_[0, np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)]
    rank, left = np.empty(len(sample), np.uint64), np.zeros(len(sample), np.uint64)
    repeats = np.zeros(len(sample), np.uint64)
    for distance in range(SHIFTS):
        if distance:
            left = (left + text[np.maximum(sample - distance, 0)] + np.uint64(1)) * MIX
            left ^= left >> np.uint64(32)
        rank[by_text] = np.cumsum(common < LENGTH - distance)
        bucket = np.flatnonzero((after <= distance) & (distance <= before))
        if len(bucket) > 1:
            _, first = np.unique((left[bucket] + rank[bucket]) * MIX ^ rank[bucket], return_index=True)
            again = np.ones(len(bucket), bool)
            again[first] = False
            repeats[bucket[again]] |= np.uint64(1) << np.uint64(distance)
    out = np.empty_like(repeats)
    out[order] = repeats
    return out


def _remove(key: tuple, docs: pa.Table, rows: pa.Table) -> pa.Table:
    """The documents of a block without their repeated bytes."""
    block = Block(docs)
    starts = np.zeros(len(block.data) + 1, np.int32)
    at, repeats = _values(rows.column("at"), np.uint32).astype(np.int64), _values(rows.column("repeats"), np.uint64)
    for distance in range(SHIFTS):
        starts[at[(repeats >> np.uint64(distance)) & np.uint64(1) > 0] - distance] = 1
    sums = np.cumsum(starts)
    covered = sums[:-1] > np.r_[np.zeros(LENGTH, sums.dtype), sums][: len(block.data)]
    kept, spans = [], []
    for a, b in zip(block.starts, block.ends, strict=True):
        gone = covered[a:b]
        kept.append(block.data[a:b][~gone].tobytes())
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)) if gone.any() else []
        spans.append([{"begin": x, "end": y} for x, y in zip(edges[::2], edges[1::2], strict=True)])
    ids = pa.array([None if x == NO_ID else x for x in block.ids.tolist()], pa.int64())
    return pa.table(
        [ids, pa.array(block.ends - block.starts, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(SPAN))],
        ["doc_id", "n_bytes", "kept", "removed"],
    )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, kept (its remaining UTF-8 bytes) and removed (spans of byte offsets).

    Needs doc_id and text. A null or empty text has no bytes. Documents
    without an id come after all others. Of rows that repeat an id and text
    the first keeps its passages.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, parts = max(8, chars // BLOCK_CHARS), max(32, chars // PART_CHARS)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    found = find_repeats(docs, blocks, parts)
    schema = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<begin:bigint,end:bigint>>"
    return docs.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_remove, schema)
