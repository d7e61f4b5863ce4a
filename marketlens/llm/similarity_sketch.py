"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has as many places as were asked for. In each round every shingle of a
document is hashed to one place with a value, and a place keeps the least value
of the first round that reached it. Rounds stop when all places are filled.
The second half of the rounds visits one place each with all shingles, so even
a single shingle fills every place. A document of many shingles is done after
one or two rounds, not one per place, and the share of equal places of two
documents still centres as closely on their similarity.

Places are read in bands. Documents that agree on a whole band are candidates,
and only those whose full sets of shingles agree well enough are linked:

1. Documents with the same set of shingles count as one from here on.
2. In each band's bucket all are compared with the one that shares most
   buckets with others, which settles groups of copies in one step.
3. Of what a bucket still holds in different components, the pairs that can be
   close enough by how common their shingles are get compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.components import components
from marketlens.functions.durable import cut
from marketlens.llm.common import Batches, WordRows, slices

PLACES, BAND = 128, 4
#: Copies of a set are made for so many partners each; shingles of up to so many documents bring pairs together.
PARTNERS, FEW = 500, 64
MIX, TURN = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
SKETCHED = "node bigint, doc_id bigint, n bigint, same binary, bands array<bigint>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def _word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[:, None]


def shingles(texts: list[str], codes: WordRows, length: int) -> list[np.ndarray]:
    """The distinct runs of ``length`` words of each text, as sorted hashes; a shorter text is one run as a whole."""
    words = [x.encode().lower().split() for x in texts]
    every = codes.of([w for x in words for w in x])[:, 0] if any(words) else np.zeros(0, np.uint64)
    sets, at = [], 0
    for x in words:
        run = min(length, len(x))
        value = np.full(len(x) - run + 1 if x else 0, run, np.uint64)
        for k in range(run):
            value = _mixed(value * TURN + every[at + k : at + k + len(value)])
        sets.append(np.unique(value))
        at += len(x)
    return sets


def sketches(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """The sketch of each set, none of which is empty, one row each. ``places`` is a power of two."""
    found = np.full(len(sets) * places, 2**64 - 1, np.uint64)
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    for number in range(2 * places):
        hashed = _mixed(values + np.uint64((number + 1) * int(TURN) % 2**64))
        place = (hashed % np.uint64(places)).astype(np.int64) if number < places else number - places
        np.minimum.at(found, owner * places + place, (hashed >> np.uint64(9)) | np.uint64(number << 55))
        open_sets = (found.reshape(-1, places) == 2**64 - 1).any(axis=1)
        if not open_sets.any():
            break
        left = open_sets[owner]
        values, owner = values[left], owner[left]
    return found.reshape(-1, places)


def band_keys(sketch: np.ndarray, band: int = BAND) -> np.ndarray:
    """One number for each run of ``band`` places of a sketch, different for each run."""
    parts = sketch.reshape(len(sketch), -1, band)
    key = np.arange(parts.shape[1], dtype=np.uint64) + np.zeros((len(sketch), 1), np.uint64)
    for k in range(band):
        key = _mixed(key * TURN + parts[:, :, k])
    return key.view(np.int64)


def _sketch(length: int) -> Callable[[Batches], Batches]:
    """Numbers the rows and gives the size of each set, its digest and the keys of its bands."""

    def run(batches: Batches) -> Batches:
        codes, node = WordRows(_word_codes, 300_000), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for texts in slices([x or "" for x in batch.column("text").to_pylist()]):
                sets = shingles(texts, codes, length)
                full = [k for k, x in enumerate(sets) if len(x)]
                same, bands = [None] * len(sets), [None] * len(sets)
                keys = band_keys(sketches([sets[k] for k in full])) if full else []
                for k, row in zip(full, keys, strict=True):
                    same[k], bands[k] = xxhash.xxh3_128_digest(sets[k].tobytes()), row
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(node, node + len(sets)), pa.int64()), ids[at : at + len(sets)],
                     pa.array([len(x) for x in sets], pa.int64()), pa.array(same, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["node", "doc_id", "n", "same", "bands"],
                )
                at, node = at + len(sets), node + len(sets)

    return run


def _full_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(node, n, tokens) of the ``wanted`` (node, n, same), from the texts: a set is found by its digest."""

    def run(batches: Batches) -> Batches:
        codes = WordRows(_word_codes, 300_000)
        for batch in batches:
            for texts in slices([x for x in batch.column("text").to_pylist() if x]):
                sets = [x.tobytes() for x in shingles(texts, codes, length)]
                same = [xxhash.xxh3_128_digest(x) for x in sets]
                yield pa.RecordBatch.from_arrays([pa.array(same, pa.binary()), pa.array(sets, pa.binary())], ["same", "tokens"])

    ids = wanted.select("doc_id").distinct()
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select("text")
    made = texts.mapInArrow(run, "same binary, tokens binary")
    return made.join(wanted, "same").dropDuplicates(["node"]).select("node", "n", "tokens")


def _verified(pairs: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose sets agree. The set of a ``b`` with many partners is copied once per 500 of them."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            linked = []
            for one, two in zip(batch.column("t_a"), batch.column("t_b"), strict=True):
                one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                both = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * both >= share * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    copies = pairs.groupBy("b").agg(F.floor(F.count("*") / PARTNERS).alias("last"))
    spread = copies.select("b", "last", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("copy"))
    two = spread.join(sets, F.col("b") == F.col("node")).select("b", "copy", F.col("tokens").alias("t_b"))
    one = sets.select(F.col("node").alias("a"), F.col("tokens").alias("t_a"))
    dealt = pairs.join(copies, "b").withColumn("copy", F.pmod(F.xxhash64("a"), F.col("last") + 1))
    return dealt.join(one, "a").join(two, ["b", "copy"]).select("a", "b", "t_a", "t_b").mapInArrow(run, "a bigint, b bigint")


def _sized(share: int, one: str, two: str) -> F.Column:
    """Whether sets of these sizes can agree at all."""
    return 100 * F.least(one, two) >= share * F.greatest(one, two)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_centres(buckets: DataFrame, share: int) -> DataFrame:
    """Each document with the one of its bucket that shares most buckets with others."""
    weight = buckets.groupBy("node").agg(F.sum("members").alias("weight"))
    rows = buckets.join(weight, "node")
    centres = rows.groupBy("band").agg(F.max(F.struct("weight", "node", "n")).alias("c"))
    pairs = buckets.join(centres, "band").select(F.col("node").alias("a"), F.col("c.node").alias("b"), "n", F.col("c.n").alias("m"))
    return _ordered(pairs.where((F.col("a") != F.col("b")) & _sized(share, "n", "m")))


def _flat(batches: Batches) -> Batches:
    """A row for each shingle of each set."""
    for batch in batches:
        parts = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("tokens")]
        if parts:
            nodes = np.repeat(batch.column("node").to_numpy(), [len(x) for x in parts])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(parts))], ["node", "token"])


def _joined_already(links: DataFrame) -> DataFrame:
    """(node, component): of a document and those linked with it, the one with most links.

    Documents with the same one are connected, so their other pairs don't matter.
    """
    both = links.union(links.select("b", "a"))
    most = both.groupBy("a").agg(F.count("*").alias("links")).withColumnRenamed("a", "node")
    near = both.union(most.select("node", "node")).join(most, F.col("b") == F.col("node"))
    return near.groupBy(F.col("a").alias("node")).agg(F.max_by("b", F.struct("links", "b")).alias("component"))


def _still_apart(buckets: DataFrame, sets: DataFrame, found: DataFrame, tried: DataFrame, share: int) -> DataFrame:
    """Pairs that may link, of documents whose buckets hold several components, without those in ``tried``.

    Copies that were each changed elsewhere agree on most buckets without being
    close enough, so sharing a bucket says little here. Shingles are put in one
    order: those of a single document, of few documents, of many. A document
    can do without a fifth of its shingles, no more. So a pair either has a
    shingle of few documents in common among the first of both, and is found
    by it, or has only those of many in common, which limits its similarity.
    """
    placed = buckets.join(found.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    placed = placed.select("band", "node", "n", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("members"))
    main = parts.groupBy("band").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("parts"))
    several = cut(placed.join(main.where("parts > 1"), "band"))

    docs = several.select("node", "n", "component").distinct()
    tokens = sets.join(docs.select("node"), "node", "left_semi").mapInArrow(_flat, "node bigint, token bigint")
    counted = tokens.groupBy("token").agg(F.min("node").alias("node"), F.count("*").alias("times"))
    alone = counted.where("times = 1").groupBy("node").agg(F.count("*").alias("alone"))
    few = cut(tokens.join(counted.where(F.col("times").between(2, FEW)).select("token", "times"), "token"))
    docs = docs.join(alone, "node", "left").join(few.groupBy("node").agg(F.count("*").alias("few")), "node", "left")
    docs = cut(docs.fillna(0, ["alone", "few"]).withColumn("frequent", F.col("n") - F.col("alone") - F.col("few")))

    spare = F.col("n") - F.ceil(F.col("n") * share / 100) - F.col("alone")
    rank = F.row_number().over(Window.partitionBy("node").orderBy("times", "token"))
    first = few.withColumn("rank", rank).join(docs.where(spare >= 0), "node").where(F.col("rank") <= spare + 1)
    one = first.select("token", F.col("node").alias("a"), F.col("n").alias("m"), F.col("component").alias("part"))
    by_few = one.join(first, "token").where((F.col("part") < F.col("component")) & _sized(share, "n", "m"))

    rows = cut(several.join(docs.select("node", "frequent"), "node").where(100 * F.col("frequent") >= share * F.col("n")))
    others = rows.where("component <> main").select(
        "band", F.col("node").alias("a"), F.col("n").alias("m"), F.col("frequent").alias("most"), F.col("component").alias("part")
    )
    both = F.least("frequent", "most")
    near = 100 * both >= share * (F.col("n") + F.col("m") - both)
    by_many = others.join(rows, "band").where((F.col("component") != F.col("part")) & near)
    pairs = by_few.select("a", F.col("node").alias("b")).union(by_many.select("a", F.col("node").alias("b")))
    return _ordered(pairs).join(tried, ["a", "b"], "left_anti")


def sketched_duplicates(documents: DataFrame, share: int = 80, length: int = 4) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id and kept, which is true for the smallest doc_id of a component.

    Needs doc_id and text; other columns are ignored. Words are compared with
    A-Z in lower case. Two documents are linked if the shingles of ``length``
    words that they share are at least ``share`` percent of all that either
    has. A null text or one without words has no shingles and is linked with
    nothing. A pair at 80 percent misses all 32 bands once in 20 million times,
    a closer one less often. Rows without a doc_id take part; a component of
    such rows only has a null component_id. Repeated rows are all kept.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = cut(docs.mapInArrow(_sketch(length), SKETCHED))
    firsts = rows.where("n > 0").groupBy("same").agg(F.min("node").alias("first"))
    reps = rows.join(firsts, F.col("node") == F.col("first"), "left_semi")
    bands = reps.select("node", "n", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = cut(bands.join(crowded, "band"))
    wanted = rows.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "n", "same")
    sets = cut(_full_sets(docs, wanted, length))
    pairs = cut(_to_centres(buckets, share))
    links = cut(_verified(pairs, sets, share))
    apart = cut(_still_apart(buckets, sets, cut(_joined_already(links)), pairs, share))
    found = components(cut(links.unionByName(_verified(apart, sets, share)))).withColumnRenamed("node", "first")
    members = rows.join(firsts, "same", "left").join(found, "first", "left")
    members = members.select("doc_id", "n", F.coalesce("component", "first", "node").alias("component"))
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
