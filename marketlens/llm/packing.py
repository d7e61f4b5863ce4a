"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents are cut only when they are longer than a sequence. Packing then
depends on nothing but how many pieces have each length, and there are at
most ``capacity`` lengths, so the plan is made from that small histogram
whatever the size of the corpus:

1. Large lengths are sorted and split into groups with equally many pieces;
   each group is rounded up to its longest member (linear grouping).
2. With so few sizes, whole configurations (how many pieces of each group
   share a sequence) are chosen and repeated as often as the groups allow.
3. Actual pieces take the places of the rounded ones, which frees a little
   room in each sequence.
4. Small pieces go, longest first, to the sequences where they fit best.

The plan is a list of runs: so many pieces of one length, counted from a rank
within that length, go to consecutive sequences at one offset. Every piece
finds its place by joining its rank with the runs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.functions.durable import cut
from marketlens.functions.ordered import bucketed_prefix
from marketlens.llm.common import from_text, slices

PIECE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
RUNS = "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint"
RANK_BUCKETS = 64
MARK = "\x01"
#: Words of small Latin letters whose last one has a capital 32 places before it.
LATIN = re.compile("[a-zß-öø-ÿ]*[a-zà-öø-þ]")
#: Some of these capitals have no form joined with their mark, but the small letter has one. Such texts are encoded as they are.
MARKED = r"\p{Lu}\p{M}"
#: The vocabulary always ends a token between these two.
PUNCTUATED = r"([a-z])([!-&(-/:-@\[-`{-~])"


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    """The vocabulary, read once per process. What is encoded with it goes with each task."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=1)
def _latin_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The subwords of ``LATIN`` words for the faster encoder, and which ids end a word.

    The vocabulary has subwords of their own for the end of a word. A capital
    as last letter stands for that here, since words are in lower case; its
    last byte is less by 32. Ids follow the order of merges, so they serve as
    ranks.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks, last = {}, []
    for name, number in _tokenizer(path).get_vocab(with_added_tokens=False).items():
        ends = name.endswith("</w>") and len(name) > 4
        data = bytes(byte_of[x] for x in (name[:-4] if ends else name))
        inner, end = (data[:-1], data[-1]) if ends else (data, 0)
        if re.search(rb"[A-Z\x80-\x9e]", inner) or ends and not (97 <= end <= 122 or 160 <= end <= 190):
            continue
        ranks[inner + bytes([end - 32]) if ends else data] = number
        if ends:
            last.append(number)
    final = np.zeros(max(ranks.values()) + 1, bool)
    final[last] = True
    return tiktoken.Encoding("latin", pat_str="[^A-ZÀ-Þ]*[A-ZÀ-Þ]", mergeable_ranks=ranks, special_tokens={}), final


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes, by word.

    A word is what stands between spaces or line ends, where the vocabulary
    always ends a token. New words are encoded many at a time, most of them by
    an encoder for Latin letters; a capital or punctuation after a word costs
    no second encoding of the word. The cache starts anew
    at ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        self.tokenizer = _tokenizer(path)
        self.latin, self.final = _latin_encoding(path)
        self.limit = limit
        self.mark = self._ids(MARK)[0]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> None:
        """Encodes words joined by a mark that is a token of its own; words that hold the mark go alone."""
        plain = [w for w in words if MARK not in w]
        for at in range(0, len(plain), 1000):
            some = plain[at : at + 1000]
            ids = np.array(self._ids(f" {MARK} ".join(some)), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            data, begin = ids.tobytes(), 0
            for word, end in zip(some, ends, strict=True):
                self[word] = data[4 * begin : 4 * end]
                begin = end + 1
        for word in words:
            if MARK in word:
                self[word] = np.array(self._ids(word), "<u4").tobytes()

    def _encode_latin(self, words: list[str]) -> None:
        ids = np.array(self.latin.encode_ordinary("".join([w[:-1] + w[-1].upper() for w in words])), "<u4")
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, (4 * np.flatnonzero(self.final[ids]) + 4).tolist(), strict=True):
            self[word] = data[begin:end]
            begin = end

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """The word in lower case without trailing commas and full stops, and these; ids are those of both parts."""
        core = word.rstrip(".,")
        if not core or not core[-1].isalnum():
            core = word
        return (core if "Σ" in core else core.lower()), word[len(core) :]

    def of(self, words: list[str]) -> list[bytes]:
        """The ids of each of these distinct words."""
        if len(self) > self.limit:
            self.clear()
        self._encode_latin([w for w in words if w not in self and LATIN.fullmatch(w)])
        new = {w: self._parts(w) for w in words if w not in self}
        self._encode_latin([p for p in {core for core, _ in new.values()} if p not in self and LATIN.fullmatch(p)])
        self._encode([p for p in {p for both in new.values() for p in both} if p not in self])
        for word, (core, tail) in new.items():
            self[word] = self[core] + self[tail] if tail else self[core]
        return [self[w] for w in words]

    def documents(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of whole texts, one after another. Each distinct word of many texts is looked up once."""
        for some in slices(texts, 2_000_000):
            given = pa.array(some, pa.large_string())
            plain = pc.ascii_lower(pc.replace_substring(given, "\n", " "))
            words = pc.split_pattern(pc.replace_substring_regex(plain, PUNCTUATED, r"\1 \2"), " ")
            found = words.flatten().dictionary_encode()
            ids, at = self.of(found.dictionary.to_pylist()), found.indices.to_numpy()
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            each = size[at]
            ends = np.append(0, np.cumsum(each))
            place = np.repeat((np.cumsum(size) - size)[at] - ends[:-1], each) + np.arange(ends[-1])
            data = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
            of_texts = (4 * ends[words.offsets.to_numpy()]).tolist()
            marked = pc.match_substring_regex(given, MARKED).to_pylist()
            for text, alone, (a, b) in zip(some, marked, pairwise(of_texts), strict=True):
                yield np.array(self._ids(text), "<u4").tobytes() if alone else data[a:b]

    def document(self, text: str) -> bytes:
        """The ids of a whole text."""
        return next(self.documents([text]))


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``capacity`` are cut.
    """

    last, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def pieces(ids: bytes) -> list[dict]:
        ids += last
        parts = [(at // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
        return [{"start": at, "length": len(x) // 4, "ids_crc32": zlib.crc32(x)} for at, x in parts]

    def start() -> Callable[[list], dict]:
        encode = WordIds(tokenizer_path)
        return lambda texts: {"pieces": [pieces(x) for x in encode.documents([x or "" for x in texts])]}

    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    every = from_text(docs, {"pieces": pa.list_(PIECE)}, start)
    return every.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*")


class _Places:
    """Sequences with equal room, kept as runs, and the placements made so far."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placed: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def new(self, n: int) -> tuple[int, int]:
        self.sequences += n
        return self.sequences - n, n

    def put(self, length: int, rank: int, n: int, first: int, offset: int) -> None:
        self.placed.append((length, rank, n, first, offset))


def _configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """The fullest sequence that starts with the largest size left: how many of each size, by subset sums."""
    start = next(i for i, n in enumerate(left) if n)
    best: dict[int, tuple[int, ...]] = {sizes[start]: (start,)}
    for i in range(start, len(sizes)):
        room = left[i] - (i == start)
        for total, chosen in list(best.items()):
            for k in range(1, min(room, (capacity - total) // sizes[i]) + 1):
                best.setdefault(total + k * sizes[i], chosen + (i,) * k)
        if capacity in best:
            break
    return list(best[max(best)])


def _pack_large(lengths: list[tuple[int, int]], places: _Places, groups: int) -> None:
    """Steps 1 to 3 for ``lengths``, pairs of a length and its number of pieces, longest first."""
    total = sum(n for _, n in lengths)
    share = max(1, -(-total // groups))
    members: list[list[list[int]]] = [[]]
    room = share
    for length, n in lengths:
        rank = 0
        while n:
            if not room:
                members.append([])
                room = share
            take = min(n, room)
            members[-1].append([length, rank, take])
            rank, n, room = rank + take, n - take, room - take
    members = [m for m in members if m]
    sizes, left = [m[0][0] for m in members], [sum(x[2] for x in m) for m in members]
    while any(left):
        chosen = _configuration(sizes, left, places.capacity)
        times = min(left[i] // chosen.count(i) for i in set(chosen))
        runs = [(*places.new(times), 0)]
        for i in chosen:
            left[i] -= times
            filled = []
            for first, n, used in runs:
                while n:
                    length, rank, there = members[i][0]
                    take = min(n, there)
                    places.put(length, rank, take, first, used)
                    filled.append((first, take, used + length))
                    members[i][0] = [length, rank + take, there - take]
                    if take == there:
                        members[i].pop(0)
                    first, n = first + take, n - take
            runs = filled
        for first, n, used in runs:
            places.room[places.capacity - used].append((first, n))


def _pack_small(lengths: list[tuple[int, int]], places: _Places) -> None:
    """Step 4: each length, longest first, goes where the least room is left that still holds it."""
    for length, n in lengths:
        rank, room = 0, length
        while n:
            while room <= places.capacity and not places.room[room]:
                room += 1
            if room > places.capacity:
                room = places.capacity
                places.room[room].append(places.new(-(-n // (room // length))))
            first, there = places.room[room].pop()
            each = min(room // length, n)
            full = min(there, n // each)
            if there > full:
                places.room[room].append((first + full, there - full))
            for k in range(each):
                places.put(length, rank, full, first, places.capacity - room + k * length)
                rank += full
            n -= each * full
            places.room[room - each * length].append((first, full))
            room = length


def packing_plan(counts: dict[int, int], capacity: int = 4096, groups: int = 64, small: int = 8) -> list[tuple]:
    """Runs (length, first_rank, n, first_sequence, offset) that place ``counts[length]`` pieces of each length.

    Lengths over ``capacity / small`` are large. No two runs overlap, and
    every sequence is filled without gaps from 0.
    """
    places = _Places(capacity)
    ordered = sorted(counts.items(), reverse=True)
    whole = counts.get(capacity, 0)
    if whole:
        places.put(capacity, 0, whole, places.new(whole)[0], 0)
    large = [(x, n) for x, n in ordered if capacity > x > capacity // small and n]
    _pack_large(large, places, groups)
    _pack_small([(x, n) for x, n in ordered if x <= capacity // small and n], places)
    return places.placed


def best_plan(counts: dict[int, int], capacity: int, groups: int) -> list[tuple]:
    """The plan with the fewest sequences among finer and coarser groups, and best fit for all lengths."""
    tried = [(groups, 8), (4 * groups, 8), (groups, 1)]
    plans = [packing_plan(counts, capacity, n, small) for n, small in tried]
    return min(plans, key=lambda plan: max((first + n for _, _, n, first, _ in plan), default=0))


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, groups: int = 64
) -> DataFrame:
    """The pieces of all documents with their place: sequence_id and offset.

    Needs ``doc_id`` and ``text``; other columns are ignored. Repeated rows
    are packed as often as they occur, and rows without an id keep a null one.
    An empty table gives no rows. The pieces are stored once, since both the
    histogram and the placement read them; ranks within a length come from 64
    buckets per length, so a length that most pieces share is no hot key.
    """
    pieces = cut(token_pieces(documents, tokenizer_path, capacity, end_id))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(best_plan(counts, capacity, groups), RUNS)
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS))
    order = [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")]
    ranked = bucketed_prefix(pieces, "length", order, bucket, newest_first=False, value=None, out="rank")
    found = (F.col("p.length") == F.col("r.length")) & (F.col("rank") > F.col("first_rank")) & (
        F.col("rank") <= F.col("first_rank") + F.col("n")
    )
    return ranked.alias("p").join(F.broadcast(plan).alias("r"), found).select(
        "doc_id", "piece", "start", "p.length", "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank") - 1).alias("sequence_id"), "offset",
    )
