"""Which tokens of two vocabularies cover the same bytes, in every text and over the whole corpus.

A text is encoded by both tokenizers. Where tokens of both end at the same
byte they are linked, and these ends cut the text into groups.

No token of either vocabulary reaches from a word into the white space after
it, so a text of usual length is put together from its words, each of which is
encoded once. Long texts are cut into byte ranges that any task can take. A
range sees the whole words at its edges but owns only the tokens that end
inside it, which leaves a fragment: tokens before its first common end, closed
groups, and tokens after its last one. Joining fragments is associative, so
they are reduced as a tree, sixteen neighbours at a time.

Linked tokens end in the same bytes, so one is a suffix of the other. There
are no more such pairs than the vocabularies have bytes, however large the
corpus is, and so their counts fit in every task.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.functions.durable import cut
from marketlens.llm.common import Batches, WordRows, slices

#: White space and the word after it. A carriage return may end a token, so it stays with what follows.
SEGMENT = re.compile(r"\s*\S+(?:\r\s*\S*)*|\s+")
#: How byte-level vocabularies of this kind part a text before they merge bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_KEPT, NEW_WORDS, FAN_IN = 250_000, 2000, 16
CHUNK = "doc_id bigint, text_key bigint, chunk bigint, piece string, begin bigint, end bigint"
FRAGMENT = (
    "doc_id bigint, text_key bigint, chunk bigint, valid boolean, n_a bigint, n_b bigint, links binary, "
    "groups string, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>"
)
RESULT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def _byte_letters() -> dict[str, int]:
    """The bytes that the letters of a byte-level vocabulary stand for: printable ones themselves, the rest from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(x): x for x in plain} | {chr(0x100 + k): x for k, x in enumerate(others)}


class TwoTokenizers:
    """A byte-level and a sentence-piece vocabulary, with the bytes of each token.

    Ids of the first follow the order of its merges, so they serve as ranks for
    an encoder that is several times as fast as the one that reads its file.
    """

    def __init__(self, path_a: str, path_b: str):
        vocabulary = Tokenizer.from_file(path_a)
        added = vocabulary.get_added_tokens_decoder()
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        letters = _byte_letters()
        entries = [vocabulary.id_to_token(k) for k in range(vocabulary.get_vocab_size()) if k not in added]
        self.bytes_a = [bytes(letters[x] for x in entry) for entry in entries]
        ranks = {x: k for k, x in enumerate(self.bytes_a)}
        self.a = tiktoken.Encoding("ranks", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.b.id_to_piece(k) for k in range(len(self.b))]
        if any(re.search(r"[^\s▁](?:▁|[^\S\r])|.\n|\n.", piece) for piece in pieces):
            raise ValueError("the sentence-piece vocabulary has tokens that reach into the white space after a word")
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(pieces)
        ]
        self.size_a, self.size_b = (np.array([len(x) for x in y], np.int64) for y in (self.bytes_a, self.bytes_b))
        n_a, n_b = len(entries), len(pieces)
        written = [f"{k}{end}" for end in ",|" for k in range(n_a)] + [f"{k}{end}" for end in ",;\n" for k in range(n_b)]
        self.written, self.n_a, self.n_b = np.array(written, object), n_a, n_b

    def tokens(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids and end bytes of the tokens of both, or None if their bytes don't give the text back.

        ``text`` starts with white space. The second tokenizer puts a space in
        front of what it reads, so it gets a line end first, which is always a
        token of its own.
        """
        a = self.a.encode_ordinary(text)
        b = self.b.encode("\n" + text)[2:]
        data = text.encode()
        if b"".join([self.bytes_a[k] for k in a]) != data or b"".join([self.bytes_b[k] for k in b]) != data:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return a, np.cumsum(self.size_a[a]), b, np.cumsum(self.size_b[b])

    def write(self, a: np.ndarray, end_a: np.ndarray, b: np.ndarray, end_b: np.ndarray, last: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2,b3;``, with a line end instead of ``;`` where a group ends at a byte of ``last``."""
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group = np.concatenate([2 * np.searchsorted(common, end_a), 2 * np.searchsorted(common, end_b) + 1])
        marks_b = np.isin(end_b, common).astype(np.int64) + np.isin(end_b, last)
        signs = np.concatenate([a + self.n_a * np.isin(end_a, common), 2 * self.n_a + b + self.n_b * marks_b])
        return "".join(self.written[signs[np.argsort(group, kind="stable")]].tolist())


@lru_cache(maxsize=1)
def _tokenizers(path_a: str, path_b: str) -> TwoTokenizers:
    """Both vocabularies, read once per process."""
    return TwoTokenizers(path_a, path_b)


def _links(a: np.ndarray, end_a: np.ndarray, b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both have a token that ends, and the pair of these tokens as one number."""
    common, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
    return common, a[at_a] << 32 | b[at_b]


class PairCounts(NamedTuple):
    """How often each pair is linked in the corpus, sorted by pair, and whether no pair of its second token is more frequent."""

    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def of(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.pairs, links)
        return self.best[at], self.counts[at]


class AlignedWords(WordRows):
    """Words with their groups as text and, as numbers: tokens of both, links, best links, summed counts, unusable words.

    Without ``known`` counts, those two columns are 0 and the links are kept for counting.
    """

    def __init__(self, tokenizers: TwoTokenizers, known: PairCounts | None):
        super().__init__(self.align, 2**62)
        self.tokenizers, self.known = tokenizers, known
        self.groups: list[str] = []
        self.links: list[np.ndarray] = []

    def clear(self) -> None:
        super().clear()
        self.groups, self.links, self.rows = [], [], None

    def align(self, words: list[str]) -> np.ndarray:
        """Encodes new words joined together; those that end in white space would join the next and go alone."""
        made = [np.zeros((0, 6), np.int64)]
        for at in range(0, len(words), NEW_WORDS):
            part = words[at : at + NEW_WORDS]
            apart = re.search(r"\s", "".join([w[-1] for w in part]))
            made += [self._joined([w]) for w in part] if apart else [self._joined(part)]
        return np.concatenate(made)

    def _joined(self, words: list[str]) -> np.ndarray:
        found = self.tokenizers.tokens("".join(words))
        if found is None:
            if len(words) > 1:
                half = len(words) // 2
                return np.concatenate([self._joined(words[:half]), self._joined(words[half:])])
            self.groups.append("")
            return np.array([[0, 0, 0, 0, 0, 1]])
        a, end_a, b, end_b = found
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)))
        common, links = _links(*found)
        word_of = np.searchsorted(ends, common)
        rows = np.zeros((len(words), 6), np.int64)
        for column, at in enumerate((end_a, end_b, common)):
            rows[:, column] = np.bincount(np.searchsorted(ends, at), minlength=len(words))
        if self.known is None:
            self.links.append(links)
        else:
            self.groups += self.tokenizers.write(*found, ends).split("\n")[:-1]
            best, counts = self.known.of(links)
            rows[:, 3] = np.bincount(word_of[best], minlength=len(words))
            np.add.at(rows[:, 4], word_of, counts)
        return rows

    def texts(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """For each text, which may not be empty, the rows of its words and the sums of their numbers."""
        words = [SEGMENT.findall(" " + x) for x in texts]
        at = self.of_all(words)
        starts = np.cumsum([0, *map(len, words)])
        return [at[x:y] for x, y in pairwise(starts)], np.add.reduceat(self.rows[at], starts[:-1])

    def of_all(self, words: list[list[str]]) -> np.ndarray:
        """Row numbers of all words in order."""
        every = [w for x in words for w in x]
        if len(self) > WORDS_KEPT:
            self.clear()
        at = np.fromiter(map(self.__getitem__, every), np.int64, len(every))
        self.of([])
        return at


def _pair_rows(links: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """Each pair once with how often it is linked."""
    order = np.argsort(links, kind="stable")
    first = np.flatnonzero(np.diff(links[order], prepend=-1))
    counts = np.add.reduceat(times[order], first) if len(first) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(links[order][first]), pa.array(counts.astype(np.int64))], ["pair", "n"])


def _count_short(paths: tuple[str, str]) -> Callable[[Batches], Batches]:
    """Counts the linked pairs of whole texts, a table of words at a time."""

    def run(batches: Batches) -> Batches:
        words = AlignedWords(_tokenizers(*paths), None)
        seen = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            links = np.concatenate([np.zeros(0, np.int64), *words.links])
            times = np.zeros(len(words), np.int64)
            times[: len(seen)] = seen
            return _pair_rows(links, np.repeat(times, words.rows[: len(words), 2]))

        for batch in batches:
            for texts in slices([x for x in batch.column("text").to_pylist() if x]):
                rows, sums = words.texts(texts)
                used = [x for x, bad in zip(rows, sums[:, 5], strict=True) if not bad]
                new = np.bincount(np.concatenate(used), minlength=len(words)) if used else np.zeros(len(words), np.int64)
                new[: len(seen)] += seen
                seen = new
                if len(words) > WORDS_KEPT // 2:
                    yield counted()
                    words.clear()
                    seen = np.zeros(0, np.int64)
        if len(words):
            yield counted()

    return run


def _align_short(paths: tuple[str, str], known: PairCounts) -> Callable[[Batches], Batches]:
    """The groups and sums of whole texts."""

    def run(batches: Batches) -> Batches:
        words = AlignedWords(_tokenizers(*paths), known)
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for texts in slices([x or "" for x in batch.column("text").to_pylist()]):
                groups, sums = [""] * len(texts), np.zeros((len(texts), 6), np.int64)
                full = [k for k, x in enumerate(texts) if x]
                if full:
                    rows, sums[full] = words.texts([texts[k] for k in full])
                    sums[sums[:, 5] > 0] = 0
                    for k, row in zip(full, rows, strict=True):
                        if sums[k, 0]:
                            groups[k] = ";".join([words.groups[x] for x in row.tolist()])
                n_a, n_b, n_links, n_best, count_sum, _ = sums.T
                columns = [pa.array(x) for x in (n_a, n_b, n_links, n_links, n_best, count_sum)]
                yield pa.RecordBatch.from_arrays(
                    [ids[at : at + len(texts)], *columns, pa.array(groups, pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
                )
                at += len(texts)

    return run


def byte_ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """``text`` in ranges of about ``size`` bytes: whole words that cover the range, and where in them it begins and ends.

    A range ends inside a word if that falls out so, except in runs without
    white space of a quarter of ``size`` or more, which would be encoded twice.
    """
    words = SEGMENT.findall(text)
    ends = np.cumsum([len(w.encode()) for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    at = np.arange(size, ends[-1], size)
    inside = np.searchsorted(ends, at)
    long = ends[inside] - starts[inside] > size // 4
    cuts = np.unique(np.concatenate([[0], np.where(long, ends[inside], at), ends[-1:]]))
    ranges = []
    for begin, end in pairwise(cuts):
        first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(ends, end)
        ranges.append(("".join(words[first : last + 1]), int(begin - starts[first]), int(end - starts[first])))
    return ranges


class Fragment(NamedTuple):
    """What two tokenizers make of a range of bytes.

    Without a common end all tokens are in the head. Otherwise the head ends
    at the first one, ``groups`` are closed, and the tail is still open.
    """

    valid: bool
    n_a: int
    n_b: int
    links: bytes
    groups: str
    head_a: list[int]
    head_b: list[int]
    tail_a: list[int]
    tail_b: list[int]


def _group(a: list[int], b: list[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def fragment(tokenizers: TwoTokenizers, piece: str, begin: int, end: int) -> Fragment:
    """The tokens of ``piece`` that end behind byte ``begin`` and not behind byte ``end``."""
    found = tokenizers.tokens(piece)
    if found is None:
        return Fragment(False, 0, 0, b"", "", [], [], [], [])
    a, end_a, b, end_b = found
    own_a, own_b = (end_a > begin) & (end_a <= end), (end_b > begin) & (end_b <= end)
    a, end_a, b, end_b = a[own_a], end_a[own_a], b[own_b], end_b[own_b]
    common, links = _links(a, end_a, b, end_b)
    first, last = (common[0], common[-1]) if len(common) else (end, end)
    parts = [(a[x].tolist(), b[y].tolist()) for x, y in ((end_a <= first, end_b <= first), (end_a > last, end_b > last))]
    closed_a, closed_b = (end_a > first) & (end_a <= last), (end_b > first) & (end_b <= last)
    groups = tokenizers.write(a[closed_a], end_a[closed_a], b[closed_b], end_b[closed_b], np.zeros(0)).rstrip(";")
    return Fragment(True, len(a), len(b), links.tobytes(), groups, *parts[0], *parts[1])


def joined(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two ranges that follow each other."""
    sums = {"valid": x.valid and y.valid, "n_a": x.n_a + y.n_a, "n_b": x.n_b + y.n_b, "links": x.links + y.links}
    if not x.links:
        return y._replace(head_a=x.head_a + y.head_a, head_b=x.head_b + y.head_b, **sums)
    if not y.links:
        return x._replace(tail_a=x.tail_a + y.head_a, tail_b=x.tail_b + y.head_b, **sums)
    between = _group(x.tail_a + y.head_a, x.tail_b + y.head_b)
    groups = ";".join(part for part in (x.groups, between, y.groups) if part)
    return Fragment(*sums.values(), groups, x.head_a, x.head_b, y.tail_a, y.tail_b)


def _split(size: int) -> Callable[[Batches], Batches]:
    """Rows for the byte ranges of long texts; ``text_key`` tells repeated rows apart."""

    def run(batches: Batches) -> Batches:
        key = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                pieces, begins, ends = zip(*byte_ranges(" " + text.as_py(), size), strict=True)
                n = len(pieces)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array([doc_id] * n, pa.int64()), "text_key": [key] * n, "chunk": range(n),
                     "piece": pieces, "begin": begins, "end": ends}
                )
                key += 1

    return run


def _fragments(paths: tuple[str, str]) -> Callable[[Batches], Batches]:
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "text_key", "chunk")] + _FIELDS)

    def run(batches: Batches) -> Batches:
        tokenizers = _tokenizers(*paths)
        for batch in batches:
            for row in batch.to_pylist():
                made = fragment(tokenizers, row["piece"], row["begin"], row["end"])
                keys = {k: row[k] for k in ("doc_id", "text_key", "chunk")}
                yield pa.RecordBatch.from_pylist([keys | made._asdict()], schema)

    return run


_FIELDS = [
    ("valid", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("links", pa.binary()), ("groups", pa.string()),
    *((n, pa.list_(pa.int32())) for n in ("head_a", "head_b", "tail_a", "tail_b")),
]


def _join_neighbours(rows: pa.Table) -> pa.Table:
    """One fragment from up to sixteen of a text that follow each other."""
    parts = sorted(rows.to_pylist(), key=lambda r: r["chunk"])
    whole = reduce(joined, (Fragment(**{n: r[n] for n in Fragment._fields}) for r in parts))
    keys = {"doc_id": parts[0]["doc_id"], "text_key": parts[0]["text_key"], "chunk": parts[0]["chunk"] // FAN_IN}
    return pa.Table.from_pylist([keys | whole._asdict()], rows.schema)


def _long_texts(documents: DataFrame, paths: tuple[str, str], size: int) -> DataFrame:
    """One closed fragment for each text of more than ``size`` bytes."""
    ranges = cut(documents.where(F.octet_length("text") > size).mapInArrow(_split(size), CHUNK))
    rows = ranges.repartition("text_key", "chunk").mapInArrow(_fragments(paths), FRAGMENT)
    left = ranges.agg(F.max("chunk")).first()[0] or 0
    while True:
        rows = rows.groupBy("text_key", F.floor(F.col("chunk") / FAN_IN)).applyInArrow(_join_neighbours, FRAGMENT)
        left //= FAN_IN
        if not left:
            return cut(rows)


def _count_long(batches: Batches) -> Batches:
    for batch in batches:
        links = np.frombuffer(b"".join(batch.column("links").to_pylist()), np.int64)
        yield _pair_rows(links, np.ones(len(links), np.int64))


def _sum_long(known: PairCounts) -> Callable[[Batches], Batches]:
    """The result rows of closed fragments; what stands before the first common end is their first group."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                used = row["valid"]
                links = np.frombuffer(row["links"] if used else b"", np.int64)
                best, counts = known.of(links)
                groups = ";".join(x for x in (_group(row["head_a"], row["head_b"]), row["groups"]) if x) if used else ""
                out.append({
                    "doc_id": row["doc_id"], "n_a": row["n_a"] * used, "n_b": row["n_b"] * used, "n_groups": len(links),
                    "n_links": len(links), "n_best": int(best.sum()), "count_sum": int(counts.sum()), "groups": groups,
                })
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
            yield pa.RecordBatch.from_pylist(out, pa.schema([*((n, pa.int64()) for n in names), ("groups", pa.string())]))

    return run


def _pair_counts(rows: DataFrame) -> PairCounts:
    """The summed counts, as arrays: as many as the vocabularies have pairs, not as the corpus has rows."""
    table = rows.groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    pairs, counts = (table.column(n).to_numpy().astype(np.int64) for n in ("pair", "n"))
    second = pairs & 0xFFFFFFFF
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    return PairCounts(pairs, counts, counts == highest[second])


def align_tokens(documents: DataFrame, path_a: str, path_b: str, chunk_bytes: int = 32_768) -> DataFrame:
    """Per row: doc_id, tokens of both vocabularies, groups, links, how frequent the links are, and the groups as text.

    ``path_a`` is a byte-level vocabulary of ``tokenizers`` and ``path_b`` a
    ``sentencepiece`` model. Needs doc_id and text; other columns are ignored.
    A null or empty text, or one whose bytes don't come back from the tokens of
    either, has no tokens: its numbers are 0 and ``groups`` is empty. Repeated
    rows count and return as often as they occur. ``n_best`` counts links
    whose pair is the most frequent one of its second token, ties included;
    ``count_sum`` adds up how often each link's pair is linked in the corpus.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    short = docs.where("text is null or octet_length(text) <= %d" % chunk_bytes)
    paths = path_a, path_b
    long = _long_texts(docs, paths, chunk_bytes)
    pairs = "pair bigint, n bigint"
    counted = short.select("text").mapInArrow(_count_short(paths), pairs)
    known = _pair_counts(counted.unionByName(long.where("valid").select("links").mapInArrow(_count_long, pairs)))
    return short.mapInArrow(_align_short(paths, known), RESULT).unionByName(long.mapInArrow(_sum_long(known), RESULT))
