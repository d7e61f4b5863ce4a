"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of its own, learned from a bounded sample of
labelled documents: the probability of a letter after the ones before it
within a word. All counts that scoring needs are worked out beforehand and lie
in sorted arrays of n-gram hashes, with one column for each language, so one
search serves all languages. A text goes to the language whose model needs the
fewest bits a letter. Texts that fit no model are marked as rejected, by a
limit taken from documents that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import WordRows, from_text, slices

ORDER = 4
DISCOUNT = 0.75
ALPHABET = 2000
OPEN, CLOSE = "\x02", "\x03"
MIX = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def letters(word: str) -> str:
    """The letters of a word, in lower case; digits, fractions and the like are none."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each letter and word end, by n from 0; the place of each word; its size.

    Words are padded in front, so that an n-gram never reaches into the word before.
    """
    pad = OPEN * (ORDER - 1)
    text = "".join([f"{pad}{w}{CLOSE}" for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    hashes = np.zeros((ORDER + 1, len(codes)), np.uint64)
    for n in range(1, ORDER + 1):
        hashes[n, 1:] = hashes[n - 1, :-1]
        hashes[n] = hashes[n] * MIX + codes
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    at = np.repeat(np.arange(len(words)), sizes)
    return hashes[:, codes != ord(OPEN) + 1], at, sizes


@dataclass
class Models:
    """``gain[n]``: what an n-gram has of its own; ``back[n]``: the weight of the shorter one, by the n-gram's context."""

    languages: list[str]
    grams: list[np.ndarray]
    gain: list[np.ndarray]
    contexts: list[np.ndarray]
    back: list[np.ndarray]

    def bits(self, words: list[str]) -> np.ndarray:
        """Per word: the bits that each language's model needs for it, and its number of letters."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        if not words:
            return out
        words = [letters(w) for w in words]
        hashes, at, sizes = _grams(words)
        before = np.zeros_like(hashes)
        before[1:] = (hashes[1:] - hashes[1]) * INVERSE
        chance = np.full((len(at), len(self.languages)), 1 / ALPHABET)
        for n in range(ORDER):
            for keys, values, wanted, missing in (
                (self.contexts[n], self.back[n], before[n + 1], 1.0), (self.grams[n], self.gain[n], hashes[n + 1], 0.0),
            ):
                found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                value = np.where((keys[found] == wanted)[:, None], values[found], missing)
                chance = chance * value if missing else chance + value
        bits = -np.log2(chance)
        for k in range(len(self.languages)):
            out[:, k] = np.bincount(at, weights=bits[:, k], minlength=len(words))
        out[sizes == 1] = 0
        out[:, -1] = sizes - 1
        return out


#: Undoes one multiplication by MIX, which turns an n-gram's hash without its last letter into that of its context.
INVERSE = np.uint64(pow(int(MIX), -1, 2**64))


def train(counts: list[tuple[str, str, int]]) -> Models:
    """Models from (language, word, count): counts of the longest n-grams, and of distinct predecessors below them."""
    languages = sorted({lang for lang, _, _ in counts})
    tables: list[list[tuple]] = [[] for _ in range(ORDER)]
    for lang in languages:
        seen: dict[str, int] = {}
        for _, word, n in (x for x in counts if x[0] == lang):
            if word := letters(word):
                seen[word] = seen.get(word, 0) + n
        hashes, at, _ = _grams(list(seen))
        times = np.array(list(seen.values()), np.int64)[at] if seen else np.zeros(0, np.int64)
        for n in range(ORDER, 0, -1):
            whole, last = hashes[n], hashes[1]
            if n < ORDER:
                _, first = np.unique(hashes[n + 1], return_index=True)
                whole, last, times = whole[first], last[first], np.ones(len(first), np.int64)
            keys, first, which = np.unique(whole, return_index=True, return_inverse=True)
            count = np.bincount(which, weights=times, minlength=len(keys))
            context, place = np.unique((keys - last[first]) * INVERSE, return_inverse=True)
            total = np.bincount(place, weights=count)
            kinds = np.bincount(place)
            tables[n - 1].append((keys, (count - DISCOUNT).clip(0) / total[place], context, DISCOUNT * kinds / total))
    merged: list[list[np.ndarray]] = [[], [], [], []]
    for per_language in tables:
        for part, missing in ((0, 0.0), (2, 1.0)):
            keys = np.unique(np.concatenate([x[part] for x in per_language]))
            values = np.full((len(keys), len(languages)), missing)
            for k, x in enumerate(per_language):
                values[np.searchsorted(keys, x[part]), k] = x[part + 1]
            merged[part].append(keys)
            merged[part + 1].append(values)
    return Models(languages, *merged)


def _sample(labelled: DataFrame, sizes: dict[str, int], per_language: int, learn: bool) -> DataFrame:
    """About ``per_language`` documents of each language to learn from, or half as many others, by hashes of the id.

    ``sizes`` has the number of documents of each language, so that rows are chosen where they lie.
    """
    of_language = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 * of_language
    spared = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    return labelled.where((place < 1.5 * per_language) & (~spared if learn else spared)).select("lang", "text")


def fit(labelled: DataFrame, per_language: int = 400) -> tuple[Models | None, dict[str, float]]:
    """The models, and each language's limit of bits a letter, from (doc_id, text, lang) rows.

    At most about ``per_language`` documents of each language are learned
    from, and half as many others set its limit: 1.25 times the most that any
    of them needs. Rows without a language or text don't count. Without any
    rows there are no models.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None, {}
    words = _sample(labelled, sizes, per_language, learn=True).select("lang", F.explode(F.split("text", r"\s+")).alias("word"))
    counts = [tuple(r) for r in words.groupBy("lang", "word").count().collect()]
    if not any(letters(word) for _, word, _ in counts):
        return None, {}
    models = train(counts)
    other = identify(_sample(labelled, sizes, per_language, learn=False), models, {})
    worst = other.where(F.col("lang") == F.col("lang_pred")).groupBy("lang").agg(F.max("bits").alias("bits")).collect()
    return models, {r["lang"]: 1.25 * r["bits"] for r in worst}


def identify(documents: DataFrame, models: Models | None, limits: dict[str, float]) -> DataFrame:
    """``documents`` with ``text`` replaced by lang_pred, score, bits (a letter) and rejected.

    ``score`` is the chance of the language against the others, as far as 20
    letters of average fit can tell. Texts that are null or have no letters
    are ``und`` with score 0, and rejected; so is all else when there are no
    models. A text that needs more bits than its language's limit keeps its
    language and is rejected.
    """
    columns = {"lang_pred": pa.string(), "score": pa.float64(), "bits": pa.float64(), "rejected": pa.bool_()}

    def start() -> Callable[[list], dict]:
        if models is None:
            return lambda texts: {n: [v] * len(texts) for n, v in zip(columns, (UNKNOWN, 0.0, None, True), strict=True)}
        table = WordRows(models.bits)
        names = np.array([*models.languages, UNKNOWN], object)
        most = np.array([limits.get(x, np.inf) for x in models.languages])

        def of(texts: list) -> dict:
            parts = [table.sums([x.split() for x in part]) for part in slices([x or "" for x in texts])]
            sums = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            known = sums[:, -1] > 0
            bits = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            score = 1 / np.exp2(-np.minimum(sums[:, -1:], 20) * (bits - least[:, None])).sum(axis=1)
            return {
                "lang_pred": names[np.where(known, best, len(names) - 1)], "score": np.where(known, score, 0.0),
                "bits": np.where(known, least, 0.0), "rejected": ~known | (least > most[best]),
            }

        return of

    return from_text(documents, columns, start)


def language_of(documents: DataFrame, learn: Column, per_language: int = 400) -> DataFrame:
    """doc_id and the language of every document, learned from ``lang`` of the rows where ``learn`` holds."""
    models, limits = fit(documents.where(learn).select("doc_id", "text", "lang"), per_language)
    return identify(documents.select("doc_id", "text"), models, limits)
