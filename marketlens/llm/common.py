"""Helpers shared by the corpus operators: tables, folds of rows, columns computed from texts, word caches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

Batches = Iterator[pa.RecordBatch]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; a row without an id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def from_text(
    df: DataFrame, columns: dict[str, pa.DataType], start: Callable[[], Callable[[list], dict]]
) -> DataFrame:
    """``df`` with its column ``text`` replaced by ``columns``, which Python computes from whole texts.

    ``start()`` runs once per task and gives the function that turns a list of
    texts (None where null) into the values of each new column. All other
    columns pass through untouched.
    """
    kept = [f for f in df.schema.fields if f.name != "text"]
    schema = StructType([*kept, *(StructField(n, from_arrow_type(t)) for n, t in columns.items())])

    def run(batches: Batches) -> Batches:
        of = start()
        for batch in batches:
            made = of(batch.column("text").to_pylist())
            arrays = [batch.column(f.name) for f in kept] + [pa.array(made[n], t) for n, t in columns.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordRows(dict):
    """Gives each distinct word a row number and keeps one row of numbers for it.

    ``features(words)`` computes the rows of new words in one vectorised call.
    Looking up a known word is a plain dict access, so text is scored at the
    price of its distinct words. The table starts anew at ``limit`` words,
    which bounds its memory and changes no result.
    """

    def __init__(self, features: Callable[[list], np.ndarray], limit: int = 1_000_000):
        super().__init__()
        self.features, self.limit = features, limit
        self.rows: np.ndarray | None = None
        self.new: list = []

    def __missing__(self, word) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def of(self, words: list) -> np.ndarray:
        """The row of each word of ``words``, in order."""
        if len(self) > self.limit:
            self.clear()
            self.rows = None
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            made = self.features(self.new)
            used = len(self) - len(self.new)
            if self.rows is None or len(self) > len(self.rows):
                grown = np.zeros((max(1024, 2 * len(self)), *made.shape[1:]), made.dtype)
                if self.rows is not None:
                    grown[:used] = self.rows[:used]
                self.rows = grown
            self.rows[used : len(self)] = made
            self.new = []
        if self.rows is None:
            return np.zeros((0, *self.features([]).shape[1:]))
        return self.rows[at]

    def sums(self, texts: list[list]) -> np.ndarray:
        """For each list of words, the sum of its words' rows."""
        rows = self.of([w for words in texts for w in words]).astype(np.float64)
        at = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        columns = [np.bincount(at, weights=rows[:, k], minlength=len(texts)) for k in range(rows.shape[1])]
        return np.stack(columns, axis=1)


def slices(texts: list, chars: int = 1_000_000) -> Iterator[list]:
    """``texts`` in order, in lists that hold about ``chars`` characters at most, or one longer text."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
