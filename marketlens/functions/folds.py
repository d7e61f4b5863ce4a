"""Sequential folds per key, streamed over sorted partitions.

Rows are hash-partitioned by key and sorted by (key, order) within each
partition; one Python pass per partition walks them in that order and resets
its state whenever the key changes. No group is ever materialised whole and
there is no per-group call overhead, so a million small keys cost the same as
one large one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def fold_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    schema: str | StructType,
    init: Callable[[Any], Any],
    step: Callable[[Any, Any], tuple[Any, tuple]],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``step(state, row) -> (state, output_tuple)`` to every row, per key in ``order``.

    ``init(first_row)`` creates a key's state. Output tuples follow ``columns``.
    """
    prepared = df.repartition(key).sortWithinPartitions(key, *order)
    cols = list(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sentinel = object()
        current = sentinel
        state = None
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                k = getattr(r, key)
                if current is sentinel or k != current:
                    current = k
                    state = init(r)
                state, rec = step(state, r)
                out.append(rec)
            yield pd.DataFrame(out, columns=cols)

    return prepared.mapInPandas(run, schema)
