"""Per-text work that repeats for every word, done once for each distinct word.

Texts are cut at ASCII white space.  A `PieceTable` keeps one row of numbers for each
piece it has seen, so a text becomes an array of row numbers and everything after that is
array arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
SLICE_ROWS = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """From now on send Python workers few rows at a time: whole texts are long, and both
    sides hold a batch in memory several times.  Results do not depend on it."""
    spark.conf.set(BATCH_ROWS, str(SLICE_ROWS))


@contextmanager
def sending_small_batches(spark: SparkSession) -> Iterator[None]:
    """`use_small_batches` for the jobs that run within the block."""
    before = spark.conf.get(BATCH_ROWS)
    use_small_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


class PieceTable:
    """Rows that `describe` makes for lists of pieces, kept until `limit` is reached and
    then started afresh; memory is bounded and results do not depend on it."""

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], limit: int = 120_000):
        self._describe = describe
        self._limit = limit
        self._numbers: dict[bytes, int] = {}
        self._rows: list[np.ndarray] = []
        self.rows = np.empty((0, 0))

    def look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of all pieces of `texts` in order, and where each text ends."""
        split = [text.split() for text in texts]
        ends = np.cumsum([len(s) for s in split])
        pieces = list(chain.from_iterable(split))
        if len(self._numbers) > self._limit:
            self._numbers, self._rows = {}, []
        numbers = self._numbers
        new = list(set(pieces).difference(numbers))
        if new or not self._rows:
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new)), strict=True))
            self._rows = [np.concatenate([*self._rows, self._describe(new)])]
            self.rows = self._rows[0]
        return np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces)), ends


def small_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in batches of few rows, for work whose output is larger than its input."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of an Arrow binary array, null as empty, in lists of moderate size."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held
