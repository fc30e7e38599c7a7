"""Helpers shared by the corpus operators.

Rows reach Python in Arrow batches.  A batch is cut into pieces of a few
megabytes, so what a task holds does not follow the size of its partition;
only a single longer document makes a larger piece.

Ids: operators that compare documents go by the order of their ids.  A row
without an id comes after all others, and rows with the same id stand in the
order of their texts' hashes.  Each is a document of its own all the same, and
keeps its id, or null, in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobforge.config import checkpoint_dir

LAST_ID = 2**63 - 1
PIECE_BYTES = 1_000_000

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in WHITE_SPACE]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2**64
_powers: dict[int, np.ndarray] = {}


def order_key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def wrapped(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``key``, ``text`` and ``row``, which holds the other input columns: none can clash with a working column."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    return docs.select(F.struct(*others).alias("row"), order_key(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))


def numbered(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Like ``wrapped``, with a ``key`` that no two rows share and that follows the order of ids.

    It is the id itself where all rows have one of their own, which takes a
    look at the ids alone.  Else the rows are sorted and written once, so that
    their numbers stay the same.
    """
    ids = docs.select(F.col(id_column).cast("long").alias("id"))
    if ids.groupBy("id").count().where("count > 1 or id is null").isEmpty():
        return wrapped(docs, id_column, text_column)
    checkpoint_dir(docs.sparkSession)
    order = [F.col(id_column).cast("long").asc_nulls_last(), F.xxhash64(text_column), F.monotonically_increasing_id()]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order[:2]).checkpoint()
    return wrapped(rows, id_column, text_column).withColumn("key", F.monotonically_increasing_id())


def with_row(rows: DataFrame, ddl: str) -> StructType:
    """The schema of ``row`` and the columns in ``ddl``."""
    return StructType([rows.schema["row"], *StructType.fromDDL(ddl).fields])


def unwrapped(result: DataFrame, docs: DataFrame, text_column: str, added: dict[str, Column]) -> DataFrame:
    """The columns of ``docs``, then ``added`` ones; an added column replaces an input column of its name."""
    rest = dict(added)
    kept = [
        (rest.pop(c) if c in rest else F.col("text") if c == text_column else F.col("row").getField(c)).alias(c)
        for c in docs.columns
    ]
    return result.select(*kept, *[c.alias(n) for n, c in rest.items()])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each row begins and the last one ends."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``size`` bytes, or one row."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end; none goes across two rows."""
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mixed(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread what differs in any bit over all bits."""
    h = h + np.uint64(seed)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_OF_BYTE = mixed(np.arange(256, dtype=np.uint64), 0x51ED270B)


class Rolling:
    """Rabin-Karp hashes of any ranges of a sequence, modulo 2**64, from one running sum."""

    def __init__(self, values: np.ndarray, base: int = _BASE):
        self.base = base
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(base, len(values)), out=self.sums[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        undo = _power(pow(self.base, -1, 2**64), len(self.sums))
        return (self.sums[end] - self.sums[begin]) * undo[begin]


def byte_hashes(data: np.ndarray) -> Rolling:
    return Rolling(_OF_BYTE[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed(byte_hashes(data)(starts, ends) ^ (ends - starts).astype(np.uint64))


def spread(covered_from: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a range that begins at ``covered_from``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, covered_from, 1)
    np.add.at(edge, np.minimum(covered_from + length, n), -1)
    return np.cumsum(edge[:-1]) > 0
