"""Substring deduplication: windows of words that an earlier place of the corpus already has.

Every window of ``window`` words gets a Rabin-Karp hash.  Within a block of
documents only the earliest window of a hash goes on, so a passage that a
third of all documents share puts one entry per block into the shuffle.  The
entries are dealt by a second hash, and each task finds the earliest of its
windows.  Later ones go on to the task that has their document's share, packed
again, and merge there into maximal intervals of words to remove.

Hashes travel as packed numbers, about ten bytes a window.  Together with the
partition that the second hash picks they tell windows apart by 64 bits plus
the logarithm of the number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.llm.texts import Rolling, mixed, numbered, pieces, unwrapped, utf8, with_row, word_bounds, word_hashes

BLOCK_WINDOWS = 800_000
BYTES_PER_PARTITION = 10_000_000
_SECOND_BASE = 0xD1342543DE82EF95
_PACKED = "part int, hashes binary, docs binary, starts binary"


def _packed(a: np.ndarray) -> bytes:
    """The bytes of the numbers, all first bytes first: like high bytes then lie together and compress."""
    return a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which entries have an earlier one, by document and then start, with their hash."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = ranked[1:] != ranked[:-1]
    repeated = ~(new[:-1] & new[1:])
    members, group = order[repeated], np.cumsum(new[:-1])[repeated]
    order = np.lexsort((starts[members], docs[members], group))
    members, group = members[order], group[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    earliest = np.repeat(members[first], np.diff(np.append(first, len(group))))
    out = np.zeros(len(hashes), bool)
    out[members] = (docs[members] != docs[earliest]) | (starts[members] != starts[earliest])
    return out


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each piece of a batch: two hashes, document and start of every window."""
    data, offsets = utf8(batch["text"])
    keys = batch["key"].to_numpy(zero_copy_only=False)
    for a, b in pieces(offsets):
        own, part = offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]]
        begins, ends = word_bounds(part, own)
        words = word_hashes(part, begins, ends)
        row = np.searchsorted(own, begins, side="right") - 1
        at = np.arange(max(0, len(words) - window + 1))
        at = at[row[at] == row[at + window - 1]]
        first_word = np.searchsorted(begins, own[:-1])
        yield (
            mixed(Rolling(words)(at, at + window)),
            mixed(Rolling(words, _SECOND_BASE)(at, at + window)),
            keys[a:b][row[at]],
            (at - first_word[row[at]]).astype(np.uint32),
        )


def _rows(part: np.ndarray, hashes: np.ndarray | None, docs: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for own in np.split(order, cuts[1:]) if len(order) else ():
        yield int(part[own[0]]), _packed(hashes[own]) if hashes is not None else b"", _packed(docs[own]), _packed(starts[own])


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """``key`` and ``gone``: pairs (begin, end) of the words in windows that also start earlier in the corpus."""
    spark = rows.sparkSession
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BYTES_PER_PARTITION))

    def block(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, second, docs, starts = (np.concatenate(x) for x in zip(*held, strict=True))
        late, part = later(hashes, docs, starts), (second % np.uint64(parts)).astype(np.int32)
        found = [*_rows(part[~late], hashes[~late], docs[~late], starts[~late]), *_rows(part[late], None, docs[late], starts[late])]
        types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        columns = zip(*found, strict=True) if found else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "hashes", "docs", "starts"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for found in _windows(batch, window):
                held.append(found)
                n += len(found[0])
                if n >= BLOCK_WINDOWS:
                    yield block(held)
                    held, n = [], 0
        if n:
            yield block(held)

    def dealt(docs: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = (mixed(docs.view(np.uint64), 3) % np.uint64(parts)).astype(np.int32)
        found = [(p, d, s) for p, _, d, s in _rows(part, None, docs, starts)]
        if found:
            part, docs, starts = zip(*found, strict=True)
            columns = [pa.array(part, pa.int32()), pa.array(docs, pa.binary()), pa.array(starts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "docs", "starts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, held = [], []
        for batch in batches:
            for hashes, docs, starts in zip(batch["hashes"], batch["docs"], batch["starts"], strict=True):
                places = _unpacked(docs.as_py(), np.int64), _unpacked(starts.as_py(), np.uint32)
                if len(hashes.as_py()):
                    held.append((_unpacked(hashes.as_py(), np.uint64), *places))
                else:
                    late.append(places)
        if held:
            hashes, docs, starts = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            found = later(hashes, docs, starts)
            late.append((docs[found], starts[found]))
        if late:
            yield from dealt(*(np.concatenate(x) for x in zip(*late, strict=True)))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [
            (_unpacked(d.as_py(), np.int64), _unpacked(s.as_py(), np.uint32).astype(np.int64))
            for batch in batches for d, s in zip(batch["docs"], batch["starts"], strict=True)
        ]
        if not held:
            return
        docs, starts = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        new = np.diff(docs, prepend=docs[:1] - 1) != 0
        apart = np.flatnonzero(new | (np.diff(starts, prepend=0) > window))
        runs = np.stack([starts[apart], starts[np.append(apart[1:], len(starts)) - 1] + window], axis=1).astype(np.int32)
        first = np.flatnonzero(new[apart])
        packed = [x.tobytes() for x in np.split(runs, first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(docs[apart[first]]), pa.array(packed, pa.binary())], ["key", "gone"])

    entries = rows.select("key", "text").mapInArrow(hashed, _PACKED).repartitionById(parts, F.col("part"))
    late = entries.mapInArrow(counted, "part int, docs binary, starts binary").repartitionById(parts, F.col("part"))
    return late.mapInArrow(merged, "key long, gone binary")


def drop_repeated_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20) -> DataFrame:
    """Every input row with its kept words as text, ``n_words``, ``n_removed`` and ``spans``.

    A word goes if it lies in a window whose words also start at an earlier
    place: in a document of a smaller id, or earlier in its own.  Windows are
    judged on the texts as they come, so the first copy always stays whole.
    The kept words are joined by one space; ``spans`` are the maximal removed
    ranges, counted in words.  Null, empty and shorter texts have no window.
    Rows without an id come last, and those with the same id in the order of
    their texts' hashes; a repeated row is a later copy.
    """
    rows = numbered(docs, id_column, text_column)
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed, spans = [], [], [], []
            for text, gone in zip(batch["text"], batch["gone"], strict=True):
                words = (text.as_py() or "").encode().split()  # for bytes, white space is exactly the six ASCII characters
                n_words.append(len(words))
                edges = np.minimum(np.frombuffer(gone.as_py() or b"", np.int32), len(words)).tolist()
                spans.append([{"begin": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                n_removed.append(sum(edges[1::2]) - sum(edges[::2]))
                left = words if not edges else [w for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)], strict=True) for w in words[a:b]]
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, span)],
                ["row", "kept", "n_words", "n_removed", "spans"],
            )

    added = "kept string, n_words long, n_removed long, spans array<struct<begin: long, end: long>>"
    done = rows.join(repeated_windows(rows, window), "key", "left").select("row", "text", "gone").mapInArrow(run, with_row(rows, added))
    return unwrapped(done, docs, text_column, {text_column: F.col("kept"), **{n: F.col(n) for n in ("n_words", "n_removed", "spans")}})
