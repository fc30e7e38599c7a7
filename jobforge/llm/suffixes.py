"""Suffix-array deduplication: byte strings that the corpus has at another place too.

A suffix array of a whole corpus fits nowhere, but only strings of ``length``
bytes or more matter.  Each window of that length has an anchor, the least
hashed short gram in it; equal windows have equal anchors.  Neighbouring
windows with one anchor make a segment.  Segments whose anchor occurs once in
the corpus are done.  The others meet by anchor: each task sorts the suffixes
of its segments, and from the previous and next smaller positions in suffix
order it reads which windows match an earlier place.

Of equal segments the first and one later copy take part; all further copies
share the later one's result, so a group of copies of any size costs two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.config import checkpoint_dir
from jobforge.llm.texts import PIECE_BYTES, byte_hashes, mixed, numbered, pieces, spread, unwrapped, utf8, with_row

GRAM = 64
_PLACE_BITS = 21  # two ranks and a place fit one number
CHUNK = 1_000_000


def _slices(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Bytes, row offsets, keys and the place in the row where the bytes begin; a long row comes in overlapping parts."""
    data, offsets = utf8(batch["text"])
    keys = batch["key"].to_numpy(zero_copy_only=False)
    for a, b in pieces(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if b > a + 1 or len(part) <= PIECE_BYTES:
            yield part, own, keys[a:b], 0
            continue
        for begin in range(0, len(part) - length + 1, PIECE_BYTES):
            cut = part[begin : begin + PIECE_BYTES + length - 1]
            yield cut, np.array([0, len(cut)]), keys[a:b], begin


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``anchor``, ``segment`` (hash of its bytes), ``key``, ``start`` and ``n``, the number of its windows."""
    for batch in batches:
        for data, offsets, keys, base in _slices(batch, length):
            if len(data) < length:
                continue
            rolled = byte_hashes(data)
            at = np.arange(len(data) - GRAM + 1)
            grams = mixed(rolled(at, at + GRAM))
            # The high bits choose the gram, the low bits say where it is; the leftmost wins a tie.
            chosen = _least(grams >> np.uint64(24) << np.uint64(24) | at.astype(np.uint64), length - GRAM + 1)
            anchor = (chosen & np.uint64(2**24 - 1)).astype(np.int64)
            row = np.repeat(np.arange(len(keys)), np.diff(offsets))
            inside = row[: len(anchor)] == row[length - 1 :]
            change = np.ones(len(anchor), bool)
            change[1:] = (anchor[1:] != anchor[:-1]) | (row[1 : len(anchor)] != row[: len(anchor) - 1]) | ~inside[:-1]
            begin = np.flatnonzero(change & inside)
            stop = np.append(np.flatnonzero(change | ~inside), len(anchor))
            end = stop[np.searchsorted(stop, begin, side="right")]
            content = mixed(rolled(begin, end + length - 1) ^ (end - begin).astype(np.uint64), 7)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[anchor[begin]].view(np.int64)),
                    pa.array(content.view(np.int64)),
                    pa.array(keys[row[begin]]),
                    pa.array(begin - offsets[row[begin]] + base),
                    pa.array((end - begin).astype(np.int32)),
                ],
                ["anchor", "segment", "key", "start", "n"],
            )


def sorted_suffixes(data: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the ``length`` bytes there, and a number for each different string.

    Ranks of short prefixes combine to those of prefixes twice as long.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    depth = min(5, length)
    first = np.zeros(n, np.uint64)
    for k in range(depth):
        first = first << np.uint64(8) | padded[k : n + k]
    small = n < 1 << _PLACE_BITS
    low, mask = np.uint64(_PLACE_BITS), np.uint64((1 << _PLACE_BITS) - 1)

    def ranked(key: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if small:  # the place rides along, so that the numbers themselves are sorted
            key = np.sort(key << low | of.astype(np.uint64))
            order, key = (key & mask).astype(np.int64), key >> low
        else:
            by = np.argsort(key, kind="stable")
            order, key = of[by], key[by]
        return order, np.cumsum(np.diff(key, prepend=key[:1]) != 0)

    everywhere = np.arange(n)
    order, group = ranked(first, everywhere)
    while depth < length:
        rank = np.zeros(n + length, np.uint32)
        rank[order] = group
        step = min(depth, length - depth)
        depth += step
        of = everywhere if depth < length else places
        here, ahead = (rank[:n], rank[step : n + step]) if of is everywhere else (rank[of], rank[of + step])
        order, group = ranked(here.astype(np.uint64) << (low if small else np.uint64(32)) | ahead, of)
    if len(order) != len(places):
        wanted = np.zeros(n, bool)
        wanted[places] = True
        order, group = order[wanted[order]], group[wanted[order]]
    return order, group


def _previous_smaller(places: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether a smaller place stands before each one in its group."""
    value = places + (np.cumsum(np.diff(group, prepend=group[:1]) != 0)) * (int(places.max(initial=0)) + 1)
    near = np.arange(len(value)) - 1
    open_ = np.flatnonzero((near >= 0) & (value[near] > value))
    while len(open_):  # all between a place and its ``near`` one is larger, so ``near`` can jump on
        near[open_] = near[near[open_]]
        open_ = open_[near[open_] >= 0]
        open_ = open_[value[near[open_]] > value[open_]]
    return (near >= 0) & (group[near] == group)


def previous_factors(order: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which suffixes, in suffix order, share their first bytes with one at an earlier place.

    The longest match with any earlier place is the one with the previous or
    the next smaller place in suffix order, so those two decide.
    """
    return _previous_smaller(order, group) | _previous_smaller(order[::-1], group[::-1])[::-1]


def _matched(texts: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """For each text, which of its windows occur in an earlier text or place (or, without ``keep_first``, in any other)."""
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.concatenate([[0], ends[:-1]])
    counts = np.array([len(t) - length + 1 for t in texts])
    places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    order, group = sorted_suffixes(data, places, length)
    shared = np.bincount(group)[group] > 1
    order, group = order[shared], group[shared]
    found = previous_factors(order, group)
    if not keep_first:
        found |= previous_factors(len(data) - order, group)
    hit = np.zeros(len(data), bool)
    hit[order[found]] = True
    return [hit[a : a + n] for a, n in zip(starts, counts, strict=True)]


def _runs(hit: np.ndarray) -> bytes:
    """Runs of hits as pairs (begin, end)."""
    return np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).astype(np.int32).tobytes()


def repeated_strings(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``key`` and ``spans``: start of a segment and runs of its windows that are repeated."""
    checkpoint_dir(rows.sparkSession)
    found = rows.select("key", "text").mapInArrow(
        lambda batches: segments(batches, length), "anchor long, segment long, key long, start long, n int"
    ).checkpoint()
    place = F.struct("key", "start", "n")
    kinds = found.groupBy("anchor", "segment").agg(F.count("n").alias("copies"), F.min(place).alias("first"), F.max(place).alias("last"))
    common = found.groupBy("anchor").agg(F.count("n").alias("all")).where("all > 1").select("anchor")
    kinds = kinds.join(common, "anchor").checkpoint()
    wanted = kinds.select("anchor", "segment", F.explode(F.when(F.col("copies") > 1, F.array("first", "last")).otherwise(F.array("first"))).alias("at"))
    asked = wanted.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(F.struct("anchor", "segment", "at.start", "at.n")).alias("asked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, key, asked in zip(batch["text"], batch["key"], batch["asked"], strict=True):
                text, asked = (text.as_py() or "").encode(), asked.values if hasattr(asked, "values") else asked
                start, n = (asked.field(c).to_numpy(zero_copy_only=False) for c in ("start", "n"))
                whole = [text[s : s + k + length - 1] for s, k in zip(start.tolist(), n.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [asked.field("anchor"), asked.field("segment"), pa.array(np.full(len(start), key.as_py())), asked.field("start"), pa.array(whole, pa.binary())],
                    ["anchor", "segment", "key", "start", "bytes"],
                )

    def solve(held: list[dict]) -> pa.RecordBatch:
        held = [h for h in held if len(h["bytes"]) >= length]
        held.sort(key=lambda h: (h["key"], h["start"]))  # so that places follow the order of the corpus
        hits = _matched([h["bytes"] for h in held], length, keep_first) if held else []
        columns = [pa.array([h[c] for h in held], pa.int64()) for c in ("anchor", "segment", "key", "start")]
        return pa.RecordBatch.from_arrays([*columns, pa.array([_runs(h) for h in hits], pa.binary())], ["anchor", "segment", "at_key", "at_start", "runs"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for one in batch.to_pylist():
                if size >= CHUNK and one["anchor"] != held[-1]["anchor"]:
                    yield solve(held)
                    held, size = [], 0
                held.append(one)
                size += len(one["bytes"])
        if held:
            yield solve(held)

    texts = rows.join(asked, "key").select("row", "key", "text", "asked").mapInArrow(
        cut, "anchor long, segment long, key long, start long, bytes binary"
    )
    matched = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        match, "anchor long, segment long, at_key long, at_start long, runs binary"
    )
    # The first copy has its own result, every later one that of the last.
    place = F.struct("at_key", "at_start")
    # They are looked up by the segment and a number made from it and its anchor, 128 bits in all: Spark then deals both
    # sides anew, and can split a segment that a large share of all documents has.
    number = F.xxhash64("segment", "anchor").alias("number")
    results = matched.groupBy("anchor", "segment").agg(F.min(F.struct(place, "runs")).alias("a"), F.max(F.struct(place, "runs")).alias("b"))
    results = results.where("length(a.runs) > 0 or length(b.runs) > 0").select(number, "segment", "a", "b")
    is_first = (F.col("key") == F.col("a.col1.at_key")) & (F.col("start") == F.col("a.col1.at_start"))
    return (
        found.select(number, "segment", "key", "start").join(results, ["number", "segment"])
        .select("key", F.struct("start", F.when(is_first, F.col("a.runs")).otherwise(F.col("b.runs")).alias("runs")).alias("span"))
        .groupBy("key").agg(F.collect_list("span").alias("spans"))
    )


def drop_repeated_strings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400, keep_first: bool = True
) -> DataFrame:
    """Every input row with the bytes left as ``kept``, and ``n_bytes``, ``n_removed`` and ``spans``.

    A byte goes if a string of ``length`` bytes around it also starts at an
    earlier place (smaller id, or earlier in the same text), or at any other
    place if not ``keep_first``.  Strings lie within one text and are judged
    on the texts as they come.  ``spans`` are the maximal removed ranges of
    bytes.  ``kept`` is binary, since a cut can split a character; the text
    column gets it with such halves replaced.  Null texts are empty.  Rows
    without an id come last, and those with the same id in the order of their
    texts' hashes; a repeated row is a copy like any other.
    """
    rows = numbered(docs, id_column, text_column)
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_bytes, n_removed, spans = [], [], [], []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                text = (text.as_py() or "").encode()
                runs = [(s["start"], np.frombuffer(s["runs"], np.int32).reshape(-1, 2)) for s in found.as_py() or ()]
                edges = []
                if runs:
                    pairs = np.concatenate([r + s for s, r in runs])
                    gone = spread(pairs[:, 0], pairs[:, 1] - pairs[:, 0] + length - 1, len(text))
                    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
                cuts = list(zip(edges[::2], edges[1::2], strict=True))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)], strict=True)))
                n_bytes.append(len(text))
                n_removed.append(sum(b - a for a, b in cuts))
                spans.append([{"begin": a, "end": b} for a, b in cuts])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, span)],
                ["row", "kept", "n_bytes", "n_removed", "spans"],
            )

    added = "kept binary, n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>"
    done = (
        rows.join(repeated_strings(rows, length, keep_first), "key", "left")
        .select("row", "key", "text", "spans").mapInArrow(run, with_row(rows, added))
    )
    columns = {n: F.col(n) for n in ("kept", "n_bytes", "n_removed", "spans")}
    return unwrapped(done, docs, text_column, {text_column: F.make_valid_utf8(F.col("kept").cast("string")), **columns})
