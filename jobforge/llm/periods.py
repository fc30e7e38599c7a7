"""Periodic runs: stretches of a text that say the same words over and over.

A run of period q is a stretch in which words q apart are the same.  Periods
are taken by octave.  For each octave a text is cut into overlapping tiles some
times as long as the octave's periods, and every tile is solved by itself: at
each of its boundaries, the Z-function tells how far the text from there agrees
with the text one period on.  A long run gives a fragment in each tile that it
crosses; fragments meet by document and period and are joined to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.llm.texts import Rolling, mixed, pieces, spread, unwrapped, utf8, with_row, word_bounds, word_hashes, wrapped

MIN_LENGTH = 24
MIN_REPEATS = 3
# The lowest octave has all periods below this; any run then holds a whole block of so many words, at a multiple of it.
LOWEST = 8
TILE_WORDS = 1 << 17
TILE_PERIODS = 16
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_DDL = "struct<start: long, length: long, period: long>"


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` (a power of two) words from each place on; halves are mixed, so their order counts."""
    step = 1
    while step < size:
        words = mixed(words[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ words[step:], step)
        step *= 2
    return words


def _agreement(rolled: Rolling, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or, if ``back``, before them) are the same, up to ``most``."""
    known = np.zeros(len(a), np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        longer = known + step
        open_ = np.flatnonzero(longer <= most)
        x, y, n = a[open_], b[open_], longer[open_]
        same = rolled(x - n, x) == rolled(y - n, y) if back else rolled(x, x + n) == rolled(y, y + n)
        known[open_[same]] = n[same]
        step //= 2
    return known


def solve_tile(words: np.ndarray, octave: int, cut_before: bool, cut_after: bool) -> Iterator[tuple[int, int, int]]:
    """Fragments ``period, begin, end`` of a tile: from ``begin`` to ``end``, each word equals the one a period on.

    Periods go from ``octave`` to below twice that; in the lowest octave, from
    1.  No period is a multiple of a shorter one of the same stretch.
    Stretches under two periods are left out, unless the tile cuts them.
    """
    if len(words) < 2 * octave:
        return
    block = _blocks(words, octave)
    grid = block[: len(block) // octave * octave].reshape(-1, octave)  # a row begins at a boundary
    if octave == LOWEST:
        at, period = np.nonzero(grid[:, 1:] == grid[:, :1])
        first = np.diff(at, prepend=-1) != 0  # the shortest one; the others are its multiples
        near, period = at[first], period[first] + 1
    else:
        near, period = np.zeros((2, 0), np.int64)
    rest = np.zeros(octave - len(block[len(grid) * octave :]), np.uint64)
    ahead = np.concatenate([grid[1:], np.concatenate([block[len(grid) * octave :], rest])[None]])
    far, more = np.nonzero(ahead == grid[:, :1])
    more = more + octave
    inside = far * octave + more < len(block)
    far, more = far[inside], more[inside]
    if len(far):
        rows = np.unique(far)
        again = grid[rows, 1:] == grid[rows, :1]
        own = np.where(again.any(axis=1), again.argmax(axis=1) + 1, 4 * octave)[np.searchsorted(rows, far)]  # the block's own period
        left = far * octave + more - octave
        whole = (more - own < octave) | (block[np.maximum(left - own, 0)] == block[left])
        single = (more % own != 0) | ~whole
        far, more = far[single], more[single]
    at, period = np.concatenate([near, far]) * octave, np.concatenate([period, more])
    if not len(at):
        return
    rolled = Rolling(words)
    end = at + _agreement(rolled, at, at + period, len(words) - at - period, back=False)
    begin = at - _agreement(rolled, at, at + period, at, back=True)
    cut = (cut_before & (begin == 0)) | (cut_after & (end + period == len(words)))
    long_enough = cut | (end - begin >= (MIN_REPEATS - 1) * period)
    found = np.unique(np.stack([period, begin, end], axis=1)[long_enough], axis=0)
    for q, a, b in found.tolist():
        same = np.diff(np.concatenate([[0], words[a:b] == words[a + q : b + q], [0]]))  # what the hashes say is looked at word by word
        for x, y in zip(np.flatnonzero(same == 1).tolist(), np.flatnonzero(same == -1).tolist(), strict=True):
            yield q, a + x, a + y


def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key``, ``twin``, ``period``, ``begin`` and ``end`` of every fragment of every text."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for a, b in pieces(offsets):
            own, part = offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]]
            starts, ends = word_bounds(part, own)
            row = np.searchsorted(own, starts, side="right") - 1
            text = np.arange(b - a)
            # The texts lie one after the other, each ended by a word of its own.
            words = np.insert(word_hashes(part, starts, ends), np.searchsorted(row, text, side="right"), mixed(text.astype(np.uint64), 99))
            length = np.bincount(row, minlength=b - a)
            found, octave = [], LOWEST
            while octave == LOWEST or MIN_REPEATS * octave <= length.max(initial=0):
                first = np.cumsum(length + 1) - length - 1
                enough = length >= MIN_REPEATS * octave
                if octave > LOWEST and 2 * length[enough].sum() < len(words):  # most words lie in texts too short for these periods
                    words = np.concatenate([words[x : x + n + 1] for x, n in zip(first[enough], length[enough], strict=True)])
                    text, length = text[enough], length[enough]
                    first = np.cumsum(length + 1) - length - 1
                size = max(TILE_WORDS, TILE_PERIODS * octave)
                for begin in range(0, len(words), size):
                    end = min(len(words), begin + size + 4 * octave)
                    for q, x, y in solve_tile(words[begin:end], octave, begin > 0, end < len(words)):
                        of = int(np.searchsorted(first, begin + x, side="right")) - 1
                        found.append((text[of], q, begin + x - first[of], begin + y - first[of]))
                octave *= 2
            if found:
                of, *numbers = np.array(found, np.int64).T
                columns = [batch[c].slice(a, b - a).take(pa.array(of)) for c in ("key", "twin")]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, numbers)], ["key", "twin", "period", "begin", "end"])


def periodic_runs(rows: DataFrame) -> DataFrame:
    """``key``, ``twin`` and ``runs``, by start and then period, of every text that has any."""
    found = rows.select("key", "twin", "text").mapInArrow(fragments, "key long, twin long, period long, begin long, end long")

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for period, parts in zip(batch["period"].to_pylist(), batch["parts"].to_pylist(), strict=True):
                whole: list[list[int]] = []
                for part in sorted((p["begin"], p["end"]) for p in parts):
                    if whole and part[0] <= whole[-1][1]:
                        whole[-1][1] = max(whole[-1][1], part[1])
                    else:
                        whole.append([*part])
                lengths = [(begin, end - begin + period) for begin, end in whole]
                runs.append([{"start": s, "length": n, "period": period} for s, n in lengths if n >= max(MIN_LENGTH, MIN_REPEATS * period)])
            yield pa.RecordBatch.from_arrays([batch["key"], batch["twin"], pa.array(runs, pa.list_(_RUN))], ["key", "twin", "runs"])

    met = found.groupBy("key", "twin", "period").agg(F.collect_set(F.struct("begin", "end")).alias("parts"))
    runs = met.mapInArrow(stitch, f"key long, twin long, runs array<{_RUN_DDL}>").where("size(runs) > 0")
    by_place = F.array_sort(F.transform(F.flatten(F.collect_list("runs")), lambda r: F.struct(r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return runs.groupBy("key", "twin").agg(
        F.transform(by_place, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))).alias("runs")
    )


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every input row with its runs collapsed, and ``n_words``, ``n_dropped``, ``runs`` and ``strongest``.

    A run is a stretch of 24 words or more in which words q apart are the same,
    for q, its smallest period, at most a third of its length; no neighbouring
    word would carry it on.  Of each run the first q words stay, unless another
    run drops them; the words left are joined by one space.  ``runs`` come by
    start and then period, counted in words from 0; ``strongest`` is the one
    with the most repeats (ties: the first start, then the shorter period).

    A null or empty text has no words and comes back empty.  Texts are judged
    one by one, so rows without an id, with the same id or with the same text
    get what their own text gives.  The added columns replace input columns of
    their names.
    """
    rows = wrapped(docs, id_column, text_column).withColumn("twin", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_dropped, strongest = [], [], [], []
            for text, runs in zip(batch["text"], batch["runs"].to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()  # for bytes, white space is exactly the six ASCII characters
                gone = np.zeros(len(words), bool)
                if runs:
                    start, length, period = np.array([[r["start"], r["length"], r["period"]] for r in runs]).T
                    gone = spread(start + period, length - period, len(words))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if runs else words).decode())
                n_words.append(len(words))
                n_dropped.append(int(gone.sum()))
                strongest.append(max(runs or (), key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_dropped, pa.int64()), batch["runs"], pa.array(strongest, _RUN)],
                ["row", "kept", "n_words", "n_dropped", "runs", "strongest"],
            )

    joined = rows.join(periodic_runs(rows), ["key", "twin"], "left").select("row", "text", F.coalesce("runs", F.array().cast(f"array<{_RUN_DDL}>")).alias("runs"))
    done = joined.mapInArrow(run, with_row(rows, f"kept string, n_words long, n_dropped long, runs array<{_RUN_DDL}>, strongest {_RUN_DDL}"))
    return unwrapped(done, docs, text_column, {text_column: F.col("kept"), **{n: F.col(n) for n in ("n_words", "n_dropped", "runs", "strongest")}})
