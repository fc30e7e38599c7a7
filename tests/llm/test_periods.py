"""Periodic runs against a plain search over every period."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from jobforge.llm import periods


def brute(words):
    """(start, period, length) of every run."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            begin = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i - begin + q >= max(24, 3 * q):
                found.setdefault((begin, i - begin + q), q)  # smaller periods come first
            i += 1
    return sorted((start, q, length) for (start, length), q in found.items())


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return " ".join(b)


def texts(seed=0, n=150):
    """Invented words that repeat in parts, and sequences known for having few or many repeats."""
    rng = random.Random(seed)
    doubling = " ".join("ab"[i.bit_count() & 1] for i in range(5000))  # no stretch of it comes three times in a row
    out = [None, "", " \n ", "one", "x " * 23, "x " * 24, "\tx\n" * 900, doubling, fibonacci(900)]
    for _ in range(n):
        words = []
        for _ in range(rng.randint(1, 5)):
            kinds = rng.choice([1, 2, 3, 30])
            unit = [str(rng.randrange(kinds)) for _ in range(rng.randint(1, 50))] * rng.choice([1, 1, 3])
            words += (unit * 8)[: rng.randint(1, 8 * len(unit))]
        out.append(" ".join(words))
    return out


def test_runs_and_what_is_left(spark):
    known = texts()
    rows = [(n if n % 7 else None, text, "own", "own") for n, text in enumerate(known)]  # some have no id
    rows += [(1, known[20], "own", "own"), (1, known[20], "own", "own"), (1, known[21], "own", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row string").repartition(4)
    found = periods.collapse_runs(docs.withColumn("before", docs["text"])).collect()
    assert len(found) == len(rows) and sum(len(r["runs"]) for r in found) > 200
    assert sorted(map(str, (r["doc_id"] for r in found))) == sorted(str(r[0]) for r in rows)
    for row in found:
        words = (row["before"] or "").split()
        runs = brute(words)
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == runs and row["row"] == "own"
        gone = {i for start, q, length in runs for i in range(start + q, start + length)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row["n_words"], row["n_dropped"]) == (len(words), len(gone))
        best = max(runs, key=lambda r: (Fraction(r[2], r[1]), -r[0], -r[1]), default=None)
        assert (row["strongest"] and (row["strongest"]["start"], row["strongest"]["period"], row["strongest"]["length"])) == best


def test_fragments_of_small_tiles_join(monkeypatch):
    monkeypatch.setattr(periods, "TILE_WORDS", 64)
    monkeypatch.setattr(periods, "TILE_PERIODS", 8)
    known = texts(seed=1)
    numbers = pa.array(range(len(known)), pa.int64())
    batch = pa.RecordBatch.from_arrays([numbers, numbers, pa.array(known, pa.string())], ["key", "twin", "text"])
    covered = {}
    for part in periods.fragments([batch]):
        for f in part.to_pylist():
            covered.setdefault((f["key"], f["period"]), set()).update(range(f["begin"], f["end"]))
    for number, text in enumerate(known):
        for start, q, length in brute((text or "").split()):
            own = covered[number, q]
            assert own.issuperset(range(start, start + length - q)) and start - 1 not in own and start + length - q not in own


def test_a_very_long_text(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(60_000)]
    text = " ".join([*words, *words[:20_000] * 3, *["again"] * 150_000, *words[:99]])
    row = periods.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(text) > 1_500_000 and [tuple(r) for r in row["runs"]] == [(60_000, 60_000, 20_000), (120_000, 150_000, 1)]
    assert row["n_dropped"] == 40_000 + 149_999


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periods.collapse_runs(none).columns == ["doc_id", "text", "n_words", "n_dropped", "runs", "strongest"]
    assert periods.collapse_runs(none).count() == 0


@pytest.mark.parametrize("octave", [8, 16])
def test_short_tiles_have_no_fragments(octave):
    assert not list(periods.solve_tile(np.arange(octave, dtype=np.uint64), octave, True, True))
