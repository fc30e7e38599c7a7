"""Benchmark decontamination: find passages of test questions and answers in documents.

Test items are cut into windows of ten words.  One Aho-Corasick automaton
over word numbers finds every window of every item in a single scan of a
text; word positions lead back to places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.config import checkpoint_dir
from jobforge.llm.texts import spread, unwrapped, with_row, wrapped

# Digits, letters and all that is not ASCII make words; A-Z count as a-z; the rest separates.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_STATE = "text string, hits array<int>, items array<string>, n_words long, places array<struct<begin: long, end: long>>"
_PLACES = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def build(items: list[tuple[str | None, str | None]], window: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Numbers of the items' words, and the automaton over them that gives each window's length and items."""
    numbers: dict[bytes, int] = {}
    of_window: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        codes = [numbers.setdefault(w, len(numbers) + 1) for w in normal_words((text or "").encode())]
        for i in range(max(1, len(codes) - window + 1) if codes else 0):
            of_window.setdefault(tuple(codes[i : i + window]), set()).update([] if item is None else [item])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for codes, found in of_window.items():
        automaton.add_word(codes, (len(codes), sorted(found)))
    automaton.make_automaton()
    return numbers, automaton


def _scan(rows: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """``rows`` with the words that the items' windows cover, and those items, added to ``hits`` and ``items``."""
    shared = rows.sparkSession.sparkContext.broadcast(build(items, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, automaton = shared.value
        for batch in batches:
            hits, items, n_words, places = [], [], [], []
            for text, old_hits, old_items in zip(batch["text"], batch["hits"], batch["items"], strict=True):
                raw = (text.as_py() or "").encode()
                codes = tuple(numbers.get(w, 0) for w in normal_words(raw))
                covered, found = set(old_hits.as_py()), set(old_items.as_py())
                ends, lengths = [], []
                for end, (length, of) in automaton.iter(codes) if len(automaton) and codes else ():
                    ends.append(end + 1 - length)
                    lengths.append(length)
                    found.update(of)
                if ends:
                    covered.update(np.flatnonzero(spread(np.array(ends), np.array(lengths), len(codes))).tolist())
                hits.append(sorted(covered))
                items.append(sorted(found))
                n_words.append(len(codes))
                places.append(_places(raw, hits[-1]) if covered else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    batch["text"],
                    pa.array(hits, pa.list_(pa.int32())),
                    pa.array(items, pa.list_(pa.string())),
                    pa.array(n_words, pa.int64()),
                    pa.array(places, _PLACES),
                ],
                ["row", "text", "hits", "items", "n_words", "places"],
            )

    return rows.mapInArrow(run, with_row(rows, _STATE))


def _places(text: bytes, hits: list[int]) -> list[dict[str, int]]:
    """Runs of hit words as ranges of code points in the original text."""
    data = np.frombuffer(text.translate(_NORMAL), np.uint8)
    inside = np.concatenate([[False], data != 32, [False]])
    starts, ends = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    hit = np.array(hits)
    first = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
    last = np.concatenate([first[1:], [len(hit)]]) - 1
    return [{"begin": int(chars[starts[a]]), "end": int(chars[ends[b]])} for a, b in zip(hit[first], hit[last], strict=True)]


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
    automaton_chars: int = 20_000_000,
    min_words: int = 1,
) -> DataFrame:
    """Every input row with ``n_words``, ``n_hit``, ``items`` and ``places``.

    A word is hit if it lies in any occurrence of ``window`` consecutive words
    of an item; an item of fewer words counts as one window, one without words
    as none, like one of fewer than ``min_words``.  ``items`` are the ids of items with occurring windows, as sorted
    strings; an item without an id hits words and isn't named.  ``places`` are
    ranges of code points in the text as it came.  Null texts have no words.

    An automaton is sent to every task, so one takes at most
    ``automaton_chars`` characters of items (and one item); a larger benchmark
    is dealt to several, each of which scans all texts.
    """
    rows = wrapped(docs, id_column, text_column).select(
        "row", "text", F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items")
    )
    tests = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text")).distinct()
    held: list[tuple[str | None, str | None]] = []
    size = 0
    for item in tests.toLocalIterator():
        if held and size + len(item["text"] or "") > automaton_chars:
            checkpoint_dir(docs.sparkSession)
            rows = _scan(rows, held, window).select("row", "text", "hits", "items").checkpoint()  # one automaton at a time in memory
            held, size = [], 0
        if len(normal_words((item["text"] or "").encode())) < min_words:
            continue
        held.append((item["item"], item["text"]))
        size += len(item["text"] or "")
    rows = _scan(rows, held, window)

    added = {"n_words": F.col("n_words"), "n_hit": F.size("hits").cast("long"), "items": F.col("items"), "places": F.col("places")}
    return unwrapped(rows, docs, text_column, added)
