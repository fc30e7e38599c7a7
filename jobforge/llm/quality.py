"""Quality rules: counts of words, symbols, lines and repeats, and compression bands.

Text that says the same thing again and again compresses too well, and text
that is no language (encoded data, noise) hardly at all.  What is usual
depends on the length and on the corpus, so the limits come in bands of length
and are fitted to texts known to be good.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.llm.texts import unwrapped, with_row, wrapped

SYMBOLS = b"#*$%&|<>"
NGRAM = 5


class Band(NamedTuple):
    """Texts of at least ``from_bytes`` bytes must compress to a share of their size within these limits."""

    from_bytes: int
    lowest: float
    highest: float


# Limits that hold for any language, where no good texts of a length are known.
# Headers and sparse statistics dominate short texts, so they have wide bands or none.
BANDS = (Band(0, 0.0, 9.0), Band(128, 0.30, 1.2), Band(512, 0.28, 0.85), Band(2048, 0.25, 0.75), Band(16384, 0.20, 0.70))
CHUNK_BYTES = 4096
CHUNK_BAND = Band(CHUNK_BYTES, 0.22, 0.75)
BAD_CHUNK_SHARE = 0.34

# A fitted band has at least so many texts, and goes from a length to this many times it at least.
BAND_TEXTS = 50
BAND_GROWTH = 2**0.25
# Fitted limits leave out this share of the good texts at either end, and are then widened by a part of their distance.
OUTLIERS = 0.01
MARGIN = 0.1

_ADDED = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "ratio double, n_chunks long, n_bad_chunks long, kept boolean"
)


def repeated_words(words: list[bytes], n: int = NGRAM) -> int:
    """Words that lie in a window of ``n`` words found twice or more; the first find counts too."""
    if len(words) <= n:
        return 0
    ids = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    windows = codes[: len(codes) - n + 1]
    for k in range(1, n):  # number the pairs (window so far, next word); exact, with no hash
        pair = windows * len(ids) + codes[k : len(codes) - n + 1 + k]
        windows = np.unique(pair, return_inverse=True)[1]
    twice = np.bincount(windows)[windows] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[: len(twice)] += twice
    edge[n : n + len(twice)] -= twice
    return int((np.cumsum(edge[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def band_of(size: int, bands: tuple[Band, ...] = BANDS) -> Band:
    return max((b for b in bands if b.from_bytes <= size), key=lambda b: b.from_bytes, default=Band(0, 0.0, 9.0))


def _base_failed(words: list[bytes], n_repeat: int) -> bool:
    return len(words) < 10 or 100 * n_repeat > 20 * len(words)


def _ratio(text: bytes, press: zstandard.ZstdCompressor) -> float:
    return len(press.compress(text)) / len(text) if text else 0.0


def _chunk_ratios(text: bytes, press: zstandard.ZstdCompressor) -> list[float]:
    """Ratios of the chunks of a text; the last one ends with the text, so it may overlap the one before."""
    begins = list(range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if begins and len(text) % CHUNK_BYTES:
        begins.append(len(text) - CHUNK_BYTES)
    return [_ratio(text[i : i + CHUNK_BYTES], press) for i in begins]


def _limits(low: float, high: float) -> tuple[float, float]:
    return low - MARGIN * (high - low), high + MARGIN * (high - low)


def _band_starts(sizes: np.ndarray, counts: np.ndarray) -> list[int]:
    """Lengths at which bands begin, given how many texts have each length; texts of one length stay together."""
    order = np.argsort(sizes)
    sizes, before = sizes[order], np.concatenate([[0], np.cumsum(counts[order])])
    found, begin = [], 0
    while before[-1] - before[begin] >= BAND_TEXTS:
        found.append(int(sizes[begin]))
        begin = max(int(np.searchsorted(before, before[begin] + BAND_TEXTS)), int(np.searchsorted(sizes, sizes[begin] * BAND_GROWTH)))
        begin = len(sizes) if before[-1] - before[begin] < BAND_TEXTS else begin
    return found


def _dropped_digits(size: int) -> int:
    """Lengths are counted to 14 binary digits, so that even long texts have few different ones."""
    return max(0, size.bit_length() - 14)


def _good_ratios(docs: DataFrame, good: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Length, ratio, and lowest and highest ratio of a chunk, for each different good text that passes the rules on words."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    names = ["digest", "size", "ratio", "lowest", "highest"]
    types = (pa.binary(), pa.int64(), *[pa.float64()] * 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch["text"]):
                text = (text.as_py() or "").encode()
                words = text.split()
                if not _base_failed(words, repeated_words(words)):
                    chunks = [round(c, 5) for c in _chunk_ratios(text, press)]
                    digest = hashlib.blake2b(text, digest_size=16).digest()
                    rows.append(row)
                    rest = _dropped_digits(len(text))
                    found.append((digest, len(text) >> rest << rest, round(_ratio(text, press), 5), min(chunks, default=None), max(chunks, default=None)))
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), *columns], ["id", *names])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, digest binary, size long, ratio double, lowest double, highest double"
    ids = good.select(F.col(id_column).alias("id")).distinct()
    # Texts are measured where they are read; only their few numbers go to the join.
    return texts.mapInArrow(run, schema).join(ids, "id", "left_semi").select(names).distinct().drop("digest")


def fit_bands(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[tuple[Band, ...], Band]:
    """Limits for ``judge``: bands for whole texts, and one for chunks.

    ``good`` has the ids of documents known to be good.  All of them count, but
    equal texts count once, and those that fail the rules on words not at all.
    Lengths without enough such texts keep the wide limits of ``BANDS``.
    """
    ratios = _good_ratios(docs, good, id_column, text_column).checkpoint()
    ends = [OUTLIERS, 1 - OUTLIERS]
    chunks = ratios.select(F.explode(F.array("lowest", "highest")).alias("ratio")).agg(F.count("ratio").alias("n"), F.percentile("ratio", ends).alias("ends")).first()
    chunk_band = Band(CHUNK_BYTES, *_limits(*chunks["ends"])) if chunks["n"] >= 2 * BAND_TEXTS else CHUNK_BAND

    lengths = ratios.groupBy("size").count().collect()
    starts = _band_starts(np.array([r["size"] for r in lengths]), np.array([r["count"] for r in lengths], np.int64))
    if not starts:
        return BANDS, chunk_band
    start = F.array_max(F.filter(F.lit(starts), lambda s: s <= F.col("size")))
    limits = ratios.groupBy(start.alias("start")).agg(F.percentile("ratio", ends).alias("ends")).orderBy("start").collect()
    longest = max(r["size"] for r in lengths)
    longer = longest + (1 << _dropped_digits(longest))
    found = [Band(r["start"], *_limits(*r["ends"])) for r in limits]
    return (
        *[b for b in BANDS if b.from_bytes < starts[0]], *found,
        band_of(longer)._replace(from_bytes=longer), *[b for b in BANDS if b.from_bytes > longer],
    ), chunk_band


def _measured(text: bytes, press: zstandard.ZstdCompressor, bands: tuple[Band, ...], chunk_band: Band) -> tuple:
    words = text.split()  # for bytes, white space is exactly the six ASCII characters
    n_repeat = repeated_words(words)
    failed = _base_failed(words, n_repeat)
    ratio = _ratio(text, press)
    low_high = band_of(len(text), bands)
    chunks = _chunk_ratios(text, press)
    bad = sum(not chunk_band.lowest <= c <= chunk_band.highest for c in chunks)
    good = low_high.lowest <= ratio <= low_high.highest and bad <= BAD_CHUNK_SHARE * len(chunks)
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated_lines(text),
        n_repeat,
        failed,
        ratio,
        len(chunks),
        bad,
        good and not failed,
    )


def judge(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bands: tuple[Band, ...] = BANDS, chunk_band: Band = CHUNK_BAND
) -> DataFrame:
    """Every input row with its counts, its compression ratio and ``kept``.

    A text is kept if it has ten words or more, at most a fifth of them in
    repeated five-word windows, a zstandard ratio within the band of its
    length, and at most a third of its chunks out of theirs.  ``fit_bands``
    gives limits that suit the corpus.  Null or empty texts have no words and
    are not kept.  Equal rows get equal verdicts; the work goes row by row, so
    nothing is shuffled.
    """
    names = [part.split()[0] for part in _ADDED.split(", ")]
    rows = wrapped(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            found = [_measured((t.as_py() or "").encode(), press, bands, chunk_band) for t in batch["text"]]
            columns = [pa.array(c) for c in zip(*found, strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *columns], ["row", "text", *names])

    judged = rows.select("row", "text").mapInArrow(run, with_row(rows, f"text string, {_ADDED}"))
    return unwrapped(judged, docs, text_column, {n: F.col(n) for n in names})
