"""Toxicity: how likely readers would call a text abusive.

Logistic regression over the hashed words of a text, its pairs of neighbouring
words, and its pairs with one word between.  It learns by the FTRL-proximal
rule: every feature has its own learning rate, and one whose gradients don't
add up to more than the L1 limit keeps weight 0.  So few features have a weight,
and the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.config import checkpoint_dir
from jobforge.llm.texts import mixed, pieces, unwrapped, utf8, with_row, word_bounds, word_hashes, wrapped

# Letters, digits and all that is not ASCII make words; A-Z count as a-z; the rest separates.
_NORMAL = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_FILTER_BITS = 18


class Model(NamedTuple):
    """The weight of a text without features, and hashes of features, rising, with their weights."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


class Rates(NamedTuple):
    """A feature's learning rate is ``alpha`` / (``beta`` + root of its squared gradients); ``l1`` and ``l2`` hold weights back."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and 32-bit hash of every word, pair and pair with a gap; repeats come again."""
    data = _NORMAL[data]
    begins, ends = word_bounds(data, offsets)
    words = word_hashes(data, begins, ends)
    row = np.searchsorted(offsets, begins, side="right") - 1
    yield row, (words >> np.uint64(32)).astype(np.uint32)
    for gap in (1, 2):
        pairs = mixed(words[:-gap] * np.uint64(0x9E3779B97F4A7C15) ^ words[gap:], gap)
        inside = row[:-gap] == row[gap:]
        yield row[:-gap][inside], (pairs[inside] >> np.uint64(32)).astype(np.uint32)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = utf8(batch["text"])
    for a, b in pieces(offsets):
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``features``: the hashes that a text has, each once."""
    for batch in batches:
        for a, b, data, offsets in _pieces(batch):
            found = [row.astype(np.uint64) << np.uint64(32) | hashes for row, hashes in _features(data, offsets)]
            found = np.unique(np.concatenate(found))
            parts = np.split((found & np.uint64(2**32 - 1)).astype(np.uint32), np.searchsorted(found, np.arange(1, b - a, dtype=np.uint64) << np.uint64(32)))
            columns = [batch[c].slice(a, b - a) for c in ("shard", "twin", "label")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([p.tobytes() for p in parts], pa.binary())], ["shard", "twin", "label", "features"])


def weights_of(z: np.ndarray, n: np.ndarray, rates: Rates) -> np.ndarray:
    """Weights by the sums of gradients ``z`` and of their squares ``n``; the first feature, the bias, has no L1 limit."""
    limit = np.full(len(z), rates.l1)
    limit[:1] = 0
    return (np.clip(z, -limit, limit) - z) / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2)


def learn(examples: list[tuple[np.ndarray, int]], z: np.ndarray, n: np.ndarray, rates: Rates) -> None:
    """One pass over texts, given by their features' places (0, the bias, first) and label; changes ``z`` and ``n``."""
    for at, label in examples:
        sums, squares = z[at], n[at]
        weights = weights_of(sums, squares, rates)
        slope = 1 / (1 + np.exp(-weights.sum())) - label
        z[at] = sums + slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / rates.alpha * weights
        n[at] = squares + slope**2


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    max_labelled: int = 20_000, min_texts: int = 5, passes: int = 5, shards: int = 8, rates: Rates = Rates(),
) -> Model:
    """Learn from documents whose label is 1 or 0.

    At most ``max_labelled`` labelled rows take part, chosen by the hash of
    their id, with their whole texts; labels that are null or have no id don't.
    Equal texts of one label count once, and features in fewer than
    ``min_texts`` texts not at all.  The texts are dealt to ``shards``.  In each
    pass every shard learns on from the common state, and the mean of what they
    changed goes into it.  Without labelled texts all scores are 0.5.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna().distinct()
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    twin = F.xxhash64("text")
    texts = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(chosen), "id")
        .select(F.pmod(twin, F.lit(shards)).cast("int").alias("shard"), twin.alias("twin"), "label", "text")
    )
    examples = (
        texts.mapInArrow(_examples, "shard int, twin long, label int, features binary")
        .repartitionById(shards, F.col("shard")).dropDuplicates(["shard", "twin", "label"]).checkpoint()
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.frombuffer(f.as_py(), np.uint32) for batch in batches for f in batch["features"]]
        if held:
            found, count = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(count)], ["feature", "n"])

    common = examples.select("features").mapInArrow(features, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    known_features = common.where(F.col("n") >= min_texts).select("feature").toPandas()["feature"].to_numpy(np.int64)
    known_features = np.sort(known_features).astype(np.uint32)
    z, n = np.zeros((2, len(known_features) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, old_z, old_n = shared.value
        held: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["features"], np.uint32)
                at = np.minimum(np.searchsorted(names, own), len(names) - 1) if len(names) else own[:0].astype(int)
                at = np.concatenate([[0], at[names[at] == own[: len(at)]] + 1])
                held.setdefault(row["shard"], []).append((row["twin"], row["label"], at))
        for rows in held.values():
            new_z, new_n = old_z.copy(), old_n.copy()
            learn([(at, label) for _, label, at in sorted(rows, key=lambda r: r[:2])], new_z, new_n, rates)
            changed = np.flatnonzero(new_n != old_n)
            parts = changed.astype(np.int32), (new_z - old_z)[changed], (new_n - old_n)[changed]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["at", "z", "n"])

    for _ in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast((known_features, z, n))
        by, sums = np.zeros(len(z)), np.zeros((2, len(z)))
        for row in examples.mapInArrow(run, "at binary, z binary, n binary").toLocalIterator():
            at = np.frombuffer(row["at"], np.int32)
            by[at] += 1
            sums[:, at] += np.frombuffer(row["z"]), np.frombuffer(row["n"])
        z, n = (old + new / np.maximum(by, 1) for old, new in zip((z, n), sums, strict=True))
        shared.unpersist()
    weights = weights_of(z, n, rates)
    has = np.flatnonzero(weights[1:])
    return Model(float(weights[0]), known_features[has], weights[1:][has])


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every input row with ``score``, from 0 to 1, the chance that its text is abusive.

    Only the text counts, and all of it; a feature counts once however often it
    occurs.  A null or empty text has no features and gets what the bias says.
    ``score`` replaces an input column of that name.
    """
    rows = wrapped(docs, id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, features, weights = shared.value
        low = np.uint32((1 << _FILTER_BITS) - 1)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[features & low] = True
        for batch in batches:
            sums = np.full(len(batch), bias)
            for a, b, data, offsets in _pieces(batch) if len(features) else ():
                found = []
                for row, hashes in _features(data, offsets):
                    seen = maybe[hashes & low]
                    row, hashes = row[seen], hashes[seen]
                    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
                    known = features[at] == hashes
                    found.append(row[known] * len(features) + at[known])
                row, at = np.divmod(np.unique(np.concatenate(found)), len(features))
                sums[a:b] += np.bincount(row, weights[at], b - a)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], ["row", "text", "score"])

    scored = rows.select("row", "text").mapInArrow(run, with_row(rows, "text string, score double"))
    return unwrapped(scored, docs, text_column, {"score": F.col("score")})
