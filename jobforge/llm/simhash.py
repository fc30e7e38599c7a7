"""SimHash near-duplicates by the generalised pigeonhole principle.

If two fingerprints differ in few bits and the bits are dealt to partitions,
then some partition differs in no more than its share.  Correlated bits go to
the same partition, and the shares follow the number of candidates that each
partition is expected to give; a partition may get none at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.config import checkpoint_dir
from jobforge.llm.components import components
from jobforge.llm.texts import mixed, numbered, unwrapped

BITS = 64
SMALL_GROUP = 12


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64 bits, each set if over half of the word shingles' XXH64 values have it."""
    words = text.lower().split()  # bytes: only A-Z change, and only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    begins = [0, *ends[: max(0, len(words) - shingle)]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(begins, ends[min(shingle, len(words)) - 1 :], strict=True)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(rows: DataFrame, shingle: int) -> DataFrame:
    """``key``, ``id`` and ``fp`` (the 64 bits as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((t.as_py() or "").encode(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["key", "id", "fp"])

    return rows.select("key", "id", "text").mapInArrow(run, "key long, id long, fp long")


def _set_bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _grouped_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to equal partitions; each takes the bits that go along most with those it has."""
    centred = bits - bits.mean(axis=0)
    norm = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(norm, norm)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS - sum(map(len, groups))) // (parts - k):
            nearest = max(left, key=lambda b, g=group: (alike[b, g].sum(), -b))
            left.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def _cost(bits: np.ndarray, group: list[int], share: int, n: int) -> float:
    """Expected rows and candidate pairs of a partition of which ``share`` bits may differ."""
    if share < 0:
        return 0.0
    p = bits[:, group].mean(axis=0)
    differ = np.clip(2 * p * (1 - p), 1e-3, None)
    chance = np.zeros(len(group) + 1)
    chance[0] = 1
    for d in differ:  # distribution of the number of differing bits of two unrelated fingerprints
        chance[1:] = chance[1:] * (1 - d) + chance[:-1] * d
        chance[0] *= 1 - d
    values = np.packbits(bits[:, group], axis=1)
    alike = np.unique(values, axis=0, return_counts=True)[1].astype(float)
    seen = (alike * (alike - 1)).sum() / max(1, len(bits) * (len(bits) - 1))
    return n * math.comb(len(group), share) * 4 + n * n / 2 * max(chance[: share + 1].sum(), seen if n > len(bits) else 0)


def plan_masks(sample: np.ndarray, n: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` bits agree on at least one of them.

    The shares of ``parts`` partitions add up to distance - parts + 1, where
    -1 leaves a partition out.  For each number of partitions, dynamic
    programming finds the cheapest shares; the cheapest of all wins.  A share
    of s bits is met by agreeing outside some s bits of the partition.
    """
    bits = _set_bits(sample)
    best: tuple[float, list[int]] = (math.inf, [])
    for parts in range(1, distance + 2):
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in _grouped_bits(bits, parts):
            grown: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for total, (cost, chosen) in table.items():
                for share in range(-1, distance + 1):
                    found = cost + _cost(bits, group, share, n)
                    if found < grown.get(total + share, (math.inf,))[0]:
                        grown[total + share] = (found, [*chosen, (group, share)])
            table = grown
        cost, chosen = table[distance - parts + 1]
        if cost < best[0]:
            masks = [
                sum(1 << b for b in group if b not in free)
                for group, share in chosen if share >= 0
                for free in combinations(group, share)
            ]
            best = (cost, masks)
    return best[1]


def _links(fps: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is within ``distance`` in one group: a spanning forest, not all pairs."""
    left = np.arange(len(fps))
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(fps[left] ^ fps[reached[0]]) <= distance
            yield np.full(near.sum(), nodes[reached[0]]), nodes[left[near]]
            reached, left = np.concatenate([reached[1:], left[near]]), left[~near]


def _verified(key: np.ndarray, fps: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within every group of equal, sorted keys."""
    first = np.flatnonzero(np.diff(key, prepend=key[:1] - 1) != 0) if len(key) else np.zeros(0, int)
    sizes = np.diff(np.append(first, len(key)))
    for a, size in zip(first[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        yield from _links(fps[a : a + size], nodes[a : a + size], distance)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, SMALL_GROUP):  # small groups all at once, one neighbour after the other
        near = (key[step:] == key[:-step]) & small[step:] & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= distance)
        yield nodes[:-step][near], nodes[step:][near]


def links(classes: DataFrame, distance: int, sample_size: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` s of distinct fingerprints ``fp``.

    ``sample_size`` fingerprints, taken by hash, only steer the plan; every
    plan finds the same components.
    """
    chosen = classes.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(sample_size).collect()
    sample = np.array([r["fp"] for r in chosen], np.int64).view(np.uint64)
    if len(sample) < 2:
        return classes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    masks = np.array(plan_masks(sample, classes.count(), distance), np.uint64)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy(zero_copy_only=False).view(np.uint64)
            for number, mask in enumerate(masks):
                key = mixed(mixed(fps & mask) + np.uint64(number), 1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key), batch["fp"], batch["node"]], ["key", "fp", "node"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in (*batches, None):
            if batch is not None:
                held = [np.concatenate([h, batch[c].to_numpy(zero_copy_only=False)]) for h, c in zip(held, ("key", "fp", "node"), strict=True)]
            # The last group may go on in the next batch.
            whole = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            key, fps, nodes = (h[:whole] for h in held)
            held = [h[whole:] for h in held]
            for a, b in _verified(key, fps.view(np.uint64), nodes, distance) if whole else ():
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    probes = classes.select("fp", "node").mapInArrow(probe, "key long, fp long, node long")
    return probes.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long")


def _grouped(rows: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``key``, ``id``, ``fp``, and ``node`` and ``component``, key and id of the first row of the group."""
    checkpoint_dir(rows.sparkSession)
    found = fingerprints(rows, shingle).checkpoint()
    classes = found.groupBy("fp").agg(F.min(F.struct("key", "id")).alias("first")).select("fp", F.col("first.key").alias("node"), "first.id").checkpoint()
    groups = components(links(classes, distance)).join(classes.select(F.col("node").alias("component"), F.col("id").alias("of")), "component")
    named = classes.join(groups, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("node"), F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("of")).alias("component")
    )
    return found.join(named, "fp").select("key", "id", "fp", "node", "component")


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return numbered(docs, id_column, text_column).withColumn("id", F.col("row").getField(id_column).cast("long"))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``id``, ``fp`` and ``component`` of every row.

    Texts are linked if their fingerprints differ in at most ``distance``
    bits; ``component`` is the smallest id reachable over links, a row's own
    included.  A text of fewer words than a shingle is one shingle; a null or
    empty one has fingerprint 0, which links like any other.  Equal texts
    share one node, however many there are.  A row without an id has null for
    it, and is linked like any other; a group without any id has no component.
    """
    return _grouped(_rows(docs, id_column, text_column), shingle, distance).select("id", "fp", "component")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """The input rows less near-duplicates: of each group the row with the smallest id stays."""
    rows = _rows(docs, id_column, text_column)
    first = _grouped(rows, shingle, distance).where("key = node").select("key")
    return unwrapped(rows.join(first, "key", "left_semi"), docs, text_column, {})
