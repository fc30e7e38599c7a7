"""URL filters: allow and block rules on hosts and paths, matched by a sorted sweep.

With its labels reversed, a host sorts right behind every domain that it
belongs to, so a rule covers an interval of hosts.  Pages and rules are dealt
by ranges of that order and sorted; a sweep keeps a stack of the rules whose
interval is open, one inside the other.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforge.llm.texts import with_row

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LAST = "\U0010ffff"
SAMPLE_PER_PARTITION = 50


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: begins with the same text for every domain above it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def apply_rules(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Every input row with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all its subdomains if the page's path begins with the rule's; the
    longest fitting rule wins, of equally long ones that with the longer host,
    and of equal ones with unlike verdicts ``block``.  Without a fitting rule,
    ``rule`` is null and the verdict ``default``.  Null URLs and those without
    a scheme have an empty host and path.  Rules with a null in them are left
    out.  Added columns replace input columns of their names.

    Pages of one host are spread over the ranges by their own hash, so a host
    with a third of all pages doesn't end in one task.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col(url_column).cast("string"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("at", _reversed_host(F.col("host"))).withColumn("salt", F.hex(F.xxhash64("row.*")))
    # Chosen by another hash than the salt, or the ranges of a large host would all begin at low salts.
    sample = rows.select("at", "salt").orderBy(F.xxhash64("salt", F.lit("sample")), "salt").limit(parts * SAMPLE_PER_PARTITION).collect()
    ordered = sorted((r["at"], r["salt"]) for r in sample)
    bounds = sorted({ordered[i * len(ordered) // parts] for i in range(1, parts)}) if ordered else []

    def place_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = [bisect_right(bounds, x) for x in zip(batch["at"].to_pylist(), batch["salt"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("row", "host", "path", "at")), pa.array(part, pa.int32())], ["row", "host", "path", "at", "part"])

    def place_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = [(i, p) for i, at in enumerate(batch["at"].to_pylist()) for p in range(bisect_right(bounds, (at, "")), bisect_right(bounds, (at + LAST, "")) + 1)]
            columns = batch.take(pa.array([i for i, _ in of], pa.int64()))
            yield pa.RecordBatch.from_arrays([*columns.columns, pa.array([p for _, p in of], pa.int32())], [*batch.schema.names, "part"])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[tuple[str, list[tuple]]] = []  # reversed host, and (length, host length, is block, path, rule, verdict) of its rules
        for batch in batches:
            at, hosts, paths, verdicts = (batch[c].to_pylist() for c in ("at", "host", "path", "verdict"))
            keep, rule, verdict = [], [], []
            for i, (key, host, path, given) in enumerate(zip(at, hosts, paths, verdicts, strict=True)):
                while open_ and not key.startswith(open_[-1][0]):
                    open_.pop()
                if given is not None:
                    if not open_ or open_[-1][0] != key:
                        open_.append((key, []))
                    open_[-1][1].append((len(host) + len(path), len(host), given == "block", path, host + path, given))
                    continue
                best = max((r for _, own in open_ for r in own if path.startswith(r[3])), default=None)
                keep.append(i)
                rule.append(best and best[4])
                verdict.append(best[5] if best else default)
            kept = batch.select(["row", "host", "path"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], ["row", "host", "path", "rule", "verdict"])

    placed = rows.select("row", "host", "path", "at", "salt").mapInArrow(place_pages, with_row(rows, "host string, path string, at string, part int"))
    given = rules.select("host", "path", "verdict").dropna().withColumn("host", F.translate("host", UPPER, UPPER.lower()))
    given = given.withColumn("at", _reversed_host(F.col("host"))).mapInArrow(place_rules, "host string, path string, verdict string, at string, part int")
    both = placed.withColumn("verdict", F.lit(None).cast("string")).unionByName(given, allowMissingColumns=True)
    judged = both.repartitionById(parts, F.col("part")).sortWithinPartitions("at", F.col("verdict").isNull()).mapInArrow(
        sweep, with_row(rows, "host string, path string, rule string, verdict string")
    )
    added = ["host", "path", "rule", "verdict"]
    return judged.select(*[F.col("row").getField(c).alias(c) for c in pages.columns if c not in added], *added)
