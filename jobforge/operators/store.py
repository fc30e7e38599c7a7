"""The curated ``jobs`` store: versioned, bucketed Parquet snapshots and keyed upserts.

Rows are spread over a fixed number of buckets by a hash of their URL key.  A
version is a manifest (see ``VersionLog``) naming one folder per bucket and
the largest id handed out.  An upsert reads only the buckets its batch
touches, merges them with the batch, writes those buckets to a new folder and
carries every other bucket forward by reference, so its cost follows the
batch, not the store.  Nothing is rewritten in place; earlier versions stay
for recovery.  A store without versions starts from a seed table (for
example an exported ``jobs.parquet``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.functions.skills import skills_json
from jobforge.operators.ids import assign_ids
from jobforge.operators.versions import VersionLog

POSTING_UPDATE_COLUMNS = [c for c in S.POSTING_COLUMNS if c != "job_url"]


def url_key(job_url: Column) -> Column:
    """Store key of a posting URL: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(job_url))


def run_timestamp() -> dt.datetime:
    """The processing time of a run, at second precision."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


BUCKETS_CONF = "jobforge.store.buckets"
DEFAULT_BUCKETS = 64
BUCKET_COL = "_bucket"


class JobStore:
    """Versioned, bucketed snapshots of the jobs table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.log = VersionLog(spark, self.root)
        self.buckets = int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def current_version(self) -> int:
        return self.log.latest()

    def current(self) -> DataFrame:
        return self.read_version(self.current_version())

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], S.JOBS)
        return self.spark.read.schema(S.JOBS).parquet(*folders).select(*S.JOBS_COLUMNS)

    def read_version(self, version: int) -> DataFrame:
        """A given version; version 0 is the seed (or an empty store)."""
        if version == 0:
            if self.seed is None:
                return self.spark.createDataFrame([], S.JOBS)
            return self.seed.select(*S.JOBS_COLUMNS)
        return self._read(sorted(self.log.manifest(version)["buckets"].values()))

    def _write(self, rows: DataFrame, version: int, carried: dict[str, str], max_id: int,
               replaces: bool = True) -> DataFrame | None:
        """Write ``rows`` (whole buckets) and commit them together with the ``carried`` buckets.

        Unless it ``replaces`` an earlier attempt, a version that someone else has committed meanwhile gives None.
        """
        path = self.log.new_attempt(version)
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.JOBS.fields])
        keyed = typed.withColumn(BUCKET_COL, self.bucket(url_key(F.col("job_url"))))
        # Small buckets share a task, a large one is spread over several.
        (keyed.hint("rebalance", F.col(BUCKET_COL)).write.mode("errorifexists")
         .partitionBy(BUCKET_COL).parquet(path))
        written = {name.split("=", 1)[1]: folder for name, folder in self.log.subfolders(path).items()
                   if name.startswith(BUCKET_COL + "=")}
        new_max = self._read(list(written.values())).agg(F.max("id")).first()[0] or 0
        buckets = {**carried, **written}
        manifest = {"buckets": buckets, "max_id": max(max_id, new_max)}
        if replaces:
            self.log.commit(version, manifest)
        elif not self.log.claim(version, manifest):
            return None
        return self._read(sorted(buckets.values()))

    def publish(self, snapshot: DataFrame, version: int | None = None) -> DataFrame:
        """Write a whole snapshot as the next version (or as ``version``) and commit it.

        An explicit version may be written again: a replayed micro-batch
        recomputes it from the previous version and commits a newer attempt.
        """
        version = version if version is not None else self.current_version() + 1
        return self._write(snapshot, version, {}, 0)

    def _affected(self, base: int, keys: DataFrame) -> tuple[DataFrame, dict[str, str], int | None]:
        """What a write to ``keys`` (url_key) starts from: rows of their buckets, the other buckets, the largest id.

        The set of touched buckets has at most ``buckets`` entries.  A seed has no buckets and is taken whole.
        """
        if base == 0:
            return self.read_version(0), {}, None
        manifest = self.log.manifest(base)
        touched = {str(r[0]) for r in keys.select(self.bucket(F.col("url_key"))).distinct().collect()}
        stored = self._read([f for k, f in manifest["buckets"].items() if k in touched])
        return stored, {k: f for k, f in manifest["buckets"].items() if k not in touched}, manifest["max_id"]

    def upsert(self, batch: DataFrame, batch_order: list[str], run_ts: dt.datetime | None = None,
               version: int | None = None, base: int | None = None, settled_id: int | None = None) -> DataFrame:
        """Merge ``batch`` postings into version ``base`` (default: current) as ``version`` (default: next).

        Only the buckets holding a batch key are read and rewritten.  See
        ``merge_winners`` for ``settled_id``.  Without an explicit version, a
        batch that another writer has overtaken is merged again, into theirs.
        """
        winners = batch_winners(batch, batch_order).checkpoint(eager=True)

        def merge(start: int, target: int, replaces: bool) -> DataFrame | None:
            stored, carried, max_id = self._affected(start, winners)
            merged = merge_winners(stored, winners, run_ts or run_timestamp(), max_id, settled_id)
            return self._write(merged, target, carried, max_id or 0, replaces)

        if version is not None:
            return merge(version - 1 if base is None else base, version, replaces=True)
        return self._on_current(lambda current: merge(current, current + 1, replaces=False))

    def _on_current(self, attempt: Callable[[int], DataFrame | None]) -> DataFrame:
        """What ``attempt`` gives for the current version, tried again for as long as other writers come first."""
        while (done := attempt(self.current_version())) is None:
            pass
        return done

    def set_columns(self, changes: DataFrame, columns: list[str]) -> DataFrame:
        """Publish a version in which the rows of ``changes`` (by id) have new values in ``columns``.

        ``changes`` also carries each row's ``job_url``, so that only the buckets holding a changed row are rewritten.
        """
        new = changes.select("id", url_key(F.col("job_url")).alias("url_key"),
                             F.struct(*columns).alias("_new")).checkpoint(eager=True)

        def change(base: int) -> DataFrame | None:
            stored, carried, max_id = self._affected(base, new)
            joined = stored.join(new.drop("url_key"), "id", "left")
            rows = joined.select(*[
                F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in columns
                else F.col(c) for c in S.JOBS_COLUMNS])
            return self._write(rows, base + 1, carried, max_id or 0, replaces=False)

        return self._on_current(change)

    def remove(self, gone: DataFrame) -> DataFrame:
        """Publish a version without the rows of ``gone`` (id, job_url).  Their ids aren't given out again."""
        gone = gone.select("id", url_key(F.col("job_url")).alias("url_key")).checkpoint(eager=True)

        def drop(base: int) -> DataFrame | None:
            stored, carried, max_id = self._affected(base, gone)
            if max_id is None:
                max_id = stored.agg(F.max("id")).first()[0] or 0
            return self._write(stored.join(gone, "id", "left_anti"), base + 1, carried, max_id, replaces=False)

        return self._on_current(drop)

    def write_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Keep a side output (counts, quarantined rows) of the current version beside the store."""
        path = f"{self.root}/{name}/v={self.current_version():012d}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def last_per_key(batch: DataFrame, order: list[str]) -> DataFrame:
    """The last row per ``url_key`` in ``order`` (map-side combined aggregate)."""
    payload = [c for c in batch.columns if c not in ("url_key",)]
    best = F.max(F.struct(*[F.col(c) for c in order], F.struct(*payload).alias("_row")))
    return batch.groupBy("url_key").agg(best.alias("_best")).select("url_key", "_best._row.*")


def batch_winners(batch: DataFrame, batch_order: list[str]) -> DataFrame:
    """Per ``url_key`` the last batch posting in ``batch_order``; skills as JSON text."""
    b = (batch.filter(F.col("job_url") != "")
         .withColumn("url_key", url_key(F.col("job_url")))
         .withColumn("skills", skills_json(F.col("skills"))))
    b = last_per_key(b.select("url_key", *batch_order, *S.POSTING_COLUMNS), batch_order)
    return b.select("url_key", *S.POSTING_COLUMNS)


def new_key_ids(store: DataFrame, keys: DataFrame, max_id: int | None = None) -> DataFrame:
    """(url_key, id) for the distinct keys absent from the store, ids above its maximum (or ``max_id``)."""
    stored = store.select(url_key(F.col("job_url")).alias("url_key"))
    fresh = keys.select("url_key").distinct().join(stored, "url_key", "left_anti")
    if max_id is None:
        max_id = store.agg(F.max("id")).first()[0] or 0
    return assign_ids(fresh, max_id)


def merge_postings(store: DataFrame, batch: DataFrame, run_ts: dt.datetime,
                   batch_order: list[str]) -> DataFrame:
    """New store snapshot after upserting ``batch`` postings by ``url_key``.

    ``batch`` carries the posting columns (skills as an array) plus the
    ``batch_order`` columns; per key its last row wins.  Stored rows keep
    id, status, created_at and their job_url spelling; new keys get fresh ids
    above the stored maximum.  The result has the store columns plus url_key.
    """
    return merge_winners(store, batch_winners(batch, batch_order), run_ts)


def merge_winners(store: DataFrame, b: DataFrame, run_ts: dt.datetime, max_id: int | None = None,
                  settled_id: int | None = None) -> DataFrame:
    """Full outer join of stored rows and per-key batch winners (see ``merge_postings``).

    Rows with an id above ``settled_id`` were added by earlier parts of the same
    batch, so their URL is still spelled as the last posting spells it.
    """
    ts = F.lit(run_ts).cast("timestamp")
    ids = new_key_ids(store, b, max_id)
    b = b.join(ids.withColumnRenamed("id", "new_id"), "url_key", "left")
    s = store.select(*S.JOBS_COLUMNS).withColumn("url_key", url_key(F.col("job_url")))

    joined = s.alias("s").join(b.alias("b"), "url_key", "full_outer")
    in_store = F.col("s.id").isNotNull()
    in_batch = F.col("b.job_url").isNotNull()
    cols = [F.coalesce(F.col("s.id"), F.col("b.new_id")).alias("id")]
    for c in S.POSTING_COLUMNS:
        if c == "job_url":
            keeps = in_store if settled_id is None else in_store & (~in_batch | (F.col("s.id") <= settled_id))
            cols.append(F.when(keeps, F.col("s.job_url")).otherwise(F.col("b.job_url")).alias(c))
        else:
            cols.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    cols += [
        F.when(in_store, F.col("s.status")).otherwise(F.lit("active")).alias("status"),
        F.when(in_store, F.col("s.created_at")).otherwise(ts).alias("created_at"),
        F.when(in_batch, ts).otherwise(F.col("s.updated_at")).alias("updated_at"),
        F.col("url_key"),
    ]
    return joined.select(*cols)


def upsert(store: "JobStore", batch: DataFrame, batch_order: list[str],
           run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge ``batch`` into the store's current version and publish the result (with ``url_key``)."""
    written = store.upsert(batch, batch_order, run_ts)
    return written.withColumn("url_key", url_key(F.col("job_url")))
