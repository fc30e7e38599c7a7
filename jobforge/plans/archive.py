"""Moving closed postings out of the jobs store into the archive.

The archive is a version log like the store's, but it only grows: a version
adds one folder of rows to those before it.  It also names the list of
postings that it takes from the store.  A run that stops after it has written
the archive leaves those in both places; the next run first takes them out of
the store, so each ends in the archive alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.config import work_dir
from jobforge.operators import detail as D
from jobforge.operators.board_b import is_blocked
from jobforge.operators.store import JobStore, url_key
from jobforge.operators.versions import VersionLog
from jobforge.plans.upkeep import STALE_DAYS, posting_status
from jobforge.sources.tables import Tables

MOVED = "id long, job_url string"


class PostingArchive:
    """Archived postings under ``root``, on top of a ``seed`` table."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        self.spark = spark
        self.seed = seed
        self.log = VersionLog(spark, root)

    def _manifest(self) -> dict:
        return self.log.manifest(self.log.latest()) or {"parts": [], "moved": None}

    def current(self) -> DataFrame:
        parts = self._manifest()["parts"]
        rows = self.seed.select(*S.JOBS_ARCHIVE.names)
        return rows.unionByName(self.spark.read.schema(S.JOBS_ARCHIVE).parquet(*parts)) if parts else rows

    def moved_last(self) -> DataFrame:
        """(id, job_url) of the postings that the latest version took from the store."""
        moved = self._manifest()["moved"]
        return self.spark.read.schema(MOVED).parquet(moved) if moved else self.spark.createDataFrame([], MOVED)

    def add(self, closed: DataFrame) -> None:
        """Publish a version with the ``closed`` postings (archive columns and job_url); rows already there stay as they are."""
        while True:
            version = self.log.latest() + 1
            folder = self.log.new_attempt(version)
            new = closed.join(self.current().select("id"), "id", "left_anti")
            new.select(*[F.col(f.name).cast(f.dataType) for f in S.JOBS_ARCHIVE]).write.parquet(f"{folder}/rows")
            closed.select("id", "job_url").write.parquet(f"{folder}/moved")
            parts = [*self._manifest()["parts"], f"{folder}/rows"]
            if self.log.claim(version, {"parts": parts, "moved": f"{folder}/moved"}):
                return


def last_descriptions(postings: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """(url_key, description) from the latest readable page that has one, so a later off-line notice doesn't hide it."""
    keyed = detail_pages.withColumn("url_key", url_key(F.col("job_url"))).join(postings.select("url_key"), "url_key", "left_semi")
    pages = D.with_descriptions(keyed.filter(F.col("html").isNotNull() & ~is_blocked(F.col("html"))))
    texts = pages.select("url_key", "captured_at", "html", D.longest_block(pages).alias("description"))
    return (texts.filter(F.col("description") != "").groupBy("url_key")
            .agg(F.max_by("description", F.struct("captured_at", "html")).alias("description")))


def closed_postings(jobs: DataFrame, detail_pages: DataFrame, days: int = STALE_DAYS,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Stale and withdrawn postings with the archive's columns and their ``job_url``."""
    closed = posting_status(jobs, detail_pages, days, as_of).filter("status = 'inactive'").select("id")
    crawled = F.coalesce("crawl_date", "created_at").isNotNull()
    rows = jobs.filter(crawled).join(closed, "id", "left_semi").withColumn("url_key", url_key(F.col("job_url"))).checkpoint()
    return (rows.join(last_descriptions(rows, detail_pages), "url_key", "left")
            .withColumn("created_at", F.coalesce("created_at", "crawl_date"))
            .select(*S.JOBS_ARCHIVE.names, "job_url"))


def move_closed(store: JobStore, archive: PostingArchive, detail_pages: DataFrame, days: int = STALE_DAYS,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Finish a move that was stopped, then move what is closed now; the archive after it.

    A posting counts as stale by the latest crawl of the store, which moving old postings doesn't change.
    """
    left = store.current().join(archive.moved_last().select("id"), "id", "left_semi").select("id", "job_url")
    if not left.isEmpty():
        store.remove(left)
    closed = closed_postings(store.current(), detail_pages, days, as_of).checkpoint()
    if not closed.isEmpty():
        archive.add(closed)
        store.remove(closed)
    return archive.current()


def archive_postings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Move closed postings out of the store into the archive, with the description of their detail page."""
    t = Tables(spark, tables_dir)
    root = root or work_dir(spark, "archive")
    return move_closed(JobStore(spark, f"{root}/jobs", seed=t.jobs), PostingArchive(spark, f"{root}/archive", t.jobs_archive),
                       t.detail_pages)
