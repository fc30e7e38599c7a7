"""Skills backfill: give stored board A postings with empty skills the description of their detail page.

Candidates are the lowest ids among eligible rows (a bounded batch, ``limit``),
so the join to detail pages and the write-back touch at most ``limit`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.config import store_dir, work_dir
from jobforge.operators import detail as D
from jobforge.operators.store import JobStore, run_timestamp
from jobforge.sources.tables import Tables

BATCH_LIMIT = 200


def is_eligible(job_url: Column, prefix: str = S.A_BACKFILL_PREFIX) -> Column:
    """Non-blank URL starting with the board A prefix, ignoring case (as the store compares text)."""
    return (job_url.isNotNull() & (F.trim(job_url) != "")
            & F.lower(job_url).startswith(prefix.lower()))


def is_empty_skills(skills: Column) -> Column:
    """Skills text carrying no skills: null, '', '[]' or 'null' after trimming spaces."""
    s = F.trim(skills)
    return F.coalesce(skills.isNull() | (s == "") | (s == "[]") | (F.lower(s) == "null"), F.lit(True))


def candidates(jobs: DataFrame, limit: int | None = BATCH_LIMIT, only_empty: bool = True) -> DataFrame:
    """The ``limit`` eligible rows with the smallest ids (top-k, no global sort); all of them without a limit."""
    rows = jobs.filter(is_eligible(F.col("job_url")))
    if only_empty:
        rows = rows.filter(is_empty_skills(F.col("skills")))
    rows = rows.select("id", "job_url", "skills")
    return rows if limit is None else rows.orderBy("id").limit(limit)


def descriptions(jobs: DataFrame, detail: DataFrame, limit: int | None = BATCH_LIMIT,
                 only_empty: bool = True) -> DataFrame:
    """Each candidate with the description found on its latest detail page, and the outcome."""
    cand = candidates(jobs, limit, only_empty)
    urls = cand.select("job_url").distinct()
    pages = D.latest_pages(detail.join(urls, "job_url", "left_semi"))
    described = D.with_descriptions(pages)
    found = cand.join(described.select("job_url", D.backfill_text(described).alias("description")),
                      "job_url", "left")
    return found.select("id", "job_url", "description",
                        F.when(F.col("description").isNotNull(), "found").otherwise("skipped").alias("outcome"))


def updates(found: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """(id, job_url, skills, updated_at) for candidates with a description: a one-element JSON array."""
    return (found.filter(F.col("outcome") == "found")
            .select("id", "job_url", F.to_json(F.array(F.col("description"))).alias("skills"),
                    F.lit(run_ts).cast("timestamp").alias("updated_at")))


def run(spark: SparkSession, tables_dir: str, limit: int | None = BATCH_LIMIT, only_empty: bool = True,
        preview: bool = False, store_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Backfill one batch: (new jobs snapshot, outcome counters).

    In preview mode nothing is written and the snapshot is the input store.
    Either way outcomes are counted by the pass that finds the descriptions.
    """
    t = Tables(spark, tables_dir)
    store = JobStore(spark, store_root or store_dir(spark), seed=t.jobs)
    jobs = store.current()
    counts = Observation()
    found = descriptions(jobs, t.detail_pages, limit, only_empty).observe(
        counts, F.count(F.lit(1)).alias("total"), F.count(F.when(F.col("outcome") == "found", 1)).alias("updated"),
        F.count(F.when(F.col("outcome") == "skipped", 1)).alias("skipped"))
    if preview:
        found.write.format("noop").mode("overwrite").save()
        return jobs, summary(spark, counts, "preview")
    snapshot = store.set_columns(updates(found, run_timestamp()), ["skills", "updated_at"])
    return snapshot, store.write_report("backfill_counts", summary(spark, counts, "apply"))


def summary(spark: SparkSession, counts: Observation, mode: str) -> DataFrame:
    """total / updated / skipped / failed of one backfill batch (writes that fail raise, so failed is 0)."""
    n = counts.get
    return spark.createDataFrame([(mode, n["total"], n["updated"], n["skipped"], 0)],
                                 "mode string, total long, updated long, skipped long, failed long")


# Queries ----------------------------------------------------------------------------------------

def backfill_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored postings eligible for backfill: a non-blank board A posting URL."""
    j = Tables(spark, tables_dir).jobs
    return j.filter(is_eligible(F.col("job_url"))).select("id", "job_url")


def empty_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored posting's skills field carries no skills."""
    j = Tables(spark, tables_dir).jobs
    return j.select("id", is_empty_skills(F.col("skills")).alias("empty"))


def backfill_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next backfill batch: eligible postings with empty skills, lowest ids first."""
    return candidates(Tables(spark, tables_dir).jobs)


def first_n_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eligible postings by id, whatever their skills."""
    return candidates(Tables(spark, tables_dir).jobs, only_empty=False)


def backfill_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description found for each backfill candidate, with outcome found / skipped."""
    t = Tables(spark, tables_dir)
    return descriptions(t.jobs, t.detail_pages)


def backfill_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the found descriptions into a new store version; returns the rows changed."""
    t = Tables(spark, tables_dir)
    changed = updates(descriptions(t.jobs, t.detail_pages), run_timestamp()).checkpoint(eager=True)
    snapshot = JobStore(spark, work_dir(spark, "jobs-store"), seed=t.jobs).set_columns(changed, ["skills", "updated_at"])
    return snapshot.join(changed.select("id"), "id", "left_semi").select("id", "skills", "updated_at")


def backfill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counters of one batch in apply mode and in preview mode."""
    _, applied = run(spark, tables_dir, store_root=work_dir(spark, "jobs-store"))
    _, previewed = run(spark, tables_dir, preview=True, store_root=work_dir(spark, "jobs-store"))
    return applied.unionByName(previewed)


def backfill_skills_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill job: the new jobs snapshot after filling one batch of empty skills."""
    snapshot, _ = run(spark, tables_dir)
    return snapshot


# Equivalent SQL (DuckDB dialect) over ``jobs``: eligibility, emptiness and the two batch selections.
_ELIGIBLE_SQL = (f"job_url IS NOT NULL AND trim(job_url, ' ') <> '' "
                 f"AND starts_with(lower(job_url), '{S.A_BACKFILL_PREFIX.lower()}')")
_EMPTY_SQL = "(skills IS NULL OR trim(skills, ' ') IN ('', '[]') OR lower(trim(skills, ' ')) = 'null')"

BACKFILL_BASE_SQL = f"SELECT id, job_url FROM jobs WHERE {_ELIGIBLE_SQL}"

EMPTY_SKILLS_SQL = f"SELECT id, {_EMPTY_SQL} AS empty FROM jobs"

BACKFILL_CANDIDATES_SQL = f"""
SELECT id, job_url, skills FROM jobs WHERE {_ELIGIBLE_SQL} AND {_EMPTY_SQL} ORDER BY id LIMIT {BATCH_LIMIT}
"""

FIRST_N_BY_ID_SQL = f"SELECT id, job_url, skills FROM jobs WHERE {_ELIGIBLE_SQL} ORDER BY id LIMIT {BATCH_LIMIT}"
