"""Queries over captured detail pages: latest capture, off-line notices, description texts, skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge.functions.skills import lexicon_skills as lexicon_terms
from jobforge.functions.skills import line_skills as short_lines
from jobforge.functions.text import clean_lines as tidy_lines
from jobforge.functions.text import utrim
from jobforge.operators import detail as D
from jobforge.operators.fence import fence
from jobforge.sources.tables import Tables


def _described(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.with_descriptions(D.latest_pages(Tables(spark, tables_dir).detail_pages))


def detail_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest capture of every posting URL and how often it was captured."""
    return D.latest_pages(Tables(spark, tables_dir).detail_pages)


def offline_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each posting's latest detail page says it is withdrawn or missing."""
    p = D.latest_pages(Tables(spark, tables_dir).detail_pages)
    return p.select("job_url", D.is_offline(F.col("html")).alias("offline"))


def html_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description of each posting read from the raw HTML of its latest detail page."""
    p = D.latest_pages(Tables(spark, tables_dir).detail_pages)
    return p.select("job_url", D.html_description(F.col("html")).alias("description"))


def intro_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidied intro-block text of each posting's latest detail page (null without a block)."""
    p = D.latest_pages(Tables(spark, tables_dir).detail_pages)
    raw = p.select("job_url", D.intro_raw(F.col("html")).alias("raw"))
    return raw.select("job_url", F.when(F.col("raw").isNotNull(), tidy_lines(F.col("raw"))).alias("intro"))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line tidying applied to the raw intro text of pages that have one."""
    p = D.latest_pages(Tables(spark, tables_dir).detail_pages)
    raw = D.with_descriptions(p).filter(F.col("intro_raw").isNotNull())
    return raw.select("job_url", tidy_lines(F.col("intro_raw")).alias("text"))


def longest_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest description container of each latest page, else the raw-HTML description."""
    d = _described(spark, tables_dir)
    return d.select("job_url", D.longest_block(d).alias("description"))


def lexicon_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon terms found in each page's description (at most eight, lexicon order)."""
    p = D.latest_pages(Tables(spark, tables_dir).detail_pages)
    return p.select("job_url", lexicon_terms(D.html_description(F.col("html"))).alias("skills"))


def line_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First short description lines of pages whose description names no lexicon term."""
    p = D.latest_pages(Tables(spark, tables_dir).detail_pages)
    d = fence(p.select("job_url", utrim(D.html_description(F.col("html"))).alias("d")))
    return (d.filter(F.size(lexicon_terms(F.col("d"))) == 0)
            .select("job_url", short_lines(F.col("d")).alias("skills")))


# Equivalent SQL (DuckDB dialect) over ``detail_pages``: the latest capture per URL and off-line notices.
_LATEST_SQL = """
SELECT job_url,
       arg_max(html, (captured_at, html IS NOT NULL, html)) AS html,
       max(captured_at) AS captured_at, count(*) AS captures
FROM detail_pages GROUP BY job_url
"""

DETAIL_LATEST_SQL = _LATEST_SQL

OFFLINE_POSTINGS_SQL = f"""
WITH p AS ({_LATEST_SQL})
SELECT job_url, coalesce({' OR '.join(f"contains(html, '{m}')" for m in D.OFFLINE_MARKERS)}, false) AS offline
FROM p
"""
