"""What the next crawl has to fetch: search pages from the crawl configuration, and detail pages still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.functions.urls import url_set_page as set_page
from jobforge.functions.urls import url_set_params as set_params
from jobforge.operators.board_b import is_blocked
from jobforge.plans import backfill, board_b
from jobforge.sources.tables import Tables


def _url(page):
    a = set_params(F.col("base_url"), page, F.col("page_size"), F.col("keyword"))
    b = set_page(F.col("base_url"), page)
    return F.when(F.col("source") == S.BOARD_A, a).otherwise(b)


def search_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One URL per configured search and page: board A pages 0..n-1, board B pages 1..n."""
    terms = Tables(spark, tables_dir).search_terms.filter(F.col("max_pages") > 0)
    first = F.when(F.col("source") == S.BOARD_A, F.lit(0)).otherwise(F.lit(1))
    pages = terms.withColumn("page", F.explode(F.sequence(first, first + F.col("max_pages") - 1)))
    return pages.select("source", "keyword", "page", _url(F.col("page")).alias("url"))


def url_set_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board A search URL of each configured search at its last page number."""
    terms = Tables(spark, tables_dir).search_terms.filter(F.col("source") == S.BOARD_A)
    return terms.select("source", "keyword", set_params(F.col("base_url"), F.col("max_pages"), F.col("page_size"),
                                                        F.col("keyword")).alias("url"))


def url_set_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board B search URL of each configured search at its last page number."""
    terms = Tables(spark, tables_dir).search_terms.filter(F.col("source") == S.BOARD_B)
    return terms.select("source", "keyword", set_page(F.col("base_url"), F.col("max_pages")).alias("url"))


def usable_pages(detail: DataFrame) -> DataFrame:
    """Per exact job_url: whether its latest page can be read, and at how many times it was captured.

    A notice that the posting is off-line can be read; fetching it again wouldn't help.
    """
    latest = F.max(F.struct("captured_at", F.col("html").isNotNull().alias("_has"), "html"))
    pages = detail.groupBy("job_url").agg(latest.alias("latest"), F.count_distinct("captured_at").alias("tries"))
    html = F.col("latest.html")
    return pages.select("job_url", "tries", F.coalesce((html != "") & ~is_blocked(html), F.lit(False)).alias("usable"))


def missing_pages(records: DataFrame, jobs: DataFrame, detail: DataFrame) -> DataFrame:
    """(job_url, reasons, tries) of postings that need text from a detail page and have no usable one.

    ``records`` of board B without skills need one, and so do stored postings that the backfill would take.
    """
    wanted = (records.filter(F.size("skills_list") == 0).select("job_url", F.lit("record").alias("reason"))
              .unionByName(backfill.candidates(jobs, limit=None).select("job_url", F.lit("store").alias("reason")))
              .filter(F.col("job_url") != "").groupBy("job_url").agg(F.array_sort(F.collect_set("reason")).alias("reasons")))
    pages = usable_pages(detail.join(wanted.select("job_url"), "job_url", "left_semi"))
    return (wanted.join(pages, "job_url", "left").filter(~F.coalesce("usable", F.lit(False)))
            .select("job_url", "reasons", F.coalesce("tries", F.lit(0)).cast("long").alias("tries")))


def detail_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting URLs whose detail page the next crawl must fetch, with who needs it and how often it was tried."""
    t = Tables(spark, tables_dir)
    records = board_b.run_first(board_b.cascade_records(t)).select("job_url", "skills_list").checkpoint()
    return missing_pages(records, t.jobs, t.detail_pages)
