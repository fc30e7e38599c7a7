"""Board A: job cards of search-API responses and their posting records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.functions.jsonfields import child, clean_text, field, parse_array, parse_object, pick_first
from jobforge.functions.salary import parse_salary_exact, to_money
from jobforge.functions.skills import SEPARATORS_A, split_skills
from jobforge.functions.urls import job_url_from
from jobforge.operators.fence import fence


def card_lists(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``items``, the elements of ``data.data.jobCardList``; null without such a list."""
    # One projection per nesting level, so each level is parsed once.
    x = decoded.select(*keep, parse_object(F.col("text")).alias("_o"))
    x = x.select(*keep, child(F.col("_o"), "data").alias("_o"))
    x = x.select(*keep, child(F.col("_o"), "data").alias("_o"))
    x = x.select(*keep, field(F.col("_o"), "jobCardList").alias("_v"))
    # The fence keeps the optimizer from re-deriving the list inside a generator.
    return fence(x.select(*keep, F.when(F.col("_v.kind") == "[", parse_array(F.col("_v.text"))).alias("items")))


def explode_cards(decoded: DataFrame) -> DataFrame:
    """One row per element of ``data.data.jobCardList``, ``ord`` = list position.

    Only responses whose body parsed are used; a missing, null or non-array
    list gives no rows.
    """
    keep = ["run_id", "page_no", "seq", "captured_at"]
    return (card_lists(decoded.filter("parsed"), keep).select(*keep, F.posexplode("items").alias("ord", "item"))
            .select(*keep, F.col("ord").cast("int").alias("ord"), F.col("item.text").alias("card")))


def with_card_objects(cards: DataFrame) -> DataFrame:
    """Adds parsed ``j`` (card.job) and ``c`` (card.comp) objects."""
    return (cards.withColumn("_card", parse_object(F.col("card")))
            .withColumn("j", child(F.col("_card"), "job"))
            .withColumn("c", child(F.col("_card"), "comp"))
            .drop("_card"))


def posting_urls_a(cards: DataFrame) -> DataFrame:
    """Place, crawl time and posting URL of the cards that ``project_postings_a`` keeps, with no other field probed."""
    keep = ["run_id", "page_no", "seq", "ord", "captured_at"]
    job = child(parse_object(F.col("card")), "job")
    df = cards.select(*keep, job.alias("j"))
    df = df.select(*keep, pick_first(F.col("j"), S.A_URL_KEYS).alias("_link"), pick_first(F.col("j"), S.A_ID_KEYS).alias("_ident"))
    df = fence(df.select(*keep, job_url_from(F.col("_link"), F.col("_ident")).alias("job_url")))
    return df.filter(F.col("job_url") != "").withColumn("crawl_date", F.date_trunc("second", F.col("captured_at")))


def project_postings_a(cards: DataFrame) -> DataFrame:
    """The 18-field posting record of every card that yields a posting URL.

    Besides the store columns it keeps ``captured_at`` and ``salary_exact``
    (unbounded parse) so that limit checks can see values the decimal(10,2)
    columns cannot hold.  Each stage is its own projection: objects are parsed
    once, keys are probed once, values are cleaned once.
    """
    df = with_card_objects(cards)
    j, c = F.col("j"), F.col("c")
    keep = ["run_id", "page_no", "seq", "ord", "captured_at"]
    picks = {name: pick_first(j, keys) for name, keys in S.A_JOB_KEYS.items()}
    picks.update({name: pick_first(c, keys) for name, keys in S.A_COMP_KEYS.items()})
    picks["_link"] = pick_first(j, S.A_URL_KEYS)
    picks["_ident"] = pick_first(j, S.A_ID_KEYS)
    picks["_skills"] = pick_first(j, S.A_SKILL_KEYS)
    df = df.select(*keep, *[v.alias(k) for k, v in picks.items()])
    text_fields = list(S.A_JOB_KEYS) + list(S.A_COMP_KEYS)
    df = df.select(
        *keep,
        job_url_from(F.col("_link"), F.col("_ident")).alias("job_url"),
        split_skills(F.col("_skills"), SEPARATORS_A).alias("skills"),
        *[clean_text(F.col(k)).alias(k) for k in text_fields],
    )
    df = fence(df).filter(F.col("job_url").isNotNull() & (F.col("job_url") != ""))
    df = df.withColumn("salary_exact", parse_salary_exact(F.col("salary")))
    return df.select(
        "run_id", "page_no", "seq", "ord",
        "title", "company", "salary",
        to_money(F.col("salary_exact.min")).alias("salary_min"),
        to_money(F.col("salary_exact.max")).alias("salary_max"),
        to_money(F.col("salary_exact.avg")).alias("salary_avg"),
        "location", "experience", "education", "industry", "job_type", "company_nature", "company_size",
        "job_url", "skills", F.lit(S.BOARD_A).alias("source"), "company_logo",
        F.date_trunc("second", F.col("captured_at")).alias("crawl_date"),
        "captured_at", "salary_exact",
    )


POSTINGS_A_COLUMNS = [
    "run_id", "page_no", "seq", "ord", "title", "company", "salary", "salary_min", "salary_max",
    "salary_avg", "location", "experience", "education", "industry", "job_type", "company_nature",
    "company_size", "job_url", "skills", "source", "company_logo", "crawl_date",
]
