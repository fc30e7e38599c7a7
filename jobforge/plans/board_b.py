"""Board B: result pages (+ captured responses, detail pages, skill files) -> postings -> store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.config import store_dir
from jobforge.functions.jsonfields import clean_text
from jobforge.functions.salary import parse_salary_exact, to_money
from jobforge.functions.skills import description_skills
from jobforge.functions.text import utrim
from jobforge.functions.urls import logo_url
from jobforge.operators import board_b as B
from jobforge.operators import detail as D
from jobforge.operators import skill_dict as K
from jobforge.operators.dedupe import first_per_key
from jobforge.operators.fence import fence
from jobforge.operators.store import JobStore, run_timestamp, upsert
from jobforge.sources import captures as C
from jobforge.sources.tables import Tables

PAGE = B.PAGE
RECORD = ["run_id", "page_no", "ord"]
# Search keyword the dictionary is matched against.
KEYWORD = "java"
# Run-wide first-wins order and store last-wins order of board B records.
B_RUN_ORDER = ["page_no", "_prio", "ord"]
B_BATCH_ORDER = ["run_id", "page_no", "_prio", "ord"]


def pages_b(t: Tables) -> DataFrame:
    return B.distinct_pages(t.search_pages).select(*PAGE)


def _pages(t: Tables) -> DataFrame:
    return B.distinct_pages(t.search_pages)


def _responses(t: Tables) -> DataFrame:
    return C.decode_bodies(C.relevant_responses(t.captures))


# Skills fill -------------------------------------------------------------------------------------

def enrich(records: DataFrame, detail: DataFrame) -> DataFrame:
    """Records without skills take the longest description block of their detail page.

    Only URLs of records that need it are looked up, so detail pages of
    postings that already carry skills are never parsed.
    """
    need = (F.size("skills_list") == 0) & (F.col("job_url") != "")
    wanted = records.filter(need).select("job_url").distinct()
    pages = D.latest_pages(detail.join(wanted, "job_url", "left_semi"))
    pages = pages.filter(F.col("html").isNotNull() & ~B.is_blocked(F.col("html")))
    described = D.with_descriptions(pages)
    texts = described.select("job_url", D.longest_block(described).alias("_page_desc"))
    joined = records.join(texts, "job_url", "left")
    enriched = need & F.col("_page_desc").isNotNull()
    return (joined.withColumn("enriched", enriched)
            .withColumn("description", F.when(enriched, F.col("_page_desc")).otherwise(F.col("description")))
            .drop("_page_desc"))


def record_key() -> Column:
    return F.concat_ws("|", F.col("run_id"), F.col("page_no").cast("string"), F.col("job_url"))


def fill_skills(records: DataFrame, lib: K.SkillLibrary, keyword: str = KEYWORD) -> DataFrame:
    """Adds ``skills`` and ``origin``: given tags, else description terms or lines, else a dictionary sample."""
    df = K.with_sample(K.with_matches(records, lib, keyword), lib, record_key(), "_sample")
    from_desc = description_skills(F.col("description"))
    df = fence(df.withColumn("_desc_skills", from_desc))
    given = F.size("skills_list") > 0
    by_desc = F.size("_desc_skills") > 0
    return (df.withColumn("origin", F.when(given, "given").when(by_desc, "description")
                          .when(F.col("pool_size") > 0, "dictionary").otherwise("none"))
            .withColumn("skills", F.when(given, F.col("skills_list")).when(by_desc, F.col("_desc_skills"))
                        .otherwise(F.col("_sample")))
            .drop("_desc_skills", "_sample"))


def finish(records: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Store-ready postings: cleaned text, parsed salary, normalised logo, crawl time."""
    text_cols = ["title", "company", "salary", "location", "experience", "education", "industry", "job_type",
                 "company_nature", "company_size", "job_url"]
    df = records.select("*", *[utrim(F.coalesce(F.col(c), F.lit(""))).alias(f"_{c}") for c in text_cols])
    df = df.drop(*text_cols).withColumnsRenamed({f"_{c}": c for c in text_cols})
    df = df.filter(F.col("job_url") != "").withColumn("_sal", parse_salary_exact(F.col("salary")))
    return df.select(
        *[c for c in df.columns if c in ("run_id", "page_no", "ord", "_prio")],
        "title", "company", "salary",
        to_money(F.col("_sal.min")).alias("salary_min"), to_money(F.col("_sal.max")).alias("salary_max"),
        to_money(F.col("_sal.avg")).alias("salary_avg"),
        "location", "experience", "education", "industry", "job_type", "company_nature", "company_size",
        "job_url", "skills", F.lit(S.BOARD_B).alias("source"),
        logo_url(F.coalesce(F.col("company_logo"), F.lit(""))).alias("company_logo"),
        F.lit(run_ts).cast("timestamp").alias("crawl_date"),
    )


FINAL_COLUMNS = ["run_id", "page_no", "ord", "title", "company", "salary", "salary_min", "salary_max", "salary_avg",
                 "location", "experience", "education", "industry", "job_type", "company_nature", "company_size",
                 "job_url", "skills", "source", "company_logo", "crawl_date"]


def run_first(records: DataFrame) -> DataFrame:
    """First record per (run_id, exact job_url) in (page_no, extractor, ord) order."""
    return first_per_key(records, ["run_id", "job_url"], B_RUN_ORDER)


def finished_postings(t: Tables, run_ts: dt.datetime | None = None) -> DataFrame:
    """Embedded-state records kept run-wide and finished for the store."""
    recs = B.state_records(_pages(t)).withColumn("_prio", F.lit(0))
    kept = run_first(recs)
    lib = K.library_row(K.load_library(t.skill_files))
    done = fill_skills(enrich(kept, t.detail_pages), lib)
    return finish(done, run_ts or run_timestamp())


def run_first_pages(t: Tables) -> DataFrame:
    """The page that each posting URL of the states first appears on in its run: one row per finished posting."""
    return B.state_urls(_pages(t)).groupBy("run_id", "job_url").agg(F.min("page_no").alias("page_no"))


def cascade_records(t: Tables, pages: DataFrame | None = None) -> DataFrame:
    """Records of every open page from its first extractor with at least one record.

    Responses are only decoded for pages without state records, and anchors
    only parsed for pages with neither.  ``pages`` defaults to all result pages.
    """
    pages = (pages if pages is not None else _pages(t)).filter(~B.is_blocked(F.col("html")))
    state = B.state_records(pages).checkpoint(eager=True)
    with_state = state.select(*PAGE).distinct()
    rest = pages.join(with_state, PAGE, "left_anti")
    resp = B.response_records(_responses(t).join(rest.select(*PAGE), PAGE, "left_semi")).checkpoint(eager=True)
    with_resp = resp.select(*PAGE).distinct()
    last = rest.join(with_resp, PAGE, "left_anti")
    anchors = B.anchor_records(B.anchor_rows(last))
    return (state.withColumn("_prio", F.lit(0)).unionByName(resp.withColumn("_prio", F.lit(1)))
            .unionByName(anchors.withColumn("_prio", F.lit(2))))


def finished_cascade(t: Tables, pages: DataFrame | None, lib: K.SkillLibrary, run_ts: dt.datetime,
                     keyword: str = KEYWORD) -> DataFrame:
    """Cascade records of ``pages``, kept run-wide, with skills filled and finished."""
    kept = run_first(cascade_records(t, pages))
    return finish(fill_skills(enrich(kept, t.detail_pages), lib, keyword), run_ts)


def ingest(spark: SparkSession, tables_dir: str, store_root: str | None = None,
           keyword: str = KEYWORD) -> tuple[DataFrame, DataFrame]:
    """Batch ingest of board B: (new jobs snapshot, page counts)."""
    t = Tables(spark, tables_dir)
    run_ts = run_timestamp()
    lib = K.library_row(K.load_library(t.skill_files))
    done = finished_cascade(t, None, lib, run_ts, keyword).checkpoint(eager=True)
    store = JobStore(spark, store_root or store_dir(spark), seed=t.jobs)
    snapshot = upsert(store, done, B_BATCH_ORDER, run_ts)
    counts = done.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("records"))
    page_counts = (pages_b(t).join(counts, PAGE, "left")
                   .select(F.lit(S.BOARD_B).alias("source"), *PAGE,
                           F.coalesce("records", F.lit(0)).cast("long").alias("records")))
    return snapshot, store.write_report("page_counts", page_counts)


# Queries ----------------------------------------------------------------------------------------

def blocked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each result page is a verification page."""
    return _pages(Tables(spark, tables_dir)).select(*PAGE, B.is_blocked(F.col("html")).alias("blocked"))


def relevant_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses that may carry board B posting data."""
    return C.relevant_responses(Tables(spark, tables_dir).captures).select(*PAGE, "seq", "url")


def initial_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedded state object of each result page as JSON text."""
    return B.with_state(_pages(Tables(spark, tables_dir))).select(*PAGE, "state")


def json_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object nested in each page's state, in walk order."""
    return B.state_objects(_pages(Tables(spark, tables_dir)))


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each nested object: its probed posting URL and whether it is a board B posting."""
    objs = B.project_objects(B.state_objects(_pages(Tables(spark, tables_dir))), PAGE)
    return objs.select(*PAGE, "rank", F.col("job_url").alias("url"), "valid")


def postings_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of every valid nested object of the states."""
    recs = B.state_postings(_pages(Tables(spark, tables_dir)))
    return B._as_raw(recs, "state")


def skills_split_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised skill list of every valid state object."""
    recs = B.state_postings(_pages(Tables(spark, tables_dir)))
    return recs.select(*PAGE, F.col("rank").alias("ord"), F.col("skills_list").alias("skills"))


def logo_url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute logo URL of every distinct raw logo value of the state records."""
    recs = B.state_postings(_pages(Tables(spark, tables_dir)))
    raw = recs.select(F.col("company_logo").alias("raw")).distinct()
    return raw.select("raw", logo_url(F.col("raw")).alias("logo"))


def dedupe_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First state object per exact URL on each page, with the number of objects carrying it."""
    recs = B.state_postings(_pages(Tables(spark, tables_dir)))
    return (recs.groupBy(*PAGE, "job_url")
            .agg(F.min("rank").alias("ord"), F.count(F.lit(1)).alias("n")))


def state_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each page's embedded state, first per URL within the page."""
    return B.state_records(_pages(Tables(spark, tables_dir)))


def response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each page's captured JSON responses, first per URL within the page."""
    return B.response_records(_responses(Tables(spark, tables_dir)))


def anchor_selectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-link anchors of each result page in selector order."""
    a = B.anchor_rows(_pages(Tables(spark, tables_dir)))
    return a.select(*PAGE, "pos", "selector_no", "href", "text")


def _anchor_records(spark, tables_dir):
    return B.anchor_records(B.anchor_rows(_pages(Tables(spark, tables_dir))))


def anchor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records built from the job-link anchors of each result page and their cards."""
    return _anchor_records(spark, tables_dir)


def card_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary range guessed from each anchor record's card text."""
    return _anchor_records(spark, tables_dir).select(*RECORD, "salary")


def card_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company name guessed from each anchor record's card elements."""
    return _anchor_records(spark, tables_dir).select(*RECORD, "company")


def card_logo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company logo guessed from each anchor record's card images."""
    return _anchor_records(spark, tables_dir).select(*RECORD, "company_logo")


def card_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work city guessed from each anchor record's card text."""
    return _anchor_records(spark, tables_dir).select(*RECORD, "location")


def source_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which extractor supplies each page's records, and how many (before run-wide dedupe)."""
    t = Tables(spark, tables_dir)
    pages = _pages(t)
    flags = pages.select(*PAGE, B.is_blocked(F.col("html")).alias("blocked"))
    recs = cascade_records(t).groupBy(*PAGE).agg(F.min("_prio").alias("_prio"), F.count(F.lit(1)).alias("records"))
    names = F.when(F.col("_prio") == 0, "state").when(F.col("_prio") == 1, "response").when(
        F.col("_prio") == 2, "anchor").otherwise("none")
    out = flags.join(recs, PAGE, "left")
    return out.select(*PAGE, F.when(F.col("blocked"), "blocked").otherwise(names).alias("chosen"),
                      F.when(F.col("blocked"), 0).otherwise(F.coalesce("records", F.lit(0))).cast("long")
                      .alias("records"))


def skill_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of every readable dictionary file, by entry name and position."""
    return K.load_library(Tables(spark, tables_dir).skill_files)


def _state_with_lib(t: Tables):
    recs = B.state_records(_pages(t))
    lib = K.library_row(K.load_library(t.skill_files))
    return recs, lib


def dictionary_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary entries matched by keyword or title for each state record (all entries when none)."""
    recs, lib = _state_with_lib(Tables(spark, tables_dir))
    m = K.with_matches(recs, lib, KEYWORD)
    return m.select(*RECORD, "names", "fallback", "pool_size")


def skill_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to four phrases drawn without replacement from each state record's matched pool."""
    recs, lib = _state_with_lib(Tables(spark, tables_dir))
    m = K.with_sample(K.with_matches(recs, lib, KEYWORD), lib, record_key(), "skills")
    return m.select(*RECORD, "skills")


def detail_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions of state records after replacing those without skills by their detail page's text."""
    t = Tables(spark, tables_dir)
    return enrich(B.state_records(_pages(t)), t.detail_pages).select(*RECORD, "enriched", "description")


def skills_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills of each state record and where they came from."""
    t = Tables(spark, tables_dir)
    recs, lib = _state_with_lib(t)
    return fill_skills(enrich(recs, t.detail_pages), lib).select(*RECORD, "origin", "skills")


def postings_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-deduped state records finished into store-ready postings."""
    return finished_postings(Tables(spark, tables_dir)).select(*FINAL_COLUMNS)


def postings_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished postings of both boards in one table with the store's columns."""
    from jobforge.plans.board_a import run_deduped_postings
    t = Tables(spark, tables_dir)
    a = run_deduped_postings(t).select(
        F.concat(F.lit("a:"), F.col("seq").cast("string"), F.lit(":"), F.col("ord").cast("string")).alias("rec_id"),
        "source", "job_url", "title", "company", "salary_avg", F.to_json("skills").alias("skills"))
    b = finished_postings(t).select(
        F.concat_ws(":", F.lit("b"), "run_id", F.col("page_no").cast("string"), F.col("ord").cast("string"))
        .alias("rec_id"),
        "source", "job_url", "title", "company", "salary_avg", F.to_json("skills").alias("skills"))
    return a.unionByName(b)


def ingest_source_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board B batch ingest: the new jobs snapshot."""
    snapshot, _ = ingest(spark, tables_dir)
    return snapshot


# Equivalent SQL (DuckDB dialect) over ``search_pages``: verification-page classification.
BLOCKED_PAGES_SQL = f"""
SELECT DISTINCT run_id, page_no,
  NOT (contains(lower(html), '__initial_state__') AND contains(lower(html), 'positionurl'))
  AND ({' OR '.join(f"contains(lower(html), '{m}')" for m in B.BLOCK_MARKERS)}) AS blocked
FROM search_pages
"""
