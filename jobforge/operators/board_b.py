"""Board B: result pages, captured responses and page anchors to raw posting records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.functions.htmltree import anchors_of_pages
from jobforge.functions.jsonfields import clean_text, parse_object, pick_first, with_children
from jobforge.functions.skills import SEPARATORS_B, split_skills
from jobforge.functions.text import contains_any, utrim
from jobforge.functions.urls import logo_url
from jobforge.operators.dedupe import first_per_key
from jobforge.operators.fence import fence
from jobforge.operators.jsonwalk import object_text, walk_objects

# Markers of a verification (bot-check) page, lower case.
BLOCK_MARKERS = ["security verification", "captcha.example", "teocaptchawidget", "cap_union_prehandle",
                 "请完成安全验证", "安全验证"]
STATE_MARKER = "__INITIAL_STATE__"
# Work cities recognised in result-card text.
CITIES = ["北京", "上海", "广州", "深圳", "杭州", "成都", "武汉", "西安", "南京", "苏州", "重庆", "天津", "长沙",
          "郑州", "青岛", "厦门"]
CARD_SALARY = r"(?U)\d+(?:\.\d+)?(?:k|K|千|万)\s*[-~]\s*\d+(?:\.\d+)?(?:k|K|千|万)"
MIN_ANCHOR_TITLE = 2
COMPANY_TEXT_MAX = 40
CHILD_OBJECTS = ["job", "company", "comp"]
PAGE = ["run_id", "page_no"]
EXTRACTOR_ORDER = {"state": 0, "response": 1, "anchor": 2}


def is_blocked(html: Column) -> Column:
    """Verification page: a marker occurs, unless the page carries posting state."""
    low = F.lower(F.coalesce(html, F.lit("")))
    has_state = low.contains("__initial_state__") & low.contains("positionurl")
    return ~has_state & contains_any(low, BLOCK_MARKERS)


def distinct_pages(search_pages: DataFrame) -> DataFrame:
    """One row per (run_id, page_no); repeated page rows are copies."""
    return first_per_key(search_pages, PAGE, ["url"])


def state_object(html: Column) -> Column:
    """Parsed state object after the marker (null when missing or not valid JSON)."""
    at = F.instr(html, STATE_MARKER)
    after = F.substr(html, at + F.lit(len(STATE_MARKER)))
    brace = F.instr(after, "{")
    tail = F.when((at > 0) & (brace > 0), F.substr(after, brace))
    return parse_object(tail)


def with_state(pages: DataFrame) -> DataFrame:
    """Adds ``state``, the JSON text of each page's embedded state object."""
    df = pages.select(*PAGE, "url", "html", state_object(F.col("html")).alias("_st"))
    return fence(df.select(*PAGE, "url", "html", object_text(F.col("_st")).alias("state")))


def project_objects(objs: DataFrame, keys: list[str]) -> DataFrame:
    """The 15-field raw record of every nested object, with ``valid`` and the probed URL."""
    df = objs.select(*keys, "rank", parse_object(F.col("obj")).alias("_o"))
    df = df.select(*keys, "rank", with_children(F.col("_o"), CHILD_OBJECTS).alias("_o"))
    fields = dict(S.B_KEYS)
    picks = {name: pick_first(F.col("_o"), k) for name, k in fields.items()}
    picks["_skills"] = pick_first(F.col("_o"), S.B_SKILL_KEYS)
    df = df.select(*keys, "rank", *[v.alias(k) for k, v in picks.items()])
    df = df.select(*keys, "rank", *[clean_text(F.col(k)).alias(k) for k in fields],
                   split_skills(F.col("_skills"), SEPARATORS_B).alias("skills_list"))
    valid = (F.col("job_url") != "") & F.lower(F.col("job_url")).contains(S.B_HOST_TOKEN)
    return fence(df.withColumn("valid", valid))


RAW_COLUMNS = ["run_id", "page_no", "extractor", "ord", "title", "company", "salary", "location", "experience",
               "education", "industry", "job_type", "company_nature", "company_size", "job_url", "skills_list",
               "description", "source", "company_logo"]


def _as_raw(df: DataFrame, extractor: str, ord_col: str = "rank") -> DataFrame:
    return df.select(*PAGE, F.lit(extractor).alias("extractor"), F.col(ord_col).cast("int").alias("ord"),
                     *[c for c in RAW_COLUMNS[4:] if c not in ("source",)], F.lit(S.BOARD_B).alias("source")
                     ).select(*RAW_COLUMNS)


def state_objects(pages: DataFrame) -> DataFrame:
    """Nested objects of each page's state, in walk order."""
    st = with_state(pages).filter(F.col("state").isNotNull())
    return walk_objects(st.select(*PAGE, F.col("state").alias("doc")), PAGE)


def state_postings(pages: DataFrame) -> DataFrame:
    """All valid records of the states (no dedupe), extractor 'state', ord = walk rank."""
    return project_objects(state_objects(pages), PAGE).filter("valid")


def state_urls(pages: DataFrame) -> DataFrame:
    """Page and URL of all valid records of the states, with no other field probed."""
    objs = state_objects(pages).select(*PAGE, with_children(parse_object(F.col("obj")), CHILD_OBJECTS).alias("_o"))
    urls = objs.select(*PAGE, pick_first(F.col("_o"), S.B_KEYS["job_url"]).alias("_url"))
    urls = fence(urls.select(*PAGE, clean_text(F.col("_url")).alias("job_url")))
    return urls.filter(F.lower(F.col("job_url")).contains(S.B_HOST_TOKEN))


def first_per_page_url(records: DataFrame) -> DataFrame:
    """First record per (page, exact job_url) by ``rank``."""
    return first_per_key(records, PAGE + ["job_url"], ["rank"])


def state_records(pages: DataFrame) -> DataFrame:
    return _as_raw(first_per_page_url(state_postings(pages)), "state")


def response_records(responses: DataFrame) -> DataFrame:
    """Records of each page's decodable responses, ordered by (seq, walk rank), first per URL."""
    docs = responses.filter("parsed").select(*PAGE, "seq", utrim(F.col("text")).alias("doc"))
    objs = walk_objects(docs, PAGE + ["seq"])
    recs = project_objects(objs, PAGE + ["seq"]).filter("valid")
    kept = first_per_key(recs, PAGE + ["job_url"], ["seq", "rank"])
    w = Window.partitionBy(*PAGE).orderBy("seq", "rank")
    return _as_raw(kept.withColumn("_pos", F.row_number().over(w) - 1), "response", "_pos")


def anchor_rows(pages: DataFrame) -> DataFrame:
    """Job-link anchors of each page in selector order, with their card facts (tree parse)."""
    return anchors_of_pages(pages.select(*PAGE, "url", "html"), PAGE + ["url"])


def anchor_records(anchors: DataFrame) -> DataFrame:
    """Records built from accepted anchors: first occurrence of each board B href with a real title."""
    ok = ((F.col("href") != "") & F.lower(F.col("href")).contains(S.B_HOST_TOKEN)
          & (F.length(F.col("text")) >= MIN_ANCHOR_TITLE))
    acc = first_per_key(anchors.filter(ok), PAGE + ["href"], ["pos"])
    w = Window.partitionBy(*PAGE).orderBy("pos")
    company = F.get(F.filter(F.coalesce(F.col("company_candidates"), F.array()),
                             lambda c: (c != "") & (c != F.col("text")) & (F.length(c) <= COMPANY_TEXT_MAX)), 0)
    logos = F.filter(F.transform(F.coalesce(F.col("img_srcs"), F.array()), logo_url), lambda u: u != "")
    card = F.coalesce(F.col("card_text"), F.lit(""))
    df = acc.select(
        *PAGE, (F.row_number().over(w) - 1).cast("int").alias("ord"),
        F.col("text").alias("title"), F.col("href").alias("job_url"),
        F.regexp_extract(card, CARD_SALARY, 0).alias("salary"),
        F.coalesce(company, F.lit("")).alias("company"),
        F.regexp_extract(card, "(" + "|".join(CITIES) + ")", 1).alias("location"),
        F.coalesce(F.get(logos, 0), F.lit("")).alias("company_logo"),
    )
    empty = F.lit("")
    return df.select(*PAGE, F.lit("anchor").alias("extractor"), "ord", "title", "company", "salary", "location",
                     *[empty.alias(c) for c in ("experience", "education", "industry", "job_type", "company_nature",
                                                "company_size")],
                     "job_url", F.array().cast("array<string>").alias("skills_list"), empty.alias("description"),
                     F.lit(S.BOARD_B).alias("source"), "company_logo")
