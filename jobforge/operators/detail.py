"""Detail pages: latest capture per posting URL and the description texts read from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforge.functions.htmltree import detail_blocks_udf, html_unescape_udf
from jobforge.functions.text import clean_lines, contains_any, utrim
from jobforge.operators.fence import fence

# Phrases of a detail page whose posting was withdrawn or no longer exists.
OFFLINE_MARKERS = ["该职位已下线", "职位不存在", "页面不存在"]
# JSON keys that may hold the description in a page's scripts, in probe order.
DESCRIPTION_KEYS = ["jobSummary", "jobDescription", "positionDetail", "description", "duty"]
# Section labels that start a description block in page text, in probe order.
DESCRIPTION_LABELS = ["职位描述", "岗位职责", "任职要求"]
LABEL_SPAN = 2500
MIN_DESCRIPTION = 20
INTRO_ATTR = 'data-selector="job-intro-content"'


def latest_pages(detail: DataFrame) -> DataFrame:
    """One row per exact job_url: the latest capture (ties: larger html, null html last), and the capture count.

    A max over a struct is a partial aggregate, so URLs captured very often
    are combined on the map side before the shuffle.
    """
    best = F.max(F.struct("captured_at", F.col("html").isNotNull().alias("_has"), "html"))
    return (detail.groupBy("job_url").agg(best.alias("_b"), F.count(F.lit(1)).alias("captures"))
            .select("job_url", F.col("_b.html").alias("html"), F.col("_b.captured_at").alias("captured_at"),
                    "captures"))


def is_offline(html: Column) -> Column:
    return html.isNotNull() & contains_any(html, OFFLINE_MARKERS)


def _json_unescape(raw: Column) -> Column:
    parsed = F.from_json(F.concat(F.lit('["'), raw, F.lit('"]')), "array<string>")
    return F.coalesce(F.get(parsed, 0), raw)


def _long_enough(text: Column) -> Column:
    return F.when(F.length(text) >= MIN_DESCRIPTION, text)


def html_description(html: Column) -> Column:
    """Description from embedded JSON fields, else from a labelled text block; '' if none."""
    h = F.coalesce(html, F.lit(""))
    tries = []
    for key in DESCRIPTION_KEYS:
        pattern = r'(?iU)"' + key + r'"\s*:\s*"([^"]*)'
        raw = F.regexp_extract(h, pattern, 1)
        tries.append(F.when(h.rlike(pattern), _long_enough(utrim(_json_unescape(raw)))))
    for label in DESCRIPTION_LABELS:
        at = F.instr(h, label)
        seg = F.substring(h, at, len(label) + LABEL_SPAN)
        text = utrim(F.regexp_replace(F.regexp_replace(seg, "<[^>]+>", " "), r"(?U)\s+", " "))
        tries.append(F.when(at > 0, _long_enough(text)))
    return F.coalesce(*tries, F.lit(""))


def intro_raw(html: Column) -> Column:
    """Intro block text before line tidying: <br> as line feed, tags removed, entities decoded."""
    pattern = r"(?is)" + INTRO_ATTR + r"[^>]*>(.*?)</dd>"
    inner = F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))
    text = F.regexp_replace(F.regexp_replace(inner, r"(?i)<br\s*/?>", "\n"), "<[^>]+>", "")
    return html_unescape_udf(text)


def with_descriptions(pages: DataFrame) -> DataFrame:
    """Adds ``intro_raw``, ``dom_intro``, ``longest``, ``html_description`` to latest pages."""
    blocks = detail_blocks_udf(F.col("html"))
    df = pages.select("*", intro_raw(F.col("html")).alias("intro_raw"), blocks.alias("_blk"))
    df = df.select("*", F.col("_blk.intro").alias("dom_intro"), F.col("_blk.longest").alias("longest"),
                   html_description(F.col("html")).alias("html_description")).drop("_blk")
    return fence(df)


def longest_block(df: DataFrame) -> Column:
    """Longest container text if at least 20 characters, else the raw-HTML description."""
    return F.coalesce(_long_enough(F.col("longest")), F.col("html_description"))


def backfill_text(df: DataFrame) -> Column:
    """Description for backfill: the intro element's text, else the intro block; null when ''."""
    dom = clean_lines(F.col("dom_intro"))
    first = F.when(F.col("dom_intro").isNotNull() & (dom != ""), dom)
    second = F.when(F.col("intro_raw").isNotNull(), clean_lines(F.col("intro_raw")))
    text = F.coalesce(first, second)
    return F.when(F.col("html").isNotNull() & ~is_offline(F.col("html")) & (text != ""), text)
