"""Skill lists: normalising tag values, finding skills in descriptions, serialising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobforge.functions.jsonfields import (
    field, is_present, is_truthy, parse_array, parse_object, raw_text)
from jobforge.functions.text import LINE_BREAK, WS_CLASS, utrim
from jobforge.functions.memo import reuse

# Tag separators of board A and the wider set of board B.
SEPARATORS_A = "[、,/|]+"
SEPARATORS_B = "[、,/|;；\n]+"

# Known skill terms, searched in this order in description text.
LEXICON = [
    "Java", "Spring", "Spring Boot", "Spring Cloud", "MySQL", "Redis", "Kafka", "RocketMQ",
    "RabbitMQ", "Oracle", "SQL", "Linux", "Docker", "Kubernetes", "JVM", "Go", "Python", "C++",
    "JavaScript", "TypeScript", "Vue", "React", "微服务", "分布式",
]
LEXICON_LIMIT = 8
LINE_LIMIT = 4
# Characters stripped from both ends of a description line.
LINE_STRIP = " ：:;；-"


def _item_text(item: Column) -> Column:
    """Text of one array element: objects give their first non-empty name/label/value."""
    obj = parse_object(item["text"])
    named = F.coalesce(*[F.when(is_truthy(field(obj, k)), raw_text(field(obj, k)))
                         for k in ("name", "label", "value")])
    return F.when(item["kind"] == "{", named).when(item["kind"] == "n", F.lit(None)).otherwise(item["text"])


@reuse
def split_skills(v: Column, separators: str) -> Column:
    """array<string> of skill names from a picked tag value (see ``pick_first``).

    Empty values give []; arrays go element-wise (null elements dropped);
    strings split on ``separators``; other scalars give a one-element list.
    Every name is trimmed and empty names are dropped; order and repeats stay.
    """
    from_array = F.transform(parse_array(v["text"]), _item_text)
    from_string = F.split(v["text"], separators)
    pieces = (F.when(v["kind"] == "[", from_array)
              .when(v["kind"] == '"', from_string)
              .otherwise(F.array(v["text"])))
    names = F.filter(F.transform(pieces, utrim), lambda x: x.isNotNull() & (x != ""))
    return F.when(is_truthy(v), F.coalesce(names, F.array())).otherwise(F.array().cast("array<string>"))


def lexicon_skills(description: Column, lexicon: list[str] = LEXICON, limit: int = LEXICON_LIMIT) -> Column:
    """Lexicon terms occurring in the text ignoring case, lexicon order, at most ``limit``."""
    # One expression per term (no lambda), so the lower-cased text is computed once per row.
    low = F.lower(F.coalesce(description, F.lit("")))
    hits = F.array(*[F.when(F.instr(low, F.lit(t.lower())) > 0, F.lit(t)) for t in lexicon])
    found = F.filter(hits, lambda t: t.isNotNull())
    return F.slice(F.array_distinct(found), 1, limit)


def line_skills(description: Column, limit: int = LINE_LIMIT) -> Column:
    """First ``limit`` non-blank lines, stripped of `` ：:;；-``, 2 to 60 characters long."""
    strip_re = "^[" + LINE_STRIP.replace("-", r"\-") + "]+|[" + LINE_STRIP.replace("-", r"\-") + "]+$"
    lines = F.split(F.coalesce(description, F.lit("")), LINE_BREAK)
    kept = F.filter(lines, lambda x: utrim(x) != "")
    stripped = F.transform(kept, lambda x: F.regexp_replace(x, strip_re, ""))
    short = F.filter(stripped, lambda x: (F.length(x) >= 2) & (F.length(x) <= 60))
    return F.slice(short, 1, limit)


@reuse
def description_skills(description: Column) -> Column:
    """Lexicon terms of the description, else its short lines."""
    terms = lexicon_skills(description)
    return F.when(F.size(terms) > 0, terms).otherwise(line_skills(description))


def skills_json(skills: Column) -> Column:
    """Compact JSON array text of a skill list, non-ASCII written literally."""
    return F.to_json(F.coalesce(skills, F.array().cast("array<string>")))


@reuse
def parse_skills_text(text: Column) -> Column:
    """Stored skills text -> list of trimmed non-empty strings; null when not an array."""
    items = parse_array(text)
    strings = F.transform(F.filter(items, lambda i: i["kind"] == '"'), lambda i: utrim(i["text"]))
    return F.filter(strings, lambda s: s != "")


__all__ = ["split_skills", "lexicon_skills", "line_skills", "description_skills", "skills_json",
           "parse_skills_text", "is_present", "WS_CLASS", "LEXICON"]
