"""URL expressions: posting URLs, logo URLs and search-page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobforge.functions.jsonfields import is_number, is_present, pick_first, raw_text
from jobforge import schema as S
from jobforge.functions.memo import reuse

_URL_PARTS = r"^([^#?]*)(?:\?([^#]*))?(#.*)?$"
_HOST_LIKE = r"^[A-Za-z0-9.-]+\.[A-Za-z]{2,}/"


@reuse
def job_url_from(link: Column, ident: Column, prefix: str = S.A_JOB_URL_PREFIX) -> Column:
    """Board A posting URL from the picked link and id values (see ``pick_first``).

    The link text is kept as is (untrimmed), whatever kind of value it is.
    Without a link the URL is ``prefix + id + '.shtml'``; the number 0 is no id.
    """
    zero = F.coalesce(is_number(ident) & (ident["text"].try_cast("double") == 0), F.lit(False))
    return (F.when(is_present(link), raw_text(link))
            .when(is_present(ident) & ~zero, F.concat(F.lit(prefix), raw_text(ident), F.lit(".shtml"))))


def job_url_a(job: Column, url_keys=S.A_URL_KEYS, id_keys=S.A_ID_KEYS,
              prefix: str = S.A_JOB_URL_PREFIX) -> Column:
    """Board A posting URL of a parsed ``card.job`` object."""
    return job_url_from(pick_first(job, url_keys), pick_first(job, id_keys), prefix)


@reuse
def logo_url(raw: Column, default_host: str = S.B_LOGO_HOST) -> Column:
    """Absolute logo image URL; '' for empty values and data URIs."""
    stripped = F.regexp_replace(raw, "^/+", "")
    return (F.when(raw.isNull() | (raw == ""), F.lit(""))
            .when(raw.startswith("data:"), F.lit(""))
            .when(raw.startswith("http://") | raw.startswith("https://"), raw)
            .when(raw.startswith("//"), F.concat(F.lit("https:"), raw))
            .when(stripped.rlike(_HOST_LIKE), F.concat(F.lit("https://"), stripped))
            .otherwise(F.concat(F.lit(default_host), stripped)))


def _encode(text: Column) -> Column:
    # Form encoding: space as '+', letters, digits and _ . - ~ kept.
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def _decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(text), text)


def _query_groups(query: Column) -> Column:
    """array<struct<name, vals>> of a query string, names in first-appearance order."""
    pairs = F.transform(
        F.filter(F.split(F.coalesce(query, F.lit("")), "&"), lambda p: p != ""),
        lambda p: F.struct(
            _decode(F.substring_index(p, "=", 1)).alias("name"),
            F.when(F.instr(p, "=") > 0, _decode(F.substr(p, F.instr(p, "=") + 1))).otherwise(F.lit("")).alias("value"),
        ),
    )
    names = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
    return F.transform(names, lambda n: F.struct(
        n.alias("name"),
        F.transform(F.filter(pairs, lambda p: p["name"] == n), lambda p: p["value"]).alias("vals")))


def _set_param(groups: Column, name: str, value: Column, apply: Column | None = None) -> Column:
    new = F.struct(F.lit(name).alias("name"), F.array(value).alias("vals"))
    replaced = F.transform(groups, lambda g: F.when(g["name"] == name, new).otherwise(g))
    updated = F.when(F.exists(groups, lambda g: g["name"] == name), replaced).otherwise(
        F.concat(groups, F.array(new)))
    return updated if apply is None else F.when(apply, updated).otherwise(groups)


def _encode_groups(groups: Column) -> Column:
    pairs = F.flatten(F.transform(groups, lambda g: F.transform(
        g["vals"], lambda v: F.concat(_encode(g["name"]), F.lit("="), _encode(v)))))
    return F.array_join(pairs, "&")


def set_query_params(url: Column, params: list[tuple[str, Column, Column | None]]) -> Column:
    """Set query parameters in order, keeping the others; re-encodes the query.

    ``params`` holds (name, value text, condition or None) triples.
    """
    head = F.regexp_extract(url, _URL_PARTS, 1)
    query = F.regexp_extract(url, _URL_PARTS, 2)
    frag = F.regexp_extract(url, _URL_PARTS, 3)
    groups = _query_groups(query)
    for name, value, cond in params:
        groups = _set_param(groups, name, value, cond)
    encoded = _encode_groups(groups)
    return F.concat(head, F.when(encoded != "", F.concat(F.lit("?"), encoded)).otherwise(F.lit("")), frag)


def url_set_params(base_url: Column, page: Column, page_size: Column, keyword: Column) -> Column:
    """Board A search URL for a page, with optional page size and keyword."""
    return set_query_params(base_url, [
        ("currentPage", page.cast("string"), None),
        ("pageSize", page_size.cast("string"), page_size.isNotNull()),
        ("key", keyword, keyword.isNotNull() & (keyword != "")),
    ])


def url_set_page(base_url: Column, page: Column) -> Column:
    """Board B search URL for a page: '{page}' placeholder, '/pN' segment, or ``p=``."""
    page_s = page.cast("string")
    path_seg = r"(?U)/p\d+(?=\?|$)"
    return (F.when(base_url.contains("{page}"), F.replace(base_url, F.lit("{page}"), page_s))
            .when(base_url.rlike(path_seg), F.regexp_replace(base_url, path_seg, F.concat(F.lit("/p"), page_s)))
            .otherwise(set_query_params(base_url, [("p", page_s, None)])))
