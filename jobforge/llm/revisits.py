"""Web archive revisits: give a "not modified" capture the content it stands for.

A crawler that is told a page hasn't changed stores only the answer's headers.
Its content is that of the latest full response before it for the same URL.
Which one that is follows from times and headers alone; contents move once, to
the revisits that they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobforge.llm.url_rules import host_and_path

# Headers that a 304 answer brings up to date in the stored response (HTTP semantics, section "304 Not Modified").
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
# Days since 1970 in one slice of time.
SLICE_DAYS = 1


def canonical_url(url: Column) -> Column:
    """Scheme and ``www.`` left out, host in lower case without a default port, no fragment, ``/`` for an empty path.

    Null if the URL has no host.
    """
    host, path = host_and_path(url)
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"^www\.", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query))


def _named(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case, the last in alphabetical order wins."""
    entries = F.array_sort(F.map_entries(headers))
    lowered = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(lowered, lambda e, i: ~F.exists(F.slice(lowered, i + 2, F.size(lowered)), lambda o: o["key"] == e["key"]))
    return F.map_from_entries(F.coalesce(last, F.array().cast("array<struct<key:string,value:string>>")))


def resolve(captures: DataFrame, content: list[str]) -> DataFrame:
    """The revisits of ``captures`` with the response that each stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (a map) and the ``content`` columns, which are copied from the
    response.  Rows of status 200 are full responses, those of 304 revisits;
    others are ignored, as are rows without a time.

    ``outcome`` is ``resolved``; ``changed`` if the validators contradict the
    response (``ETag`` without its weak mark, or else ``Last-Modified``, given
    on both sides and unlike); or ``missing`` if no earlier response has that
    URL.  Only for ``resolved`` are ``refers_to``, ``merged_headers`` and the
    content given; the headers are the response's, brought up to date with the
    permitted ones of the revisit.  Of responses at one time the largest
    ``record_id`` counts; one at the revisit's own time isn't earlier.

    Captures are gathered per URL and day, and only the last response of each
    day goes on to later days, so a URL that is captured all the time is dealt
    to many tasks.  A ``record_id`` names one capture: a response that comes
    again with the same one counts once, and a revisit as often as it comes.
    """
    micros = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = captures.where(F.col("status").isin(200, 304) & F.col("captured_at").isNotNull()).select(
        "record_id", canonical_url(F.col("url").cast("string")).alias("page"), micros.alias("at"), "status",
        _named(F.col("headers")).alias("headers"),
    )
    rows = rows.withColumn("slice", F.floor(F.col("at") / (SLICE_DAYS * 86_400_000_000)))
    # Maps can't be compared, so the headers of a response travel as sorted entries.
    full = F.when(
        (F.col("status") == 200) & F.col("page").isNotNull(),
        F.struct("at", "record_id", F.array_sort(F.map_entries("headers")).alias("headers")),
    )
    # A row without a URL matches none; its id keeps such rows apart.
    rows = rows.withColumns({"full": full, "page": F.coalesce("page", F.concat(F.lit("\x00"), F.col("record_id").cast("string"), F.lit("")), F.lit("\x00"))})
    same_day = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("page", "slice").agg(F.max("full").alias("last"))
    days = days.withColumn("before", F.max("last").over(Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
    found = (
        rows.withColumn("today", F.max("full").over(same_day)).where("status = 304")
        .join(days.select("page", "slice", "before"), ["page", "slice"])
        .withColumn("response", F.coalesce("today", "before"))
    )
    stored = F.map_from_entries("response.headers")

    def unlike(name: str) -> Column:
        ours, theirs = (F.regexp_replace(h[name], "^W/", "") for h in (F.col("headers"), stored))
        return F.when(ours.isNotNull() & theirs.isNotNull(), ours != theirs)

    outcome = F.when(F.col("response").isNull(), "missing").when(F.coalesce(unlike("etag"), unlike("last-modified"), F.lit(False)), "changed").otherwise("resolved")
    found = found.withColumn("outcome", outcome)
    good = F.col("outcome") == "resolved"
    fresh = F.map_filter("headers", lambda k, _: k.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(fresh, k)), fresh)
    found = found.select(
        "record_id", "outcome", F.when(good, F.col("response.record_id")).alias("refers_to"), F.when(good, merged).alias("merged_headers")
    )
    stored = captures.where("status = 200").select(F.col("record_id").alias("refers_to"), *content).dropDuplicates(["refers_to"])
    return found.join(stored, "refers_to", "left").select("record_id", "outcome", "refers_to", "merged_headers", *content)
