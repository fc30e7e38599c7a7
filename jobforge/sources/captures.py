"""The captured network event log: response selection and body decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.config import checkpoint_dir

END_MARK = "<end of body>"
SENT_PLACES = 500_000
MARK = "\ufdd0"


def _has_request_id() -> Column:
    return F.col("request_id").isNotNull() & (F.col("request_id") != "")


def is_api_response(api: str = S.A_SEARCH_API) -> Column:
    """A board A search-API response: any URL containing ``api`` (query suffixes pass)."""
    return (F.col("method") == S.RESPONSE_METHOD) & F.col("url").contains(api) & _has_request_id()


def is_relevant_response(host: str = S.B_HOST_TOKEN) -> Column:
    """A response that may carry board B posting data (JSON, API or search URLs of the host)."""
    url = F.lower(F.col("url"))
    mime = F.lower(F.col("mime"))
    maybe_data = (F.coalesce(mime.contains("json"), F.lit(False))
                  | F.coalesce(url.contains("/api/"), F.lit(False))
                  | F.coalesce(url.contains("search"), F.lit(False)))
    return ((F.col("method") == S.RESPONSE_METHOD) & _has_request_id()
            & F.coalesce(url.contains(host), F.lit(False)) & maybe_data)


def one_of_each(captures: DataFrame, wanted: Column) -> DataFrame:
    """The ``wanted`` rows of the event log, of repeated ones (equal ``seq``) the first.

    Bodies are large and stay where they are: the log is first read without
    them, to find the places of rows that repeat an earlier one, and those are
    then skipped.  Up to ``SENT_PLACES`` places are sent to every task; more
    are joined like any large table.  ``captures`` has to be read from files.
    """
    checkpoint_dir(captures.sparkSession)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    found = captures.filter(wanted).select("seq", place.alias("place"))
    repeated = found.groupBy("seq").agg(F.min("place").alias("first"), F.collect_set("place").alias("places"))
    later = (repeated.filter(F.size("places") > 1)
             .select(F.explode(F.array_except("places", F.array("first"))).alias("_place")).checkpoint())
    rows = captures.filter(wanted)
    n = later.count()
    if not n:
        return rows
    later = F.broadcast(later) if n <= SENT_PLACES else later
    return rows.select("*", place.alias("_place")).join(later, "_place", "left_anti").drop("_place")


def api_responses(captures: DataFrame, api: str = S.A_SEARCH_API) -> DataFrame:
    """Board A search-API responses; identical repeated capture rows count once."""
    return one_of_each(captures, is_api_response(api))


def relevant_responses(captures: DataFrame, host: str = S.B_HOST_TOKEN) -> DataFrame:
    """Responses that may carry board B posting data; identical repeated capture rows count once."""
    return one_of_each(captures, is_relevant_response(host))


def decoded_text(body: Column, is_base64: Column) -> Column:
    """Body text: base64 bodies decoded as UTF-8 with invalid byte sequences dropped.

    The decoder puts a replacement character for each of those.  One that the
    body itself holds is kept: until the others are gone it stands as two code
    points that no text uses, and so does the first of them.
    """
    raw = F.try_to_binary(body, F.lit("base64")).cast("string")
    own = [(MARK, MARK + "\ufdd1"), ("\ufffd", MARK + "\ufdd2")]
    for character, pair in own:
        raw = F.replace(raw, F.lit(character), F.lit(pair))
    text = F.replace(F.make_valid_utf8(raw), F.lit("\ufffd"), F.lit(""))
    for character, pair in reversed(own):
        text = F.replace(text, F.lit(pair), F.lit(character))
    return F.when(F.coalesce(is_base64, F.lit(False)), text).otherwise(body)


def is_one_json_value(text: Column) -> Column:
    """The parser stops behind the first value, so the text must be the whole of an array's first element."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == END_MARK, F.lit(False))


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Adds ``text`` and ``parsed`` (text is exactly one JSON value) to responses with a body.

    Rows with ``parsed`` false are the quarantine; later steps skip them.
    """
    return (responses.filter(F.col("body").isNotNull())
            .withColumn("text", decoded_text(F.col("body"), F.col("is_base64")))
            .withColumn("parsed", is_one_json_value(F.col("text"))))
