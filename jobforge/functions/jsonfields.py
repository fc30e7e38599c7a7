"""Probing drifting JSON objects.

An object is parsed once into two maps that share its keys:

* ``s``: key -> value text (strings unquoted, numbers as written, objects and
  arrays as JSON text), in document key order;
* ``k``: key -> kind, the first character of the value's JSON form
  (``"`` string, ``{`` object, ``[`` array, ``n`` null, ``t``/``f`` boolean,
  otherwise a number).

Every later lookup reads these maps instead of re-parsing the text.  Repeated
keys keep their last value (``spark.sql.mapKeyDedupPolicy=LAST_WIN``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobforge.functions.text import utrim
from jobforge.functions.memo import reuse

STRING_MAP = "map<string,string>"
# Spark's reader would take single-quoted text for JSON.
STRICT = {"allowSingleQuotes": "false"}


# Lambdas below only touch their own arguments: a lambda that refers to an
# expression outside it re-evaluates that expression for every element.

def _kind(v: Column) -> Column:
    return F.substring(F.to_json(v), 1, 1)


def parse_object(js: Column) -> Column:
    """struct<s: map, k: map> of a JSON object text; null when it is not an object."""
    kinds = F.transform_values(F.from_json(js, "map<string,variant>", STRICT), lambda _k, v: _kind(v))
    return F.struct(_last_wins(F.from_json(js, STRING_MAP, STRICT)).alias("s"), _last_wins(kinds).alias("k"))


def _last_wins(m: Column) -> Column:
    """The map without repeated keys; the JSON reader keeps them all, whatever the session's policy is."""
    return F.map_from_entries(F.map_entries(m))


ITEM_TYPE = "array<struct<text:string,kind:string>>"


def parse_array(js: Column) -> Column:
    """array<struct<text, kind>> of a JSON array text; null when it is not an array."""
    texts = F.from_json(js, "array<string>", STRICT)
    kinds = F.transform(F.from_json(js, "array<variant>", STRICT), _kind)
    return F.arrays_zip(texts, kinds).cast(ITEM_TYPE)


def object_items(obj: Column) -> Column:
    """array<struct<text, kind>> of a parsed object's values, in key order.

    Both maps of ``parse_object`` come from the same text under the same
    duplicate-key policy, so their values line up.
    """
    return F.arrays_zip(F.map_values(obj["s"]), F.map_values(obj["k"])).cast(ITEM_TYPE)


def field(obj: Column, key: str) -> Column:
    """struct<key, text, kind> of one key of a parsed object (null when absent)."""
    kind = obj["k"].getItem(key)
    return F.when(kind.isNotNull(), F.struct(
        F.lit(key).alias("key"), obj["s"].getItem(key).alias("text"), kind.alias("kind")))


def child(obj: Column, key: str) -> Column:
    """The parsed child object under ``key``, null unless that value is an object."""
    return F.when(obj["k"].getItem(key) == "{", parse_object(obj["s"].getItem(key)))


def is_present(v: Column) -> Column:
    """Value exists and is not null, '' or [] (0, false, {} and blanks count as present)."""
    return (
        v.isNotNull() & (v["kind"] != "n")
        & ~((v["kind"] == '"') & (v["text"] == ""))
        & ~((v["kind"] == "[") & (v["text"] == "[]"))
    )


def is_number(v: Column) -> Column:
    return ~v["kind"].isin('"', "{", "[", "n", "t", "f")


def is_truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: also 0, false and {} count as empty."""
    zero = F.coalesce(is_number(v) & (v["text"].try_cast("double") == 0), F.lit(False))
    return is_present(v) & (v["kind"] != "f") & ~((v["kind"] == "{") & (v["text"] == "{}")) & ~zero


def _present_at(obj: Column, key: Column) -> Column:
    kind = obj["k"].getItem(key)
    text = obj["s"].getItem(key)
    return F.coalesce(
        kind.isNotNull() & (kind != "n") & ~((kind == '"') & (text == "")) & ~((kind == "[") & (text == "[]")),
        F.lit(False))


@reuse
def pick_first(obj: Column, keys: list[str]) -> Column:
    """struct<key, text, kind> of the first key whose value is present, else null.

    ``obj`` should be a column already holding a parsed object (see
    ``parse_object``/``with_children``) so that it is parsed only once;
    ``x.y`` keys need ``with_children(obj, ['x'])``.
    """
    key = F.get(F.filter(F.array(*[F.lit(k) for k in keys]), lambda x: _present_at(obj, x)), 0)
    return F.when(key.isNotNull(), F.struct(
        key.alias("key"), obj["s"].getItem(key).alias("text"), obj["k"].getItem(key).alias("kind")))


@reuse
def with_children(obj: Column, names: list[str]) -> Column:
    """The parsed object with the keys of its object children added as ``name.key``."""
    s, k = obj["s"], obj["k"]
    empty = F.create_map().cast(STRING_MAP)
    for n in names:
        ch = child(obj, n)
        prefix = F.lit(n + ".")
        s = F.map_concat(s, F.coalesce(F.transform_keys(ch["s"], lambda kk, _v: F.concat(prefix, kk)), empty))
        k = F.map_concat(k, F.coalesce(F.transform_keys(ch["k"], lambda kk, _v: F.concat(prefix, kk)), empty))
    return F.when(obj.isNotNull(), F.struct(s.alias("s"), k.alias("k")))


def raw_text(v: Column) -> Column:
    """The picked value as text: strings as is, others as JSON text; null when absent."""
    return F.when(v.isNotNull() & (v["kind"] != "n"), v["text"])


@reuse
def clean_text(v: Column) -> Column:
    """Scalar value to text: null -> '', strings trimmed of Unicode white space."""
    return F.when(v.isNull() | (v["kind"] == "n"), F.lit("")).when(
        v["kind"] == '"', utrim(v["text"])).otherwise(v["text"])
