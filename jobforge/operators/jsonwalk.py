"""Flatten nested JSON documents into one row per nested object, in stack-walk order.

The walk the extractors rely on pops a value from a stack, emits it when it is
an object and pushes its values (object) or elements (array) in order.  So an
object precedes its descendants and later siblings come first.

Spark's JSON functions see one level at a time, and the depth depends on the
data.  So a document is scanned once in Python: a stack of open brackets finds
where every object begins and ends, and the rows are slices of the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobforge.functions.text import json_string_literal

# Strings and punctuation; numbers and literals lie between them.
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]:,]', re.DOTALL)
CHUNK_CHARS = 8_000_000


def object_text(obj: Column) -> Column:
    """Compact JSON text of a parsed object (key order and number spelling kept)."""
    entry = F.transform(F.map_keys(obj["s"]), lambda k: F.concat(
        json_string_literal(k), F.lit(":"),
        F.when(obj["k"].getItem(k) == '"', json_string_literal(obj["s"].getItem(k)))
         .when(obj["k"].getItem(k) == "n", F.lit("null"))
         .otherwise(obj["s"].getItem(k))))
    return F.when(obj.isNotNull(), F.concat(F.lit("{"), F.array_join(entry, ","), F.lit("}")))


def nested_objects(text: str) -> Iterator[str]:
    """The text of every object in a valid JSON document, in walk order.

    Of a repeated key only the last value counts, in the place of the first.
    """
    held: dict = {}  # what the innermost open bracket holds: brackets by key or position, None for any other value
    outer, key, named = [], 0, False  # ``named``: the next string is a key
    for token in _TOKEN.finditer(text):
        mark, at = token[0], token.start()
        if mark in ("{", "["):
            inner: dict = {}
            held[key] = node = [at if mark == "{" else None, 0, inner]
            outer.append((held, key, node))
            held, key, named = inner, 0, mark == "{"
        elif mark in ("}", "]"):
            held, key, node = outer.pop()
            node[1] = at + 1
            named = False
        elif mark == ",":
            named = bool(outer) and outer[-1][2][0] is not None
            key = key if named else key + 1
        elif mark != ":" and named:
            key, named = json.loads(mark) if "\\" in mark else mark[1:-1], False
            held[key] = None
    stack = list(held.values())
    while stack:
        node = stack.pop()
        if node:
            begin, end, inner = node
            if begin is not None:
                yield text[begin:end]
            stack.extend(inner.values())


def walk_objects(docs: DataFrame, keys: list[str], text_col: str = "doc") -> DataFrame:
    """(keys..., rank, obj) for every object nested in each document, rank in walk order.

    ``docs`` holds one valid JSON document per row in ``text_col``; documents
    that are not an object or array give no rows, and JSON strings holding
    JSON text are not walked into.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            of_keys = [batch[c].take(pa.array(of, pa.int64())) for c in keys]
            return pa.RecordBatch.from_arrays([*of_keys, pa.array(ranks, pa.int32()), pa.array(found, pa.string())],
                                              [*keys, "rank", "obj"])

        for batch in batches:
            of, ranks, found, size = [], [], [], 0
            for number, text in enumerate(batch[text_col]):
                for rank, obj in enumerate(nested_objects(text.as_py() or "")):
                    of.append(number)
                    ranks.append(rank)
                    found.append(obj)
                    size += len(obj)
                    if size >= CHUNK_CHARS:
                        yield rows()
                        of, ranks, found, size = [], [], [], 0
            yield rows()

    # A text is small beside the work on all of its objects, so texts are dealt evenly before they multiply.
    docs = docs.select(*keys, F.col(text_col)).repartition(*keys)
    schema = StructType([*[docs.schema[c] for c in keys], *StructType.fromDDL("rank int, obj string").fields])
    return docs.mapInArrow(walk, schema)
