"""Reuse of built Column expressions.

Building a large expression in PySpark costs one call into the JVM per
function application, which adds up to seconds for the posting projections.
Expressions over column *names* do not depend on any DataFrame, so the same
Column can serve every plan of a session; ``reuse`` keeps one per distinct
argument list and SparkContext.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column


def _key(v):
    if isinstance(v, Column):
        return ("column", str(v))
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _key(x)) for k, x in v.items()))
    return v


def reuse(fn):
    """Memoise a Column builder whose arguments are column references and plain values."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        sc = SparkContext._active_spark_context
        key = (id(sc), _key(args), _key(kwargs))
        hit = cache.get(key)
        if hit is None:
            hit = cache[key] = fn(*args, **kwargs)
        return hit
    return wrapper
