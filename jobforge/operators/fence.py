"""Keep computed columns from being inlined into later filters.

Catalyst pushes a filter below the projection that computes its columns and
substitutes their definitions into the condition.  For cheap columns that is
what we want; for columns computed from parsed JSON or HTML it means the
parse runs again inside the filter.  Passing the row through a one-element
``inline`` makes the columns generator outputs, which a filter cannot be
rewritten through, so each value is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed before any filter placed on top."""
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))
