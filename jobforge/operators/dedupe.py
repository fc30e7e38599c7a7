"""First-wins and last-wins reductions per key.

They are aggregates (``min``/``max`` of a struct led by the order columns),
not windows: partial aggregation combines rows map-side, so a hot key never
funnels all its rows through one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], count_col: str | None = None,
                  last: bool = False) -> DataFrame:
    """One row per ``keys``: the first (or last) in ``order``; optional row count."""
    payload = [c for c in df.columns if c not in keys]
    pick = F.max if last else F.min
    aggs = [pick(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          F.struct(*payload).alias("_row"))).alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "_best._row.*", *([count_col] if count_col else []))
    return out
