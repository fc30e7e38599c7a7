"""Connected components of links between numbered nodes, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.config import checkpoint_dir


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``m``, the least neighbour of a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of links.

    ``links`` has columns ``a`` and ``b`` in any order; nodes without a link
    to another one are left out.  Each round hangs larger neighbours on the
    least one, then the node itself, until every component is a star; the
    number of rounds grows with the logarithm of a component's size, and each
    ends in a checkpoint.  No node's neighbours are gathered in one place.
    """
    checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        small = _with_least(large)
        stars = (
            small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b")))
            .distinct().checkpoint()
        )
        now = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
