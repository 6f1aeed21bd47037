"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.shared import stored


def _star(links: DataFrame) -> DataFrame:
    """Point every ``a`` and its neighbours ``b`` at the least of them all.

    A node may have a third of all links.  They stream past its one row in ``least``, and
    adaptive execution splits them where they are too many for a task.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node that has a link.

    ``links`` has columns a and b of one orderable type; direction, repeats and links of a
    node to itself don't matter.  A step halves the depth of the trees, roughly, and its
    table is stored, so neither plans nor lineage grow.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        # Here every a is larger than its b, so the star of a holds only smaller nodes.
        stars = _star(large)
        small = stars.select(F.col("b").alias("a"), F.col("root").alias("b")).union(stars.select("a", F.col("root").alias("b")))
        links = stored(small.where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        seen = now
