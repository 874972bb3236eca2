"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.sources.workspace import stored


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie a node's neighbours to the smallest node among them and itself.

    Large star: every node ties its larger neighbours.  Small star: every node
    ties itself and its smaller neighbours.  Neither changes the components.
    """
    if not smaller_only:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    if smaller_only:
        tied = links.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        return tied.union(smallest.select("high", F.col("least").alias("low"))).distinct()
    near = links.where("low > high").join(smallest.select("high", F.least("high", "least").alias("least")), "high")
    return near.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id, from links (high, low) with high > low.

    The component is the smallest id that links lead to.  Each pass of the two
    star steps at least halves long chains; a table that no longer changes
    consists of stars, one per component.
    """
    links = stored(links.distinct(), "links")
    mark = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if tuple(found) == mark:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        mark = tuple(found)
        links = stored(_to_smallest(_to_smallest(links, False), True), "links")
