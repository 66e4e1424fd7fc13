"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.storage import stored


def _stars(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node among them and itself:
    its larger neighbours, or (``only_smaller``) its smaller ones and the node."""
    both = links if only_smaller else links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(lowest, "a")
    if only_smaller:
        joined = joined.select("b", "low").union(lowest.select("a", "low"))
    else:
        joined = joined.where("b > a").select("b", "low")
    return joined.toDF("a", "b").where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node.

    ``links`` has two columns of numbers.  Alternates large and small stars
    (Kiveris et al., 2014) until every node points at its component; each round
    is written to shared storage.
    """
    first, second = links.columns
    links = links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).distinct()
    seen = None
    while True:
        links = stored(_stars(_stars(links, only_smaller=False), only_smaller=True), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
