"""Connected components of a large graph as a loop of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.store import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root): for each node of ``links`` (a, b), the smallest node reachable from it.

    Each round links a node's larger neighbours to its smallest one, then its smaller
    neighbours likewise, until every component is a star around its smallest node. That takes
    few rounds, on the order of the logarithm of the component size, and never more links
    than there were. Runs until nothing changes.
    """
    def to_smallest(edges: DataFrame) -> DataFrame:
        """From (u, v) rows: (v, m) for each v, and (u, m), where m is the smallest around u."""
        least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return edges.join(least, "u")

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    stars = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u > v").distinct(), "links")
    before = digest(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u > v").distinct())
        near = to_smallest(large)
        stars = written(near.select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .unionByName(near.select("u", F.col("m").alias("v")))
                        .where("u > v").distinct(), "links")
        after = digest(stars)
        if after == before:
            return (stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
        before = after
