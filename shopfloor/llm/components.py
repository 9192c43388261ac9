"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node reaches: columns ``node``, ``component``. ``edges``: ``src``, ``dst``.

    Alternates two steps until the edges stand still: every node first links its larger neighbours to the
    smallest node it knows, then its smaller ones. The number of edges never grows, and the rounds grow with the
    logarithm of a component's size. A node's neighbours are only ever reduced to their minimum, which Spark
    combines before the shuffle, so no task gathers the links of a hub. No edges give no rows.
    """
    links = staged(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        stars = larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            smallest.select("u", F.col("m").alias("v"))).distinct()
        links = staged(stars)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
