"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point the larger (or the smaller) neighbours of each node at its smallest one."""
    around = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        around = around.union(links.select("b", "a"))
    smallest = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    joined = around.join(smallest, "node")
    if large:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("smallest").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("smallest").alias("b")).union(
            smallest.select("node", "smallest")
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    `links` has integer columns a and b. Rounds of large and small stars turn
    every component into one star around its smallest node. A round needs as many
    rows as there are links, and their number never grows.
    """
    stars = keep(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"
    )
    state = None
    while True:
        stars = keep(_star(_star(stars, large=True), large=False), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = stars.select("b").distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("b", "b"))
