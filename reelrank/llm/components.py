"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or its smaller) neighbours at its smallest neighbour or itself.

    The join is a merge join, so the driver never gathers a side to broadcast it.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    pointed = both.join(least.hint("merge"), "node")
    if large:
        return pointed.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return pointed.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node it can reach.

    ``links`` has the columns a and b, in any direction, repeats and loops allowed.  Each round
    is written to the shared folder; the number of rounds grows with the logarithm of the
    longest chain.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = written(links, "components"), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        state = now
        for large in (True, False):
            links = _star(links, large).where("a != b").distinct()
        links = written(links, "components")
