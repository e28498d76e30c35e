"""Connected components over pairs of 64-bit ids, by alternating star contraction.

Every round rewires the links of each node to the smallest id it can see, first
over its larger neighbours, then over its smaller ones, until each component is
a star around its smallest id.  A round is two aggregations, each joined back to
the links, so the links of a very popular node are split like any skewed join;
no task and no driver ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botscope.session import written


def _rewire(links: DataFrame, larger: bool) -> DataFrame:
    """One star operation on links (a, b) with a > b."""
    if larger:  # every neighbour above the node moves to the smallest id around it
        around = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        return (
            links.select(F.col("b").alias("node"), F.col("a").alias("up"))
            .join(least.withColumnRenamed("a", "node"), "node")
            .select(F.col("up").alias("a"), F.col("least").alias("b"))
        )
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every id in ``pairs`` (two long columns), ``component`` being the smallest id.

    Repeated, reversed and self pairs are fine; an empty table gives an empty result.
    """
    one, two = pairs.columns
    links = (
        pairs.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).where("a != b").distinct()
    )
    links = written(links, "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = written(_rewire(_rewire(links, True), False).distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
