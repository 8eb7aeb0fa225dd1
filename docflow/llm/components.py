"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import dealt_out, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is the smallest node of its
    component. ``links`` has two columns of numbers; order, repeats and loops don't matter.

    Large-star and small-star steps alternate until nothing changes (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Each round is a stored table."""
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = dealt_out(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low")))
        large = both.filter("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(dealt_out(lowest), "node").filter("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(small.union(lowest).distinct(), "links")
