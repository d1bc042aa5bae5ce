"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.llm.storage import stored


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With `both_ways` only neighbours above the node are linked anew, otherwise those below it and
    the node itself. The smallest neighbour is found by a partial aggregation, so a node with very
    many neighbours is never gathered in one place.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    linked = edges.join(least, "high")
    if both_ways:
        new = linked.where("low > high").select(F.col("least").alias("low"), F.col("low").alias("high"))
    else:
        new = linked.select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
    return new.where("low < high").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each linked node: columns `node` and `component`, its smallest member.

    `edges` has two columns of long node ids. The two alternating star operations of Kiveris et al.
    (2014) shorten every path to one hop in a number of passes that grows with the logarithm of the
    graph's size. Nodes without a link to another node are not in the result; nulls are ignored.
    """
    first, second = edges.columns
    links = stored(
        edges.select(F.least(first, second).alias("low"), F.greatest(first, second).alias("high"))
        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("low") < F.col("high")))
        .distinct(),
        "links",
    )
    before = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
