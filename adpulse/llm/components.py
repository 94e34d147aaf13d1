"""Connected components of a large graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import shared_root


def _lowest(pairs: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, itself included."""
    return pairs.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link to another node.

    ``links`` has two long columns, the ends of each link; order, repeats and
    self-links do not matter.  ``root`` is the smallest id of the component.

    Alternates two steps until every node points straight at its root: link each
    larger neighbour to the smallest one, then each smaller neighbour likewise.
    Both are a grouped minimum (combined before the shuffle) and a join that
    Spark can split on hot nodes; no component is ever gathered in one place.
    """
    shared_root(links.sparkSession)  # makes sure that a checkpoint folder is set
    a, b = links.columns[:2]
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where("node <> root")
        .distinct()
        .checkpoint()
    )
    while not _are_stars(stars):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = (
            both.join(_lowest(both), "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        small = (
            large.join(_lowest(large), "node")
            .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
            .select("e.*")
            .where("node <> root")
            .distinct()
        )
        stars = small.checkpoint()
    return stars


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one root and no root has a root of its own."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    counted = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counted.where("up > 1 or (up = 1 and down = 1)").isEmpty()
