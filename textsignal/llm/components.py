"""Connected components of a link table, by alternating star contractions.

Every step is a grouped minimum and a join, so a node with very many neighbours is aggregated
before the shuffle and never gathered in one place. The minima are as many as the nodes, so they are
merged with the links and not broadcast. The number of steps grows with the logarithm of the
component size (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.llm.tables import stored


def _attach_to_smallest(neighbours: DataFrame) -> DataFrame:
    """Give each row (u, v) the smallest of u and all its v as ``m``."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m"))
    return neighbours.join(smallest.hint("merge"), "u").withColumn("m", F.least("u", "m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _attach_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    # Rows hold the larger node in u, so all neighbours v of u are smaller.
    stars = _attach_to_smallest(links)
    moved = stars.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(stars.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``root``, the smallest node of its component.

    ``links`` has two columns of one orderable type. Repeated links, both directions and
    self-links are fine; rows with a null end are ignored.
    """
    a, b = links.columns
    current = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "components",
    )
    state = None
    while True:
        n, digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if (n, digest) == state:
            break
        state = (n, digest)
        current = stored(_small_star(_large_star(current)), "components")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
