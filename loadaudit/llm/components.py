"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every vertex of ``links`` (``a``, ``b``): ``vertex``, ``component``.

    A component is named by its smallest vertex.  Each pass maps every vertex
    to its smallest neighbour (or itself) and replaces the links by those
    between the images, which leaves far fewer vertices; it ends when no link
    is left, and the maps are then applied one after another.  A vertex with
    many links is only ever aggregated or joined, never gathered.  Links with a
    null end and links of a vertex to itself join nothing.
    """
    links = stored(links.select("a", "b").dropna().filter("a <> b").distinct(), "links")
    maps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy(F.col("a").alias("vertex"))
                         .agg(F.least("vertex", F.min("b")).alias("image")), "images")
        maps.append(nearest)
        a = nearest.select(F.col("vertex").alias("a"), F.col("image").alias("x"))
        b = nearest.select(F.col("vertex").alias("b"), F.col("image").alias("y"))
        links = stored(links.join(a, "a").join(b, "b").filter("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
                       "links")
    if not maps:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    found = maps[0].withColumnRenamed("image", "component")
    for later in maps[1:]:
        step = later.select(F.col("vertex").alias("component"), "image")
        found = found.join(step, "component", "left").select(
            "vertex", F.coalesce("image", "component").alias("component"))
    return found
