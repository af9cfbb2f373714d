"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.functions.dimensions import spread
from ecoweave.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has two id columns.  Returns ``id`` and ``component`` for every id in a link; an
    empty table gives no rows.  Links are turned into stars by joining each id's larger, then its
    smaller neighbours to the smallest, until nothing changes.  No id's neighbours are collected:
    every step is an aggregation with partial sums and a join that Spark may split.
    """
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id != to").distinct()
    links = stored(links, "links")
    while True:
        both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        low = both.groupBy("id").agg(F.least("id", F.min("to")).alias("low"))
        large = both.join(spread(low), "id").where("to > id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        large = large.unionByName(low.where("low < id").select("id", F.col("low").alias("to"))).distinct()
        low = large.groupBy("id").agg(F.min("to").alias("low"))
        small = large.join(spread(low), "id")
        small = small.where("to != low").select(F.col("to").alias("id"), F.col("low").alias("to"))
        after = stored(small.unionByName(low.select("id", F.col("low").alias("to"))).distinct(), "links")
        # Stars only: every id has one link, and nothing that is linked to links on.
        ends = after.groupBy("id").agg(F.count("*").alias("n"))
        open_ids = ends.where("n > 1").select("id").unionByName(after.join(spread(ends.select(F.col("id").alias("to"))), "to", "left_semi").select("id"))
        links = after
        if open_ids.isEmpty():
            break
    centres = links.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return links.select("id", F.col("to").alias("component")).unionByName(centres)


def duplicate_products(images: DataFrame) -> DataFrame:
    """Products that are one article under several ids, recognised by an equal image.

    Images are equal if height, width, channels and pixels are; images without pixels link nothing.
    Returns each product of a group of at least two with the group's smallest id and its size.
    Each product is linked to the first with the same image, never to all of them.
    """
    image = ["height", "width", "channels", "pixels"]
    shown = images.filter((F.length("pixels") > 0) & F.col("clothing_id").isNotNull())
    shown = stored(shown.select("clothing_id", *image[:3], F.sha2("pixels", 256).alias("pixels")).distinct(), "images")
    first = shown.groupBy(*image).agg(F.min("clothing_id").alias("first"))
    groups = connected_components(shown.join(spread(first), image).select("clothing_id", "first"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(spread(sizes), "component").select(F.col("id").alias("clothing_id"), F.col("component").alias("group_id"), "group_size")
