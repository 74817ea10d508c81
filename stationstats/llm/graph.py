"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for every
    node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node ties its larger neighbours to
    the smallest of its neighbourhood, then its smaller ones.  Every component ends as a
    star around its smallest node, in a number of steps that grows with the logarithm of
    its size.  Neighbourhoods are only ever reduced to their minimum, never gathered.
    Links with a null end and links of a node with itself are left out.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
            .select("link.*").where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
