"""Groups of linked items, for tables of links too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ordered import materialize


def _to_least(links: DataFrame) -> DataFrame:
    """``a, to``: the least item that each ``a`` is linked to, or itself."""
    return links.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("to"))


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def least_linked(links: DataFrame) -> DataFrame:
    """``item, least`` for every linked item: the least one reachable from it (columns a and b: the links).

    Items may be of any type that sorts, structs included.  Items hand their links over to the least
    item around them, in turn for their greater and their smaller neighbours, until each group is a star around its
    least item.  The number of turns grows with the logarithm of the longest chain.  Each turn is stored, so a
    lost executor costs one turn at most.  Links with a null and links of an item to itself are ignored.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = _fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        greater = (both.where("b > a").join(_to_least(both), "a")
                   .select(F.col("b").alias("a"), F.col("to").alias("b")).distinct())
        greater = materialize(greater)
        least = _to_least(greater)
        smaller = greater.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a <> b")
        links = materialize(smaller.union(least.toDF("a", "b")).distinct())
        after = _fingerprint(links)
        if after == before:
            return links.union(links.select("b", "b").distinct()).toDF("item", "least")
        before = after
