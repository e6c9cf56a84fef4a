"""Connected components of a large edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch


def _ranked(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("rank"), F.col(node).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``edges`` (columns a, b: long).

    Every round maps each node to its neighbour (or itself) of least pseudo-random
    rank and contracts the edges along that map, so even long chains shrink by a
    constant share per round.  Edges, maps and labels stay distributed; each round
    is written, so a lost executor costs one round at most.  ``component`` is
    one of the component's nodes, the same for all of them.  Nulls and loops are
    ignored; an empty table gives an empty result.
    """
    scratch = Scratch(edges.sparkSession, "components")
    edges = scratch.keep(edges.where("a <> b").select("a", "b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        best = both.groupBy("node").agg(F.min(_ranked("near", len(steps))).alias("best"))
        step = scratch.keep(best.select(
            "node", F.least("best", _ranked("node", len(steps))).getField("id").alias("to")))
        steps.append(step)
        left = step.toDF("a", "a2")
        right = step.toDF("b", "b2")
        edges = scratch.keep(edges.join(left, "a").join(right, "b").where("a2 <> b2")
                             .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                             .distinct())
    if not steps:
        labels = edges.toDF("node", "component")
    else:
        # Labels of the last map are final; earlier maps are followed through them.
        labels = steps[-1].toDF("node", "component")
    for step in reversed(steps[:-1]):
        later = labels.toDF("to", "component")
        labels = step.join(later, "to", "left").select(
            "node", F.coalesce("component", "to").alias("component"))
    labels = Scratch(edges.sparkSession, "component-labels").keep(labels)
    scratch.clear()
    return labels
