"""Rovers behind the alert feed, found without reading every stored state."""

from __future__ import annotations

import pytest

from fleetlens import schemas
from fleetlens.plans import tables as t
from fleetlens.sources.stores import look_up, write_for_lookup
from tests.builders import stored


def test_a_lookup_reads_a_small_part_of_the_table(spark, scratch):
    states = stored(spark, [{"batch_id": 1, "roverId": f"rover-{i}"} for i in range(2_000)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")     # small rows, yet several files
    try:
        write_for_lookup(states, f"{scratch}/states", "roverId")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = look_up(spark, f"{scratch}/states", schemas.STORED_STATE, "roverId", ["rover-7", "rover-70", "nobody"])
    assert {r.roverId for r in found.collect()} == {"rover-7", "rover-70"}
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 800
