"""Physical plans: filters reach the scan, top-k stays a top-k, no Python in batch jobs."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest

from fleetlens.plans import batch


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BATCH_JOBS = [n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n))
              and getattr(getattr(batch, n), "__module__", "") == batch.__name__]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_run_without_python_workers(spark, data_root, name):
    plan = _plan(getattr(batch, name)(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_date_range_reaches_the_scan(spark, data_root):
    plan = _plan(batch.lake_date_replay(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters" in plan and "eventDate" in plan.split("PushedFilters")[1].split("\n")[0]


def test_feed_is_a_top_k(spark, data_root):
    assert "TakeOrderedAndProject" in _plan(batch.recent_alerts(spark, os.path.join(data_root, "sf0.001")))


def test_messages_are_parsed_once(spark, data_root):
    plan = _plan(batch.parse_raw_telemetry(spark, os.path.join(data_root, "sf0.001")))
    physical = plan.split("\n\n")[0]
    assert plan.count("from_json(") == 1, physical


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(batch.key_mismatch_audit(spark, os.path.join(data_root, "sf0.001")))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "topic" not in schema


def test_partitioned_lake_prunes_dates(spark, data_root, scratch):
    from fleetlens.plans import jobs
    from fleetlens.sources.lake import read_lake

    jobs.lake_backfill(spark, os.path.join(data_root, "sf0.001"), root=scratch)
    lake = read_lake(spark, os.path.join(scratch, "lake"), "2026-03-01", "2026-03-01")
    plan = _plan(lake)
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert partition_filters and "eventDate" in partition_filters[0]
    dates = {r.eventDate.isoformat() for r in lake.select("eventDate").distinct().collect()}
    assert dates == {"2026-03-01"}
