"""Streaming jobs over captured topics: restarts lose and duplicate nothing, stream equals batch."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators import decode, ingest, state
from fleetlens.sources.lake import read_lake
from fleetlens.sources.topics import read_topic, read_topic_stream
from fleetlens.streaming.ingest_job import start_telemetry_ingest


def _split_topic(spark, tables, name, folder, parts=3):
    """Copy a captured topic into ``parts`` files, in arrival order, to feed restarts."""
    env = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    bucket = F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset"))
    env = env.withColumn("_part", bucket)
    return [env.where(F.col("_part") == i).drop("_part") for i in range(1, parts + 1)]


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _feed_parts(spark, parts, source, run):
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(source)
        run()
        if i == 1:
            run()  # a restart with no new input changes nothing


def _text_messages(envelopes):
    return envelopes.select(F.col("key").cast("string").alias("key"),
                            F.col("value").cast("string").alias("value"))


def _fold_by_hand(rows, ttl_us):
    """The TTL state fold done sequentially by hand: rows are dicts in arrival order."""
    states = {}
    for r in rows:
        cur = states.get(r["roverId"])
        present = cur is not None and r["ingestUs"] - cur["writeUs"] <= ttl_us
        if present and cur["eventUs"] > 0 and cur["eventUs"] >= r["eventUs"]:
            continue
        states[r["roverId"]] = {"eventId": r["eventId"], "eventUs": r["eventUs"],
                                "writeUs": r["ingestUs"]}
    return states


def test_a_refresh_reads_only_versions_since_the_last_kept_states(spark, scratch):
    from fleetlens.sources.stores import read_state_versions, write_version
    from fleetlens.streaming.refresh import recent_state_versions
    from tests.builders import stored

    states, root = f"{scratch}/states", f"{scratch}/refresh"
    current = lambda versions: {r.roverId: (r.batch_id, r.lastEventId) for r in state.current_stored_states(versions).collect()}
    for tick in range(8):
        rows = [{"batch_id": tick, "roverId": f"rover-{r}", "lastEventId": f"{tick}-{r}"} for r in (tick % 3, 9)]
        write_version(stored(spark, rows), states, tick)
        found = current(recent_state_versions(spark, states, root, tick, keep_every=3))
        assert found == current(read_state_versions(spark, states)), tick
    # A rover slipped into an old version stays unseen: refresh 8 starts from the states kept by refresh 6.
    stored(spark, [{"batch_id": 1, "roverId": "late"}]).drop("batch_id").write.mode("append").parquet(f"{states}/batch_id=1")
    assert "late" in current(read_state_versions(spark, states))
    assert current(recent_state_versions(spark, states, root, 8, keep_every=3)) == found
    # Without kept states, as after moving to a new root, everything is read.
    assert "late" in current(recent_state_versions(spark, states, f"{scratch}/other", 8, keep_every=3))


def test_ingest_job_with_a_processing_time_trigger(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    raw_file = os.path.join(tables, "raw_messages.parquet")
    queries = start_telemetry_ingest(read_topic_stream(spark, raw_file), scratch,
                                     trigger={"processingTime": "1 second"})
    try:
        for q in queries:
            q.processAllAvailable()
        for q in queries[1:]:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    raw = read_topic(spark, raw_file)
    assert _same_rows(read_lake(spark, os.path.join(scratch, "lake")),
                      ingest.lake_rows(ingest.parse_raw_telemetry(raw)))
    clean = _text_messages(read_topic(spark, os.path.join(scratch, "clean_topic"))).distinct()
    assert _same_rows(clean, ingest.clean_messages(ingest.parse_raw_telemetry(raw)).distinct())
