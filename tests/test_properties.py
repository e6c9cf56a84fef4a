"""Properties of the latest-state rules on generated readings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators import decode, state
from tests.builders import clean, envelopes

readings = st.lists(st.tuples(st.sampled_from(["r1", "r2", "R1"]),
                              st.integers(min_value=-3, max_value=6),
                              st.booleans()), min_size=1, max_size=12)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _msgs(rows):
    # Event time t < 0 stands for a reading before the epoch (ignored unless nothing else).
    out = []
    for i, (rover, t, alive) in enumerate(rows):
        m = clean(rover=rover, t=t * 10, eventId=f"e{i}", isAlive=alive)
        if t < 0:
            m["eventTime"] = "1969-12-31T23:59:00Z"
        out.append(m)
    return out


def _fold(rows):
    best = {}
    for i, (rover, t, _) in enumerate(rows):
        key = t if t >= 0 else None
        cur = best.get(rover)
        if cur is None or (key is not None and (cur[1] is None or key > cur[1])) \
                or (key is None and cur[1] is None):
            best[rover] = (f"e{i}", key)
    return {r: v[0] for r, v in best.items()}


@SETTINGS
@given(readings)
def test_latest_state_equals_sequential_fold(spark, rows):
    got = state.latest_rover_state(decode.decode_clean_records(envelopes(spark, _msgs(rows))))
    assert {r.roverId: r.lastEventId for r in got.collect()} == _fold(rows)


@SETTINGS
@given(readings, st.integers(min_value=0, max_value=12))
def test_merge_of_split_equals_whole(spark, rows, cut):
    dec = decode.decode_clean_records(envelopes(spark, _msgs(rows)))
    first = dec.where(F.col("offset") < cut)
    second = dec.where(F.col("offset") >= cut)
    merged = state.merge_state(state.latest_rover_state(first), state.latest_rover_state(second))
    assert {r.roverId: r.lastEventId for r in merged.collect()} == _fold(rows)


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=6), min_size=0, max_size=40, unique=True),
       st.integers(min_value=1, max_value=9))
def test_parallel_position_is_bytewise_rank(spark, ids, partitions):
    from fleetlens.operators.ordered import with_position

    df = spark.createDataFrame([(i,) for i in ids], "roverId string")
    got = {r.roverId: r.rank for r in with_position(df, ["roverId"], "rank", partitions).collect()}
    want = {v: i + 1 for i, v in enumerate(sorted(ids, key=lambda s: s.encode("utf-8")))}
    assert got == want
