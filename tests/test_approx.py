"""Approximate daily statistics stay within their stated error of the exact values."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from fleetlens.operators import history
from fleetlens.sources.lake import read_lake


def _lake(spark, data_root, sf="sf0.1"):
    return read_lake(spark, os.path.join(data_root, sf, "lake_history.parquet"))


def test_rovers_per_day_within_five_percent(spark, data_root):
    lake = _lake(spark, data_root)
    exact = {r.eventDate: r.n for r in lake.where(F.col("eventDate").isNotNull()).groupBy("eventDate")
             .agg(F.countDistinct("roverId").alias("n")).collect()}
    approx = {r.eventDate: r.rovers for r in history.rovers_per_day_approx(lake).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


def test_aqi_quantiles_within_one_percent_of_rank(spark, data_root):
    lake = _lake(spark, data_root)
    values = {}
    for r in lake.where(F.col("eventDate").isNotNull() & F.col("airQualityIndex").isNotNull()) \
            .select("eventDate", "airQualityIndex").collect():
        values.setdefault(r.eventDate, []).append(r.airQualityIndex)
    got = {r.eventDate: r for r in history.aqi_quantiles_per_day_approx(lake).collect()}
    assert set(got) == set(values)
    for day, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            k = math.ceil(q * n)
            allowed = set(vs[max(0, k - 1 - slack):min(n, k + slack)])
            assert getattr(got[day], name) in allowed, (day, name)
