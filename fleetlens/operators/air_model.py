"""Air quality as a function of place and time, learned from archived readings.

The model is a set of grids over latitude, longitude and time, from one cell for everything to
cells of about a mile and eight hours.  A reading counts towards the eight corners of its cell, nearer ones more; an estimate
reads the same corners back, and leans on the coarser grid where the finer one holds little.  Corners hold sums,
so one rover's share can be taken out exactly: that proves the model on rovers it has not seen.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timecols import MICROS_PER_SECOND

# The finest cells: degrees of latitude and longitude (about square at the fleet's latitude) and hours.
CELL = (0.016, 0.0256, 8.0)
# Sizes of the grids in finest cells, coarse to fine; None is the one cell that holds everything.
GRIDS = (None, 2, 1)
# How many readings the coarser grid's estimate weighs as much as.
PRIOR_READINGS = 0.15
# Corner sums are whole numbers, exact in any order: weights in 1/1024, values in 1/10000 and within +-100.
_WEIGHT_UNIT, _VALUE_UNIT, _GREATEST_VALUE = 1024, 10_000, 100.0
_CORNERS = list(product((0, 1), repeat=3))


def usable_readings(lake: DataFrame) -> DataFrame:
    """``eventId, roverId, eventTime, latitude, longitude, airQualityRaw`` of each event's first archived reading.

    Readings without an id, rover, time, place or raw value are left out.
    """
    columns = ["roverId", "eventTime", "latitude", "longitude", "airQualityRaw"]
    rows = lake.dropna(subset=columns).where("eventId <> ''")
    return rows.groupBy("eventId").agg(F.min(F.struct("kafkaTimestamp", *columns)).alias("first")).select(
        "eventId", *[F.col("first")[c].alias(c) for c in columns])


def _position() -> list[Column]:
    """Where a reading lies, in finest cells."""
    inside = lambda c, limit: F.least(F.greatest(F.col(c), F.lit(-limit)), F.lit(limit))
    return [inside("latitude", 90.0) / CELL[0], inside("longitude", 180.0) / CELL[1],
            F.unix_micros("eventTime") / (CELL[2] * 3600 * MICROS_PER_SECOND)]


def _cell() -> Column:
    return F.array(*[F.floor(p) for p in _position()])


def _nodes(cell: Column) -> list[Column]:
    """The corners that count for a finest cell: the one of the whole, then eight for each grid."""
    nodes = []
    for grid, size in enumerate(GRIDS):
        for corner in _CORNERS if size else _CORNERS[:1]:
            at = [F.floor(cell[i] / size) + corner[i] if size else F.lit(0).cast("long") for i in range(3)]
            nodes.append(F.struct(F.lit(grid).alias("grid"), F.array(*at).alias("at")))
    return nodes


def _shares() -> list[Column]:
    """How much a reading counts for each of those corners; each grid's shares add up to one."""
    shares = []
    for size in GRIDS:
        if not size:
            shares.append(F.lit(1.0))
            continue
        past = [p / size - F.floor(F.floor(p) / size) for p in _position()]
        shares += [reduce(lambda x, y: x * y, [p if up else 1 - p for p, up in zip(past, corner)])
                   for corner in _CORNERS]
    return shares


def corner_sums(readings: DataFrame) -> DataFrame:
    """``node, roverId, weight, total``: what each rover's readings add to each corner."""
    value = F.round(F.least(F.greatest("airQualityRaw", F.lit(-_GREATEST_VALUE)), F.lit(_GREATEST_VALUE))
                    * _VALUE_UNIT).cast("long")
    cells = readings.select("roverId", value.alias("value"), _cell().alias("cell"), F.array(*_shares()).alias("shares"))
    parts = cells.select("roverId", "value", F.explode(F.arrays_zip(
        F.array(*_nodes(F.col("cell"))).alias("node"), F.col("shares").alias("share"))).alias("part"))
    weight = F.round(F.col("part.share") * _WEIGHT_UNIT).cast("long")
    return (parts.select("roverId", "part.node", weight.alias("weight"), "value").where("weight > 0")
            .groupBy("node", "roverId").agg(F.sum("weight").alias("weight"),
                                            F.sum(F.col("weight") * F.col("value")).alias("total")))


def air_model(sums: DataFrame) -> DataFrame:
    """The model: ``node, weight, total`` over all rovers."""
    return sums.groupBy("node").agg(F.sum("weight").alias("weight"),
                                    F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))


def _estimate(known: Column) -> Column:
    estimate, shares, first = None, _shares(), 0
    for size in GRIDS:
        corners = range(first, first + (len(_CORNERS) if size else 1))
        first = corners.stop
        weight = reduce(lambda x, y: x + y, [shares[i] * known[i]["weight"] for i in corners])
        total = reduce(lambda x, y: x + y, [shares[i] * known[i]["total"] for i in corners])
        if estimate is None:
            estimate = F.when(weight > 0, total / weight)
        else:
            estimate = (total + PRIOR_READINGS * estimate) / (weight + PRIOR_READINGS)
    return estimate


def estimate_air(points: DataFrame, model: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """``points`` (latitude, longitude, eventTime: none null) with ``estimate``, the raw air quality expected there.

    With ``without``, the ``corner_sums`` of the model's readings, each point's own ``roverId`` is taken out of the
    model first.  The estimate is null only when no reading is left.
    """
    keys = ["_cell"] + (["roverId"] if without is not None else [])
    placed = points.withColumn("_cell", _cell())
    wanted = placed.select(*keys).distinct().select(*keys, F.posexplode(F.array(*_nodes(F.col("_cell")))).alias("i", "node"))
    # Every cell asks for the corner of the whole, which is one row; the others are spread over tasks.
    whole, local = F.col("node.grid") == 0, F.col("node.grid") > 0
    found = (wanted.where(whole).join(F.broadcast(model.where(whole)), "node", "left")
             .unionByName(wanted.where(local).join(model.where(local), "node", "left")))
    weight, total = F.coalesce("weight", F.lit(0)), F.coalesce("total", F.lit(0))
    if without is not None:
        own = without.select("node", "roverId", F.col("weight").alias("own"), F.col("total").alias("ownTotal"))
        found = found.join(own, ["node", "roverId"], "left")
        weight, total = weight - F.coalesce("own", F.lit(0)), total - F.coalesce("ownTotal", F.lit(0))
    corner = F.struct("i", (weight / F.lit(float(_WEIGHT_UNIT))).alias("weight"),
                      (total.cast("double") / (_WEIGHT_UNIT * _VALUE_UNIT)).alias("total"))
    known = found.groupBy(*keys).agg(F.sort_array(F.collect_list(corner)).alias("_known"))     # 17 corners each
    return placed.join(known, keys).withColumn("estimate", _estimate(F.col("_known"))).select(*points.columns, "estimate")
