"""Accident black spots: neighbouring locations where accidents concentrate.

Locations are points on a sphere. They are dealt into cubes with edges three times the greatest
distance, and each looks for neighbours in every cube that lies that near to it, at any latitude and across the
date line. Accidents are added up per location first: however many a place has, it is one point, and
since members differ in the fifth decimal of a degree, a cube holds a limited number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.graph import connected_components
from tarmac.operators.keys import dense_keys
from tarmac.session import materialise

EARTH_RADIUS = 6_371_000.0


def _axes() -> dict[str, Column]:
    """A point's position in space, in metres."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    return {name: axis * EARTH_RADIUS for name, axis in axes.items()}


def neighbours(points: DataFrame, metres: float) -> DataFrame:
    """Pairs (a, b, weight of b) of points (columns id, latitude, longitude, weight) at most ``metres`` apart, each both ways and with itself."""
    edge, reach = 3 * metres, metres + 0.001  # a millimetre more than needed, for rounding
    placed = points.withColumns({name: F.floor(axis / edge) for name, axis in _axes().items()})
    around = points.select("id", "latitude", "longitude")
    for name, axis in _axes().items():
        around = around.withColumn(name, F.explode(F.sequence(F.floor((axis - reach) / edge), F.floor((axis + reach) / edge))))
    lat, lon = (lambda p: F.radians(f"{p}.latitude")), (lambda p: F.radians(f"{p}.longitude"))
    half_chord = F.pow(F.sin((lat("y") - lat("x")) / 2), 2) + F.cos(lat("x")) * F.cos(lat("y")) * F.pow(F.sin((lon("y") - lon("x")) / 2), 2)
    distance = 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))
    same_cube = F.expr("x._x = y._x AND x._y = y._y AND x._z = y._z")
    # Both sides grow with the places, and the copies made above are not in the planner's estimate, so neither is broadcast.
    return (around.alias("x").join(placed.alias("y").hint("merge"), same_cube & (distance <= metres))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("y.weight").alias("weight")))


def accident_black_spots(facts: DataFrame, locations: DataFrame, metres: float = 50.0, accidents: int = 10) -> DataFrame:
    """Groups of dense locations, ranked by casualties.

    A location is dense if at least ``accidents`` facts lie within ``metres`` of it, its own included. Dense locations
    that near to each other belong to the same spot, and so do chains of them. A spot is named by its smallest
    key and placed at the dense location with most facts.
    """
    sums = facts.where("location_tk IS NOT NULL").groupBy("location_tk").agg(
        F.count("*").alias("facts"), F.sum("number_of_casualties").alias("casualties"), F.count_if(F.col("accident_severity") == "Fatal").alias("fatal"))
    points = materialise(sums.join(locations.select("location_tk", "latitude", "longitude", "local_authority"), "location_tk"), "places")
    near = materialise(neighbours(points.select(F.col("location_tk").alias("id"), "latitude", "longitude", F.col("facts").alias("weight")), metres), "neighbours")
    dense = materialise(near.groupBy("a").agg(F.sum("weight").alias("around")).where(F.col("around") >= accidents).select("a"), "dense")
    links = near.where("a < b").join(dense, "a").join(dense.withColumnRenamed("a", "b"), "b").select("a", "b")
    spots = connected_components(links)
    members = (points.join(dense.withColumnRenamed("a", "location_tk"), "location_tk").join(spots, F.col("location_tk") == F.col("node"), "left")
               .withColumn("spot_tk", F.coalesce("component", "location_tk")))
    busiest = F.max_by(F.struct("latitude", "longitude", "local_authority"), F.struct("facts", -F.col("location_tk")))
    found = members.groupBy("spot_tk").agg(busiest.alias("at"), F.count("*").alias("locations"), F.sum("facts").alias("accidents"),
                                           F.sum("casualties").alias("casualties"), F.sum("fatal").alias("fatal"))
    found = materialise(found, "spots")
    ranks = dense_keys(found.select(F.col("casualties").alias("_casualties")).distinct(), [F.desc("_casualties")], key="rank")
    return found.join(ranks, F.col("casualties").eqNullSafe(F.col("_casualties"))).select(
        "spot_tk", F.col("rank").cast("int").alias("rank"), "at.latitude", "at.longitude", "at.local_authority", "locations", "accidents", "casualties", "fatal")
