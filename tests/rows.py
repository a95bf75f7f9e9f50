"""Made-up raw report rows for tests: one valid report, varied field by field."""

from __future__ import annotations

from tarmac import domain

RAW_DDL = ", ".join(
    f"{c} {'double' if c in ('latitude', 'longitude') else 'int' if c in ('number_of_casualties', 'number_of_vehicles', 'speed_limit') else 'string'}"
    for c in domain.RAW_COLUMNS)

# An invented report; every field is plausible but none describes a real accident.
BASE = {
    "accident_index": "A1", "accident_date": "1/5/2021", "day_of_week": "Tuesday",
    "junction_detail": "Crossroads", "accident_severity": "Slight", "latitude": 51.512271,
    "light_conditions": "Daylight", "local_authority_district": "Stevenage", "longitude": -0.201234,
    "number_of_casualties": 1, "number_of_vehicles": 2, "police_force": "Hertfordshire",
    "road_surface_conditions": "Dry", "road_type": "Single carriageway", "speed_limit": 30, "time": "8:34",
    "urban_or_rural_area": "Urban", "weather_conditions": "Fine no high winds", "vehicle_type": "Car",
    "junction_control": "Give way or uncontrolled", "carriageway_hazards": None,
}


def raw_frame(spark, variants: list[dict]):
    """Raw reports (with stored positions) from field overrides of BASE."""
    rows = [tuple({**BASE, **v}.get(c) for c in domain.RAW_COLUMNS) for v in variants]
    df = spark.createDataFrame(rows, RAW_DDL)
    from pyspark.sql import functions as F
    from tarmac.plans.cleaning import POSITION
    return df.withColumn(POSITION, F.monotonically_increasing_id() + 1)
