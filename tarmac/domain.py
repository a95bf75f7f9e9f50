"""The road-accident warehouse: column lists, business rules and reference values.

Everything that is specific to accidents lives here; the operators elsewhere take these as
parameters and work on any schema.
"""

from __future__ import annotations

# The 21 raw report columns in stored order.
RAW_COLUMNS = [
    "accident_index", "accident_date", "day_of_week", "junction_detail", "accident_severity",
    "latitude", "light_conditions", "local_authority_district", "longitude",
    "number_of_casualties", "number_of_vehicles", "police_force", "road_surface_conditions",
    "road_type", "speed_limit", "time", "urban_or_rural_area", "weather_conditions",
    "vehicle_type", "junction_control", "carriageway_hazards",
]

# Columns the warehouse never uses; dropped before incomplete and repeated rows are sought.
UNUSED_COLUMNS = ["carriageway_hazards", "accident_index", "junction_control"]

# Header renames after normalisation of the raw headers.
HEADER_RENAMES = {"local_authority_district": "local_authority"}

# The 18 cleaned columns, in order.
CLEAN_COLUMNS = [
    "accident_date", "day_of_week", "junction_detail", "accident_severity", "latitude",
    "light_conditions", "local_authority", "longitude", "number_of_casualties",
    "number_of_vehicles", "police_force", "road_surface_conditions", "road_type", "speed_limit",
    "time", "urban_or_rural_area", "weather_conditions", "vehicle_type",
]

# The seven columns the enrichment appends.
ENRICHED_COLUMNS = ["country", "population", "season", "part_of_day", "wheels", "capacity", "category"]

# The 25 prepared columns, in order.
PREPARED_COLUMNS = CLEAN_COLUMNS + ENRICHED_COLUMNS

# The 22 columns of the normalised round trip, in the order the rebuilt table has them.
ROUNDTRIP_COLUMNS = [
    "accident_date", "day_of_week", "time", "part_of_day", "latitude", "longitude",
    "urban_or_rural_area", "number_of_casualties", "number_of_vehicles", "accident_severity",
    "speed_limit", "light_conditions", "weather_conditions", "road_surface_conditions",
    "vehicle_type", "wheels", "capacity", "category", "junction_detail", "road_type",
    "local_authority", "season",
]

# Prepared column types, as DDL.
PREPARED_DDL = (
    "accident_date date, day_of_week string, junction_detail string, accident_severity string, "
    "latitude double, light_conditions string, local_authority string, longitude double, "
    "number_of_casualties int, number_of_vehicles int, police_force string, "
    "road_surface_conditions string, road_type string, speed_limit int, time string, "
    "urban_or_rural_area string, weather_conditions string, vehicle_type string, country string, "
    "population int, season string, part_of_day string, wheels int, capacity int, category string"
)

# The catch-all vehicle type whose reports are excluded.
OTHER_VEHICLE = "Other vehicle"

# The text the source writes into a cell when it has no value.
MISSING_SENTINEL = "Data missing"

# Whole-value spelling repairs, case-sensitive: severity, then local authority names.
SEVERITY_REPAIRS = {"Fetal": "Fatal"}
AUTHORITY_REPAIRS = {
    "Blaeu Gwent": "Blaenau Gwent",
    "Clackmannshire": "Clackmannanshire",
    "Crewe and ntwich": "Crewe and Nantwich",
    "North Larkshire": "North Lanarkshire",
    "South Larkshire": "South Lanarkshire",
    "Stevege": "Stevenage",
}

# Police forces of Scotland and of Wales; every other force, null included, is English.
SCOTTISH_FORCES = [
    "Central", "Dumfries and Galloway", "Fife", "Grampian", "Lothian and Borders", "Northern",
    "Strathclyde", "Tayside",
]
WELSH_FORCES = ["Dyfed-Powys", "Gwent", "North Wales", "South Wales"]
DEFAULT_COUNTRY = "England"

# Population per country; any other country gets England's.
COUNTRY_POPULATION = {"Scotland": 5550000, "Wales": 3107500}
DEFAULT_POPULATION = 56489800

# The seeded country table: id, name, population, in insert order.
SEEDED_COUNTRIES = [(1, "Scotland", 5550000), (2, "Wales", 3107500), (3, "England", 56489800)]

# Season starts as (month, day), inclusive; a date before the first start is Winter.
SEASON_STARTS = [("Spring", 3, 20), ("Summer", 6, 21), ("Autumn", 9, 23), ("Winter", 12, 21)]

# Parts of the day as [first hour, last hour + 1); every other hour is Night.
DAY_PARTS = [("Morning", 5, 12), ("Afternoon", 12, 17), ("Evening", 17, 21)]
NIGHT = "Night"

# The vehicle catalogue: type, wheels, capacity, category.
VEHICLE_CATALOG = [
    ("Ridden horse", 0, 1, "animal"),
    ("Pedal cycle", 2, 1, "bike"),
    ("Bus or coach (17 or more pass seats)", 6, 50, "bus"),
    ("Minibus (8 - 16 passenger seats)", 4, 16, "bus"),
    ("Agricultural vehicle", 4, 2, "commercial"),
    ("Goods 7.5 tonnes mgw and over", 6, 4, "commercial"),
    ("Goods over 3.5t. and under 7.5t", 4, 3, "commercial"),
    ("Van / Goods 3.5 tonnes mgw or under", 4, 3, "commercial"),
    ("Car", 4, 5, "light"),
    ("Taxi/Private hire car", 4, 4, "light"),
    ("Motorcycle 125cc and under", 2, 1, "motorcycle"),
    ("Motorcycle 50cc and under", 2, 1, "motorcycle"),
    ("Motorcycle over 125cc and up to 500cc", 2, 2, "motorcycle"),
    ("Motorcycle over 500cc", 2, 2, "motorcycle"),
]
EXPECTED_VEHICLE_TYPES = 14

# Start of validity for location members on an initial load.
VALIDITY_START = "2000-01-01 00:00:00"

# Split of the prepared rows: the drawn fraction and its seed.
SPLIT_FRACTION = 0.2
SPLIT_SEED = 1

# Tokens a delimited source uses for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "null", "NaN"]
