"""DuckDB SQL stating the expected result: the shared row definitions and the registry of per-query SQL.

Each query's SQL is a constant beside its job; this module collects them. All SQL runs over
views named after the source tables.
"""

from __future__ import annotations

from pathlib import Path

from tarmac import domain

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """A .sql file of this package."""
    return (_HERE / f"{name}.sql").read_text()


def duck_title(expr: str) -> str:
    """DuckDB's spelling of title case: strip spaces, lower-case, capitalise each space-separated word."""
    return (f"array_to_string(list_transform(string_split(lower(trim({expr}, ' ')), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def duck_round5(expr: str) -> str:
    """Half-up rounding of a double's decimal text to five places."""
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(18, 9)), 5)"


def duck_date_mdy(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END")


def duck_date_any(expr: str) -> str:
    return (f"coalesce({duck_date_mdy(expr)}, CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)")


def duck_time(expr: str) -> str:
    h = f"CAST(split_part({expr}, ':', 1) AS INT)"
    m = f"CAST(split_part({expr}, ':', 2) AS INT)"
    sec = f"coalesce(TRY_CAST(nullif(split_part({expr}, ':', 3), '') AS INT), 0)"
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?') AND {h} <= 23 "
            f"AND {m} <= 59 AND {sec} <= 59 THEN printf('%02d:%02d:%02d', {h}, {m}, {sec}) END")


def duck_season(expr: str) -> str:
    md = f"(month({expr}) * 100 + day({expr}))"
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {md} >= 1221 THEN 'Winter' WHEN {md} >= 923 THEN 'Autumn' "
            f"WHEN {md} >= 621 THEN 'Summer' WHEN {md} >= 320 THEN 'Spring' ELSE 'Winter' END")


def duck_part_of_day(expr: str) -> str:
    h = f"CAST(substr({expr}, 1, 2) AS INT)"
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {h} BETWEEN 5 AND 11 THEN 'Morning' "
            f"WHEN {h} BETWEEN 12 AND 16 THEN 'Afternoon' WHEN {h} BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END")


def duck_country(expr: str) -> str:
    scot = ", ".join(f"'{f}'" for f in domain.SCOTTISH_FORCES)
    wales = ", ".join(f"'{f}'" for f in domain.WELSH_FORCES)
    return f"CASE WHEN {expr} IN ({scot}) THEN 'Scotland' WHEN {expr} IN ({wales}) THEN 'Wales' ELSE 'England' END"


def duck_population(expr: str) -> str:
    return f"CASE {expr} WHEN 'Scotland' THEN 5550000 WHEN 'Wales' THEN 3107500 ELSE 56489800 END"


PREPARED_ROWS_SQL = sql_text("prepared_rows")

_NUMERIC = {"latitude": "DOUBLE", "longitude": "DOUBLE", "number_of_casualties": "INTEGER",
            "number_of_vehicles": "INTEGER", "speed_limit": "INTEGER", "population": "INTEGER",
            "wheels": "INTEGER", "capacity": "INTEGER"}
_RENAMED = {"accident_date": "date", "light_conditions": "light", "weather_conditions": "weather",
            "road_surface_conditions": "road_surface"}


def _q(c: str) -> str:
    return f'"{c}"'


# The extract in the prepared names and types: dates and times parsed, numbers cast, text as given.
ALIGNED_EXTRACT_SELECT = "SELECT " + ", ".join(
    (f"{duck_date_any('accident_date')} AS accident_date" if c == "accident_date" else
     f"{duck_time(_q('time'))} AS {_q('time')}" if c == "time" else
     f"TRY_CAST({_q(c)} AS {_NUMERIC[c]}) AS {_q(c)}" if c in _NUMERIC else _q(c))
    for c in domain.PREPARED_COLUMNS) + " FROM accident_extract"


def _conformed_select(source: str, table: str, prio: int) -> str:
    cols = []
    for c in domain.PREPARED_COLUMNS:
        out = _RENAMED.get(c, c)
        if c == "accident_date" or c in _NUMERIC:
            cols.append(f"{_q(c)} AS {_q(out)}")
        else:
            cols.append(f"{duck_title(_q(c))} AS {_q(out)}")
    return (f"SELECT '{source}' AS source, {', '.join(cols)}, {prio} AS prio, "
            f"{duck_round5('latitude')} AS lat5, {duck_round5('longitude')} AS lon5 FROM {table}")


# Conformed rows: the prepared reports title-cased (rank 0) and the aligned extract (rank 1).
CONFORMED_CTES = (f", aligned_extract AS ({ALIGNED_EXTRACT_SELECT})"
                  f", cr_reports AS ({_conformed_select('reports', 'prepared', 0)})"
                  f", cr_extract AS ({_conformed_select('extract', 'aligned_extract', 1)})")


def star_ctes(rows: str) -> str:
    """The five dimensions and the fact over a conformed-rows CTE (with prio, lat5, lon5)."""
    return f""", dim_conditions AS (
    SELECT CAST(row_number() OVER (ORDER BY weather, road_surface, light) AS BIGINT) AS conditions_tk,
           weather, road_surface, light
    FROM (SELECT DISTINCT weather, road_surface, light FROM {rows}
          WHERE weather IS NOT NULL AND road_surface IS NOT NULL AND light IS NOT NULL)
), dim_road AS (
    SELECT CAST(row_number() OVER (ORDER BY junction_detail, road_type, speed_limit) AS BIGINT) AS road_tk,
           junction_detail, road_type, speed_limit
    FROM (SELECT DISTINCT junction_detail, road_type, speed_limit FROM {rows}
          WHERE junction_detail IS NOT NULL AND road_type IS NOT NULL AND speed_limit IS NOT NULL)
), time_members AS (
    SELECT "time", date, part_of_day, day_of_week, season FROM (
        SELECT "time", date, part_of_day, day_of_week, season,
               row_number() OVER (PARTITION BY "time", date
                                  ORDER BY prio, part_of_day NULLS FIRST, day_of_week NULLS FIRST,
                                           season NULLS FIRST) AS rn
        FROM {rows} WHERE "time" IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
), dim_time AS (
    SELECT CAST(row_number() OVER (ORDER BY "time", date) AS BIGINT) AS time_tk,
           "time", part_of_day, date, day_of_week, season
    FROM time_members
), location_members AS (
    SELECT lat5, lon5, urban_or_rural_area, local_authority, police_force, country, population FROM (
        SELECT lat5, lon5, urban_or_rural_area, local_authority, police_force, country, population,
               row_number() OVER (PARTITION BY lat5, lon5
                                  ORDER BY prio, urban_or_rural_area NULLS FIRST, local_authority NULLS FIRST,
                                           police_force NULLS FIRST, country NULLS FIRST,
                                           population NULLS FIRST) AS rn
        FROM {rows} WHERE lat5 IS NOT NULL AND lon5 IS NOT NULL) WHERE rn = 1
), dim_location AS (
    SELECT CAST(row_number() OVER (ORDER BY m.lat5, m.lon5) AS BIGINT) AS location_tk,
           CAST(m.lat5 AS DOUBLE) AS latitude, CAST(m.lon5 AS DOUBLE) AS longitude,
           m.urban_or_rural_area, m.local_authority, m.police_force, CAST(s.country_id AS INTEGER) AS country_id,
           m.country, m.population, TIMESTAMP '2000-01-01 00:00:00' AS date_from,
           CAST(NULL AS TIMESTAMP) AS date_to, TRUE AS is_current, m.lat5, m.lon5
    FROM location_members m LEFT JOIN country_seed s ON {duck_title("s.name")} = {duck_title("m.country")}
), vehicle_members AS (
    SELECT vehicle_type, capacity, wheels, category FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_type ORDER BY prio, capacity NULLS FIRST,
                                     wheels NULLS FIRST, category NULLS FIRST) AS rn
        FROM (SELECT {duck_title("vehicle_type")} AS vehicle_type, capacity, wheels,
                     {duck_title("category")} AS category, 0 AS prio FROM vehicle_catalog
              UNION ALL
              SELECT vehicle_type, capacity, wheels, category, prio + 1 AS prio FROM {rows})
        WHERE vehicle_type IS NOT NULL) WHERE rn = 1
), dim_vehicle AS (
    SELECT CAST(row_number() OVER (ORDER BY vehicle_type) AS BIGINT) AS vehicle_tk,
           vehicle_type, capacity, wheels, category
    FROM vehicle_members
), keyed AS (
    SELECT c.number_of_casualties, c.number_of_vehicles, c.accident_severity,
           t.time_tk, l.location_tk, k.conditions_tk, v.vehicle_tk, r.road_tk
    FROM {rows} c
    LEFT JOIN dim_time t ON c."time" = t."time" AND c.date = t.date
    LEFT JOIN dim_location l ON c.lat5 = l.lat5 AND c.lon5 = l.lon5
    LEFT JOIN dim_conditions k ON c.weather = k.weather AND c.road_surface = k.road_surface AND c.light = k.light
    LEFT JOIN dim_vehicle v ON c.vehicle_type = v.vehicle_type
    LEFT JOIN dim_road r ON c.junction_detail = r.junction_detail AND c.road_type = r.road_type
                        AND c.speed_limit = r.speed_limit
), fact_accident AS (
    SELECT CAST(row_number() OVER (ORDER BY time_tk NULLS FIRST, location_tk NULLS FIRST,
                                   conditions_tk NULLS FIRST, vehicle_tk NULLS FIRST, road_tk NULLS FIRST,
                                   number_of_casualties, number_of_vehicles, accident_severity) AS BIGINT) AS accidents_tk,
           number_of_casualties, number_of_vehicles, accident_severity, time_tk, location_tk,
           conditions_tk, vehicle_tk, road_tk
    FROM keyed
)
"""


# The star of the prepared reports.
STAR_TABLES_SQL = PREPARED_ROWS_SQL + CONFORMED_CTES + star_ctes("cr_reports")

# The star of both feeds: reports first, then the extract.
BOTH_FEEDS_STAR_SQL = (PREPARED_ROWS_SQL + CONFORMED_CTES
                       + ", cr_both AS (SELECT * FROM cr_reports UNION ALL SELECT * FROM cr_extract)"
                       + star_ctes("cr_both"))

STAR_COUNTS_SELECT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["dim_conditions", "dim_location", "dim_road", "dim_time", "dim_vehicle", "fact_accident"])


def expected_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query whose result SQL can state."""
    from tarmac.jobs import normalised, preparation, profiling, reports, star, streams
    out: dict[str, str] = {}
    for module in (profiling, preparation, reports, star, normalised, streams):
        out.update(getattr(module, "EXPECTED_SQL", {}))
    return out
