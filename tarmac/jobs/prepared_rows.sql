-- Raw reports to the 25 prepared columns, as DuckDB SQL over a view named accident_reports
-- (and vehicle_catalog). Ends with the CTEs cleaned and prepared; a query appends its SELECT.
WITH pruned AS (
    SELECT accident_date, day_of_week, junction_detail, accident_severity, latitude,
           light_conditions, local_authority_district, longitude, number_of_casualties,
           number_of_vehicles, police_force, road_surface_conditions, road_type, speed_limit,
           "time", urban_or_rural_area, weather_conditions, vehicle_type
    FROM accident_reports
), excluded AS (
    SELECT * FROM pruned WHERE vehicle_type IS DISTINCT FROM 'Other vehicle'
), parsed AS (
    SELECT CASE WHEN regexp_full_match(accident_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(accident_date, '%m/%d/%Y')::DATE END AS accident_date,
           day_of_week, junction_detail,
           CASE WHEN accident_severity = 'Fetal' THEN 'Fatal' ELSE accident_severity END AS accident_severity,
           latitude, light_conditions, local_authority_district AS local_authority, longitude,
           number_of_casualties, number_of_vehicles, police_force, road_surface_conditions,
           road_type, speed_limit,
           CASE WHEN regexp_full_match("time", '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
                 AND CAST(split_part("time", ':', 1) AS INT) <= 23
                 AND CAST(split_part("time", ':', 2) AS INT) <= 59
                 AND coalesce(TRY_CAST(nullif(split_part("time", ':', 3), '') AS INT), 0) <= 59
                THEN printf('%02d:%02d:%02d', CAST(split_part("time", ':', 1) AS INT),
                            CAST(split_part("time", ':', 2) AS INT),
                            coalesce(TRY_CAST(nullif(split_part("time", ':', 3), '') AS INT), 0)) END AS "time",
           urban_or_rural_area, weather_conditions, vehicle_type
    FROM excluded
), complete AS (
    SELECT * FROM parsed
    WHERE accident_date IS NOT NULL AND day_of_week IS NOT NULL AND junction_detail IS NOT NULL
      AND accident_severity IS NOT NULL AND latitude IS NOT NULL AND light_conditions IS NOT NULL
      AND local_authority IS NOT NULL AND longitude IS NOT NULL AND number_of_casualties IS NOT NULL
      AND number_of_vehicles IS NOT NULL AND police_force IS NOT NULL
      AND road_surface_conditions IS NOT NULL AND road_type IS NOT NULL AND speed_limit IS NOT NULL
      AND "time" IS NOT NULL AND urban_or_rural_area IS NOT NULL AND weather_conditions IS NOT NULL
      AND vehicle_type IS NOT NULL
), deduplicated AS (
    SELECT DISTINCT * FROM complete
), repaired AS (
    SELECT accident_date, day_of_week, junction_detail, accident_severity, latitude, light_conditions,
           CASE local_authority
               WHEN 'Blaeu Gwent' THEN 'Blaenau Gwent'
               WHEN 'Clackmannshire' THEN 'Clackmannanshire'
               WHEN 'Crewe and ntwich' THEN 'Crewe and Nantwich'
               WHEN 'North Larkshire' THEN 'North Lanarkshire'
               WHEN 'South Larkshire' THEN 'South Lanarkshire'
               WHEN 'Stevege' THEN 'Stevenage'
               ELSE local_authority END AS local_authority,
           longitude, number_of_casualties, number_of_vehicles, police_force, road_surface_conditions,
           road_type, speed_limit, "time", urban_or_rural_area, weather_conditions, vehicle_type
    FROM deduplicated
), conflicts AS (
    SELECT latitude, longitude FROM repaired
    GROUP BY latitude, longitude
    HAVING count(DISTINCT urban_or_rural_area) > 1 OR count(DISTINCT local_authority) > 1
        OR count(DISTINCT police_force) > 1
), cleaned AS (
    SELECT r.* FROM repaired r ANTI JOIN conflicts c ON r.latitude = c.latitude AND r.longitude = c.longitude
), prepared AS (
    SELECT c.*,
           CASE WHEN police_force IN ('Central', 'Dumfries and Galloway', 'Fife', 'Grampian',
                                      'Lothian and Borders', 'Northern', 'Strathclyde', 'Tayside') THEN 'Scotland'
                WHEN police_force IN ('Dyfed-Powys', 'Gwent', 'North Wales', 'South Wales') THEN 'Wales'
                ELSE 'England' END AS country,
           CASE WHEN police_force IN ('Central', 'Dumfries and Galloway', 'Fife', 'Grampian',
                                      'Lothian and Borders', 'Northern', 'Strathclyde', 'Tayside') THEN 5550000
                WHEN police_force IN ('Dyfed-Powys', 'Gwent', 'North Wales', 'South Wales') THEN 3107500
                ELSE 56489800 END AS population,
           CASE WHEN month(accident_date) * 100 + day(accident_date) >= 1221 THEN 'Winter'
                WHEN month(accident_date) * 100 + day(accident_date) >= 923 THEN 'Autumn'
                WHEN month(accident_date) * 100 + day(accident_date) >= 621 THEN 'Summer'
                WHEN month(accident_date) * 100 + day(accident_date) >= 320 THEN 'Spring'
                ELSE 'Winter' END AS season,
           CASE WHEN CAST(substr("time", 1, 2) AS INT) BETWEEN 5 AND 11 THEN 'Morning'
                WHEN CAST(substr("time", 1, 2) AS INT) BETWEEN 12 AND 16 THEN 'Afternoon'
                WHEN CAST(substr("time", 1, 2) AS INT) BETWEEN 17 AND 20 THEN 'Evening'
                ELSE 'Night' END AS part_of_day,
           v.wheels, v.capacity, v.category
    FROM cleaned c LEFT JOIN vehicle_catalog v ON c.vehicle_type = v.vehicle_type
)
