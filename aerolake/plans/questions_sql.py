"""Independent SQL formulations of the daily questions, kept apart from the DataFrame code.

Each constant is a standalone SELECT over tables registered under their own
names (``flight_lake``, ``countries``, ``airlines``, ``aircraft_types``,
``airports``, ``flight_feed``).  The SQL is portable between Spark SQL and
DuckDB and serves as the tests' second opinion on every answer.
"""

from aerolake.schemas import LAKE_COLUMNS

_TIE_COLUMNS = ", ".join(f"{c} ASC NULLS FIRST" for c in LAKE_COLUMNS
                         if c not in ("day", "aircraft_id", "time"))

# Latest lake row per (day, aircraft_id); used as a CTE named "active".
ACTIVE_FLIGHTS_SQL = f"""
SELECT {", ".join(LAKE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY day, aircraft_id
                               ORDER BY time DESC NULLS LAST, {_TIE_COLUMNS}) AS rn_
  FROM flight_lake WHERE day IS NOT NULL) t
WHERE rn_ = 1
"""


def _km(lat1, lon1, lat2, lon2, radians=True):
    r = (lambda c: f"radians({c})") if radians else (lambda c: c)
    h = (f"(pow(sin(({r(lat2)} - {r(lat1)}) / 2), 2) + cos({r(lat1)}) * cos({r(lat2)}) "
         f"* pow(sin(({r(lon2)} - {r(lon1)}) / 2), 2))")
    return f"(2 * 6378.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


ROUTE_KM = _km("origin_airport_lat", "origin_airport_lon", "destination_airport_lat", "destination_airport_lon")
ROUTE_KM_DEGREES = _km("origin_airport_lat", "origin_airport_lon", "destination_airport_lat",
                       "destination_airport_lon", radians=False)

_WITH_ACTIVE = f"WITH active AS ({ACTIVE_FLIGHTS_SQL})\n"

BUSIEST_AIRLINES_SQL = """
SELECT day, airline_name, count(*) AS count
FROM (SELECT DISTINCT day, airline_name, aircraft_id FROM flight_lake
      WHERE day IS NOT NULL AND airline_name IS NOT NULL AND airline_name <> 'null') t
GROUP BY day, airline_name
"""

BUSIEST_AIRLINE_PER_DAY_SQL = f"""
SELECT day, airline_name, count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, airline_name ASC) AS rn_
  FROM ({BUSIEST_AIRLINES_SQL}) c) t
WHERE rn_ = 1
"""

BUSIEST_AIRLINES_RANGE_SQL = """
SELECT airline_name, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, airline_name ASC) AS INTEGER) AS rank
FROM (SELECT airline_name, count(*) AS flights
      FROM (SELECT DISTINCT airline_name, aircraft_id FROM flight_lake
            WHERE day BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
              AND airline_name IS NOT NULL AND airline_name <> 'null') d
      GROUP BY airline_name) c
"""

AIRLINE_DAY_OVER_DAY_CHANGE_SQL = f"""
WITH c AS ({BUSIEST_AIRLINES_SQL})
SELECT c.day, c.airline_name, c.count AS flights, coalesce(p.count, 0) AS prev_flights,
       c.count - coalesce(p.count, 0) AS change
FROM c LEFT JOIN c p ON p.airline_name = c.airline_name AND p.day + INTERVAL 1 DAY = c.day
"""

FLIGHT_CONTINENTS_SQL = _WITH_ACTIVE + """
SELECT a.day, a.aircraft_id, o.continent AS origin_continent, d.continent AS destination_continent
FROM active a
LEFT JOIN countries o ON o.country = a.origin_airport_country
LEFT JOIN countries d ON d.country = a.destination_airport_country
"""

REGIONAL_FLIGHTS_SQL = _WITH_ACTIVE + """
SELECT a.day, a.aircraft_id, a.airline_name, o.continent AS continent
FROM active a
JOIN countries o ON o.country = a.origin_airport_country
JOIN countries d ON d.country = a.destination_airport_country
WHERE o.continent IS NOT NULL AND o.continent = d.continent
"""

AIRCRAFT_MANUFACTURER_SQL = _WITH_ACTIVE + """
SELECT a.day, a.aircraft_id, a.aircraft_code, m.manufacturer
FROM active a
LEFT JOIN (SELECT lower(aircraft_code) AS code, min(manufacturer) AS manufacturer
           FROM aircraft_types GROUP BY lower(aircraft_code)) m
  ON m.code = lower(a.aircraft_code)
"""

_AIRLINE_COUNTRY = """
(SELECT lname, country FROM (
   SELECT lower(name) AS lname, country,
          row_number() OVER (PARTITION BY lower(name) ORDER BY list_pos DESC) AS rn_
   FROM airlines) x WHERE rn_ = 1 AND lname <> 'null')
"""

AIRLINE_REGISTRATION_COUNTRY_SQL = _WITH_ACTIVE + f"""
SELECT a.day, a.aircraft_id, a.airline_name, r.country
FROM active a LEFT JOIN {_AIRLINE_COUNTRY} r ON r.lname = a.airline_name
"""

AIRPORT_DAILY_BALANCE_SQL = _WITH_ACTIVE + """
SELECT day, airport_iata, sum(i) AS inbound, sum(o) AS outbound, sum(i) - sum(o) AS difference
FROM (SELECT day, destination_airport_iata AS airport_iata, 1 AS i, 0 AS o FROM active
      UNION ALL
      SELECT day, origin_airport_iata, 0, 1 FROM active) e
WHERE airport_iata IS NOT NULL
GROUP BY day, airport_iata
"""

ROUTE_DISTANCE_PER_FLIGHT_SQL = _WITH_ACTIVE + f"""
SELECT day, aircraft_id, origin_airport_iata, destination_airport_iata, {ROUTE_KM} AS distance_km
FROM active
"""

REGIONAL_AIRLINE_LEADERS_SQL = f"""
WITH r AS ({REGIONAL_FLIGHTS_SQL})
SELECT day, continent, airline_name, flights, CAST(1 AS INTEGER) AS rank FROM (
  SELECT day, continent, airline_name, count(*) AS flights,
         row_number() OVER (PARTITION BY day, continent ORDER BY count(*) DESC, airline_name) AS rn_
  FROM r WHERE airline_name IS NOT NULL AND airline_name <> 'null'
  GROUP BY day, continent, airline_name) t
WHERE rn_ = 1
"""


def _longest(km):
    return f"""
SELECT day, aircraft_id, origin_airport_name, destination_airport_name, max({km}) AS distance
FROM flight_lake WHERE day IS NOT NULL
GROUP BY day, aircraft_id, origin_airport_name, destination_airport_name
"""


LONGEST_ROUTES_SQL = _longest(ROUTE_KM)
LONGEST_ROUTES_DEGREE_MODE_SQL = _longest(ROUTE_KM_DEGREES)

LONGEST_ROUTE_PER_DAY_SQL = f"""
SELECT day, aircraft_id, origin_airport_name, destination_airport_name, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY distance DESC,
         aircraft_id ASC NULLS LAST, origin_airport_name ASC NULLS LAST,
         destination_airport_name ASC NULLS LAST) AS rn_
  FROM ({LONGEST_ROUTES_SQL}) g WHERE distance IS NOT NULL) t
WHERE rn_ = 1
"""

MEAN_ROUTE_DISTANCE_SQL = _WITH_ACTIVE + f"""
SELECT a.day, o.continent, avg({ROUTE_KM}) AS mean_km, count(*) AS flights
FROM active a JOIN countries o ON o.country = a.origin_airport_country
WHERE o.continent IS NOT NULL AND {ROUTE_KM} IS NOT NULL
GROUP BY a.day, o.continent
"""

TOP_MANUFACTURER_SQL = f"""
WITH m AS ({AIRCRAFT_MANUFACTURER_SQL})
SELECT day, manufacturer, flights, CAST(1 AS INTEGER) AS rank FROM (
  SELECT day, manufacturer, count(*) AS flights,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, manufacturer) AS rn_
  FROM m WHERE manufacturer IS NOT NULL GROUP BY day, manufacturer) t
WHERE rn_ = 1
"""

TOP_MODEL_BY_CONTINENT_SQL = _WITH_ACTIVE + """
SELECT day, continent, aircraft_code, flights, CAST(1 AS INTEGER) AS rank FROM (
  SELECT a.day, o.continent, a.aircraft_code, count(*) AS flights,
         row_number() OVER (PARTITION BY a.day, o.continent ORDER BY count(*) DESC, a.aircraft_code) AS rn_
  FROM active a JOIN countries o ON o.country = a.origin_airport_country
  WHERE o.continent IS NOT NULL AND a.aircraft_code IS NOT NULL
  GROUP BY a.day, o.continent, a.aircraft_code) t
WHERE rn_ = 1
"""

TOP_MODELS_BY_COUNTRY_SQL = _WITH_ACTIVE + f"""
SELECT day, country, aircraft_code, flights, CAST(rn_ AS INTEGER) AS rank FROM (
  SELECT a.day, r.country, a.aircraft_code, count(*) AS flights,
         row_number() OVER (PARTITION BY a.day, r.country ORDER BY count(*) DESC, a.aircraft_code) AS rn_
  FROM active a JOIN {_AIRLINE_COUNTRY} r ON r.lname = a.airline_name
  WHERE r.country IS NOT NULL AND a.aircraft_code IS NOT NULL
  GROUP BY a.day, r.country, a.aircraft_code) t
WHERE rn_ <= 3
"""

TOP_DESTINATION_BY_CONTINENT_SQL = _WITH_ACTIVE + """
SELECT day, continent, airport_iata, flights, CAST(1 AS INTEGER) AS rank FROM (
  SELECT a.day, d.continent, a.destination_airport_iata AS airport_iata, count(*) AS flights,
         row_number() OVER (PARTITION BY a.day, d.continent
                            ORDER BY count(*) DESC, a.destination_airport_iata) AS rn_
  FROM active a JOIN countries d ON d.country = a.destination_airport_country
  WHERE d.continent IS NOT NULL AND a.destination_airport_iata IS NOT NULL
  GROUP BY a.day, d.continent, a.destination_airport_iata) t
WHERE rn_ = 1
"""

AIRPORT_IMBALANCE_SQL = f"""
SELECT day, airport_iata, inbound, outbound, difference, CAST(1 AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY abs(difference) DESC, airport_iata) AS rn_
  FROM ({AIRPORT_DAILY_BALANCE_SQL}) b) t
WHERE rn_ = 1
"""

MEAN_SPEED_BY_CONTINENT_SQL = _WITH_ACTIVE + """
SELECT a.day, o.continent, avg(a.ground_speed) AS mean_speed, count(*) AS flights
FROM active a JOIN countries o ON o.country = a.origin_airport_country
WHERE o.continent IS NOT NULL AND NOT a.on_ground AND a.ground_speed IS NOT NULL
GROUP BY a.day, o.continent
"""

ROUTE_POPULARITY_SQL = _WITH_ACTIVE + """
SELECT day, origin_airport_iata AS origin_iata, destination_airport_iata AS destination_iata,
       count(*) AS flights
FROM active WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
GROUP BY day, origin_airport_iata, destination_airport_iata
"""

CONTINENT_FLOW_MATRIX_SQL = _WITH_ACTIVE + """
SELECT a.day, o.continent AS origin_continent, d.continent AS destination_continent, count(*) AS flights
FROM active a
JOIN countries o ON o.country = a.origin_airport_country
JOIN countries d ON d.country = a.destination_airport_country
WHERE o.continent IS NOT NULL AND d.continent IS NOT NULL
GROUP BY a.day, o.continent, d.continent
"""

HOURLY_AIRBORNE_COUNTS_SQL = """
SELECT day, hour,
       count(DISTINCT CASE WHEN NOT on_ground THEN aircraft_id END) AS airborne,
       count(DISTINCT CASE WHEN on_ground THEN aircraft_id END) AS grounded
FROM flight_lake
WHERE day IS NOT NULL AND hour IS NOT NULL AND aircraft_id IS NOT NULL
GROUP BY day, hour
"""

AIRLINE_FLEET_MIX_SQL = _WITH_ACTIVE + """
SELECT airline_name, aircraft_code, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY airline_name) AS share
FROM active
WHERE airline_name IS NOT NULL AND airline_name <> 'null' AND aircraft_code IS NOT NULL
GROUP BY airline_name, aircraft_code
"""

AIRLINE_SHARE_BY_CONTINENT_SQL = _WITH_ACTIVE + """
SELECT day, continent, airline_name, flights, flights / total AS share FROM (
  SELECT a.day, o.continent, a.airline_name, count(*) AS flights,
         sum(count(*)) OVER (PARTITION BY a.day, o.continent) AS total
  FROM active a JOIN countries o ON o.country = a.origin_airport_country
  WHERE o.continent IS NOT NULL
  GROUP BY a.day, o.continent, a.airline_name) t
WHERE airline_name IS NOT NULL AND airline_name <> 'null'
"""

AIRLINE_DIMENSION_SQL = """
SELECT list_pos, icao, iata, name, country FROM (
  SELECT *, row_number() OVER (PARTITION BY icao ORDER BY list_pos DESC) AS rn_
  FROM airlines WHERE icao <> 'N/A') t WHERE rn_ = 1
"""

AIRPORT_DIMENSION_SQL = """
SELECT list_pos, name, iata, icao, lat, lon, country, alt FROM (
  SELECT *, row_number() OVER (PARTITION BY iata ORDER BY list_pos DESC) AS rn_
  FROM airports WHERE iata <> 'N/A') t WHERE rn_ = 1
"""

AIRLINE_NAME_IATA_FALLBACK_SQL = f"""
WITH icao_t AS ({AIRLINE_DIMENSION_SQL}),
iata_t AS (SELECT iata, name FROM (
  SELECT *, row_number() OVER (PARTITION BY iata ORDER BY list_pos DESC) AS rn_
  FROM airlines WHERE iata IS NOT NULL AND iata <> '' AND iata <> 'N/A') t WHERE rn_ = 1)
SELECT f.polled_at, f.id, f.airline_icao, f.airline_iata, coalesce(i.name, j.name) AS airline_name
FROM flight_feed f
LEFT JOIN icao_t i ON i.icao = f.airline_icao
LEFT JOIN iata_t j ON j.iata = f.airline_iata
"""

AIRPORT_HOURLY_MOVEMENTS_SQL = """
SELECT day, hour, airport_iata, sum(inbound) AS inbound, sum(1 - inbound) AS outbound FROM (
  SELECT DISTINCT day, hour, destination_airport_iata AS airport_iata, 1 AS inbound, aircraft_id
  FROM flight_lake WHERE day IS NOT NULL AND hour IS NOT NULL AND destination_airport_iata IS NOT NULL
  UNION
  SELECT DISTINCT day, hour, origin_airport_iata, 0, aircraft_id
  FROM flight_lake WHERE day IS NOT NULL AND hour IS NOT NULL AND origin_airport_iata IS NOT NULL) s
GROUP BY day, hour, airport_iata
"""

AIRLINE_ROUTE_CHANGES_SQL = _WITH_ACTIVE + """,
flown AS (
  SELECT DISTINCT day, airline_name, origin_airport_iata AS origin_iata, destination_airport_iata AS destination_iata
  FROM active
  WHERE airline_name IS NOT NULL AND airline_name <> 'null'
    AND origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL)
SELECT f.*, 'new' AS change FROM flown f
WHERE NOT EXISTS (SELECT 1 FROM flown p WHERE p.airline_name = f.airline_name AND p.origin_iata = f.origin_iata
                  AND p.destination_iata = f.destination_iata AND p.day + INTERVAL 1 DAY = f.day)
  AND CAST(f.day - INTERVAL 1 DAY AS DATE) IN (SELECT day FROM flight_lake WHERE day IS NOT NULL)
UNION ALL
SELECT CAST(p.day + INTERVAL 1 DAY AS DATE), p.airline_name, p.origin_iata, p.destination_iata, 'dropped' FROM flown p
WHERE CAST(p.day + INTERVAL 1 DAY AS DATE) IN (SELECT day FROM flight_lake WHERE day IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM flown f WHERE f.airline_name = p.airline_name AND f.origin_iata = p.origin_iata
                  AND f.destination_iata = p.destination_iata AND f.day = p.day + INTERVAL 1 DAY)
"""
