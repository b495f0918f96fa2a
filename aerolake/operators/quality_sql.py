"""Independent SQL formulations of the monitoring reports (tables registered under their own names).

Portable between Spark SQL and DuckDB except where noted; used by the tests as
an independent formulation of each report.
"""

from aerolake.schemas import LAKE_COLUMNS

DATA_QUALITY_REPORT_SQL = """
SELECT day, count(*) AS rows,
       sum(CASE WHEN aircraft_id IS NULL AND time IS NULL THEN 1 ELSE 0 END) AS bad_rows,
       sum(CASE WHEN airline_name IS NULL OR airline_name = 'null' THEN 1 ELSE 0 END) AS unknown_airline_rows,
       sum(CASE WHEN origin_airport_iata IS NULL THEN 1 ELSE 0 END) AS unknown_origin_rows,
       sum(CASE WHEN destination_airport_iata IS NULL THEN 1 ELSE 0 END) AS unknown_destination_rows,
       sum(CASE WHEN on_ground THEN 1 ELSE 0 END) AS grounded_rows,
       count(DISTINCT aircraft_id) + max(CASE WHEN aircraft_id IS NULL THEN 1 ELSE 0 END) AS flights
FROM flight_lake GROUP BY day
"""

DUPLICATE_OBSERVATION_REPORT_SQL = f"""
WITH per_flight AS (
  SELECT day, aircraft_id, count(*) AS n FROM flight_lake GROUP BY day, aircraft_id),
distinct_rows AS (
  SELECT day, count(*) AS d FROM (SELECT DISTINCT {", ".join(LAKE_COLUMNS)} FROM flight_lake) x GROUP BY day)
SELECT p.day, sum(p.n) AS rows, max(d.d) AS distinct_rows, sum(p.n) - max(d.d) AS repeated_rows,
       count(*) AS flights, max(p.n) AS max_rows_per_flight
FROM per_flight p JOIN distinct_rows d ON d.day IS NOT DISTINCT FROM p.day
GROUP BY p.day
"""

UNKNOWN_CODE_INVENTORY_SQL = """
WITH used AS (
  SELECT 'airline_icao' AS kind, airline_icao AS code, id FROM flight_feed
  UNION ALL SELECT 'origin_airport', origin_airport_iata, id FROM flight_feed
  UNION ALL SELECT 'destination_airport', destination_airport_iata, id FROM flight_feed)
SELECT kind, code, count(*) AS rows, count(DISTINCT id) AS flights
FROM used u
WHERE code IS NOT NULL
  AND NOT (kind = 'airline_icao' AND code IN (SELECT icao FROM airlines WHERE icao <> 'N/A'))
  AND NOT (kind <> 'airline_icao' AND code IN (SELECT iata FROM airports WHERE iata <> 'N/A'))
GROUP BY kind, code
"""

ENRICHMENT_COVERAGE_SQL = """
SELECT resolved_by, count(*) AS rows, count(DISTINCT id) AS flights FROM (
  SELECT f.id,
         CASE WHEN f.airline_icao IN (SELECT icao FROM airlines WHERE icao <> 'N/A') THEN 'icao'
              WHEN f.airline_iata IN (SELECT iata FROM airlines
                                      WHERE iata IS NOT NULL AND iata <> '' AND iata <> 'N/A') THEN 'iata'
              ELSE 'none' END AS resolved_by
  FROM flight_feed f) x
GROUP BY resolved_by
"""

AIRPORT_COUNTRY_GAPS_SQL = """
SELECT a.iata, a.list_pos, a.country,
       CASE WHEN a.country IS NULL THEN 'no_country'
            WHEN c.country IS NULL THEN 'unmatched'
            ELSE 'no_continent' END AS issue
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iata ORDER BY list_pos DESC) AS rn_
                     FROM airports WHERE iata <> 'N/A') t WHERE rn_ = 1) a
LEFT JOIN countries c ON c.country = a.country
WHERE a.country IS NULL OR c.country IS NULL OR c.continent IS NULL
"""

# DuckDB dialect: JSON key listing and strict UTF-8 decoding.
ENVELOPE_SCHEMA_DRIFT_DUCKDB_SQL = """
SELECT fields, count(*) AS messages, min("offset") AS first_offset FROM (
  SELECT "offset", array_to_string(list_sort(json_keys(txt)), ',') AS fields
  FROM (SELECT "offset", try(decode(value)) AS txt FROM flight_messages) d
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT') k
GROUP BY fields
"""
