"""The same answers about raw positions, written as plain SQL."""

_AIRPORTS = """SELECT iata, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY list_pos DESC) AS rn FROM airports WHERE iata <> 'N/A') a
  WHERE rn = 1 AND lat IS NOT NULL AND lon IS NOT NULL"""


def _km(lat1, lon1, lat2, lon2):
    return (f"2 * 6378.0 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


AIRCRAFT_ROTATIONS_SQL = """
WITH f AS (
  SELECT registration, id, min(time) AS s, max(time) AS e,
         min(CASE WHEN origin_airport_iata NOT IN ('', 'N/A') THEN origin_airport_iata END) AS origin,
         min(CASE WHEN destination_airport_iata NOT IN ('', 'N/A') THEN destination_airport_iata END) AS dest
  FROM flight_positions WHERE registration <> '' GROUP BY registration, id),
p AS (
  SELECT registration, id, lag(id) OVER w AS previous_id, lag(dest) OVER w AS previous_destination, origin,
         s - lag(e) OVER w AS gap_seconds
  FROM f WINDOW w AS (PARTITION BY registration ORDER BY s, id))
SELECT *, previous_destination = origin AS connected FROM p WHERE previous_id IS NOT NULL
"""

FLIGHT_PHASE_SEGMENTS_SQL = """
WITH f AS (
  SELECT id, time, max(altitude) AS alt,
         max(CASE WHEN on_ground = 1 OR (on_ground IS NULL AND ground_speed < 50) THEN 1 ELSE 0 END) AS g
  FROM flight_positions WHERE altitude IS NOT NULL GROUP BY id, time),
s AS (
  SELECT id, time AS t1, alt AS a1, g AS g1, lag(time) OVER w AS t0, lag(alt) OVER w AS a0, lag(g) OVER w AS g0
  FROM f WINDOW w AS (PARTITION BY id ORDER BY time)),
p AS (
  SELECT *, CASE WHEN g0 = 1 AND g1 = 1 THEN 'taxi' WHEN a1 - a0 > 5 * (t1 - t0) THEN 'climb'
                 WHEN a0 - a1 > 5 * (t1 - t0) THEN 'descent' ELSE 'cruise' END AS phase
  FROM s WHERE t0 IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY t1)
            - row_number() OVER (PARTITION BY id, phase ORDER BY t1) AS run FROM p),
m AS (
  SELECT id, phase, run, min(t0) AS start_time, max(t1) AS end_time FROM r GROUP BY id, phase, run)
SELECT m.id, row_number() OVER (PARTITION BY m.id ORDER BY start_time) AS segment, phase, start_time, end_time,
       a.alt AS start_altitude, b.alt AS end_altitude
FROM m JOIN f a ON a.id = m.id AND a.time = start_time JOIN f b ON b.id = m.id AND b.time = end_time
"""

DIVERTED_FLIGHTS_SQL = f"""
WITH ap AS ({_AIRPORTS}),
l AS (SELECT id, max(time) AS t FROM flight_positions GROUP BY id),
p AS (
  SELECT id, latitude, longitude FROM (
    SELECT f.id, latitude, longitude, row_number() OVER (PARTITION BY f.id ORDER BY latitude, longitude) AS rn
    FROM flight_positions f JOIN l ON f.id = l.id AND f.time = l.t) x
  WHERE rn = 1 AND EXISTS (SELECT 1 FROM flight_positions g JOIN l ON g.id = l.id AND g.time = l.t WHERE g.id = x.id AND on_ground = 1)
    AND EXISTS (SELECT 1 FROM flight_positions g JOIN l ON g.id = l.id AND g.time < l.t WHERE g.id = x.id AND on_ground = 0)),
n AS (
  SELECT * FROM (
    SELECT id, iata, lat, lon, row_number() OVER (PARTITION BY id ORDER BY km, iata) AS rn
    FROM (SELECT id, iata, lat, lon, {_km('latitude', 'longitude', 'lat', 'lon')} AS km FROM p CROSS JOIN ap) d WHERE km <= 10) e
  WHERE rn = 1)
SELECT DISTINCT n.id, destination_airport_iata, n.iata AS landed_airport_iata, {_km('n.lat', 'n.lon', 'd.lat', 'd.lon')} AS off_km
FROM n JOIN flight_positions f ON f.id = n.id JOIN ap d ON d.iata = destination_airport_iata
WHERE destination_airport_iata <> n.iata
"""

SEPARATION_LOSSES_SQL = f"""
WITH p AS (
  SELECT DISTINCT id, time, latitude, longitude, altitude FROM flight_positions WHERE on_ground = 0 AND altitude IS NOT NULL),
c AS (
  SELECT a.id AS id_a, b.id AS id_b, a.time AS ta, b.time AS tb,
         {_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS km
  FROM p a JOIN p b ON a.id < b.id AND b.time BETWEEN a.time - 10 AND a.time + 10 AND abs(a.altitude - b.altitude) < 1000)
SELECT id_a, id_b, count(*) AS conflicts, min(least(ta, tb)) AS first_time, max(greatest(ta, tb)) AS last_time, min(km) AS min_km
FROM c WHERE km < 9.26 GROUP BY id_a, id_b
"""

LANDINGS_SQL = """
WITH f AS (
  SELECT id, time, max(on_ground) AS g FROM flight_positions WHERE on_ground IN (0, 1) GROUP BY id, time),
a AS (SELECT id, min(time) AS t0, max(time) AS t1 FROM f WHERE g = 0 GROUP BY id),
m AS (
  SELECT f.id, max(CASE WHEN time < t0 THEN time END) AS takeoff_time, min(CASE WHEN time > t1 THEN time END) AS landing_time
  FROM f JOIN a ON f.id = a.id WHERE g = 1 GROUP BY f.id),
d AS (
  SELECT id, min(CASE WHEN destination_airport_iata NOT IN ('', 'N/A') THEN destination_airport_iata END) AS destination_airport_iata
  FROM flight_positions GROUP BY id)
SELECT m.id, takeoff_time, landing_time, destination_airport_iata FROM m JOIN d ON m.id = d.id WHERE landing_time IS NOT NULL
"""

LOST_CONTACTS_SQL = """
WITH f AS (
  SELECT id, time, coalesce(max(on_ground) FILTER (on_ground IN (0, 1)) = 0, false) AS airborne,
         min(struct_pack(latitude := latitude, longitude := longitude)) AS place
  FROM flight_positions WHERE id IS NOT NULL AND time IS NOT NULL GROUP BY id, time),
n AS (SELECT *, lead(time) OVER (PARTITION BY id ORDER BY time) AS resumed_time FROM f)
SELECT id, time, place.latitude AS latitude, place.longitude AS longitude, resumed_time
FROM n WHERE airborne AND coalesce(resumed_time, (SELECT max(time) FROM flight_positions)) - time > 3600
"""

SAME_DAY_CONNECTIONS_SQL = """
WITH RECURSIVE t AS (
  SELECT id, min(time) FILTER (g = 0) AS t0, max(time) FILTER (g = 0) AS t1
  FROM (SELECT id, time, max(on_ground) AS g FROM flight_positions WHERE on_ground IN (0, 1) GROUP BY id, time) GROUP BY id),
m AS (
  SELECT t.id, max(time) FILTER (time < t0) AS takeoff, min(time) FILTER (time > t1) AS landing
  FROM t JOIN flight_positions p ON p.id = t.id AND on_ground = 1 GROUP BY t.id),
e AS (
  SELECT id, min(origin_airport_iata) FILTER (origin_airport_iata NOT IN ('', 'N/A')) AS origin,
         min(destination_airport_iata) FILTER (destination_airport_iata NOT IN ('', 'N/A')) AS destination
  FROM flight_positions GROUP BY id),
f AS (
  SELECT id, origin, destination, takeoff, landing,
         (to_timestamp(takeoff) AT TIME ZONE 'Europe/Paris')::date AS day
  FROM m JOIN e USING (id) WHERE takeoff IS NOT NULL AND landing IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL),
j AS (
  SELECT day, origin AS start, destination AS place, landing, id FROM f
  UNION
  SELECT j.day, start, f.destination, f.landing, f.id
  FROM j JOIN f ON f.day = j.day AND f.origin = j.place AND f.takeoff >= j.landing + 2700)
SELECT day, start AS origin_airport_iata, place AS destination_airport_iata, min(landing) AS arrival_time,
       min(struct_pack(landing := landing, id := id)).id AS last_id
FROM j WHERE start <> place GROUP BY day, start, place
"""

FEED_OUTAGES_SQL = """
WITH s AS (SELECT date_trunc('hour', polled_at) AS hour, count(DISTINCT id) AS n FROM flight_feed WHERE polled_at IS NOT NULL GROUP BY 1),
h AS (
  SELECT hour, coalesce(n, 0) AS n
  FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM s) LEFT JOIN s USING (hour)),
u AS (SELECT dayofweek(hour) AS d, hour(hour) AS o, median(n) AS usual FROM h GROUP BY ALL),
p AS (
  SELECT hour, n, usual, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run
  FROM h JOIN u ON dayofweek(hour) = d AND hour(hour) = o WHERE n < usual / 2)
SELECT min(hour) AS start_time, count(*) AS hours, sum(n)::bigint AS flights, sum(usual) AS usual_flights FROM p GROUP BY run
"""
