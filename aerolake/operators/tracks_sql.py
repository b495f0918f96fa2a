"""Independent SQL formulations of the raw-feed track analytics (``flight_feed`` registered by name).

Written with plain whole-flight windows, the simple formulation the sliced
DataFrame operators must agree with.
"""


def _km(lat1, lon1, lat2, lon2):
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 6378.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


FLIGHT_TRACK_SUMMARY_SQL = f"""
WITH fixes AS (
  SELECT id, time, latitude, longitude,
         max(CASE WHEN on_ground = 0 THEN 1 ELSE 0 END) AS airborne, max(ground_speed) AS gs
  FROM flight_feed GROUP BY id, time, latitude, longitude),
legs AS (
  SELECT id, {_km("plat", "plon", "latitude", "longitude")} AS km FROM (
    SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM fixes WINDOW w AS (PARTITION BY id ORDER BY time, latitude, longitude)) x
  WHERE plat IS NOT NULL),
per AS (
  SELECT id, min(time) AS first_time, max(time) AS last_time, count(*) AS fixes,
         sum(airborne) AS airborne_fixes, max(gs) AS max_ground_speed
  FROM fixes GROUP BY id)
SELECT p.*, coalesce(l.km, 0.0) AS path_km
FROM per p LEFT JOIN (SELECT id, sum(km) AS km FROM legs GROUP BY id) l ON l.id = p.id
"""

IMPLAUSIBLE_POSITIONS_SQL = f"""
WITH pos AS (
  SELECT id, time, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY id, time ORDER BY latitude, longitude) AS rn_
    FROM flight_feed) x WHERE rn_ = 1),
pairs AS (
  SELECT id, lag(time) OVER w AS prev_time, time, lag(latitude) OVER w AS plat,
         lag(longitude) OVER w AS plon, latitude, longitude
  FROM pos WINDOW w AS (PARTITION BY id ORDER BY time))
SELECT id, prev_time, time, km, km / ((time - prev_time) / 3600.0) AS speed_kmh FROM (
  SELECT *, {_km("plat", "plon", "latitude", "longitude")} AS km FROM pairs WHERE prev_time IS NOT NULL) y
WHERE km / ((time - prev_time) / 3600.0) > 1200
"""

_KNOWN_ROUTE = """
callsign IS NOT NULL AND callsign <> ''
AND origin_airport_iata IS NOT NULL AND origin_airport_iata NOT IN ('', 'N/A')
AND destination_airport_iata IS NOT NULL AND destination_airport_iata NOT IN ('', 'N/A')
"""

CALLSIGN_ROUTE_CATALOG_SQL = f"""
WITH r AS (SELECT * FROM flight_feed WHERE {_KNOWN_ROUTE}),
routes AS (
  SELECT callsign, origin_airport_iata, destination_airport_iata, count(DISTINCT id) AS flights,
         min(time) AS first_time, max(time) AS last_time
  FROM r GROUP BY callsign, origin_airport_iata, destination_airport_iata),
totals AS (SELECT callsign, count(DISTINCT id) AS total FROM r GROUP BY callsign)
SELECT routes.*, flights / total AS share FROM routes JOIN totals USING (callsign)
"""

INFER_DESTINATION_BY_CALLSIGN_SQL = """
WITH known AS (
  SELECT DISTINCT id, callsign, origin_airport_iata AS o, destination_airport_iata AS d FROM flight_feed
  WHERE callsign IS NOT NULL AND callsign <> ''
    AND destination_airport_iata IS NOT NULL AND destination_airport_iata NOT IN ('', 'N/A')),
sup AS (SELECT callsign, o, d, count(*) AS s FROM known GROUP BY callsign, o, d),
want AS (
  SELECT DISTINCT id, callsign, origin_airport_iata AS o FROM flight_feed
  WHERE callsign IS NOT NULL AND callsign <> ''
    AND (destination_airport_iata IS NULL OR destination_airport_iata IN ('', 'N/A'))),
cand AS (
  SELECT w.id, w.callsign, w.o, s.d,
         s.s - CASE WHEN k.id IS NULL THEN 0 ELSE 1 END AS support
  FROM want w
  JOIN sup s ON s.callsign = w.callsign AND s.o IS NOT DISTINCT FROM w.o
  LEFT JOIN known k ON k.id = w.id AND k.callsign = w.callsign AND k.o IS NOT DISTINCT FROM w.o AND k.d = s.d)
SELECT id, callsign, o AS origin_airport_iata, d AS inferred_destination, support FROM (
  SELECT *, row_number() OVER (PARTITION BY id, callsign, o ORDER BY support DESC, d) AS rn_
  FROM cand WHERE support > 0) x
WHERE rn_ = 1
"""
