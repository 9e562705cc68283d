-- Traffic by local weekday and hour in the beacon's reported zone (default Asia/Jakarta).
WITH z AS (SELECT name FROM pg_timezone_names()),
r AS (
  SELECT e.*, CASE WHEN e.event_tz IN (SELECT name FROM z) THEN e.event_tz ELSE 'Asia/Jakarta' END AS zone
  FROM tracker_events e WHERE e.event_time IS NOT NULL),
l AS (SELECT r.*, timezone(zone, event_time) AS local_t FROM r)
SELECT CAST(isodow(local_t) AS INTEGER) AS weekday, CAST(hour(local_t) AS INTEGER) AS hour, count(*) AS events,
       count(DISTINCT event_sessionID) AS sessions, count(*) FILTER (WHERE event_category = 'Property') AS listing_views
FROM l GROUP BY 1, 2
