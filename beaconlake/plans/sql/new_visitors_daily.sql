-- Daily new versus returning visitors and their events.
WITH r AS (
  SELECT event_visitorID AS v, (event_time AT TIME ZONE 'UTC')::DATE AS d FROM tracker_events
  WHERE event_visitorID IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT v, min(d) AS first_d FROM r GROUP BY 1)
SELECT r.d AS event_date,
       count(DISTINCT r.v) FILTER (WHERE r.d = f.first_d) AS new_visitors,
       count(DISTINCT r.v) FILTER (WHERE r.d <> f.first_d) AS returning_visitors,
       count(*) FILTER (WHERE r.d = f.first_d) AS new_events,
       count(*) FILTER (WHERE r.d <> f.first_d) AS returning_events
FROM r JOIN f USING (v) GROUP BY 1
