-- Category followed by the next category within a session.
WITH r AS (
  SELECT event_sessionID AS s, event_category AS c,
         lead(event_category) OVER w AS nxt, lead(1) OVER w AS has_next
  FROM tracker_events WHERE event_sessionID IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY event_sessionID ORDER BY event_time, event_category NULLS FIRST,
               event_action NULLS FIRST, event_label NULLS FIRST, event_url NULLS FIRST))
SELECT c AS from_category, nxt AS to_category, count(*) AS transitions, count(DISTINCT s) AS sessions
FROM r WHERE has_next IS NOT NULL GROUP BY 1, 2
