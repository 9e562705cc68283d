-- Daily session funnel: searched, viewed a listing after searching, acted on an agent after that view.
WITH r AS (SELECT * FROM tracker_events WHERE event_sessionID IS NOT NULL AND event_time IS NOT NULL),
s AS (
  SELECT event_sessionID AS sid, min(event_time) AS start_t,
         min(event_time) FILTER (WHERE contains(event_url, 'cari') OR contains(event_url, 'search')) AS search_t
  FROM r GROUP BY 1),
v AS (
  SELECT s.sid, min(r.event_time) AS view_t FROM s JOIN r ON r.event_sessionID = s.sid
  WHERE r.event_category = 'Property' AND r.event_time >= s.search_t GROUP BY 1),
g AS (
  SELECT DISTINCT v.sid FROM v JOIN r ON r.event_sessionID = v.sid
  WHERE contains(r.event_category, 'Agent') AND r.event_time >= v.view_t)
SELECT (s.start_t AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS sessions, count(s.search_t) AS searched,
       count(v.sid) AS viewed_after_search, count(g.sid) AS agent_after_view
FROM s LEFT JOIN v ON v.sid = s.sid LEFT JOIN g ON g.sid = s.sid
GROUP BY 1
