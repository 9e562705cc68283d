-- Daily events, addresses and sessions per stored locality.
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, event_ip_to_locality AS locality, count(*) AS events,
       count(DISTINCT event_ip) AS addresses, count(DISTINCT event_sessionID) AS sessions
FROM tracker_events WHERE event_time IS NOT NULL GROUP BY 1, 2
