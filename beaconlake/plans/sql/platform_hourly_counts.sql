-- Hourly events, sessions and visitors per platform.
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC')::TIMESTAMPTZ AS hour_start, event_platform_type,
       count(*) AS events, count(DISTINCT event_sessionID) AS sessions, count(DISTINCT event_visitorID) AS visitors
FROM tracker_events WHERE event_time IS NOT NULL GROUP BY 1, 2
