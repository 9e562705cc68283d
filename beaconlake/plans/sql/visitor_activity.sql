-- Per visitor: first and last day, active days, sessions and events.
SELECT event_visitorID AS visitor_id, min((event_time AT TIME ZONE 'UTC')::DATE) AS first_date,
       max((event_time AT TIME ZONE 'UTC')::DATE) AS last_date,
       count(DISTINCT (event_time AT TIME ZONE 'UTC')::DATE) AS active_days,
       count(DISTINCT event_sessionID) AS sessions, count(*) AS events,
       count(DISTINCT (event_time AT TIME ZONE 'UTC')::DATE) >= 2 AS returning
FROM tracker_events WHERE event_visitorID IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
