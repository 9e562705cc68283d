-- Daily events and addresses per category, action and platform.
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, event_category, event_action, event_platform_type,
       count(*) AS events, count(DISTINCT event_ip) AS addresses
FROM tracker_events WHERE event_time IS NOT NULL GROUP BY 1, 2, 3, 4
