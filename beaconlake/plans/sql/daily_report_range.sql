-- One row per date of the week, also without events.
SELECT CAST(d AS DATE) AS event_date, count(event_ip) AS events, count(DISTINCT event_sessionID) AS sessions,
       count(DISTINCT event_visitorID) AS visitors,
       count(*) FILTER (WHERE contains(event_url, 'cari') OR contains(event_url, 'search')) AS searches,
       count(*) FILTER (WHERE event_category = 'Property') AS listing_views,
       count(*) FILTER (WHERE contains(event_category, 'Agent')) AS agent_events
FROM generate_series(DATE '2026-02-09', DATE '2026-02-15', INTERVAL 1 DAY) AS days(d)
LEFT JOIN tracker_events ON CAST(event_time AT TIME ZONE 'UTC' AS DATE) = CAST(d AS DATE)
GROUP BY 1
