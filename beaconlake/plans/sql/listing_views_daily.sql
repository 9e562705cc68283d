-- Daily views, sessions and visitors per known listing.
SELECT (e.event_time AT TIME ZONE 'UTC')::DATE AS event_date, l.id AS listing_id, count(*) AS views,
       count(DISTINCT e.event_sessionID) AS sessions, count(DISTINCT e.event_visitorID) AS visitors
FROM tracker_events e JOIN listings l ON e.event_label = l.id
WHERE e.event_category = 'Property' AND e.event_time IS NOT NULL
GROUP BY 1, 2
