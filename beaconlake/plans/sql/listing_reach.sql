-- Whole-period reach of each viewed listing.
SELECT l.id AS listing_id, count(*) AS views, count(DISTINCT e.event_sessionID) AS sessions,
       count(DISTINCT e.event_visitorID) AS visitors, count(DISTINCT (e.event_time AT TIME ZONE 'UTC')::DATE) AS days,
       count(DISTINCT e.event_ip) AS addresses
FROM tracker_events e JOIN listings l ON e.event_label = l.id
WHERE e.event_category = 'Property'
GROUP BY 1
