-- Listing-view labels that match no listing id.
SELECT e.event_label, count(*) AS events, count(DISTINCT e.event_sessionID) AS sessions
FROM tracker_events e
WHERE e.event_category = 'Property' AND (e.event_label IS NULL OR e.event_label NOT IN (SELECT id FROM listings))
GROUP BY 1
