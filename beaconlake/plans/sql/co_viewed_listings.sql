-- Listing pairs viewed together in at least two sessions.
WITH v AS (
  SELECT DISTINCT e.event_sessionID AS s, l.id AS listing_id
  FROM tracker_events e JOIN listings l ON e.event_label = l.id
  WHERE e.event_category = 'Property' AND e.event_sessionID IS NOT NULL)
SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, count(*) AS sessions
FROM v a JOIN v b ON a.s = b.s AND a.listing_id < b.listing_id
GROUP BY 1, 2 HAVING count(*) >= 2
