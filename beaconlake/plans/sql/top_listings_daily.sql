-- Ten most viewed listings per day, ties by listing id.
WITH d AS (
  SELECT (e.event_time AT TIME ZONE 'UTC')::DATE AS event_date, l.id AS listing_id, count(*) AS views
  FROM tracker_events e JOIN listings l ON e.event_label = l.id
  WHERE e.event_category = 'Property' AND e.event_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, listing_id ASC) AS rnk FROM d)
SELECT event_date, CAST(rnk AS INTEGER) AS rank, listing_id, views FROM r WHERE rnk <= 10
