-- Listing activity per market-type label.
WITH l AS (
  SELECT id, NULLIF(NULLIF(submitterId, 'NULL'), '') AS submitterId,
         TRY_CAST(NULLIF(NULLIF(marketType, 'NULL'), '') AS INTEGER) AS m
  FROM listings),
act AS (
  SELECT l.id AS properties_id, l.m, e.event_sessionID AS session_id
  FROM tracker_events e JOIN l ON e.event_label = l.id JOIN accounts a ON a.id = l.submitterId
  WHERE e.event_category = 'Property')
SELECT CASE WHEN m IS NULL THEN NULL ELSE coalesce(t.label, 'Any') END AS market_type, count(*) AS views,
       count(DISTINCT properties_id) AS listings, count(DISTINCT session_id) AS sessions
FROM act LEFT JOIN term_labels t ON t.token = 'market_type_' || CAST(act.m AS VARCHAR)
GROUP BY 1
