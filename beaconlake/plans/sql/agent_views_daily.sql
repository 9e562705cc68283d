-- Daily listing views per submitting agent.
WITH v AS (
  SELECT (e.event_time AT TIME ZONE 'UTC')::DATE AS event_date, l.submitterId AS agent_id, l.id AS listing_id,
         e.event_sessionID
  FROM tracker_events e JOIN listings l ON e.event_label = l.id
  WHERE e.event_category = 'Property' AND e.event_time IS NOT NULL
    AND l.submitterId IS NOT NULL AND l.submitterId NOT IN ('', 'NULL'))
SELECT v.event_date, v.agent_id,
       any_value(NULLIF(concat_ws(' ', NULLIF(NULLIF(a.firstName, 'NULL'), ''), NULLIF(NULLIF(a.lastName, 'NULL'), '')), '')) AS agent_name,
       count(*) AS views, count(DISTINCT v.listing_id) AS listings, count(DISTINCT v.event_sessionID) AS sessions
FROM v LEFT JOIN accounts a ON a.id = v.agent_id
GROUP BY 1, 2
