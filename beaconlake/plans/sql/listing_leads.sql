-- Per listing: viewing sessions and sessions that then acted on the listing's agent.
WITH v AS (
  SELECT e.event_sessionID AS s, l.id AS listing_id, l.submitterId AS agent, e.event_time AS t
  FROM tracker_events e JOIN listings l ON e.event_label = l.id
  WHERE e.event_category = 'Property' AND e.event_sessionID IS NOT NULL AND e.event_time IS NOT NULL),
lead AS (
  SELECT DISTINCT v.s, v.listing_id FROM v JOIN tracker_events x
    ON x.event_sessionID = v.s AND contains(x.event_category, 'Agent') AND x.event_time >= v.t AND x.event_label = v.agent)
SELECT v.listing_id, count(DISTINCT v.s) AS view_sessions,
       count(DISTINCT lead.s) AS lead_sessions, count(DISTINCT lead.s) / count(DISTINCT v.s) AS lead_rate
FROM v LEFT JOIN lead ON lead.s = v.s AND lead.listing_id = v.listing_id
GROUP BY 1
