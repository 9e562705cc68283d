-- Time from a session's first contact with an agent to its next view of one of the agent's listings.
WITH e AS (SELECT * FROM visitor_events WHERE event_sessionID IS NOT NULL AND event_time IS NOT NULL),
     contact AS (SELECT event_sessionID AS s, a, min(event_time) AS t
                 FROM e JOIN (SELECT DISTINCT submitterId AS a FROM market_listings) ON event_label = CAST(a AS VARCHAR)
                 WHERE contains(event_category, 'Agent') GROUP BY ALL),
     follow AS (SELECT s, a, epoch_us(min(event_time)) - epoch_us(any_value(t)) AS us
                FROM contact JOIN e ON event_sessionID = s AND event_time > t AND event_category = 'Property'
                JOIN market_listings m ON event_label = CAST(m.id AS VARCHAR) AND m.submitterId = a GROUP BY s, a)
SELECT CAST(a AS BIGINT) AS agent_id, count(*) AS contact_sessions, count(us) AS followed_sessions,
       quantile_disc(us, 0.5) / 1e6 AS median_seconds
FROM contact LEFT JOIN follow USING (s, a) GROUP BY a
