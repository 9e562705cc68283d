-- One row per session with its span and counts.
SELECT event_sessionID AS session_id, min(event_visitorID) AS visitor_id, min(event_time) AS first_time,
       max(event_time) AS last_time, count(*) AS events,
       count(*) FILTER (WHERE contains(event_url, 'cari') OR contains(event_url, 'search')) AS searches,
       count(*) FILTER (WHERE event_category = 'Property') AS listing_views,
       count(*) FILTER (WHERE contains(event_category, 'Agent')) AS agent_events,
       count(DISTINCT event_label) FILTER (WHERE event_category = 'Property') AS listings_viewed
FROM tracker_events WHERE event_sessionID IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
