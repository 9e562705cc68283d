-- Referred agent events with their short referral label.
WITH r AS (
  SELECT e.*, regexp_replace(event_refr, '(?s)https?://(www.)?', '', 'g') AS rest
  FROM tracker_events e
  WHERE contains(event_category, 'Agent') AND event_refr IS NOT NULL AND event_refr <> ''),
p AS (SELECT r.*, string_split(rest, '/') AS pcs FROM r)
SELECT event_ip_to_locality, event_ip, event_time, event_category, event_tz, event_action, event_label,
       event_sessionID, event_visitorID, event_platform_type, event_aid, event_url, event_refr,
       CASE WHEN starts_with(rest, 'hunianku') OR starts_with(rest, 'griyapro') THEN
              pcs[1]
              || CASE WHEN len(pcs) >= 3 AND pcs[3] IN ('cari', 'properti', 'account') THEN '-' || pcs[3] ELSE '' END
              || CASE WHEN len(pcs) >= 4 AND pcs[3] = 'properti' THEN '-' || string_split(pcs[4], '-')[-1] ELSE '' END
            ELSE regexp_replace(rest, '(?s)\.co.*$', '') END AS event_referral
FROM p
