-- First referrer of each visitor, with label and group.
WITH r AS (
  SELECT event_visitorID AS v, event_time AS t, event_refr AS refr,
         row_number() OVER (PARTITION BY event_visitorID ORDER BY event_time, event_refr) AS rn
  FROM tracker_events
  WHERE event_visitorID IS NOT NULL AND event_time IS NOT NULL AND event_refr IS NOT NULL AND event_refr <> ''),
f AS (SELECT v, t, refr, regexp_replace(refr, '(?s)https?://(www.)?', '', 'g') AS rest FROM r WHERE rn = 1),
p AS (
  SELECT f.*, string_split(rest, '/') AS pcs,
         string_split(lower(regexp_extract(refr, '(?s)^(?:.*?://)?([^/?#:]*)', 1)), '.') AS labels FROM f)
SELECT v AS visitor_id, t AS first_time, refr AS first_referrer,
       CASE WHEN starts_with(rest, 'hunianku') OR starts_with(rest, 'griyapro') THEN
              pcs[1]
              || CASE WHEN len(pcs) >= 3 AND pcs[3] IN ('cari', 'properti', 'account') THEN '-' || pcs[3] ELSE '' END
              || CASE WHEN len(pcs) >= 4 AND pcs[3] = 'properti' THEN '-' || string_split(pcs[4], '-')[-1] ELSE '' END
            ELSE regexp_replace(rest, '(?s)\.co.*$', '') END AS first_referral,
       CASE WHEN list_contains(labels, 'google') THEN 'Google'
            WHEN list_contains(labels, 'facebook') OR list_contains(labels, 'fb') THEN 'Facebook'
            WHEN list_contains(labels, 'hunianku') OR list_contains(labels, 'griyapro') THEN 'Own site'
            ELSE 'Other' END AS first_group
FROM p
