-- Daily sessions per entry referral group, and those with a listing view.
WITH r AS (
  SELECT event_sessionID AS s, event_time AS t, event_refr AS refr,
         row_number() OVER (PARTITION BY event_sessionID ORDER BY event_time, event_refr) AS rn
  FROM tracker_events
  WHERE event_sessionID IS NOT NULL AND event_time IS NOT NULL AND event_refr IS NOT NULL AND event_refr <> ''),
f AS (
  SELECT s, t, string_split(lower(regexp_extract(refr, '(?s)^(?:.*?://)?([^/?#:]*)', 1)), '.') AS labels
  FROM r WHERE rn = 1),
v AS (SELECT DISTINCT event_sessionID AS s FROM tracker_events WHERE event_category = 'Property')
SELECT (t AT TIME ZONE 'UTC')::DATE AS event_date,
       CASE WHEN list_contains(labels, 'google') THEN 'Google'
            WHEN list_contains(labels, 'facebook') OR list_contains(labels, 'fb') THEN 'Facebook'
            WHEN list_contains(labels, 'hunianku') OR list_contains(labels, 'griyapro') THEN 'Own site'
            ELSE 'Other' END AS referral_site_group,
       count(*) AS sessions, count(v.s) AS with_listing_view
FROM f LEFT JOIN v USING (s) GROUP BY 1, 2
