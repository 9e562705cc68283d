-- Daily share of referred traffic per site group.
WITH h AS (
  SELECT (event_time AT TIME ZONE 'UTC')::DATE AS d,
         string_split(lower(regexp_extract(event_refr, '(?s)^(?:.*?://)?([^/?#:]*)', 1)), '.') AS labels
  FROM tracker_events WHERE event_refr IS NOT NULL AND event_refr <> '' AND event_time IS NOT NULL),
g AS (
  SELECT d, CASE WHEN list_contains(labels, 'google') THEN 'Google'
                 WHEN list_contains(labels, 'facebook') OR list_contains(labels, 'fb') THEN 'Facebook'
                 WHEN list_contains(labels, 'hunianku') OR list_contains(labels, 'griyapro') THEN 'Own site'
                 ELSE 'Other' END AS grp
  FROM h)
SELECT d AS event_date, grp AS referral_site_group, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY d) AS share
FROM g GROUP BY 1, 2
