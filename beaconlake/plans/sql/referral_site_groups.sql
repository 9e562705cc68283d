-- Referrer site group by whole host labels.
WITH h AS (
  SELECT event_refr,
         string_split(lower(regexp_extract(event_refr, '(?s)^(?:.*?://)?([^/?#:]*)', 1)), '.') AS labels
  FROM tracker_events)
SELECT event_refr,
       CASE WHEN event_refr IS NULL THEN NULL
            WHEN list_contains(labels, 'google') THEN 'Google'
            WHEN list_contains(labels, 'facebook') OR list_contains(labels, 'fb') THEN 'Facebook'
            WHEN list_contains(labels, 'hunianku') OR list_contains(labels, 'griyapro') THEN 'Own site'
            ELSE 'Other' END AS referral_site_group
FROM h
