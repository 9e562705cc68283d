-- Per submitting agent: listings, live and featured counts, price range and name.
WITH l AS (
  SELECT NULLIF(NULLIF(submitterId, 'NULL'), '') AS agent_id,
         TRY_CAST(NULLIF(NULLIF(isRemoved, 'NULL'), '') AS INTEGER) AS isRemoved,
         TRY_CAST(NULLIF(NULLIF(featureType, 'NULL'), '') AS INTEGER) AS featureType,
         TRY_CAST(NULLIF(NULLIF(price, 'NULL'), '') AS BIGINT) AS price
  FROM listings)
SELECT l.agent_id,
       any_value(NULLIF(concat_ws(' ', NULLIF(NULLIF(a.firstName, 'NULL'), ''), NULLIF(NULLIF(a.lastName, 'NULL'), '')), '')) AS agent_name,
       bool_or(a.id IS NOT NULL) AS known_agent, count(*) AS listings, count(*) FILTER (WHERE isRemoved = 0) AS live,
       count(*) FILTER (WHERE featureType > 0) AS featured, min(price) AS min_price, max(price) AS max_price
FROM l LEFT JOIN accounts a ON a.id = l.agent_id
WHERE l.agent_id IS NOT NULL GROUP BY 1
